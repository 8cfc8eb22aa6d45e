"""Reader of regional signal CSV exports (``<kind>-<REGION>.csv``).

Each file has a header line of any wording, then lines of a day-first time
followed by the measures by position: electricity ``price,
scheduledGeneration``; weather the six weather measures. Kind and region come
from the file name.

Files are read as text lines (the fixed one-column text schema) and split on
commas here, so that every line keeps its line number within its file, also
when a large file is split over several tasks: lines are counted per file
split, a running sum over the (small) table of splits gives each split's first
line number, and the row's place inside its split completes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import MARKET_SIGNALS, WEATHER_SIGNALS
from gridcast.functions.numeric import parse_decimal, strip_quotes
from gridcast.functions.timeparse import parse_time

# File name of an export: <kind>-<region>.csv, anywhere in the path.
FILE_PATTERN = r"([A-Za-z]+)-([^/]+?)\.csv"

MEASURES = {"electricity": MARKET_SIGNALS, "weather": WEATHER_SIGNALS}
ALL_MEASURES = (*MARKET_SIGNALS, *WEATHER_SIGNALS)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line under ``path`` with ``file_path`` and its 1-based ``line_no``."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_path").orderBy("block_start")
    blocks = blocks.withColumn("_before", F.sum("_n").over(w) - F.col("_n"))
    out = raw.join(blocks, ["file_path", "block_start"])
    return out.select("file_path", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line")


def _field(parts: Column, i: int) -> Column:
    f = F.get(parts, i)
    return parse_decimal(F.trim(strip_quotes(F.trim(f))))


def read_region_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parsed data lines of every export under ``path``.

    The header (line 1) and empty lines are skipped; a trailing carriage return
    is removed. Times parse day first (or ISO); measures are trimmed of spaces
    and one pair of double quotes and read as finite decimals, else NULL.
    Missing fields are NULL, extra fields ignored, and the other kind's
    measures are NULL. Repeated lines stay separate rows.
    """
    return parse_lines(numbered_lines(spark, path).withColumnRenamed("file_path", "file_name"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines (``file_name``, ``line_no``, ``line``) as ``read_region_csv`` does; the name may be a whole path."""
    name, kind, region = (F.regexp_extract("file_name", FILE_PATTERN, i) for i in range(3))
    d = lines.select(name.alias("file_name"), "line_no", kind.alias("kind"), region.alias("region"),
                     F.regexp_replace("line", "\r$", "").alias("line"))
    d = d.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parts = F.split("line", ",", -1)
    cols = {}
    for m in ALL_MEASURES:
        per_kind = None
        for k, names in MEASURES.items():
            if m in names:
                expr = F.when(F.col("kind") == F.lit(k), _field(parts, names.index(m) + 1))
                per_kind = expr if per_kind is None else per_kind.otherwise(expr)
        cols[m] = per_kind
    return d.select("file_name", F.col("line_no").cast("long"), "kind", "region",
                    parse_time(F.get(parts, 0)).alias("ts"), *[c.alias(m) for m, c in cols.items()])
