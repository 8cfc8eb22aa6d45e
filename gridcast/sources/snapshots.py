"""CSV snapshots of hourly tables: written with a header and the time column, read back unchanged.

Snapshots taken at different times may hold different columns; stitching
appends them by column name (a missing column is NULL) and keeps overlapping
hours once per snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_snapshot(df: DataFrame, path: str, files: int = 8, time_col: str = "ts") -> None:
    """Write ``df`` as up to ``files`` CSV files, each a range of times with a header line; times as ``yyyy-MM-dd HH:mm:ss``."""
    (df.repartitionByRange(files, time_col).write.option("header", True).option("timestampNTZFormat", TIME_FORMAT)
       .option("timestampFormat", TIME_FORMAT).csv(path))


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a snapshot back with its explicit schema."""
    return (spark.read.schema(schema).option("header", True).option("timestampNTZFormat", TIME_FORMAT)
            .option("timestampFormat", TIME_FORMAT).option("enforceSchema", False).csv(path))


def stitch_snapshots(snapshots: Mapping[str, DataFrame], time_col: str = "ts", tag_col: str = "snapshot") -> DataFrame:
    """Append snapshots by column name, tagged with their label, ordered by time then label."""
    out = None
    for label, df in snapshots.items():
        d = df.withColumn(tag_col, F.lit(label))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out.orderBy(time_col, tag_col)
