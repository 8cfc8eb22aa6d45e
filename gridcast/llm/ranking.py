"""Numbering rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts together, about.
CHUNK_ROWS = 50_000


def numbered(df: DataFrame, keys: Sequence[str], by: Sequence[str], n_rows: int, name: str = "place",
             seed: int = 0) -> DataFrame:
    """Add ``name``: each row's place, from 0, in a seeded random order of the rows with equal ``keys``.

    The order is that of a hash of the columns ``by``. Its range is cut into
    chunks: rows are numbered within a chunk, after the count of all earlier ones,
    so a group that holds most of the table is spread over many tasks. Null keys
    form a group of their own.
    """
    chunks = n_rows // CHUNK_ROWS + 1
    rows = df.withColumn("_hash", F.xxhash64(F.lit(seed), *by)).withColumn(
        "_group", F.struct(*keys, F.floor((F.col("_hash") / 2.0**64 + 0.5) * chunks).alias("_chunk")))
    earlier = Window.partitionBy(*(F.col(f"_group.{k}") for k in keys)).orderBy("_group._chunk")
    before = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_group").alias("_of"), (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    within = Window.partitionBy("_group").orderBy("_hash", *by)
    return (rows.withColumn("_row", F.row_number().over(within))
            .join(before, F.col("_group") == F.col("_of"))
            .withColumn(name, F.col("_before") + F.col("_row") - 1)
            .drop("_hash", "_group", "_of", "_before", "_row"))
