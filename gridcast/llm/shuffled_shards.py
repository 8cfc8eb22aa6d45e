"""Random sharding of a corpus by a two-pass external shuffle.

The first pass scatters rows by a seeded hash into buckets small enough for one
task's memory. The second shuffles each bucket by Fisher-Yates, which is what
Spark's ``shuffle`` of an array does. The buckets in a row are one random order
of the whole table, and dealing it out in turn gives shards whose row counts
differ by one at most. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shard_shuffled(df: DataFrame, n_shards: int, text: str = "text", key: str = "doc_id", seed: int = 17,
                   bucket_bytes: int = 16 << 20) -> DataFrame:
    """Deal the rows of ``df`` to ``n_shards`` shards in random order.

    Returns all columns with ``shard`` and ``slot`` (its place there, from 0,
    without gaps), replacing columns so named. Null keys and texts are values like
    others. Rows are scattered by key and text together, so neither copies of a
    text nor a repeated key fill a bucket; only rows equal in both meet in one. An
    empty table gives no rows. ``write_shards`` writes the result.
    """
    df = df.drop("shard", "slot")
    size = F.octet_length(F.col(text).cast("string"))
    n_buckets = (df.agg(F.sum(F.coalesce(size, F.lit(0)) + 64)).first()[0] or 0) // bucket_bytes + 1
    row = F.xxhash64(F.lit(seed), key, text)
    rows = df.select(F.struct(row.alias("_hash"), *(f"`{c}`" for c in df.columns)).alias("_row")).withColumn(
        "_bucket", F.pmod(F.col("_row._hash"), F.lit(n_buckets)))
    ordered = Window.orderBy("_bucket")
    before = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", (F.sum("_n").over(ordered) - F.col("_n")).alias("_before"))
    shuffled = rows.groupBy("_bucket").agg(F.shuffle(F.sort_array(F.collect_list("_row")), seed).alias("_rows"))
    placed = shuffled.join(before, "_bucket").select("_before", F.posexplode("_rows").alias("_at", "_row"))
    place = F.col("_before") + F.col("_at")
    return placed.select(*(F.col("_row")[c].alias(c) for c in df.columns), (place % n_shards).cast("int").alias("shard"),
                         F.floor(place / n_shards).cast("long").alias("slot"))


def write_shards(shards: DataFrame, path: str) -> DataFrame:
    """Write sharded rows as Parquet under ``path``, one folder per shard, and return the stored rows.

    A shuffled bucket holds a run of following slots of every shard, so the rows are
    written where they were shuffled, each file in slot order, without another exchange.
    """
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return shards.sparkSession.read.schema(shards.schema).parquet(path).select(*(f"`{c}`" for c in shards.columns))
