"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.token_blocks import materialised


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Neighbours are joined to the
    smallest node around them, from above and from below in turn, until every
    component is a star around its smallest node. Rounds grow with the logarithm
    of the graph's width, and each is written to the checkpoint folder. Returns
    ``node`` and ``root`` for all nodes but the roots.
    """
    edges = materialised(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
        above = both.where("b > a").join(low, F.col("a") == F.col("of")).select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "of")
        edges = materialised(
            above.join(least, F.col("a") == F.col("of")).select(F.explode(F.array(
                F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        before, now = now, state(edges)
        if before == now:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
