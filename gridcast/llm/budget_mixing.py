"""Mixing documents of several sources so that each source contributes its share of words.

A source's target is first met with whole passes over its documents. What remains
is a subset-sum problem over its document lengths: an even share of every length
brings the sum close, and bounded-knapsack dynamic programming over the spare
documents of each length closes the rest, to the word where the lengths allow it.
Only counts per length take part. Which documents of a length are chosen is then
drawn by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.ranking import numbered
from gridcast.llm.token_blocks import materialised
from gridcast.llm.words import WORD

#: Words that dynamic programming settles; single documents of seeded lengths fill the budget down to that.
EXACT_WORDS = 1 << 15


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words of each source, from the size of each (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share
    ``total`` times all words. None gets more than ``most`` times its own size;
    what it cannot take is shared by weight among the others. That is one common
    rate per unit of weight, found by taking the sources in the order in which
    they fill up.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(ordered) - 1) % len(weights)
    weighted = sizes.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double").alias("_weight"))
    filling = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = ((total * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
            / F.sum("_weight").over(onward))
    rated = weighted.withColumn("_rate", F.when(rate * F.col("_weight") <= most * F.col("source_size"), rate))
    common = F.max("_rate").over(everything)
    return rated.select("source", "source_size", F.coalesce(
        F.least(most * F.col("source_size"), common * F.col("_weight")), most * F.col("source_size")).alias("target"))


def choose_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each size to take so that their words add up to ``budget``, or as near below as found."""
    total = int((sizes * counts).sum())
    taken = counts * 0
    if not total or budget <= 0:
        return taken
    taken = np.floor(counts * min(1.0, budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes > 0))
    for i in order:
        if left - sizes[i] >= EXACT_WORDS and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(sizes[i])
    reach, steps = 1, []
    within = (1 << (left + 1)) - 1
    for i in order:
        spare, part = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while spare and not reach >> left & 1:
            n = min(part, spare)
            steps.append((i, n, reach))
            reach |= (reach << n * int(sizes[i])) & within
            spare, part = spare - n, part * 2
    at = reach.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(sizes[i])
    return taken


def mix_sources(df: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """Say how often to take each document so that every source comes near its target of words.

    Returns the rows of ``df`` with ``size`` (words; 0 for null or empty texts),
    ``source_size``, ``target`` (see ``source_targets``) and ``copies`` (0 to
    ``most``), replacing columns so named. Null sources form one source. Ties and
    repeated rows are chosen by the seeded hash of their key and size, so reruns on
    equal data agree on how many rows of each length are taken, and on which keys.
    """
    df = df.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col(text)))
    lengths = materialised(df.groupBy(F.col(source).alias("source"), "size").agg(F.count(F.lit(1)).alias("n")))
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, total, most)

    def choose(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("size", ignore_index=True)
        target, whole = float(g["target"][0]), int(g["source_size"][0])
        passes = min(int(target // whole), most) if whole else 1
        budget = round(target - passes * whole) if passes < most else 0
        taken = choose_counts(g["size"].to_numpy(np.int64), g["n"].to_numpy(np.int64), budget, seed)
        return g[["source", "size", "source_size", "target"]].assign(_passes=passes, _chosen=taken)

    chosen = (lengths.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
              .drop("_of").groupBy("source").applyInPandas(
        choose, "source string, size bigint, source_size bigint, target double, _passes int, _chosen bigint"))
    n_rows = lengths.agg(F.sum("n")).first()[0] or 0
    placed = numbered(df, list(dict.fromkeys([source, "size"])), [key, "size"], n_rows, "_place", seed)
    plan = chosen.select(F.struct("source", "size").alias("_plan"), "source_size", "target", "_passes", "_chosen")
    return (placed.join(plan, F.struct(F.col(source).alias("source"), "size") == F.col("_plan"))
            .withColumn("copies", F.col("_passes") + (F.col("_place") < F.col("_chosen")).cast("int"))
            .select(*(f"`{c}`" for c in df.columns), "source_size", "target", "copies"))
