"""Correlations, feature ranking and percentile profiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import nan_to_null
from gridcast.sources.tables import distinct_events

#: A column's spread over the rows of a pair, as a share of its squares, up to which it counts as constant.
CONSTANT = 1e-12


def pearson(y, x) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    Built from the centred co-moments, which are exactly zero for a constant
    column, so a constant side (or fewer than two rows) gives NULL instead of a
    division error.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Correlation of every unordered column pair (``col_a < col_b`` by name), pairwise complete.

    Every task multiplies its rows' values, and the masks of where they are present,
    as matrices. Only these sums are shuffled, one line per task and pair, so wide
    tables need no longer a plan than narrow ones. Values are taken relative to their
    column's mean first, which keeps the sums of squares exact enough to subtract.
    A pair in which either column is constant has a NULL correlation.
    """
    cols = sorted(cols)
    first, second = np.triu_indices(len(cols), 1)
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    means = np.array([m or 0.0 for m in values.agg(*[F.avg(c) for c in cols]).first()])
    names = ("n", "x", "y", "xx", "yy", "xy")

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(names), len(first)))
        for frame in frames:
            v = frame.to_numpy(np.float64) - means
            there = ~np.isnan(v)
            v, there = np.where(there, v, 0.0), there.astype(np.float64)
            x, xx, xy, n = v.T @ there, (v * v).T @ there, v.T @ v, there.T @ there
            total += [m[first, second] for m in (n, x, x.T, xx, xx.T, xy)]
        yield pd.DataFrame({"pair": range(len(first)), **dict(zip(names, total))})

    sums = values.mapInPandas(add_up, "pair int, " + ", ".join(f"{c} double" for c in names)).groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in names])

    def spread(s: str, ss: str) -> Column:
        around = F.col(ss) - F.col(s) * F.col(s) / F.col("n")
        return F.when(around > CONSTANT * F.col(ss), around)

    corr = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(spread("x", "xx") * spread("y", "yy"))
    pair_names = F.array(*[F.lit(c) for c in cols])
    places = [F.array(*[F.lit(int(i)) for i in side]) for side in (first, second)]
    return sums.select(*[pair_names[place[F.col("pair")]].alias(c) for c, place in zip(("col_a", "col_b"), places)],
                       F.col("n").cast("long").alias("n"), F.when(F.col("n") >= 2, corr).alias("corr"))


def grouped_corr(df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str) -> DataFrame:
    """Per group, the correlation of each feature with ``target``: one row per feature."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.regr_count(F.col(target), F.col(f)).alias(f"n{i}"), pearson(F.col(target), F.col(f)).alias(f"c{i}")]
    wide = df.groupBy(*keys).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"c{i}").alias("corr"))
        for i, f in enumerate(features)
    ]))
    return wide.select(*keys, stack.alias("p")).select(*keys, "p.feature", F.col("p.n").cast("long").alias("n"), "p.corr")


def top_features(
    corr: DataFrame,
    k: int,
    keys: Sequence[str] = ("dataset_id", "horizon"),
    absolute: bool = False,
    exclude: Sequence[str] = (),
    digits: int = 10,
) -> DataFrame:
    """Keep the ``k`` features with the highest correlation per group, ranked 1..k.

    Ranking is by signed correlation unless ``absolute``, rounded to
    ``digits`` places so that floating-point noise cannot reorder equal
    correlations; NULL correlations rank last and ties break by feature name,
    so the choice is deterministic.
    """
    score = F.bround(F.abs("corr") if absolute else F.col("corr"), digits)
    w = Window.partitionBy(*keys).orderBy(score.desc_nulls_last(), F.col("feature"))
    c = corr.where(~F.col("feature").isin(list(exclude))) if exclude else corr
    return c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def percentile_profile(
    events: DataFrame,
    value_col: str = "price",
    keys: Sequence[str] = ("dataset_id",),
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Daily approximate quantiles of a signal per series.

    ``percentile_approx`` merges fixed-size sketches, so a hot series-day never
    gathers its values in one place; with the default accuracy the rank error is
    at most n / 10000 (exact for small days).
    """
    ev = distinct_events(events.select("event_id", *keys, "ts", value_col))
    v = nan_to_null(value_col)
    vals = ev.select(*keys, F.to_date("ts").alias("day"), v.alias("_v")).where(F.col("_v").isNotNull())
    agg = vals.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return agg.select(*keys, "day", F.col("n").cast("long"), *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
