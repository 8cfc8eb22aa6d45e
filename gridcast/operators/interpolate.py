"""Gap filling of regular series with a local cubic in time.

Observed values never change and leading gaps stay NULL. An inner gap takes the
Lagrange cubic through the two nearest valid points on each side; near an end
the shortfall comes from the other side. A trailing gap extrapolates the cubic
through the last four valid points (or holds the last value, or stays NULL).
With fewer than four valid points in a series, all of them are used.

Distributed form: valid points are numbered per series, and each carries the
next three valid points (one window). Every gap row finds the index of its
four-point window from the running count of valid points and joins to it; the
cubic is then a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POINTS = 4


def _lagrange(x: Column, ts: list[Column], vs: list[Column]) -> Column:
    total = F.lit(0.0)
    for i, (ti, vi) in enumerate(zip(ts, vs)):
        term = vi
        for j, tj in enumerate(ts):
            if j != i:
                term = term * F.when(tj.isNull(), F.lit(1.0)).otherwise((x - tj) / (ti - tj))
        total = total + F.when(ti.isNull(), F.lit(0.0)).otherwise(term)
    return total


def interpolate_cubic(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = ("dataset_id",),
    position_col: str = "position",
    out_col: str = "filled",
    trailing: str = "cubic",
) -> DataFrame:
    """Add ``out_col``: ``value_col`` with inner and trailing gaps filled.

    ``position_col`` is the time in steps (the grid position). ``trailing`` is
    ``'cubic'``, ``'hold'`` or ``'null'``.
    """
    if trailing not in ("cubic", "hold", "null"):
        raise ValueError(f"unknown trailing mode {trailing!r}")
    order = Window.partitionBy(*keys).orderBy(position_col)
    valid = df.where(F.col(value_col).isNotNull()).select(*keys, position_col, value_col)
    pts = valid.select(
        *keys,
        F.row_number().over(order).alias("_idx"),
        *[F.lead(position_col, k).over(order).cast("double").alias(f"_t{k}") for k in range(POINTS)],
        *[F.lead(value_col, k).over(order).alias(f"_v{k}") for k in range(POINTS)],
    )
    running = Window.partitionBy(*keys).orderBy(position_col).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumns({
        "_L": F.count(value_col).over(running),
        "_K": F.count(value_col).over(Window.partitionBy(*keys)),
    })
    gap = F.col(value_col).isNull() & (F.col("_L") >= 1)
    start = F.when(F.col("_K") >= POINTS, F.greatest(F.lit(1), F.least(F.col("_L") - 1, F.col("_K") - (POINTS - 1)))).otherwise(F.lit(1))
    d = d.withColumn("_s", F.when(gap, start))
    joined = d.join(pts.withColumnRenamed("_idx", "_s"), [*keys, "_s"], "left")
    x = F.col(position_col).cast("double")
    cubic = _lagrange(x, [F.col(f"_t{k}") for k in range(POINTS)], [F.col(f"_v{k}") for k in range(POINTS)])
    is_trailing = F.col("_L") == F.col("_K")
    if trailing == "hold":
        last = F.last(value_col, ignorenulls=True).over(running)
        joined = joined.withColumn("_last", last)
        fill = F.when(is_trailing, F.col("_last")).otherwise(cubic)
    elif trailing == "null":
        fill = F.when(is_trailing, F.lit(None).cast("double")).otherwise(cubic)
    else:
        fill = cubic
    out = joined.withColumn(out_col, F.when(F.col(value_col).isNotNull(), F.col(value_col)).when(gap, fill))
    return out.drop("_L", "_K", "_s", "_last", *[f"_t{k}" for k in range(POINTS)], *[f"_v{k}" for k in range(POINTS)])
