"""Chronological splits, horizon pairs and forecast grids over positioned series.

Inputs carry a 0-based ``position`` and the series length ``n_rows`` (from
``resample_to_grid`` or ``row_position``). With ``m = n - 2``, ``a = floor(0.9 m)``
and ``b = floor(0.95 m)``: train is ``[0, a)``, validation ``[a+1, b)``, test
``[b+1, m)`` and position ``n - 1`` is the inference row. Positions ``a``, ``b``
and ``m`` belong to no part, so no pair straddles two parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import HORIZONS, STEP_MINUTES

SPLITS = ("train", "validation", "test")


def split_bounds(n_col: str = "n_rows") -> dict[str, Column]:
    """``m``, ``a`` and ``b`` as exact integer expressions (floor of the products)."""
    m = F.col(n_col) - 2
    return {
        "_m": m,
        "_a": F.floor(m * 9 / 10).cast("long"),
        "_b": F.floor(m * 19 / 20).cast("long"),
    }


def part_range(split: str) -> tuple[Column, Column]:
    """``[lo, hi)`` of a split, over columns added by ``split_bounds``."""
    a, b, m = F.col("_a"), F.col("_b"), F.col("_m")
    if split == "train":
        return F.lit(0), a
    if split == "validation":
        return a + 1, b
    if split == "test":
        return b + 1, m
    if split == "fit":
        return F.lit(0), b
    raise ValueError(f"unknown split {split!r}")


def chrono_split(df: DataFrame, position_col: str = "position", n_col: str = "n_rows", out_col: str = "split") -> DataFrame:
    """Tag each row 'train', 'validation', 'test', 'inference' or NULL."""
    pos = F.col(position_col)
    d = df.withColumns(split_bounds(n_col))
    expr = None
    for name in SPLITS:
        lo, hi = part_range(name)
        cond = (pos >= lo) & (pos < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.when(pos == F.col(n_col) - 1, F.lit("inference"))
    return d.withColumn(out_col, expr).drop("_m", "_a", "_b")


def horizon_pairs(
    df: DataFrame,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "hour",
    horizons: int = HORIZONS,
    step_minutes: int = STEP_MINUTES,
    position_col: str = "position",
    n_col: str = "n_rows",
    parts: Sequence[str] = SPLITS,
) -> DataFrame:
    """Origin rows paired with the label ``h`` rows later, inside each part.

    For a part ``[lo, hi)`` origins are ``[lo, hi - h)``. On a regular grid the
    label time is ``origin + h`` steps, so no join is needed: the horizons are
    exploded per origin and filtered by the part bounds.
    """
    pos = F.col(position_col)
    d = df.withColumns(split_bounds(n_col))
    frames = None
    part_col = None
    hi_col = None
    for name in parts:
        lo, hi = part_range(name)
        in_part = (pos >= lo) & (pos < hi)
        part_col = F.when(in_part, F.lit(name)) if part_col is None else part_col.when(in_part, F.lit(name))
        hi_col = F.when(in_part, hi) if hi_col is None else hi_col.when(in_part, hi)
    d = d.withColumn("split", part_col).withColumn("_hi", hi_col).where(F.col("split").isNotNull())
    d = d.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
    d = d.where(pos + F.col("horizon") < F.col("_hi"))
    frames = d.withColumn(
        "label_ts", F.timestamp_add("MINUTE", F.col("horizon") * step_minutes, F.col(time_col))
    ).withColumn("label_position", pos + F.col("horizon"))
    return frames.drop("_m", "_a", "_b", "_hi")


def with_future(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "hour",
    horizons: int = HORIZONS,
    out_col: str = "future",
) -> DataFrame:
    """Add an array whose element ``h - 1`` is ``value_col`` ``h`` rows later.

    One sorted window per series computes all horizons at once, instead of one
    self-join per horizon.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    return df.withColumn(out_col, F.array(*[F.lead(value_col, h).over(w) for h in range(1, horizons + 1)]))


def forecast_grid(
    last_rows: DataFrame,
    time_col: str = "origin_ts",
    horizons: int = HORIZONS,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """The ``horizons`` forecast times after each origin: ``origin + h`` steps."""
    return last_rows.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons)))).withColumn(
        "ts", F.timestamp_add("MINUTE", F.col("horizon") * step_minutes, F.col(time_col))
    )
