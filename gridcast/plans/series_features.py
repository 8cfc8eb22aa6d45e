"""Per-series hourly feature table of the electricity datasets.

One row per electricity dataset and grid hour: price (the target), generation,
the market-forecast variant of both, their hour-to-hour diffs and calendar
parts. Built in long form per dataset so every window partitions by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import FORECAST_VARIANT, MARKET_SIGNALS, SERIES_FEATURES, STEP_MINUTES
from gridcast.operators.resample import resample_to_grid
from gridcast.operators.windows import add_diffs

VALUE_COLUMNS = ("price", "scheduledGeneration", "price_Forecast", "scheduledGeneration_Forecast")

FEATURE_TABLE_COLUMNS = (
    "dataset_id", "ts", "price", "d_price", "scheduledGeneration", "d_scheduledGeneration",
    "price_Forecast", "d_price_Forecast", "scheduledGeneration_Forecast",
    "d_scheduledGeneration_Forecast", "hour", "dayofweek",
)


def series_feature_table(
    market_events: DataFrame,
    variant: str = FORECAST_VARIANT,
    step_minutes: int = STEP_MINUTES,
    keep_position: bool = True,
) -> DataFrame:
    """Hourly features per electricity dataset, on the dataset's own grid.

    The plain signals use every row; the ``_Forecast`` columns use only rows
    whose periodType equals ``variant`` exactly. ``position`` and ``n_rows`` are
    kept for splitting when ``keep_position`` is set.
    """
    is_variant = F.col("periodType") == F.lit(variant)
    signals = {s: F.col(s) for s in MARKET_SIGNALS}
    signals.update({f"{s}_{variant}": F.when(is_variant, F.col(s)) for s in MARKET_SIGNALS})
    grid = resample_to_grid(
        market_events.select("event_id", "dataset_id", "ts", "periodType", *MARKET_SIGNALS),
        signals,
        keys=("dataset_id",),
        out_col="ts",
        step_minutes=step_minutes,
        with_position=True,
    )
    feats = add_diffs(grid, list(signals), keys=("dataset_id",), time_col="ts")
    feats = feats.withColumns({"hour": F.hour("ts"), "dayofweek": F.weekday("ts")})
    cols = list(FEATURE_TABLE_COLUMNS) + (["position", "n_rows"] if keep_position else [])
    return feats.select(*cols)


def complete_rows(features: DataFrame, cols=SERIES_FEATURES) -> DataFrame:
    """Rows whose listed columns are all non-NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.where(cond)
