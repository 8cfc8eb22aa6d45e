"""The four-region hourly training table: features and price targets, aligned and gap-filled.

Order of work (each step on long-form series, so windows partition by series):

1. Hourly means per region and source on each source's own grid: electricity
   (all rows, and beside them those of the forecast variant alone) and weather.
2. Hour-to-hour diffs on those own grids, before any gap filling, so a one-hour
   gap blanks two diffs.
3. Every series is placed on the anchor region's electricity hours (left join:
   the anchor decides which hours exist). Price levels stay targets only.
4. Each feature is gap-filled with the local cubic over the anchor grid; the
   targets are never filled.
5. Calendar parts are added; rows missing any feature or target are dropped.

Feature names are ``[d_]<signal>[_Forecast]_<REGION>``; the variant is joined
with an underscore so the names stay valid model column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import FORECAST_VARIANT, MARKET_SIGNALS, REGIONS, WEATHER_SIGNALS
from gridcast.functions.calendar import calendar_columns
from gridcast.operators.interpolate import interpolate_cubic
from gridcast.operators.regional import regional_series
from gridcast.operators.windows import add_diffs

CALENDAR = ("year", "month", "day", "dayofweek", "dayofyear", "is_quarter_end", "hour")


def _long(wide: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Region series with diffs, as ``(region, ts, signal, value)`` where signal is ``[d_]<signal>``."""
    d = add_diffs(wide, list(signals), keys=("region",), time_col="ts")
    cols = [*signals, *[f"d_{s}" for s in signals]]
    return d.unpivot(["region", "ts"], cols, "signal", "value")


def feature_names(regions: Sequence[str] = REGIONS, variant: str = FORECAST_VARIANT) -> list[str]:
    """The signal and diff feature columns, in table order (calendar columns excluded)."""
    names = []
    for r in regions:
        names += [f"scheduledGeneration_{r}", f"d_scheduledGeneration_{r}", f"d_price_{r}"]
    for r in regions:
        for s in MARKET_SIGNALS:
            names += [f"{s}_{variant}_{r}", f"d_{s}_{variant}_{r}"]
    for r in regions:
        for s in WEATHER_SIGNALS:
            names += [f"{s}_{r}", f"d_{s}_{r}"]
    return names


def training_grid(
    market_events: DataFrame,
    weather_events: DataFrame,
    datasets: DataFrame,
    regions: Sequence[str] = REGIONS,
    anchor: str = "NSW",
    variant: str = FORECAST_VARIANT,
    trailing: str = "cubic",
) -> DataFrame:
    """Every anchor hour with gap-filled features, calendar parts, targets and grid position."""
    is_variant = F.col("periodType") == F.lit(variant)
    signals = {s: F.col(s) for s in MARKET_SIGNALS} | {f"{s}_{variant}": F.when(is_variant, F.col(s)) for s in MARKET_SIGNALS}
    el = regional_series(market_events, datasets, "electricity", signals, regions, with_position=True)
    we = regional_series(weather_events, datasets, "weather", list(WEATHER_SIGNALS), regions)

    anchor_grid = el.where(F.col("region") == F.lit(anchor)).select("ts", "position", "n_rows")
    long = _long(el.drop("position", "n_rows"), list(signals)).unionByName(_long(we, WEATHER_SIGNALS))
    long = long.withColumn("name", F.concat_ws("_", "signal", "region"))

    targets = long.where(F.col("signal") == "price").select("ts", "name", "value")
    names = feature_names(regions, variant)
    frame = anchor_grid.withColumn("name", F.explode(F.array(*[F.lit(n) for n in names])))
    feats = frame.join(long.select("ts", "name", "value"), ["ts", "name"], "left")
    filled = interpolate_cubic(feats, "value", keys=("name",), position_col="position", out_col="filled",
                               trailing=trailing)
    wide = filled.groupBy("ts", "position", "n_rows").agg(
        *[F.max(F.when(F.col("name") == n, F.col("filled"))).alias(n) for n in names])
    tnames = [f"price_{r}" for r in regions]
    twide = targets.groupBy("ts").agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in tnames])
    out = wide.join(twide, "ts", "left")
    cal = calendar_columns("ts")
    cal["is_quarter_end"] = cal["is_quarter_end"].cast("int")
    return out.withColumns(cal).select("ts", "position", "n_rows", *names, *CALENDAR, *tnames)


def complete(grid: DataFrame, regions: Sequence[str] = REGIONS, variant: str = FORECAST_VARIANT) -> DataFrame:
    """Rows with every feature and every target present (the aligned training rows)."""
    cond = F.lit(True)
    for c in [*feature_names(regions, variant), *CALENDAR, *[f"price_{r}" for r in regions]]:
        cond = cond & F.col(c).isNotNull()
    return grid.where(cond)


def per_target(grid: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    """The grid once for each target: ``target`` names its price column, ``price`` is its value."""
    each = F.explode(F.array(*[F.struct(F.lit(f"price_{r}").alias("target"), F.col(f"price_{r}").alias("price")) for r in regions]))
    return grid.withColumn("_each", each).select("*", "_each.target", "_each.price").drop("_each")
