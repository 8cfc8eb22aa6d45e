"""Forecasts as they would have been made on every past day, without hindsight.

A run at midnight sees only the events that lie before it and had arrived by then.
Each hour's means change only on days when events of that hour arrive, so the hours are
kept as dated versions (``mean_versions``), and a run takes the latest version of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import FORECAST_VARIANT, HORIZONS, MARKET_SIGNALS, SERIES_FEATURES
from gridcast.models.linear import fit_horizons
from gridcast.operators.arrivals import market_forecasts, mean_versions
from gridcast.operators.resample import bucket_start, resample_to_grid
from gridcast.plans.backtest import last_part

_HOUR = np.timedelta64(1, "h")


def _features(hours: np.ndarray, values: np.ndarray, names: list[str]) -> np.ndarray:
    """The model features (as in ``series_feature_table``) of successive hours with the given signals."""
    columns = dict(zip(names, values.T))
    columns |= {f"d_{s}": np.diff(v, prepend=np.nan) for s, v in columns.items()}
    n = hours.astype("datetime64[h]").astype(np.int64)
    columns |= {"hour": n % 24, "dayofweek": (n // 24 + 3) % 7}
    return np.column_stack([columns[f] for f in SERIES_FEATURES])


def replay_daily_forecasts(events: DataFrame, k: int | None = None, variant: str = FORECAST_VARIANT,
                           horizons: int = HORIZONS) -> DataFrame:
    """The linear price forecasts of a run at every midnight, beside the market's own and the later price.

    Returns ``dataset_id, issue_ts, horizon, ts, prediction, market_price, actual``. Runs go from
    the midnight after a series' first event to the one after its last; runs without
    enough known hours give no rows. ``market_price`` is the last market forecast for the
    hour that had arrived at ``issue_ts``. One task replays a series from midnight to midnight
    and only puts in the hours that changed; it holds the series' hours, however many
    events are behind them.
    """
    signals = {s: F.col(s) for s in MARKET_SIGNALS} | {
        f"{s}_{variant}": F.when(F.col("periodType") == F.lit(variant), F.col(s)) for s in MARKET_SIGNALS}
    arrival_day = F.to_date(F.col("ingested_ts") + F.expr("interval 86399.999999 seconds"))
    versions = mean_versions(
        events.select("event_id", "dataset_id", "ts", "ingested_ts", "periodType", *MARKET_SIGNALS), signals,
        F.greatest(F.date_add(F.to_date("ts"), 1), arrival_day))
    names, series = list(signals), Window.partitionBy("dataset_id")
    dated = versions.withColumns({"first": F.date_add(F.to_date(F.min("hour").over(series)), 1),
                                  "last": F.date_add(F.to_date(F.max("hour").over(series)), 1)})
    dated = dated.where(F.col("known_from") <= F.col("last"))

    def runs(rows: pd.DataFrame) -> Iterator[tuple]:
        rows = rows.sort_values("known_from", kind="stable")
        dataset, hours = rows["dataset_id"].iloc[0], rows["hour"].to_numpy("datetime64[h]")
        grid = np.arange(hours.min(), hours.max() + _HOUR, _HOUR)
        place, changed = (hours - grid[0]).astype(np.int64), rows[names].to_numpy(np.float64, na_value=np.nan)
        days = pd.date_range(rows["first"].iloc[0], rows["last"].iloc[0])
        ends = np.searchsorted(pd.to_datetime(rows["known_from"]).to_numpy(), days.to_numpy(), side="right")
        values, done, low, high = np.full((len(grid), len(names)), np.nan), 0, len(grid), 0
        for day, end in zip(days, ends):
            if end > done:
                new = place[done:end]
                values[new], done, low, high = changed[done:end], end, min(low, new.min()), max(high, new.max() + 1)
            if not done:
                continue
            x, price = _features(grid[low:high], values[low:high], names), values[low:high, names.index("price")]
            complete = np.flatnonzero(~np.isnan(x).any(1))
            if not len(complete):
                continue
            origin, trained = complete[-1], max(last_part(len(x))[0][0], 0)
            for h, fit in enumerate(fit_horizons(x[:trained], price[:trained], SERIES_FEATURES, horizons, k), start=1):
                if fit:
                    yield dataset, day, h, grid[low + origin] + h * _HOUR, float(fit[0] + x[origin] @ fit[1])

    columns = ["dataset_id", "issue_ts", "horizon", "ts", "prediction"]

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(runs(rows)), columns=columns).astype({"issue_ts": "datetime64[us]", "ts": "datetime64[us]"})

    made = dated.groupBy("dataset_id").applyInPandas(
        replay, "dataset_id string, issue_ts timestamp_ntz, horizon int, ts timestamp_ntz, prediction double")

    arrived = market_forecasts(events, variant).groupBy("dataset_id", bucket_start("ts").alias("ts"), arrival_day.alias("since")).agg(
        F.max(F.struct("ingested_ts", "event_id", "known"))["known"].alias("market_price"))
    until = F.lead("since").over(Window.partitionBy("dataset_id", "ts").orderBy("since"))
    market, actual = arrived.withColumn("until", until).alias("m"), resample_to_grid(events, {"actual": F.col("price")}, out_col="ts")
    issued = F.to_date("r.issue_ts")
    held = (issued >= F.col("m.since")) & (F.col("m.until").isNull() | (issued < F.col("m.until")))
    same_hour = (F.col("r.dataset_id") == F.col("m.dataset_id")) & (F.col("r.ts") == F.col("m.ts"))
    return made.alias("r").join(market, same_hour & held, "left").select("r.*", "m.market_price").join(
        actual, ["dataset_id", "ts"], "left").select(*columns, "market_price", "actual")
