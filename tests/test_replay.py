"""Replayed forecasts against runs on the events that each midnight could see."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.config import HORIZONS, SERIES_FEATURES
from gridcast.models.linear import fit_horizons, fit_linear, linear_models
from gridcast.plans import jobs
from gridcast.plans.backtest import last_part
from gridcast.plans.replay import replay_daily_forecasts
from gridcast.plans.series_features import series_feature_table
from gridcast.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def events(spark):
    """The events of the three largest series."""
    ev = read_table(spark, data_dir("sf0.01"), "market_events")
    largest = [r.dataset_id for r in ev.groupBy("dataset_id").count().orderBy(F.desc("count")).limit(3).collect()]
    return ev.where(F.col("dataset_id").isin(largest))


def test_each_midnight_forecasts_as_a_run_on_the_events_known_then(events):
    got = replay_daily_forecasts(events).toPandas()
    assert not got.duplicated(["dataset_id", "issue_ts", "horizon"]).any()
    for day in (dt.datetime(2025, 6, 9), dt.datetime(2025, 7, 1), dt.datetime(2025, 9, 30), dt.datetime(2025, 12, 1)):
        known = events.where((F.col("ts") < F.lit(day).cast("timestamp_ntz")) & (F.col("ingested_ts") <= F.lit(day).cast("timestamp_ntz")))
        run = linear_models(series_feature_table(known), SERIES_FEATURES, last_part, HORIZONS).where("forecast is not null").toPandas()
        both = run.merge(got[got.issue_ts == day], on=["dataset_id", "horizon"], how="outer")
        assert len(both) == len(run) > 0
        assert (both.ts == both.origin_ts + pd.to_timedelta(both.horizon, "h")).all()
        assert both.prediction.tolist() == pytest.approx(both.forecast.tolist(), rel=1e-6, abs=1e-6)


def test_market_forecasts_and_prices_stand_beside_the_replayed_ones(spark, events):
    got = replay_daily_forecasts(events).toPandas()
    ev = events.dropDuplicates(["event_id"]).toPandas()
    ev["hour"] = ev.ts.dt.floor("h")
    told = ev[(ev.periodType == "Forecast") & ev.price.notna()].sort_values(["ingested_ts", "event_id"])
    seen = 0
    for r in got.sample(400, random_state=1).itertuples():
        known = told[(told.dataset_id == r.dataset_id) & (told.hour == r.ts) & (told.ingested_ts <= r.issue_ts)]
        assert (r.market_price == known.price.iloc[-1]) if len(known) else pd.isna(r.market_price)
        hour = ev[(ev.dataset_id == r.dataset_id) & (ev.hour == r.ts)].groupby("ts").price.mean().mean()
        assert r.actual == pytest.approx(hour, nan_ok=True)
        seen += len(known) > 0
    assert seen > 20


def test_a_late_event_changes_only_later_runs(spark, events):
    late = events.where("price is not null and ts < '2025-08-01'").limit(1).selectExpr(
        "-1L as event_id", "dataset_id", "ts", "timestamp_ntz'2025-10-05 00:00:01' as ingested_ts",
        "periodType", "price + 5000 as price", "scheduledGeneration")
    keys = ["dataset_id", "issue_ts", "horizon"]
    before = replay_daily_forecasts(events).toPandas().set_index(keys).prediction
    after = replay_daily_forecasts(events.select(late.columns).union(late)).toPandas().set_index(keys).prediction.reindex(before.index)
    changed = before.index[(before - after).abs() > 1e-3].get_level_values("issue_ts")
    assert len(changed) and changed.min() == pd.Timestamp(2025, 10, 6)


def test_no_events_give_no_rows(events):
    assert replay_daily_forecasts(events.where("false")).count() == 0


def test_the_job_replays_all_series(spark):
    got = jobs.replay_daily_forecasts(spark, data_dir("sf0.01"))
    assert got.columns == ["dataset_id", "issue_ts", "horizon", "ts", "prediction", "market_price", "actual"]
    assert got.select("dataset_id").distinct().count() > 1


@pytest.mark.parametrize("k", [None, 2])
def test_models_of_all_horizons_equal_those_fitted_one_by_one(k):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(90, 4)) * [1, 50, 1, 1] + [0, 4000, 0, 0], rng.normal(size=90)
    x[:, 2], x[:, 3] = 0.1, x[:, 0] * 2
    x[rng.random(90) < 0.2, 1], y[rng.random(90) < 0.2] = np.nan, np.nan
    for end in (0, 1, 6, 90):
        models = fit_horizons(x[:end], y[:end], "abcd", 8, k)
        assert len(models) == 8
        for h, got in enumerate(models, start=1):
            i = np.array([i for i in range(end - h) if not np.isnan(x[i]).any() and not np.isnan(y[i + h])], int)
            want = fit_linear(x[i], y[i + h], "abcd", k)
            assert (got is None) == (want is None)
            if got:
                assert got[0] + x[i] @ got[1] == pytest.approx(want[0] + x[i] @ want[1], rel=1e-6, abs=1e-6)
                assert got[1] == pytest.approx(want[1], rel=1e-6, abs=1e-6)
