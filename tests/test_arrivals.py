"""Arrival-time jobs move each event over the network as rarely as their steps allow."""

from __future__ import annotations

from gridcast.operators.arrivals import known_forecasts, price_versions
from gridcast.sources.schemas import MARKET_EVENTS


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().sparkPlan().toString(), \
        df._jdf.queryExecution().executedPlan().toString()


def test_forecasts_are_spread_over_their_origins_after_the_join(spark):
    optimized = _plan(known_forecasts(spark.createDataFrame([], MARKET_EVENTS)))[0]
    assert optimized.index("Generate explode(sequence(since") < optimized.index("Join")


def test_versions_deal_the_events_by_id_and_by_hour_only(spark):
    executed = _plan(price_versions(spark.createDataFrame([], MARKET_EVENTS)))[2]
    assert executed.count("Exchange hashpartitioning") == 2
