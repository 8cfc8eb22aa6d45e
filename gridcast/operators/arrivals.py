"""What was known when: series as they stood at an earlier time, from each event's arrival time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import FORECAST_VARIANT, HORIZONS
from gridcast.functions.numeric import nan_to_null
from gridcast.operators.resample import bucket_start, resample_to_grid
from gridcast.sources.tables import distinct_events


def market_forecasts(events: DataFrame, variant: str = FORECAST_VARIANT) -> DataFrame:
    """The market's price forecasts, each event once: ``event_id, dataset_id, ts, ingested_ts, known`` (the price)."""
    price = nan_to_null("price")
    return distinct_events(events.where((F.col("periodType") == F.lit(variant)) & price.isNotNull()).select(
        "event_id", "dataset_id", "ts", "ingested_ts", price.alias("known")))


def known_forecasts(events: DataFrame, variant: str = FORECAST_VARIANT, horizons: int = HORIZONS) -> DataFrame:
    """For each hour and the ``horizons`` hours after it, the market forecast that had arrived by then.

    A forecast price counts for the hour its ``ts`` lies in, from its arrival on until a
    later one for the same hour arrives (equal arrivals: the larger event id). Only the
    last arrival before each full hour can be the known one at an origin, so a target
    hour keeps at most ``horizons`` candidates, and each is spread over the origins it holds
    for. Returns ``dataset_id, origin_ts, horizon, ts, known_price, arrived_ts, price``, where
    ``price`` is the target hour's mean price.
    """
    grid = resample_to_grid(events, ["price"], out_col="ts", with_position=True)
    forecasts = market_forecasts(events, variant)
    target = bucket_start("ts")
    full_hour = bucket_start(F.col("ingested_ts") + F.expr("interval 3599.999999 seconds"))
    arrived = forecasts.select("dataset_id", target.alias("ts"), "event_id", "ingested_ts", "known", F.greatest(
        full_hour, F.timestamp_add("HOUR", F.lit(-horizons), target)).alias("since")).where(F.col("since") < F.col("ts"))
    last = arrived.groupBy("dataset_id", "ts", "since").agg(F.max(F.struct("ingested_ts", "event_id", "known")).alias("e"))
    until = F.coalesce(F.lead("since").over(Window.partitionBy("dataset_id", "ts").orderBy("since")), F.col("ts"))
    # The candidates meet their hour before they are spread, so that no join carries a row for every origin.
    held = last.withColumn("until", until).join(grid, ["dataset_id", "ts"]).withColumn("origin_ts", F.explode(F.sequence(
        "since", F.timestamp_add("HOUR", F.lit(-1), F.col("until")), F.expr("interval 1 hour"))))
    held = held.withColumn("horizon", F.timestamp_diff("HOUR", F.col("origin_ts"), F.col("ts")).cast("int"))
    return held.where(F.col("horizon") <= F.col("position")).select(
        "dataset_id", "origin_ts", "horizon", "ts", F.col("e.known").alias("known_price"),
        F.col("e.ingested_ts").alias("arrived_ts"), "price")


def mean_versions(events: DataFrame, signals: Mapping[str, Column], known_from: Column) -> DataFrame:
    """Every version of the hourly means of ``signals``: ``dataset_id, hour, known_from, <signals>, n_events``.

    An event counts from its ``known_from`` on, and each such moment of an hour starts a
    version. Running sums per timestamp give that timestamp's mean after each arrival;
    an arrival changes only its own timestamps' means, so running sums of those changes
    give the hour's mean. No version is computed from all events again. The events are
    dealt by series and hour once, which serves every later step.
    """
    ev = distinct_events(events).select("dataset_id", bucket_start("ts").alias("hour"), "ts", known_from.alias("known_from"),
                                        *[nan_to_null(c).alias(s) for s, c in signals.items()]).repartition("dataset_id", "hour")
    arrivals = ev.groupBy("dataset_id", "hour", "ts", "known_from").agg(
        F.count(F.lit(1)).alias("n_events"), *[F.count(s).alias(f"_n_{s}") for s in signals], *[F.sum(s).alias(s) for s in signals])
    moment = Window.partitionBy("dataset_id", "hour", "ts").orderBy("known_from")
    means = arrivals.withColumns({s: F.sum(s).over(moment) / F.nullif(F.sum(f"_n_{s}").over(moment), F.lit(0)) for s in signals})
    changes = []
    for s in signals:
        before = F.lag(s).over(moment)
        changes += [(F.coalesce(s, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))).alias(s),
                    (F.col(s).isNotNull().cast("int") - before.isNotNull().cast("int")).alias(f"_n_{s}")]
    steps = means.select("dataset_id", "hour", "known_from", "n_events", *changes).groupBy(
        "dataset_id", "hour", "known_from").agg(*[F.sum(c).alias(c) for s in signals for c in (s, f"_n_{s}")],
                                                F.sum("n_events").alias("n_events"))
    hour = Window.partitionBy("dataset_id", "hour").orderBy("known_from")
    return steps.select(
        "dataset_id", "hour", "known_from",
        *[(F.sum(s).over(hour) / F.nullif(F.sum(f"_n_{s}").over(hour), F.lit(0))).alias(s) for s in signals],
        F.sum("n_events").over(hour).cast("bigint").alias("n_events"))


def price_versions(events: DataFrame) -> DataFrame:
    """Every version of each hourly mean price, with the time from which and until which it was the latest."""
    versions = mean_versions(events.select("event_id", "dataset_id", "ts", "ingested_ts", "price"),
                             {"price": F.col("price")}, F.col("ingested_ts"))
    until = F.lead("known_from").over(Window.partitionBy("dataset_id", "hour").orderBy("known_from"))
    return versions.select("dataset_id", "hour", "known_from", until.alias("known_to"), "price", "n_events")
