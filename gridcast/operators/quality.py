"""Data checks over the raw event feeds: which signals arrive, repeats, lateness and gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import FETCH_CAP, STEP_MINUTES
from gridcast.functions.names import name_region
from gridcast.operators.resample import bucket_start
from gridcast.sources.tables import distinct_events


def has_value(col: str, numeric: bool) -> Column:
    """True when the cell holds a value: non-NULL, and not NaN for numbers."""
    c = F.col(col)
    return (c.isNotNull() & ~F.isnan(c)) if numeric else c.isNotNull()


def delivered_signals(events: DataFrame, numeric: Sequence[str], text: Sequence[str] = ()) -> DataFrame:
    """Per dataset and signal, the number of distinct events carrying a value.

    One conditional count per signal in a single grouped pass (partially
    aggregated before the shuffle), then unpivoted; signals without any value
    give no row.
    """
    ev = distinct_events(events)
    flags = {s: has_value(s, True) for s in numeric}
    flags.update({s: has_value(s, False) for s in text})
    counts = ev.groupBy("dataset_id").agg(
        *[F.count(F.when(cond, F.lit(1))).alias(s) for s, cond in flags.items()]
    )
    long = counts.unpivot("dataset_id", list(flags), "signal", "n_values")
    return long.where(F.col("n_values") > 0).withColumn("n_values", F.col("n_values").cast("long"))


def catalog_diff(registered: DataFrame, delivered: DataFrame) -> DataFrame:
    """Signals registered but never delivered, and delivered but never registered."""
    reg = registered.select("dataset_id", "signal").distinct().withColumn("_r", F.lit(True))
    got = delivered.select("dataset_id", "signal").distinct().withColumn("_d", F.lit(True))
    both = reg.join(got, ["dataset_id", "signal"], "full_outer")
    status = F.when(F.col("_d").isNull(), F.lit("registered_only")).when(F.col("_r").isNull(), F.lit("delivered_only"))
    return both.select("dataset_id", "signal", status.alias("status")).where(F.col("status").isNotNull())


def late_arrivals(
    feeds: Mapping[str, DataFrame],
    late_after_seconds: int = 2 * 3600,
) -> DataFrame:
    """Per feed, dataset and event day: events, late events and the longest delay.

    Delay is arrival minus event time, negative for early forecasts; an event is
    late when the delay exceeds ``late_after_seconds``.
    """
    frames = []
    for source, events in feeds.items():
        ev = distinct_events(events.select("event_id", "dataset_id", "ts", "ingested_ts"))
        us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_ts"))
        secs = ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
        frames.append(ev.select(F.lit(source).alias("source"), "dataset_id", F.to_date("ts").alias("day"),
                                us.alias("_us"), secs.alias("_secs")))
    allev = frames[0]
    for f in frames[1:]:
        allev = allev.unionByName(f)
    return allev.groupBy("source", "dataset_id", "day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("_us") > F.lit(late_after_seconds * 1_000_000), F.lit(1))).alias("n_late"),
        F.max("_secs").alias("max_delay_seconds"),
    )


def repeat_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and dataset: stored rows, distinct events and repeated rows.

    Counting per (dataset, event) first keeps the shuffle hashed on the event,
    so a dataset holding most rows still spreads over all tasks.
    """
    frames = []
    for source, events in feeds.items():
        per_event = events.groupBy("dataset_id", "event_id").agg(F.count(F.lit(1)).alias("_c"))
        frames.append(per_event.groupBy("dataset_id").agg(
            F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_events")
        ).withColumn("source", F.lit(source)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("source", "dataset_id", F.col("n_rows").cast("long"), F.col("n_events").cast("long"),
                      (F.col("n_rows") - F.col("n_events")).cast("long").alias("n_repeated"))


def occupied_buckets(events: DataFrame, keys=("dataset_id",), step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Distinct (series, bucket) pairs holding at least one row."""
    return events.select(*keys, bucket_start("ts", step_minutes).alias("hour")).distinct()


def coverage_gaps(occupied: DataFrame, keys=("dataset_id",), step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Maximal runs of empty buckets between a series' first and last occupied bucket.

    Gaps and islands without materialising the grid: each occupied bucket is
    compared with the next one; a jump of more than one step is a gap.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    nxt = occupied.withColumn("_next", F.lead("hour").over(w))
    steps = F.timestamp_diff("MINUTE", F.col("hour"), F.col("_next")) / F.lit(step_minutes)
    gaps = nxt.where(F.col("_next").isNotNull() & (steps > 1))
    return gaps.select(
        *keys,
        F.timestamp_add("MINUTE", F.lit(step_minutes), F.col("hour")).alias("gap_start"),
        F.timestamp_add("MINUTE", F.lit(-step_minutes), F.col("_next")).alias("gap_end"),
        (steps - 1).cast("long").alias("n_hours"),
    )


def fetch_check(
    market_events: DataFrame,
    weather_events: DataFrame,
    datasets: DataFrame,
    cap: int = FETCH_CAP,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Per electricity dataset: distinct events against the fetch cap, and price hours lacking weather.

    An hour lacks weather when no row of any weather dataset of the same region
    falls in it; a dataset without a region, or whose region has no weather
    dataset, lacks weather in every price hour. One chain: events are counted
    per (dataset, hour) with a has-price flag, the weather hours are joined
    onto those small rows, and one grouping yields both results, so the
    events are scanned and de-duplicated once.
    """
    regions = datasets.select("dataset_id", name_region("name").alias("region"))
    ev = distinct_events(market_events.select("event_id", "dataset_id", "ts", "price"))
    per_hour = ev.groupBy("dataset_id", bucket_start("ts", step_minutes).alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(has_value("price", True).cast("int")).alias("_p"))
    weather_hours = weather_events.select("dataset_id", bucket_start("ts", step_minutes).alias("hour")).distinct().join(
        regions, "dataset_id").where(F.col("region").isNotNull()).select("region", "hour").distinct().withColumn(
        "_w", F.lit(True))
    d = per_hour.join(regions, "dataset_id", "left").join(weather_hours, ["region", "hour"], "left")
    out = d.groupBy("dataset_id").agg(
        F.sum("_n").alias("n_events"),
        F.count(F.when((F.col("_p") == 1) & F.col("_w").isNull(), F.lit(1))).alias("n_hours_without_weather"))
    return out.select(
        "dataset_id",
        F.col("n_events").cast("long"),
        (F.col("n_events") > cap).alias("over_cap"),
        F.col("n_hours_without_weather").cast("long"),
    )
