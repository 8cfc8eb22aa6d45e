"""Resampling of irregular signal events onto a regular time grid.

The hourly mean of a signal for a bucket ``[t, t + step)`` is the mean, over the
distinct timestamps in the bucket, of each timestamp's mean non-missing value.
An event id counts once. Each series gets its own gap-free grid from its first
to its last bucket; an empty bucket is NULL, never zero.

Plan shape: the raw rows are shuffled once, dealt by series and bucket (a hot
dataset spreads over every task). Repeats of an event meet there, so they are
dropped and both means are taken without another shuffle. Only the means of the
buckets cross the later ones. The grid is filled in from the
occupied buckets themselves (each emits the empty steps up to the next one),
so the events are scanned once and no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import STEP_MINUTES
from gridcast.functions.numeric import nan_to_null
from gridcast.sources.tables import distinct_events

def _signal_exprs(signals) -> dict[str, Column]:
    if isinstance(signals, Mapping):
        return {k: (F.col(v) if isinstance(v, str) else v) for k, v in signals.items()}
    return {s: F.col(s) for s in signals}


def bucket_start(ts, step_minutes: int = STEP_MINUTES) -> Column:
    """Start of the ``step_minutes`` bucket holding ``ts`` (type preserved)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, f"{step_minutes} minutes").start


def signal_avg(
    events: DataFrame,
    signals,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "ts",
    count_col: str | None = "n_events",
    dedupe: bool = True,
) -> DataFrame:
    """Per series and exact timestamp, the mean of each signal's non-missing values.

    ``signals`` is a list of column names or a mapping of output name to a
    column expression (for example a value kept only for one variant). NaN counts
    as missing. ``count_col`` counts the distinct events at the timestamp.
    """
    exprs = _signal_exprs(signals)
    ev = distinct_events(events) if dedupe else events
    aggs = [F.avg(nan_to_null(e)).alias(name) for name, e in exprs.items()]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return ev.groupBy(*keys, time_col).agg(*aggs)


def bucket_means(
    per_ts: DataFrame,
    signals: Sequence[str],
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "ts",
    step_minutes: int = STEP_MINUTES,
    out_col: str = "hour",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Mean over the distinct timestamps of each bucket of the per-timestamp means."""
    return per_ts.groupBy(*keys, bucket_start(time_col, step_minutes).alias(out_col)).agg(
        *[F.avg(s).alias(s) for s in signals], *extra_aggs
    )


def fill_grid(
    buckets: DataFrame,
    signals: Sequence[str],
    keys: Sequence[str],
    step_minutes: int = STEP_MINUTES,
    bucket_col: str = "hour",
    with_position: bool = False,
) -> DataFrame:
    """Expand occupied buckets into each series' gap-free grid, in one pass.

    Every occupied bucket emits itself and the empty steps up to the next
    occupied bucket of its series (found with ``lead``); the empty steps carry
    NULL signals. The first and last bucket come from window aggregates over
    the same partition, so the grid needs no second scan of the events and no
    join. A window partition holds one series' occupied buckets, bounded by
    its time span.
    """
    order = Window.partitionBy(*keys).orderBy(bucket_col)
    whole = Window.partitionBy(*keys)
    step = F.lit(step_minutes)
    d = buckets.withColumns({
        "_next": F.lead(bucket_col).over(order),
        "_first": F.min(bucket_col).over(whole),
        "_last": F.max(bucket_col).over(whole),
    })
    gap = F.when(F.col("_next").isNull(), F.lit(0)).otherwise(
        (F.timestamp_diff("MINUTE", F.col(bucket_col), F.col("_next")) / step).cast("long") - 1)
    d = d.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), gap.cast("long"))))
    out = d.select(
        *keys,
        F.timestamp_add("MINUTE", F.col("_k") * step, F.col(bucket_col)).alias(bucket_col),
        *[F.when(F.col("_k") == 0, F.col(s)).alias(s) for s in signals],
        "_first", "_last",
    )
    if with_position:
        out = out.withColumns({
            "position": (F.timestamp_diff("MINUTE", F.col("_first"), F.col(bucket_col)) / step).cast("long"),
            "n_rows": (F.timestamp_diff("MINUTE", F.col("_first"), F.col("_last")) / step).cast("long") + 1,
        })
        return out.select(*keys, bucket_col, "position", "n_rows", *signals)
    return out.select(*keys, bucket_col, *signals)


def resample_to_grid(
    events: DataFrame,
    signals,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "ts",
    step_minutes: int = STEP_MINUTES,
    out_col: str = "hour",
    with_position: bool = False,
    dedupe: bool = True,
) -> DataFrame:
    """Regular-grid means of ``signals`` for every series in ``events``.

    The grid of each series runs from its first to its last bucket holding any
    of its rows, whatever their values. Returns ``keys, out_col`` (plus
    ``position, n_rows`` when asked) and one column per signal.
    """
    exprs = _signal_exprs(signals)
    place = [*keys, "_bucket"]
    events = events.withColumn("_bucket", bucket_start(time_col, step_minutes))
    if dedupe:
        events = distinct_events(events, near=place, within=[*place, time_col])
    per_ts = signal_avg(events, exprs, place, time_col, count_col=None, dedupe=False)
    buckets = per_ts.groupBy(*place).agg(*[F.avg(s).alias(s) for s in exprs]).withColumnRenamed("_bucket", out_col)
    grid = fill_grid(buckets, list(exprs), keys, step_minutes, out_col, with_position)
    cols = [*keys, out_col, *(["position", "n_rows"] if with_position else []), *exprs]
    return grid.select(*cols)
