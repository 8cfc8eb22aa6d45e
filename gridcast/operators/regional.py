"""Regional series: per-region hourly grids, pivoted into one wide row per hour.

A chain of left joins of regional frames on time becomes a single grouped
pass: the regional series are unioned in long form and pivoted with one
conditional aggregate per (region, signal). The anchor region decides which
hours exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import REGIONS, STEP_MINUTES
from gridcast.operators.resample import resample_to_grid


def named_datasets(datasets: DataFrame, prefix: str, regions: Sequence[str] = REGIONS) -> DataFrame:
    """Datasets named exactly ``<prefix>_<R>`` for each region R, with a ``region`` column."""
    names = {f"{prefix}_{r}": r for r in regions}
    mapping = F.create_map(*[x for kv in names.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return datasets.where(F.col("name").isin(list(names))).select("dataset_id", mapping[F.col("name")].alias("region"))


def regional_series(
    events: DataFrame,
    datasets: DataFrame,
    prefix: str,
    signals,
    regions: Sequence[str] = REGIONS,
    step_minutes: int = STEP_MINUTES,
    with_position: bool = False,
) -> DataFrame:
    """Each region's hourly means on its own grid: ``region, ts, <signals>``.

    ``signals`` is a list of columns or a mapping of output name to expression,
    as in ``resample_to_grid``. Catalyst prunes the scan to the columns used.
    """
    names = list(signals)
    ev = events.join(named_datasets(datasets, prefix, regions), "dataset_id")
    extra = ["position", "n_rows"] if with_position else []
    return resample_to_grid(ev, signals, keys=("region",), out_col="ts", step_minutes=step_minutes,
                            with_position=with_position).select("region", "ts", *names, *extra)


def pivot_regions(
    long: DataFrame,
    columns: Sequence[tuple[str, str, str]],
    anchor: tuple[str, str] | None = None,
    time_col: str = "ts",
    source_col: str | None = None,
) -> DataFrame:
    """One row per hour; ``columns`` lists ``(source, region, signal)`` in output order.

    The output column is ``<signal>_<region>``. With ``anchor = (source, region)``
    only hours on the anchor's grid are kept; otherwise every hour of any input
    grid appears.
    """
    def match(src: str, region: str):
        cond = F.col("region") == F.lit(region)
        if source_col:
            cond = cond & (F.col(source_col) == F.lit(src))
        return cond

    aggs = [F.max(F.when(match(s, r), F.col(sig))).alias(f"{sig}_{r}") for s, r, sig in columns]
    if anchor:
        aggs.append(F.max(F.when(match(*anchor), F.lit(1))).alias("_anchor"))
    wide = long.groupBy(time_col).agg(*aggs)
    if anchor:
        wide = wide.where(F.col("_anchor").isNotNull()).drop("_anchor")
    return wide


def hot_region_electricity(
    market_events: DataFrame,
    datasets: DataFrame,
    signals=("price", "scheduledGeneration"),
    regions: Sequence[str] = REGIONS,
    anchor: str = "NSW",
) -> DataFrame:
    """The regions' hourly electricity signals side by side, on the anchor region's hours."""
    long = regional_series(market_events, datasets, "electricity", list(signals), regions)
    cols = [("electricity", r, s) for r in regions for s in signals]
    return pivot_regions(long, cols, anchor=("electricity", anchor))


def electricity_with_weather(
    market_events: DataFrame,
    weather_events: DataFrame,
    datasets: DataFrame,
    market_signals=("price",),
    weather_signals=("temperature", "windSpeed"),
    regions: Sequence[str] = REGIONS,
    anchor: str = "NSW",
) -> DataFrame:
    """Weather left-joined onto the electricity hours of the anchor region."""
    el = regional_series(market_events, datasets, "electricity", list(market_signals), regions).withColumn(
        "source", F.lit("electricity"))
    we = regional_series(weather_events, datasets, "weather", list(weather_signals), regions).withColumn(
        "source", F.lit("weather"))
    long = el.unionByName(we, allowMissingColumns=True)
    cols = []
    for r in regions:
        cols += [("electricity", r, s) for s in market_signals]
        cols += [("weather", r, s) for s in weather_signals]
    return pivot_regions(long, cols, anchor=("electricity", anchor), source_col="source")


def align_on_time(hours: DataFrame, feature_cols, target_cols, time_col: str = "ts") -> DataFrame:
    """Hours whose features and targets are both complete; ``hours`` has one row per hour with all of them.

    Every row also carries the number of hours complete on one side only. Those
    two counts come from a one-row aggregate joined back on a constant key.
    """
    def complete(cols):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond

    both = hours.select(time_col, complete(feature_cols).alias("_f"), complete(target_cols).alias("_t"), F.lit(0).alias("_k"))
    counts = both.groupBy("_k").agg(F.count_if(F.col("_f") & ~F.col("_t")).alias("n_feature_only"),
                                    F.count_if(F.col("_t") & ~F.col("_f")).alias("n_target_only"))
    return both.where("_f and _t").join(F.broadcast(counts), "_k").select(time_col, "n_feature_only", "n_target_only")


def holiday_days(holidays: DataFrame, regions: Sequence[str] = REGIONS, all_code: str = "ALL") -> DataFrame:
    """Distinct ``(region, day)`` holidays; a code of ``all_code`` applies to every region.

    Codes are trimmed and upper-cased first; unknown codes apply nowhere.
    """
    code = F.upper(F.trim("region"))
    targets = F.when(code == F.lit(all_code), F.array(*[F.lit(r) for r in regions])).when(
        code.isin(list(regions)), F.array(code)).otherwise(F.array().cast("array<string>"))
    return holidays.select(F.explode(targets).alias("region"), F.col("holiday_date").alias("day")).distinct()


def invalid_holiday_rows(holidays: DataFrame, regions: Sequence[str] = REGIONS, all_code: str = "ALL") -> DataFrame:
    """Holiday rows whose region code is none of the regions or ``all_code``."""
    code = F.upper(F.trim("region"))
    return holidays.where(~code.isin([*regions, all_code]) | F.col("region").isNull())


def holiday_flags(hours: DataFrame, holidays: DataFrame, regions: Sequence[str] = REGIONS, time_col: str = "ts") -> DataFrame:
    """Flag each ``(region, hour)`` that falls on a holiday of its region, for the whole day."""
    days = holiday_days(holidays, regions).withColumn("_hit", F.lit(True))
    out = hours.withColumn("day", F.to_date(time_col)).join(days, ["region", "day"], "left")
    return out.select("region", time_col, F.coalesce("_hit", F.lit(False)).alias("is_holiday"))
