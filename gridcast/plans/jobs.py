"""Runnable jobs: each reads the raw tables under a folder and returns a DataFrame.

Every job takes ``(spark, root)``: the session and the folder holding the raw
Parquet tables. Parameters of a job (regions, time ranges, cutoffs) are keyword
arguments with the workload's defaults. Jobs that write tables write under the
session's shared checkpoint folder (``gridcast.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import (
    FORECAST_VARIANT, HORIZONS, LINEAR_TOP_K, MARKET_SIGNALS, MARKET_TEXT_SIGNALS, REGIONS,
    SERIES_FEATURES, WEATHER_SIGNALS, WEATHER_TEXT_SIGNALS,
)
from gridcast.functions.calendar import calendar_columns
from gridcast.functions.names import name_prefix, name_region, suffixed
from gridcast.functions.numeric import nan_to_null, parse_decimal
from gridcast.functions.timeparse import ntz_literal
from gridcast.functions.timeparse import parse_time as parse_time_text
from gridcast.models.linear import linear_models, linear_predictions
from gridcast.operators import arrivals, quality, regional, stats
from gridcast.operators.interpolate import interpolate_cubic as _interpolate_cubic
from gridcast.operators.resample import resample_to_grid, signal_avg as _signal_avg
from gridcast.operators.splits import chrono_split as _chrono_split
from gridcast.operators.splits import forecast_grid as _forecast_grid
from gridcast.operators.splits import horizon_pairs as _horizon_pairs
from gridcast.operators.windows import add_diffs as _add_diffs
from gridcast.operators.windows import global_position
from gridcast.operators.windows import time_shift as _time_shift
from gridcast.plans import backtest, replay
from gridcast.plans.series_features import FEATURE_TABLE_COLUMNS, complete_rows
from gridcast.plans.series_features import series_feature_table as _series_feature_table
from gridcast.session import run_folder
from gridcast.sources import ingest
from gridcast.sources.tables import distinct_events, read_table


def _market(spark, root):
    return read_table(spark, root, "market_events")


def _weather(spark, root):
    return read_table(spark, root, "weather_events")


def _datasets(spark, root):
    return read_table(spark, root, "datasets")


# ---------------------------------------------------------------- ingest and scans

def _ingest(spark, root, feed, clean_fn, path):
    clean = clean_fn(read_table(spark, root, feed), _datasets(spark, root))
    target = path or run_folder(spark, f"ingest_{feed}")
    ingest.append_new_events(clean, target)
    return spark.read.schema(clean.schema).parquet(target).select(*clean.columns)


def ingest_market_events(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Clean electricity events into a table partitioned by dataset and day; returns the stored rows."""
    return _ingest(spark, root, "market_events", ingest.clean_market_events, path)


def ingest_weather_events(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Clean weather observations into a table partitioned by dataset and day; returns the stored rows."""
    return _ingest(spark, root, "weather_events", ingest.clean_weather_events, path)


def scan_signals(
    spark: SparkSession,
    root: str,
    name: str = "electricity_NSW",
    start: dt.datetime = dt.datetime(2025, 7, 1),
    end: dt.datetime = dt.datetime(2025, 8, 1),
    variant: str | None = None,
) -> DataFrame:
    """All signals of one dataset over ``[start, end)``, optionally one periodType variant."""
    ev = _market(spark, root).where((F.col("ts") >= ntz_literal(start)) &
                                    (F.col("ts") < ntz_literal(end)))
    if variant is not None:
        ev = ev.where(F.col("periodType") == F.lit(variant))
    ids = _datasets(spark, root).where(F.col("name") == F.lit(name)).select("dataset_id")
    ev = distinct_events(ev.join(ids, "dataset_id", "left_semi"))
    return ev.select("event_id", "ts", "periodType", nan_to_null("price").alias("price"),
                     nan_to_null("scheduledGeneration").alias("scheduledGeneration"))


def list_signals(spark: SparkSession, root: str) -> DataFrame:
    """Signals each dataset actually holds, with the number of events carrying them."""
    m = quality.delivered_signals(_market(spark, root), MARKET_SIGNALS, MARKET_TEXT_SIGNALS)
    w = quality.delivered_signals(_weather(spark, root), WEATHER_SIGNALS, WEATHER_TEXT_SIGNALS)
    return m.unionByName(w).select("dataset_id", "signal", "n_values")


def signal_catalog_check(spark: SparkSession, root: str) -> DataFrame:
    """Registered-but-empty and delivered-but-unregistered signals per dataset."""
    return quality.catalog_diff(read_table(spark, root, "dataset_signals"), list_signals(spark, root))


def select_variant(spark: SparkSession, root: str, variant: str = FORECAST_VARIANT) -> DataFrame:
    """Electricity events of one periodType variant, values named with the variant suffix."""
    ev = distinct_events(_market(spark, root)).where(F.col("periodType") == F.lit(variant))
    return ev.select("event_id", "dataset_id", "ts",
                     *[nan_to_null(s).alias(f"{s}_{variant}") for s in MARKET_SIGNALS])


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every distinct event timestamp."""
    ts = _market(spark, root).select("ts").distinct()
    return ts.select("ts", *[c.alias(n) for n, c in calendar_columns("ts").items()])


def parse_series_name(spark: SparkSession, root: str) -> DataFrame:
    """Prefix and region of each dataset name, and the region's price column name."""
    d = _datasets(spark, root)
    region = name_region("name")
    return d.select("dataset_id", name_prefix("name").alias("prefix"), region.alias("region"),
                    suffixed("price", region).alias("price_column"))


def sort_by_time(spark: SparkSession, root: str, name: str = "electricity_NSW") -> DataFrame:
    """One dataset's distinct events in time order (ties by event id), with positions."""
    ids = _datasets(spark, root).where(F.col("name") == F.lit(name)).select("dataset_id")
    ev = distinct_events(_market(spark, root).select("event_id", "dataset_id", "ts").join(ids, "dataset_id", "left_semi"))
    return global_position(ev, ["ts", "event_id"]).select("event_id", "ts", F.col("position").cast("long"))


# ---------------------------------------------------------------- data checks

def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late events and the longest delay per feed, dataset and event day."""
    return quality.late_arrivals({"market": _market(spark, root), "weather": _weather(spark, root)}).select(
        "source", "dataset_id", "day", F.col("n_events").cast("long"), F.col("n_late").cast("long"),
        "max_delay_seconds")


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, distinct events and repeats per feed and dataset."""
    return quality.repeat_counts({"market": _market(spark, root), "weather": _weather(spark, root)})


def check_series(spark: SparkSession, root: str) -> DataFrame:
    """Fetch-cap check and hours with a price but no regional weather, per electricity dataset."""
    return quality.fetch_check(_market(spark, root), _weather(spark, root), _datasets(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of empty hours inside each dataset's hourly grid, both feeds."""
    occ = quality.occupied_buckets(_market(spark, root)).unionByName(
        quality.occupied_buckets(_weather(spark, root))).distinct()
    return quality.coverage_gaps(occ)


def price_percentile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile price per electricity dataset."""
    return stats.percentile_profile(_market(spark, root))


# ---------------------------------------------------------------- hourly series

def signal_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each electricity signal over the distinct events at one dataset and timestamp."""
    return _signal_avg(_market(spark, root), list(MARKET_SIGNALS)).select(
        "dataset_id", "ts", *MARKET_SIGNALS, F.col("n_events").cast("long"))


def resample_mean(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free hourly means of price and generation per electricity dataset."""
    return resample_to_grid(_market(spark, root), list(MARKET_SIGNALS)).select("dataset_id", "hour", *MARKET_SIGNALS)


def hourly_signal_means(spark: SparkSession, root: str, variant: str = FORECAST_VARIANT) -> DataFrame:
    """Long table of hourly means of every numeric signal, for all rows and the forecast variant."""
    m = distinct_events(_market(spark, root))
    m = m.withColumn("variant", F.explode(F.when(F.col("periodType") == F.lit(variant),
                                                 F.array(F.lit("all"), F.lit(variant))).otherwise(F.array(F.lit("all")))))
    mg = resample_to_grid(m, list(MARKET_SIGNALS), keys=("dataset_id", "variant"), dedupe=False)
    wg = resample_to_grid(_weather(spark, root).withColumn("variant", F.lit("all")), list(WEATHER_SIGNALS),
                          keys=("dataset_id", "variant"))
    ml = mg.unpivot(["dataset_id", "variant", "hour"], list(MARKET_SIGNALS), "signal", "value")
    wl = wg.unpivot(["dataset_id", "variant", "hour"], list(WEATHER_SIGNALS), "signal", "value")
    return ml.unionByName(wl).select("dataset_id", "variant", "signal", "hour", "value")


def _hourly_price(spark, root):
    return resample_to_grid(_market(spark, root), ["price"], with_position=True)


def add_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price with its change from the previous hour and to the next hour."""
    g = _add_diffs(_hourly_price(spark, root), {"price": "d_price"}, period=1)
    g = _add_diffs(g, {"price": "d_price_next"}, period=-1)
    return g.select("dataset_id", "hour", "price", "d_price", "d_price_next")


def time_shift(spark: SparkSession, root: str, n: int = 24, fill: float | None = None) -> DataFrame:
    """Hourly price moved ``n`` rows earlier; only the vacated last rows take ``fill``."""
    g = _time_shift(_hourly_price(spark, root), ["price"], n, fill, suffix="_shifted")
    return g.select("dataset_id", "hour", "price", F.col("price_shifted").alias("shifted"))


def interpolate_cubic(spark: SparkSession, root: str, trailing: str = "cubic") -> DataFrame:
    """Hourly generation with inner and trailing gaps filled by a local cubic."""
    g = resample_to_grid(_market(spark, root), {"value": F.col("scheduledGeneration")}, with_position=True)
    return _interpolate_cubic(g, "value", trailing=trailing).select("dataset_id", "hour", "value", "filled")


def weather_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Per weather dataset, the hourly six measures and their hour-to-hour diffs."""
    g = resample_to_grid(_weather(spark, root), list(WEATHER_SIGNALS), out_col="ts")
    g = _add_diffs(g, list(WEATHER_SIGNALS), time_col="ts")
    cols = [c for s in WEATHER_SIGNALS for c in (s, f"d_{s}")]
    return g.select("dataset_id", "ts", *cols)


def compare_series(
    spark: SparkSession,
    root: str,
    first: tuple[str, str, str, bool] = ("market_events", "electricity_NSW", "price", False),
    second: tuple[str, str, str, bool] = ("weather_events", "weather_NSW", "temperature", True),
    start: dt.datetime = dt.datetime(2025, 7, 1),
    end: dt.datetime = dt.datetime(2025, 7, 15),
) -> DataFrame:
    """Two hourly series side by side over an inclusive range, each optionally differenced.

    Each series is ``(table, dataset name, signal, difference?)``. Differencing
    happens after the range filter. Equal ``start`` and ``end`` is an error
    case and returns no rows.
    """
    d = _datasets(spark, root)
    frames = []
    for i, (table, name, signal, diff) in enumerate((first, second), start=1):
        ids = d.where(F.col("name") == F.lit(name)).select("dataset_id")
        ev = read_table(spark, root, table).join(ids, "dataset_id", "left_semi").withColumn("_s", F.lit(1))
        g = resample_to_grid(ev, {"v": F.col(signal)}, keys=("_s",), out_col="ts", with_position=True)
        g = g.where(F.col("ts").between(ntz_literal(start), ntz_literal(end)))
        if diff:
            g = _add_diffs(g, {"v": "dv"}, keys=("_s",), time_col="ts").withColumn("v", F.col("dv"))
        frames.append(g.select("ts", F.col("v").alias(f"value_{i}")))
    out = frames[0].join(frames[1], "ts", "full_outer")
    if start == end:
        out = out.where(F.lit(False))
    return out.select("ts", "value_1", "value_2")


# ---------------------------------------------------------------- per-series features

def market_features(spark: SparkSession, root: str) -> DataFrame:
    """The per-series hourly feature table, with grid positions."""
    return _series_feature_table(_market(spark, root))


def series_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price, generation and market-forecast features per electricity dataset."""
    return market_features(spark, root).select(*FEATURE_TABLE_COLUMNS)


def row_position(spark: SparkSession, root: str) -> DataFrame:
    """Position of every hourly row in its series and the series length."""
    return market_features(spark, root).select("dataset_id", "ts", F.col("position").cast("long"),
                                               F.col("n_rows").cast("long"))


def chrono_split(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation, test and inference parts of each hourly series."""
    f = market_features(spark, root).select("dataset_id", "ts", "position", "n_rows")
    return _chrono_split(f).select("dataset_id", "ts", F.col("position").cast("long"), "split")


def horizon_pairs(spark: SparkSession, root: str, horizons: int = HORIZONS) -> DataFrame:
    """Origin hours paired with label hours 1-24 rows later, inside each part."""
    f = market_features(spark, root).select("dataset_id", "ts", "position", "n_rows")
    p = _horizon_pairs(f, time_col="ts", horizons=horizons)
    return p.select("dataset_id", "split", F.col("horizon").cast("int"), F.col("ts").alias("origin_ts"), "label_ts")


def forecast_grid(spark: SparkSession, root: str, horizons: int = HORIZONS) -> DataFrame:
    """The 24 hourly forecast times after each series' inference row."""
    last = market_features(spark, root).where(F.col("position") == F.col("n_rows") - 1).select(
        "dataset_id", F.col("ts").alias("origin_ts"))
    return _forecast_grid(last, horizons=horizons).select("dataset_id", F.col("horizon").cast("int"), "origin_ts", "ts")


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Each series' latest hour with all nine features present, and those features."""
    c = complete_rows(market_features(spark, root))
    latest = c.groupBy("dataset_id").agg(F.max_by(F.struct("ts", *SERIES_FEATURES), F.col("ts")).alias("r"))
    return latest.select("dataset_id", "r.*")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The nine ordered features of each complete hourly row as one double array."""
    c = complete_rows(market_features(spark, root))
    return c.select("dataset_id", "ts", F.array(*[F.col(f).cast("double") for f in SERIES_FEATURES]).alias("features"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the hourly rows that have the target and all nine features."""
    return complete_rows(market_features(spark, root), ("price", *SERIES_FEATURES)).select("dataset_id", "ts")


def select_features(
    spark: SparkSession,
    root: str,
    name: str = "electricity_SA",
    columns=("d_price", "scheduledGeneration", "d_scheduledGeneration"),
) -> DataFrame:
    """A named list of one region's feature columns plus the calendar columns."""
    ids = _datasets(spark, root).where(F.col("name") == F.lit(name)).select("dataset_id")
    ev = _market(spark, root).join(ids, "dataset_id", "left_semi")
    return _series_feature_table(ev).select("ts", *columns, "hour", "dayofweek")


def horizon_corr(spark: SparkSession, root: str, horizons: int = HORIZONS) -> DataFrame:
    """Correlation of each feature with the price h hours later, on fitting rows, per series and horizon."""
    pairs = backtest.labelled_pairs(market_features(spark, root), list(SERIES_FEATURES), "price", horizons)
    # Other pairs lose their label instead of their row, so that every series, horizon and feature is reported.
    fit = pairs.withColumns({"label": F.when(F.col("pair") == "fit", F.col("label")),
                             **{f: F.col(f).cast("double") for f in SERIES_FEATURES}})
    return stats.grouped_corr(fit, ["dataset_id", "horizon"], list(SERIES_FEATURES), "label").select(
        "dataset_id", F.col("horizon").cast("int"), "feature", "n", "corr")


def top_features(spark: SparkSession, root: str, k: int = LINEAR_TOP_K, absolute: bool = False) -> DataFrame:
    """The top-k features per series and horizon by signed correlation with the future price."""
    return stats.top_features(horizon_corr(spark, root), k, absolute=absolute).select(
        "dataset_id", "horizon", "feature", F.col("rank").cast("int"))


def price_horizon_slice(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and horizon 1-24: a price-on-price line and its test error."""
    return backtest.price_horizon_slice(market_features(spark, root))


# ---------------------------------------------------------------- regional tables

def join_regions(spark: SparkSession, root: str) -> DataFrame:
    """The four hot regions' hourly price and generation on the NSW hours."""
    return regional.hot_region_electricity(_market(spark, root), _datasets(spark, root))


def split_targets(spark: SparkSession, root: str) -> DataFrame:
    """The four regional price targets, in region order, on the NSW hours."""
    return regional.hot_region_electricity(_market(spark, root), _datasets(spark, root), signals=("price",))


def join_sources(spark: SparkSession, root: str) -> DataFrame:
    """Regional weather left-joined onto the hourly electricity table."""
    return regional.electricity_with_weather(_market(spark, root), _weather(spark, root), _datasets(spark, root))


def label_by_region(spark: SparkSession, root: str, regions=REGIONS) -> DataFrame:
    """The hot regions' hourly weather means pivoted into region-suffixed columns."""
    long = regional.regional_series(_weather(spark, root), _datasets(spark, root), "weather", list(WEATHER_SIGNALS), regions)
    cols = [("weather", r, s) for r in regions for s in WEATHER_SIGNALS]
    return regional.pivot_regions(long, cols)


def align_on_time(spark: SparkSession, root: str, regions=REGIONS) -> DataFrame:
    """Hours where both the regional features and the price targets are complete."""
    fcols = [f"{s}_{r}" for r in regions for s in ("price", "temperature", "windSpeed")]
    tcols = [f"price_{r}" for r in regions]
    return regional.align_on_time(join_sources(spark, root), fcols, tcols)


def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the joined regional hourly columns."""
    wide = join_regions(spark, root)
    return stats.corr_matrix(wide, [c for c in wide.columns if c != "ts"])


def holiday_flags(spark: SparkSession, root: str, regions=REGIONS) -> DataFrame:
    """Whether each hour of the hot regions' electricity series falls on a regional holiday."""
    long = regional.regional_series(_market(spark, root), _datasets(spark, root), "electricity", ["price"], regions)
    return regional.holiday_flags(long.select("region", "ts"), read_table(spark, root, "holidays"), regions)


def holiday_code_check(spark: SparkSession, root: str, regions=REGIONS) -> DataFrame:
    """Holiday rows whose region code applies nowhere."""
    return regional.invalid_holiday_rows(read_table(spark, root, "holidays"), regions).select(
        "region", "holiday_date", "name")


def signal_records(spark: SparkSession, root: str, regions=REGIONS) -> DataFrame:
    """Each hour of the targets table as a record: its time and a signal-to-value map."""
    t = split_targets(spark, root)
    m = F.create_map(*[x for r in regions for x in (F.lit(f"price_{r}"), F.col(f"price_{r}").cast("double"))])
    return t.select(F.col("ts").alias("t"), m.alias("values"))


# ---------------------------------------------------------------- CSV exports

def _csv_data_lines(spark, root):
    lines = read_table(spark, root, "signal_csv_lines").where(F.col("line_no") > 1)
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    return lines.where(F.col("line") != "")


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every measure field of the CSV export lines, read as a finite number or NULL."""
    lines = _csv_data_lines(spark, root)
    fields = lines.select("file_name", "line_no", F.posexplode(F.split("line", ",", -1)).alias("pos", "raw"))
    fields = fields.where(F.col("pos") >= 1)
    return fields.select("file_name", "line_no", F.col("pos").cast("int").alias("field_no"), "raw",
                         parse_decimal(F.trim("raw")).alias("value"))


def parse_time(spark: SparkSession, root: str) -> DataFrame:
    """The time text of every CSV export line, parsed day first."""
    lines = _csv_data_lines(spark, root)
    raw = F.substring_index("line", ",", 1)
    return lines.select("file_name", "line_no", raw.alias("raw"), parse_time_text(raw).alias("ts"))


def backfill_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price and generation with the hours the feed lacks taken from the regions' CSV exports."""
    from gridcast.operators.backfill import export_hours, filled_from
    from gridcast.sources.csv_exports import parse_lines

    feed = resample_to_grid(_market(spark, root), list(MARKET_SIGNALS))
    lines = parse_lines(read_table(spark, root, "signal_csv_lines")).where(F.col("kind") == "electricity")
    exports = export_hours(lines, _datasets(spark, root).where(F.col("kind") == "electricity"), MARKET_SIGNALS)
    return filled_from(feed, exports, {"price": "price_source", "scheduledGeneration": "generation_source"})


# ---------------------------------------------------------------- linear models

def _models(spark, root, folds, k):
    return linear_models(market_features(spark, root), SERIES_FEATURES, folds, HORIZONS, k=k)


def backtest_linear(spark: SparkSession, root: str, k: int = LINEAR_TOP_K) -> DataFrame:
    """Least-squares price model per series and horizon on the top-k features; test error."""
    return _models(spark, root, backtest.last_part, k).select("dataset_id", "horizon", "n_train", "n_test", "test_mse")


def forecast_linear(spark: SparkSession, root: str, k: int = LINEAR_TOP_K) -> DataFrame:
    """Next 24 hourly prices per series from its latest complete feature row."""
    return _models(spark, root, backtest.last_part, k).where(F.col("forecast").isNotNull()).select(
        "dataset_id", "horizon", F.timestamp_add("HOUR", F.col("horizon"), F.col("origin_ts")).alias("ts"),
        F.col("forecast").alias("prediction"))


def predict_batch(spark: SparkSession, root: str, k: int = LINEAR_TOP_K) -> DataFrame:
    """Every usable test origin scored by its per-horizon linear model, beside the actual price."""
    return linear_predictions(market_features(spark, root), SERIES_FEATURES, backtest.last_part, HORIZONS, k=k).drop("fold")


def cross_validate(spark: SparkSession, root: str, k: int = LINEAR_TOP_K) -> DataFrame:
    """Test error of the linear price model in five successive periods, each a day after its training rows."""
    return _models(spark, root, backtest.successive_periods, k).select(
        "dataset_id", "fold", "horizon", "n_train", "n_test", "test_mse")


def spike_test(spark: SparkSession, root: str, k: int = LINEAR_TOP_K) -> DataFrame:
    """How often the linear forecasts foresee price spikes, and their error in spike hours and in all others."""
    return backtest.spike_test(market_features(spark, root), SERIES_FEATURES, k)


def known_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """For every hour and the 24 after it, the market price forecast that had arrived by then, and the later price."""
    return arrivals.known_forecasts(_market(spark, root))


def replay_daily_forecasts(spark: SparkSession, root: str, k: int = LINEAR_TOP_K) -> DataFrame:
    """The forecasts that a run at every past midnight would have made, beside the market's own and the later prices."""
    return replay.replay_daily_forecasts(_market(spark, root), k)


def price_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each hourly mean price as events arrived, and how long it was the latest."""
    return arrivals.price_versions(_market(spark, root))


def model_store(spark: SparkSession, root: str, path: str | None = None, model: str = "linear_1") -> DataFrame:
    """Save the one-feature price lines per series and horizon to a model table and reload them."""
    from gridcast.sources.model_store import load_models, save_models

    lines = price_horizon_slice(spark, root).select(
        F.lit(model).alias("model"), "dataset_id", "horizon", "n_train", "intercept", "slope")
    target = path or run_folder(spark, "model_store")
    save_models(lines, target)
    return load_models(spark, target).select("model", "dataset_id", F.col("horizon").cast("int"),
                                             F.col("n_train").cast("long"), "intercept", "slope")


# ---------------------------------------------------------------- publishing

def _uploads(spark, root):
    return (read_table(spark, root, "upload_batches"), read_table(spark, root, "upload_records"),
            _datasets(spark, root), read_table(spark, root, "dataset_signals"))


def publish_signals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append valid upload batches to the signal store; returns the appended entries."""
    from gridcast.sources.signal_store import publish_batches, read_store

    target = store or run_folder(spark, "signal_store")
    publish_batches(*_uploads(spark, root), target)
    return read_store(spark, target, "records").select("batch_id", "target_dataset_id", "record_no", "t", "signal", "value")


def publish_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Upload batches that publishing rejects, with the reason and the unregistered names."""
    from gridcast.sources.signal_store import batch_verdicts, record_entries, rejections

    batches, records, datasets, signals = _uploads(spark, root)
    return rejections(batch_verdicts(batches, record_entries(records), datasets, signals))


def score_published_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Error of the published price forecasts by lead time, and how often their stated bounds held."""
    from gridcast.operators.metrics import published_scores
    from gridcast.sources.signal_store import accepted_entries

    batches, records, datasets, signals = _uploads(spark, root)
    hourly = resample_to_grid(_market(spark, root), ["price"])
    return published_scores(accepted_entries(batches, records, datasets, signals), batches, datasets, hourly)


# ---------------------------------------------------------------- snapshots, incremental and streaming

def write_snapshot(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the hourly regional price targets as a CSV snapshot and read it back."""
    from gridcast.sources.snapshots import read_snapshot
    from gridcast.sources.snapshots import write_snapshot as _write

    targets = split_targets(spark, root)
    target = path or run_folder(spark, "snapshot")
    _write(targets, target)
    return read_snapshot(spark, target, targets.schema)


def stitch_snapshots(
    spark: SparkSession,
    root: str,
    first: tuple = (("NSW", "QLD"), dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 1)),
    second: tuple = (("QLD", "SA"), dt.datetime(2025, 8, 25), dt.datetime(2025, 12, 1)),
) -> DataFrame:
    """Two saved snapshots with different regional price columns, appended by column name."""
    from gridcast.sources.snapshots import read_snapshot, stitch_snapshots as _stitch
    from gridcast.sources.snapshots import write_snapshot as _write

    regions = sorted({*first[0], *second[0]}, key=list(REGIONS).index)
    long = regional.regional_series(_market(spark, root), _datasets(spark, root), "electricity", ["price"], regions)
    wide = regional.pivot_regions(long, [("electricity", r, "price") for r in regions])
    folder = run_folder(spark, "snapshots")
    snaps = {}
    for label, (cols, lo, hi) in zip(("A", "B"), (first, second)):
        names = [f"price_{r}" for r in cols]
        any_value = F.lit(False)
        for n in names:
            any_value = any_value | F.col(n).isNotNull()
        snap = wide.where((F.col("ts") >= ntz_literal(lo)) & (F.col("ts") < ntz_literal(hi)) &
                          any_value).select("ts", *names)
        _write(snap, f"{folder}/{label}")
        snaps[label] = read_snapshot(spark, f"{folder}/{label}", snap.schema)
    return _stitch(snaps).select("snapshot", "ts", *[f"price_{r}" for r in regions])


def hourly_means_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 9, 1),
                        folder: str | None = None) -> DataFrame:
    """Hourly price table built from events ingested before ``cutoff``, then merged with later arrivals."""
    from gridcast.streaming.incremental import upsert_hourly_means

    return upsert_hourly_means(spark, _market(spark, root), cutoff, folder or run_folder(spark, "hourly_upsert")).select(
        "dataset_id", "hour", "price", "n_events")


def stream_hourly_means(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly mean prices kept up to date from the electricity event stream."""
    from gridcast.sources.tables import table_path
    from gridcast.streaming.events_stream import event_stream, stream_hourly_means as _stream

    out = folder or run_folder(spark, "hourly_stream")
    return _stream(spark, event_stream(spark, table_path(root, "market_events")), out).select(
        "dataset_id", "hour", "price", "n_events")


def stream_ingest_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Electricity events ingested from a stream into the partitioned signal table, each once."""
    from gridcast.sources.tables import table_path
    from gridcast.streaming.events_stream import event_stream, stream_ingest_events as _stream

    out = folder or run_folder(spark, "ingest_stream")
    return _stream(spark, event_stream(spark, table_path(root, "market_events")), _datasets(spark, root),
                   f"{out}/events", f"{out}/_checkpoint")


# ---------------------------------------------------------------- regional training table

def training_grid(spark: SparkSession, root: str) -> DataFrame:
    """All anchor hours of the four-region table, gap-filled, with grid positions."""
    from gridcast.plans.training_table import training_grid as _grid

    return _grid(_market(spark, root), _weather(spark, root), _datasets(spark, root))


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Aligned, gap-filled hourly feature table of four regions with its four price targets."""
    from gridcast.plans.training_table import complete

    return complete(training_grid(spark, root)).drop("position", "n_rows")


def training_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of columns of the four-region training table, gaps filled, prices as delivered."""
    grid = training_grid(spark, root).drop("ts", "position", "n_rows")
    return stats.corr_matrix(grid, grid.columns)


def backtest_regions(spark: SparkSession, root: str, k: int = LINEAR_TOP_K) -> DataFrame:
    """Backtest and forecast each main region's price from all regions' signals, with the best k features per horizon."""
    from gridcast.plans.training_table import CALENDAR, feature_names, per_target

    names = [*feature_names(), *CALENDAR]
    m = linear_models(per_target(training_grid(spark, root)), names, backtest.last_part, HORIZONS, k=k, keys=("target",))
    return m.select("target", "horizon", F.array_join("features", ",").alias("features"), "n_train", "n_test", "test_mse",
                    F.timestamp_add("HOUR", F.col("horizon"), F.col("last_ts")).alias("forecast_ts"), "forecast")
