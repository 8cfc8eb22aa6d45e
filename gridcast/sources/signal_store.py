"""The signal store: publishing forecast records to signal datasets.

A batch of records may target an existing dataset only when the dataset is
known and every signal it names is registered for it (exact, case-sensitive).
Otherwise the whole batch is rejected and writes nothing. A batch without a
target creates a dataset whose numeric signals are the names it carries.

Writes are idempotent appends: records already stored under the same key are
not written again, so a rerun after a stop appends nothing twice. Records are
partitioned by dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.config import REGIONS
from gridcast.functions.numeric import nan_to_null
from gridcast.sources.tables import dealt

#: Columns of the store's tables.
TABLES = {
    "records": "batch_id bigint, target_dataset_id string, record_no int, t timestamp_ntz, signal string, value double, dataset_id string",
    "forecasts": "target_dataset_id string, t timestamp_ntz, signal string, value double, dataset_id string",
    "datasets": "dataset_id string, kind string, name string, description string, list_price int, created_ts timestamp_ntz",
    "dataset_signals": "dataset_id string, signal string, value_type string, created_ts timestamp_ntz",
}
RECORD_KEY = ("dataset_id", "batch_id", "record_no", "signal")
FORECAST_KEY = ("dataset_id", "t", "signal")


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def append_new(rows: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``rows`` whose key is not stored at ``path`` yet."""
    existing = _read(rows.sparkSession, path, rows.schema)
    new = rows
    if existing is not None:
        cond = None
        for k in key:
            c = rows[k].eqNullSafe(existing[k])
            cond = c if cond is None else cond & c
        new = rows.join(existing.select(*key), cond, "left_anti")
    w = new.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def record_entries(records: DataFrame) -> DataFrame:
    """One row per record and signal entry; repeated records count once and NaN values become NULL."""
    r = records.dropDuplicates(["batch_id", "record_no"])
    e = r.select("batch_id", "record_no", "t", F.explode("signal_values").alias("sv"))
    return e.select("batch_id", "record_no", "t", F.col("sv.signal").alias("signal"),
                    nan_to_null(F.col("sv.value")).alias("value"))


def batch_verdicts(batches: DataFrame, entries: DataFrame, datasets: DataFrame, dataset_signals: DataFrame) -> DataFrame:
    """Per batch: its target, whether it is known, and the distinct unregistered signal names (sorted).

    ``status`` is 'new' (no target), 'accepted', 'unknown_dataset' or 'unknown_signal'.
    """
    known = datasets.select("dataset_id").distinct().withColumn("_known", F.lit(True))
    reg = dataset_signals.select("dataset_id", "signal").distinct().withColumn("_reg", F.lit(True))
    targeted = entries.join(batches.select("batch_id", "dataset_id"), "batch_id")
    unknown = targeted.where(F.col("dataset_id").isNotNull()).join(reg, ["dataset_id", "signal"], "left").where(
        F.col("_reg").isNull())
    bad = unknown.groupBy("batch_id").agg(F.array_sort(F.collect_set("signal")).alias("_unknown"),
                                          F.count(F.lit(1)).alias("_n_unknown"))
    b = batches.select("batch_id", "dataset_id").join(known, "dataset_id", "left").join(bad, "batch_id", "left")
    status = (F.when(F.col("dataset_id").isNull(), F.lit("new"))
              .when(F.col("_known").isNull(), F.lit("unknown_dataset"))
              .when(F.col("_n_unknown") > 0, F.lit("unknown_signal"))
              .otherwise(F.lit("accepted")))
    return b.select("batch_id", "dataset_id", status.alias("status"),
                    F.when(F.col("_known").isNull(), F.array().cast("array<string>"))
                    .otherwise(F.coalesce("_unknown", F.array().cast("array<string>"))).alias("unknown_signals"))


def rejections(verdicts: DataFrame) -> DataFrame:
    """Rejected targeted batches with the reason and the offending signal names."""
    return verdicts.where(F.col("status").isin("unknown_dataset", "unknown_signal")).select(
        "batch_id", "dataset_id", F.col("status").alias("reason"), "unknown_signals")


def new_dataset_id(batch_id) -> F.Column:
    """Deterministic UUID-style id of the dataset a target-less batch creates."""
    h = F.md5(F.concat(F.lit("upload-batch-"), F.col(batch_id).cast("string")))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def accepted_entries(batches: DataFrame, records: DataFrame, datasets: DataFrame, dataset_signals: DataFrame) -> DataFrame:
    """The record entries of accepted and dataset-creating batches, with ``target_dataset_id`` and the batch's ``status``."""
    entries = record_entries(records)
    ok = batch_verdicts(batches, entries, datasets, dataset_signals).where(F.col("status").isin("new", "accepted"))
    return entries.join(ok.select("batch_id", F.col("dataset_id").alias("target_dataset_id"), "status"), "batch_id")


def publish_batches(
    batches: DataFrame,
    records: DataFrame,
    datasets: DataFrame,
    dataset_signals: DataFrame,
    store: str,
) -> DataFrame:
    """Validate upload batches, create datasets for target-less ones, and append accepted records.

    Returns the accepted entries: ``batch_id, target_dataset_id, record_no, t, signal, value``.
    """
    accepted = accepted_entries(batches, records, datasets, dataset_signals)
    stored = accepted.withColumn("dataset_id", F.coalesce("target_dataset_id", new_dataset_id("batch_id")))

    created = batches.where(F.col("dataset_id").isNull()).select(
        new_dataset_id("batch_id").alias("dataset_id"), F.lit("forecast").alias("kind"), "name", "description",
        "list_price", F.col("submitted_ts").alias("created_ts"))
    signals = stored.where((F.col("status") == "new") & F.col("signal").isNotNull()).groupBy("dataset_id", "signal").agg(
        F.min("t").alias("_t")).join(created.select("dataset_id", "created_ts"), "dataset_id").select(
        "dataset_id", "signal", F.lit("Numeric").alias("value_type"), "created_ts")
    append_new(created, f"{store}/datasets", ["dataset_id"])
    append_new(signals, f"{store}/dataset_signals", ["dataset_id", "signal"])
    rows = stored.select("dataset_id", "batch_id", "target_dataset_id", "record_no", "t", "signal", "value")
    append_new(rows, f"{store}/records", RECORD_KEY, partition_by=["dataset_id"])
    return accepted.select("batch_id", "target_dataset_id", "record_no", "t", "signal", "value")


def publish_forecasts(
    forecasts: DataFrame,
    datasets: DataFrame,
    dataset_signals: DataFrame,
    store: str,
    regions: Sequence[str] = REGIONS,
    signal: str = "price",
    source_prefix: str = "electricity",
    target_prefix: str = "forecast",
) -> DataFrame:
    """Send each region's forecast to its ``<target_prefix>_<R>`` dataset, if ``signal`` is registered there.

    ``forecasts`` holds ``dataset_id, ts, prediction`` for source datasets. One task
    writes all records of a target, so their number of files does not grow with the tasks.
    Returns the appended records ``target_dataset_id, t, signal, value``.
    """
    from gridcast.operators.regional import named_datasets

    src = named_datasets(datasets, source_prefix, regions)
    dst = named_datasets(datasets, target_prefix, regions).withColumnRenamed("dataset_id", "target_dataset_id")
    registered = dataset_signals.where(F.col("signal") == F.lit(signal)).select(
        F.col("dataset_id").alias("target_dataset_id")).distinct()
    dst = dst.join(registered, "target_dataset_id", "left_semi")
    recs = forecasts.join(src, "dataset_id").join(dst, "region").select(
        "target_dataset_id", F.col("ts").alias("t"), F.lit(signal).alias("signal"), F.col("prediction").alias("value"))
    rows = dealt(recs.withColumn("dataset_id", F.col("target_dataset_id")), "dataset_id")
    append_new(rows, f"{store}/forecasts", FORECAST_KEY, partition_by=["dataset_id"])
    return recs


def read_store(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the signal store, one of ``TABLES``; empty as long as nothing was accepted."""
    stored = _read(spark, f"{store}/{table}", TABLES[table])
    return spark.createDataFrame([], TABLES[table]) if stored is None else stored
