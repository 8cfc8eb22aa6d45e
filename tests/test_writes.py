"""Idempotent writes, the signal store, the model table, the CSV reader and the event streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gridcast.sources import signal_store
from gridcast.sources.csv_exports import read_region_csv
from gridcast.sources.schemas import DATASET_SIGNALS, DATASETS, UPLOAD_BATCHES, UPLOAD_RECORDS
from gridcast.sources.tables import read_table

T0 = dt.datetime(2025, 6, 1)


def _upload_frames(spark):
    ds = spark.createDataFrame([("d1", "forecast", "forecast_X", None, 0, T0)], DATASETS)
    sig = spark.createDataFrame([("d1", "a", "Numeric", T0), ("d1", "b", "Numeric", T0), ("d1", "a", "Numeric", T0)], DATASET_SIGNALS)
    batches = spark.createDataFrame([(1, "d1", "ok", None, 0, T0), (2, "d1", "bad", None, 0, T0),
                                     (3, None, "new", "made up for the test", 5, T0), (4, "zz", "lost", None, 0, T0)], UPLOAD_BATCHES)
    recs = spark.createDataFrame([
        (1, 0, T0, [("a", 1.0)]), (1, 0, T0, [("a", 1.0)]), (1, 1, T0, [("a", float("nan"))]),
        (2, 0, T0, [("a", 2.0), ("c", 3.0)]), (2, 1, T0, [("A", 2.0)]),
        (3, 0, T0, [("p", 4.0), ("q", None)]), (4, 0, T0, [("a", 5.0)]),
    ], UPLOAD_RECORDS)
    return batches, recs, ds, sig


def test_publish_appends_only_valid_batches_and_reruns_append_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    frames = _upload_frames(spark)
    out = signal_store.publish_batches(*frames, store)
    got = sorted((r.batch_id, r.record_no, r.signal, r.value) for r in out.collect())
    assert got == [(1, 0, "a", 1.0), (1, 1, "a", None), (3, 0, "p", 4.0), (3, 0, "q", None)]
    signal_store.publish_batches(*frames, store)
    assert signal_store.read_store(spark, store, "records").count() == 4
    assert signal_store.read_store(spark, store, "datasets").count() == 1
    assert sorted(r.signal for r in signal_store.read_store(spark, store, "dataset_signals").collect()) == ["p", "q"]
    rej = {r.batch_id: (r.reason, r.unknown_signals) for r in signal_store.rejections(
        signal_store.batch_verdicts(frames[0], signal_store.record_entries(frames[1]), frames[2], frames[3])).collect()}
    assert rej == {2: ("unknown_signal", ["A", "c"]), 4: ("unknown_dataset", [])}


def test_forecasts_of_a_target_are_written_by_one_task(spark, tmp_path):
    datasets = spark.createDataFrame([(f"{k}_{r}", f"{k}_{r}") for k in ("electricity", "forecast") for r in ("NSW", "SA")],
                                     "dataset_id string, name string")
    registered = spark.createDataFrame([("forecast_NSW", "price"), ("forecast_SA", "price")], "dataset_id string, signal string")
    rows = [(f"electricity_{r}", T0 + dt.timedelta(hours=h), float(h)) for h in range(24) for r in ("NSW", "SA")]
    forecasts = spark.createDataFrame(rows, "dataset_id string, ts timestamp_ntz, prediction double").repartition(6)
    store = tmp_path / "store"
    for _ in range(2):
        signal_store.publish_forecasts(forecasts, datasets, registered, str(store))
        got = signal_store.read_store(spark, str(store), "forecasts").collect()
        assert sorted((r.target_dataset_id, r.t, r.value) for r in got) == sorted(
            (d.replace("electricity", "forecast"), t, v) for d, t, v in rows)
    assert [len(list((store / "forecasts" / f"dataset_id=forecast_{r}").glob("*.parquet"))) for r in ("NSW", "SA")] == [1, 1]


def test_csv_reader_keeps_line_numbers_across_file_splits(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Made-up export rows, including a quoted value, a junk value, an impossible date and a short line.
    lines = ["when,price,gen"] + [f"{1 + i % 28:02d}/08/2025 {i % 24}:00,{i}.5, \"{i}\" " for i in range(400)]
    lines[5] = "31/02/2025 10:00,x,1"
    lines[9] = "01/08/2025 10:00,7"
    lines.insert(20, "")
    (folder / "electricity-NSW.csv").write_text("\r\n".join(lines) + "\r\n")
    (folder / "weather-SA.csv").write_text("h\n2025-08-01 10:00:00,1,2,3,4,5,6,7\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_region_csv(spark, str(folder)).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    nsw = df[df.file_name == "electricity-NSW.csv"].set_index("line_no")
    assert len(nsw) == 400 and 21 not in nsw.index and nsw.index.max() == 402
    assert nsw.loc[2, "price"] == 0.5 and nsw.loc[2, "scheduledGeneration"] == 0.0
    assert str(nsw.loc[6, "ts"]) == "NaT"
    assert nsw.loc[10, "scheduledGeneration"] != nsw.loc[10, "scheduledGeneration"]
    assert nsw.loc[402, "price"] == 399.5
    sa = df[df.file_name == "weather-SA.csv"].iloc[0]
    assert (sa.kind, sa.region, sa.temperature, sa.pressure) == ("weather", "SA", 1.0, 6.0)


def _split_feed(spark, tmp_path, root):
    """The feed as several files in arrival order, so late rows and repeats span micro-batches."""
    arrival = F.ntile(4).over(Window.orderBy("ingested_ts", "event_id"))
    ev = read_table(spark, root, "market_events").withColumn("_b", arrival)
    folder = tmp_path / "feed"
    for b in range(1, 5):
        ev.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(str(folder / f"part{b}"))
    return str(folder)
