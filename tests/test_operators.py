"""Known-answer cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.calendar import calendar_columns
from gridcast.functions.numeric import parse_decimal
from gridcast.functions.timeparse import parse_time
from gridcast.operators import metrics, stats
from gridcast.operators.interpolate import interpolate_cubic
from gridcast.operators.regional import holiday_flags, invalid_holiday_rows, pivot_regions
from gridcast.operators.resample import resample_to_grid
from gridcast.operators.splits import chrono_split, horizon_pairs
from gridcast.operators.windows import add_diffs, global_position, row_position, time_shift
from gridcast.sources.snapshots import read_snapshot, stitch_snapshots, write_snapshot

H = dt.datetime(2025, 1, 1)


def hours(i):
    return H + dt.timedelta(hours=i)


def series(spark, values, key="a"):
    rows = [(key, hours(i), i, len(values), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "dataset_id string, hour timestamp_ntz, position long, n_rows long, v double")


def test_parse_decimal_rejects_words_and_non_finite(spark):
    df = spark.createDataFrame([("1.5",), ("x",), ("NaN",), (None,), ("-2e3",), (".5",), ("inf",), ("1d",), ("1e999",)], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [1.5, None, None, None, -2000.0, 0.5, None, None, None]


def test_parse_time_day_first_iso_and_invalid(spark):
    df = spark.createDataFrame([("02/12/2019 11:00",), (" 2/3/2019 1:00:05 ",), ("2019-12-02 11:00:00",),
                                ("31/02/2025 10:00",), ("n/a",), ("",), ("13/13/2025 10:00",)], "t string")
    got = [r.v for r in df.select(parse_time("t").alias("v")).collect()]
    assert got == [dt.datetime(2019, 12, 2, 11), dt.datetime(2019, 3, 2, 1, 0, 5), dt.datetime(2019, 12, 2, 11),
                   None, None, None, None]


def test_resample_mean_of_timestamp_means_with_empty_hour(spark):
    # Two events at 00:00 (10, 30), one at 00:30 (50), one at 02:00 (7); a repeated event and a NaN.
    rows = [(1, "a", H, 10.0), (2, "a", H, 30.0), (3, "a", H + dt.timedelta(minutes=30), 50.0),
            (4, "a", hours(2), 7.0), (4, "a", hours(2), 7.0), (5, "a", hours(2), float("nan"))]
    ev = spark.createDataFrame(rows, "event_id long, dataset_id string, ts timestamp_ntz, price double")
    got = {r.hour: r.price for r in resample_to_grid(ev, ["price"]).collect()}
    assert got == {H: 35.0, hours(1): None, hours(2): 7.0}


def test_hourly_means_shuffle_the_events_once_in_as_many_parts_as_the_session_has(spark):
    rows = [(i, "a", H + dt.timedelta(minutes=i), float(i)) for i in range(120)]
    ev = spark.createDataFrame(rows + rows, "event_id long, dataset_id string, ts timestamp_ntz, price double")
    hourly = resample_to_grid(ev, ["price"])
    plan = hourly._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2, "one for the events, one for the hours of each series"
    assert "REPARTITION_BY_NUM" in exchanges[1]
    assert {r.hour: r.price for r in hourly.collect()} == {H: 29.5, hours(1): 89.5}


def test_diffs_both_directions(spark):
    d = add_diffs(series(spark, [1, 4, None, 10, 15]), {"v": "d1"}, period=1)
    d = add_diffs(d, {"v": "dm1"}, period=-1)
    rows = d.orderBy("hour").collect()
    assert [r.d1 for r in rows] == [None, 3.0, None, None, 5.0]
    assert [r.dm1 for r in rows] == [-3.0, None, None, -5.0, None]


def test_time_shift_fills_only_vacated_rows(spark):
    d = time_shift(series(spark, [1, None, 3]), ["v"], 1, -1.0, suffix="_s")
    assert [r.v_s for r in d.orderBy("hour").collect()] == [None, 3.0, -1.0]


def test_interpolation_reproduces_a_cubic_and_keeps_observed(spark):
    vals = [None if i in (0, 3, 4, 8) else float(i ** 3) for i in range(9)]
    d = interpolate_cubic(series(spark, vals), "v").orderBy("hour").collect()
    assert d[0].filled is None
    for i in (3, 4, 8):
        assert abs(d[i].filled - i ** 3) < 1e-9
    for i in (1, 2, 5, 6, 7):
        assert d[i].filled == vals[i]


def test_interpolation_with_fewer_than_four_points(spark):
    d = interpolate_cubic(series(spark, [None, 2.0, None, 6.0, None]), "v").orderBy("hour").collect()
    assert [r.filled for r in d] == [None, 2.0, 4.0, 6.0, 8.0]


def test_pivot_keeps_anchor_hours(spark):
    long = spark.createDataFrame([("NSW", hours(i), float(i)) for i in range(3)] +
                                 [("QLD", hours(i), 10.0 + i) for i in range(1, 4)], "region string, ts timestamp_ntz, price double")
    w = pivot_regions(long, [("x", "NSW", "price"), ("x", "QLD", "price")], anchor=("x", "NSW")).orderBy("ts").collect()
    assert [(r.ts, r.price_NSW, r.price_QLD) for r in w] == [(hours(0), 0.0, None), (hours(1), 1.0, 11.0), (hours(2), 2.0, 12.0)]


@pytest.mark.parametrize("ts,dow,doy,qe", [
    (dt.datetime(2019, 11, 9, 11), 5, 313, False),
    (dt.datetime(2019, 12, 31, 23), 1, 365, True),
    (dt.datetime(2020, 2, 29, 0), 5, 60, False),
])
def test_calendar_parts(spark, ts, dow, doy, qe):
    r = spark.createDataFrame([(ts,)], "ts timestamp_ntz").select(*[c.alias(n) for n, c in calendar_columns("ts").items()]).first()
    assert (r.dayofweek, r.dayofyear, r.is_quarter_end) == (dow, doy, qe)


def test_chrono_split_and_pairs_of_720_rows(spark):
    df = series(spark, list(range(720)))
    s = {r.position: r.split for r in chrono_split(df).collect()}
    assert s[645] == "train" and s[646] is None and s[647] == "validation" and s[681] == "validation"
    assert s[682] is None and s[683] == "test" and s[717] == "test" and s[718] is None and s[719] == "inference"
    p = horizon_pairs(df).where(F.col("split") == "test").groupBy("horizon").count().collect()
    assert {r.horizon: r["count"] for r in p} == {h: 35 - h for h in range(1, 25)}
    # No pair crosses a part boundary.
    allp = horizon_pairs(df).join(chrono_split(df).select(F.col("position").alias("label_position"), F.col("split").alias("ls")),
                                  "label_position")
    assert allp.where(F.col("split") != F.col("ls")).count() == 0


def test_row_position_without_keys_matches_a_sort(spark):
    rows = [(hours(i % 50) + dt.timedelta(minutes=i), i) for i in range(300)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, k long")
    got = {r.k: r.position for r in row_position(df, keys=(), time_col="ts", tie_col="k").collect()}
    order = sorted(range(300), key=lambda i: (rows[i][0], i))
    assert got == {k: p for p, k in enumerate(order)}
    g2 = {r.k: r.position for r in global_position(df.repartition(5), ["ts", "k"]).collect()}
    assert g2 == got


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 4.0, 5.0), (9.0, None, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in stats.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")][0] == 3 and abs(got[("a", "b")][1] - 0.981981) < 1e-6
    assert got[("a", "c")][1] is None and got[("b", "c")][1] is None


def test_top_features_signed_and_absolute(spark):
    c = spark.createDataFrame([("s", 1, "a", 0.5), ("s", 1, "b", -0.9), ("s", 1, "c", 0.5), ("s", 1, "d", None)],
                              "dataset_id string, horizon int, feature string, corr double")
    assert [r.feature for r in stats.top_features(c, 2).orderBy("rank").collect()] == ["a", "c"]
    assert [r.feature for r in stats.top_features(c, 2, absolute=True).orderBy("rank").collect()] == ["b", "a"]


def test_error_metrics_example(spark):
    p = spark.createDataFrame([("m", "s", 1, hours(i), v) for i, v in enumerate([12.0, 18.0, 44.0])],
                              "model string, dataset_id string, horizon int, ts timestamp_ntz, prediction double")
    a = spark.createDataFrame([("s", hours(i), v) for i, v in enumerate([10.0, 20.0, 40.0])] + [("s", hours(5), None)],
                              "dataset_id string, ts timestamp_ntz, actual double")
    m = metrics.error_metrics(metrics.attach_actuals(p, a)).first()
    assert m.n == 3 and m.mse == pytest.approx(8) and m.rmse == pytest.approx(2.828427, abs=1e-6)
    assert m.mae == pytest.approx(2.666667, abs=1e-6) and m.rel_error == pytest.approx(13.333333, abs=1e-6)


def test_relative_error_skips_zero_actuals(spark):
    j = spark.createDataFrame([("m", "s", 1, 5.0, 0.0), ("m", "s", 1, 12.0, 10.0)],
                              "model string, dataset_id string, horizon int, prediction double, actual double")
    m = metrics.error_metrics(j).first()
    assert m.n_zero == 1 and m.rel_error == pytest.approx(20.0)


def test_leaderboard_root_of_mean(spark):
    m = spark.createDataFrame([("m", "s", 1, 4.0), ("m", "s", 2, 16.0)], "model string, dataset_id string, horizon int, mse double")
    r = metrics.leaderboard(m).first()
    assert r.mean_mse == 10.0 and r.rmse == pytest.approx(3.162278, abs=1e-6)


def test_error_report_rounds_half_to_even(spark):
    m = spark.createDataFrame([("m", "s", 1, 0.0625, 0.0625)], "model string, dataset_id string, horizon int, mse double, rel_error double")
    assert metrics.error_report(m).first().mse == 0.062


def test_best_model_tie_goes_to_the_earlier_model(spark):
    board = spark.createDataFrame([("b", "s", 2.0), ("a", "s", 2.0)], "model string, dataset_id string, mean_mse double")
    assert metrics.winners(board, ["a", "b"]).first().model == "a"


def test_percentile_interval_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40, 50)], "x double")
    lo, hi = df.agg(F.percentile("x", [0.025, 0.975])).first()[0]
    assert (lo, hi) == pytest.approx((11.0, 49.0))
    per_tree = np.array([10, 20, 30, 40, 50.0])
    assert np.percentile(per_tree, [2.5, 97.5]).tolist() == pytest.approx([11.0, 49.0])


def test_holiday_flags_whole_day_and_invalid_codes(spark):
    hol = spark.createDataFrame([(" nsw", dt.date(2025, 1, 1), "x"), ("ALL", dt.date(2025, 1, 2), None),
                                 ("TAS1", dt.date(2025, 1, 1), "y"), ("ALL", dt.date(2025, 1, 2), None)],
                                "region string, holiday_date date, name string")
    hrs = spark.createDataFrame([("NSW", hours(5)), ("QLD", hours(5)), ("QLD", hours(30))], "region string, ts timestamp_ntz")
    got = {(r.region, r.ts): r.is_holiday for r in holiday_flags(hrs, hol).collect()}
    assert got == {("NSW", hours(5)): True, ("QLD", hours(5)): False, ("QLD", hours(30)): True}
    assert [r.region for r in invalid_holiday_rows(hol).collect()] == ["TAS1"]


def test_snapshots_round_trip_and_stitch(spark, tmp_path):
    a = spark.createDataFrame([(hours(i), float(i), None if i == 1 else 2.5 * i) for i in range(3)],
                              "ts timestamp_ntz, price_NSW double, price_QLD double")
    b = spark.createDataFrame([(hours(i), 1.0 / 3 + i, -float(i)) for i in range(2, 5)],
                              "ts timestamp_ntz, price_QLD double, price_SA double")
    write_snapshot(a, str(tmp_path / "a"))
    write_snapshot(b, str(tmp_path / "b"))
    ra, rb = read_snapshot(spark, str(tmp_path / "a"), a.schema), read_snapshot(spark, str(tmp_path / "b"), b.schema)
    assert sorted(ra.collect()) == sorted(a.collect()) and sorted(rb.collect()) == sorted(b.collect())
    s = stitch_snapshots({"A": ra, "B": rb}).collect()
    assert len(s) == 6 and [(r.ts, r.snapshot) for r in s][2:4] == [(hours(2), "A"), (hours(2), "B")]
    assert s[0].price_SA is None and s[-1].price_NSW is None


def test_parse_time_rejects_second_60(spark):
    df = spark.createDataFrame([("1/2/2025 10:00:59",), ("1/2/2025 10:00:60",), ("2025-02-01 10:00:60",)], "t string")
    assert [r[0] for r in df.select(parse_time("t")).collect()] == [dt.datetime(2025, 2, 1, 10, 0, 59), None, None]
