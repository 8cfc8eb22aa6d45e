"""Models on a planted signal: y[t+2] = c + 3 x1[t] - 2 x2[t], with a constant column and noise columns.

The rows are synthetic and made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.config import SERIES_FEATURES
from gridcast.models.linear import fit_linear, linear_models, linear_predictions
from gridcast.plans import jobs
from gridcast.plans.backtest import last_part, spike_test, successive_periods
from tests.conftest import data_dir

N_NOISE = 6
FEATS = ["x1", "x2", "const", *[f"n{i}" for i in range(N_NOISE)]]
LEVELS = {"r1": 100.0, "r2": 200.0, "r3": 300.0, "r4": 400.0}


def planted(spark, n=600):
    rng = np.random.default_rng(7)
    frames = []
    for name, c in LEVELS.items():
        x = rng.normal(size=(n, 2))
        y = np.full(n, np.nan)
        y[2:] = c + 3 * x[:-2, 0] - 2 * x[:-2, 1]
        pdf = pd.DataFrame({"dataset_id": name, "ts": [dt.datetime(2025, 1, 1) + dt.timedelta(hours=i) for i in range(n)],
                            "position": np.arange(n), "n_rows": n, "price": y, "x1": x[:, 0], "x2": x[:, 1], "const": 1.0})
        for i in range(N_NOISE):
            pdf[f"n{i}"] = rng.normal(size=n)
        frames.append(pdf)
    pdf = pd.concat(frames, ignore_index=True)
    pdf["price"] = pdf["price"].astype(object).where(pdf["price"].notna(), None)
    schema = "dataset_id string, ts timestamp_ntz, position long, n_rows long, price double, " + ", ".join(f"{f} double" for f in FEATS)
    return spark.createDataFrame(pdf, schema)


def test_models_recover_planted_coefficients_and_forecast_with_them(spark):
    feats = planted(spark)
    models = linear_models(feats, FEATS, last_part, 2).where("horizon = 2").collect()
    assert len(models) == 4
    last = {r.dataset_id: r for r in feats.where("position = 599").collect()}
    for m in models:
        assert m.intercept == pytest.approx(LEVELS[m.dataset_id], abs=1e-6)
        assert m.coef == pytest.approx([3.0, -2.0, 0.0, *[0.0] * N_NOISE], abs=1e-6)
        assert m.test_mse == pytest.approx(0, abs=1e-12)
        x = last[m.dataset_id]
        assert m.origin_ts == x.ts and m.forecast == pytest.approx(m.intercept + 3 * x.x1 - 2 * x.x2)


def test_the_best_feature_is_chosen_by_signed_correlation(spark):
    best = linear_models(planted(spark), FEATS, last_part, 2, k=1).where("horizon = 2").collect()
    assert all(m.features == ["x1"] and m.coef[1:] == [0.0] * (len(FEATS) - 1) for m in best)
    everything = linear_models(planted(spark), FEATS, last_part, 2, k=len(FEATS)).where("horizon = 2").first().features
    assert everything[0] == "x1" and everything[-2:] == ["x2", "const"]


def test_collinear_and_constant_features_get_the_minimum_norm():
    a = np.arange(10.0)
    x = np.column_stack([a, 2 * a, np.full(10, 0.1)])
    # y = 5 + 3a with b = 2a: the minimum-norm split is 3 = w_a + 2 w_b with w = (0.6, 1.2).
    intercept, coef, _ = fit_linear(x, 5 + 3 * a, ["a", "b", "c"])
    assert coef == pytest.approx([0.6, 1.2, 0]) and intercept == pytest.approx(5.0)
    assert fit_linear(x[:1], a[:1], ["a", "b", "c"]) is None


def test_folds():
    assert last_part(102) == [(95, 96, 100)]
    assert successive_periods(600) == [(76, 100, 200), (176, 200, 300), (276, 300, 400), (376, 400, 500), (476, 500, 600)]
    assert [f[1:] for f in successive_periods(7)] == [(1, 2), (2, 3), (3, 4), (4, 5), (5, 7)]


@pytest.fixture(scope="module")
def hours(spark):
    """The real hourly features of the electricity series, in pandas."""
    return jobs.market_features(spark, data_dir("sf0.01")).toPandas()


def refitted(series: pd.DataFrame, end: int, start: int, stop: int, h: int):
    """Training and test origins of one fold, found row by row, with the predictions of NumPy's least squares."""
    x, y = series[list(SERIES_FEATURES)].to_numpy(float), series.price.to_numpy(float)
    whole = [i for i in range(len(y) - h) if not np.isnan(x[i]).any() and not np.isnan(y[i + h])]
    train, test = [i for i in whole if i + h < end], [i for i in whole if start <= i and i + h < stop]
    if len(train) < 2:
        return train, test, None
    mean, level = x[train].mean(0), np.mean(y[[i + h for i in train]])
    beta = np.linalg.lstsq(x[train] - mean, y[[i + h for i in train]] - level, rcond=1e-6)[0]
    return train, test, level + (x[test] - mean) @ beta


def test_cross_validation_equals_separate_fits(spark, hours):
    got = jobs.cross_validate(spark, data_dir("sf0.01")).toPandas()
    assert len(got) == hours.dataset_id.nunique() * 5 * 24
    largest = hours.groupby("dataset_id").price.count().nlargest(3).index
    compared = 0
    for name in largest:
        series = hours[hours.dataset_id == name].sort_values("position", ignore_index=True)
        n = len(series)
        for r in got[(got.dataset_id == name) & got.horizon.isin([1, 24])].itertuples():
            start, stop = r.fold * n // 6, (r.fold + 1) * n // 6
            train, test, predicted = refitted(series, start - 24, start, stop, r.horizon)
            assert (r.n_train, r.n_test) == (len(train), len(test))
            if len(train) > 30 and test:
                actual = series.price.to_numpy(float)[[i + r.horizon for i in test]]
                assert r.test_mse == pytest.approx(np.mean((predicted - actual) ** 2), rel=1e-6)
                compared += 1
    assert compared > 10


def test_backtest_and_predictions_agree_with_separate_fits(spark, hours):
    root = data_dir("sf0.01")
    summary, rows = jobs.backtest_linear(spark, root).toPandas(), jobs.predict_batch(spark, root).toPandas()
    name = hours.groupby("dataset_id").price.count().idxmax()
    series = hours[hours.dataset_id == name].sort_values("position", ignore_index=True)
    b = (len(series) - 2) * 95 // 100
    for h in (1, 12, 24):
        train, test, predicted = refitted(series, b, b + 1, len(series) - 2, h)
        own = rows[(rows.dataset_id == name) & (rows.horizon == h)].sort_values("origin_ts")
        assert own.origin_ts.tolist() == series.ts[test].tolist() and own.ts.tolist() == series.ts[[i + h for i in test]].tolist()
        assert own.prediction.tolist() == pytest.approx(predicted.tolist(), rel=1e-6)
        one = summary[(summary.dataset_id == name) & (summary.horizon == h)].iloc[0]
        assert (one.n_train, one.n_test) == (len(train), len(test))
        assert one.test_mse == pytest.approx(((own.prediction - own.actual) ** 2).mean())


def test_spikes_are_counted_by_the_threshold_of_the_fitting_hours(spark):
    n = 400
    rng = np.random.default_rng(4)
    x = rng.normal(size=n)
    y = np.r_[0, 100 * x[:-1]] + rng.normal(size=n) * 30
    rows = pd.DataFrame({"dataset_id": "s", "ts": [dt.datetime(2025, 1, 1) + dt.timedelta(hours=i) for i in range(n)],
                         "position": range(n), "n_rows": n, "price": y, "x": x})
    df = spark.createDataFrame(rows, "dataset_id string, ts timestamp_ntz, position long, n_rows long, price double, x double")
    got, pairs = spike_test(df, ["x"], share=0.6, horizons=1).first(), linear_predictions(df, ["x"], last_part, 1).toPandas()
    threshold = np.percentile(y[:378], 60)
    spike, foreseen, error = pairs.actual > threshold, pairs.prediction > threshold, (pairs.prediction - pairs.actual) ** 2
    assert got.threshold == pytest.approx(threshold) and got.n == len(pairs) == 18
    assert (got.n_spikes, got.n_foreseen, got.n_hits) == (spike.sum(), foreseen.sum(), (spike & foreseen).sum())
    assert 0 < got.n_hits < 18 and got.spike_mse == pytest.approx(error[spike].mean()) and got.calm_mse == pytest.approx(error[~spike].mean())


def test_regional_backtest_ranks_nineteen_features_and_forecasts_every_horizon(spark):
    got = jobs.backtest_regions(spark, data_dir("sf0.01")).toPandas()
    assert len(got) == 96 and got.forecast.notna().all() and (got.features.str.count(",") == 18).all()
    assert ((got.forecast_ts - pd.to_timedelta(got.horizon, "h")).nunique()) == 1


def test_correlations_of_a_wide_table_equal_those_of_pandas(spark):
    from gridcast.operators.stats import corr_matrix

    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) + 1e4, columns=[f"c{i:02d}" for i in range(40)])
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(flat=0.1, gone=np.nan)
    got = corr_matrix(spark.createDataFrame(pdf).repartition(5), pdf.columns).toPandas()
    assert len(got) == 42 * 41 // 2
    want = pdf.drop(columns=["flat", "gone"]).corr()
    for r in got.itertuples():
        if {"flat", "gone"} & {r.col_a, r.col_b}:
            assert np.isnan(r.corr)
        else:
            assert r.corr == pytest.approx(want.loc[r.col_a, r.col_b], abs=1e-9) and r.n == pdf[[r.col_a, r.col_b]].dropna().shape[0]
