"""Least-squares models of one series: every fold and horizon from one reading of its hours.

A series' hours on its regular grid are bounded by its time span, not by the number of
events behind them, so one task holds a whole series (an hour is one row) and fits all
its models at once. Series are spread over the tasks.

Per fold and horizon the solution is the minimum-norm one on mean-centred features,
and the intercept makes the mean residual zero. Constant or collinear features
therefore get no error and no arbitrary weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Singular values of the centred covariance below this fraction of the largest
#: are treated as zero (rank deficiency).
RCOND = 1e-12
#: Places to which correlations are rounded for ranking, so that rounding errors cannot reorder equal ones.
DIGITS = 10

#: Positions a model trains on, ``[0, end)``, and is tested on, ``[start, stop)``.
Fold = tuple[int, int, int]


def fit_linear(x: np.ndarray, y: np.ndarray, names: Sequence[str], k: int | None = None) -> tuple[float, np.ndarray, list[int]] | None:
    """Intercept, coefficients and chosen features of one model; None with fewer than two rows.

    With ``k``, only the ``k`` features with the highest signed correlation with ``y`` are
    used, best first: undefined correlations last, ties by name.
    """
    if len(y) < 2:
        return None
    mean, level = x.mean(0), y.mean()
    c = x - mean
    c[:, (x == x[0]).all(0)] = 0
    cov, with_y = c.T @ c / len(y), c.T @ (y - level) / len(y)
    chosen = list(range(x.shape[1]))
    if k is not None:
        spread = np.sqrt(np.diag(cov) * ((y - level) ** 2).mean()) if (y != y[0]).any() else np.zeros(len(cov))
        corr = [round(b / s, DIGITS) if s > 0 else -np.inf for b, s in zip(with_y, spread)]
        chosen = sorted(chosen, key=lambda i: (-corr[i], names[i]))[:k]
    coef = np.zeros(x.shape[1])
    used = [i for i in chosen if cov[i, i] > 0]
    if used:
        coef[used] = np.linalg.pinv(cov[np.ix_(used, used)], rcond=RCOND, hermitian=True) @ with_y[used]
    return float(level - mean @ coef), coef, chosen


def fit_horizons(x: np.ndarray, y: np.ndarray, names: Sequence[str], horizons: int, k: int | None = None) -> list[tuple | None]:
    """The ``fit_linear`` model of every horizon up to ``horizons``: intercept and coefficients, or None.

    Rows are the steps of a regular grid, with NaN where a value is missing. The horizons share
    one set of products, so all models cost little more than one.
    """
    rows = np.flatnonzero(~np.isnan(x).any(1))
    later = rows[:, None] + np.arange(1, horizons + 1)
    label = y[np.minimum(later, len(y) - 1)] if len(rows) else np.empty((0, horizons))
    paired = (later < len(y)) & ~np.isnan(label)
    if k is not None and k < x.shape[1]:
        return [fit and fit[:2] for h in range(horizons) for p in [paired[:, h]] for fit in [fit_linear(x[rows[p]], label[p, h], names, k)]]
    n = paired.sum(0)
    if not (n > 1).any():
        return [None] * horizons
    x, weight, count = x[rows], paired.astype(np.float64), np.maximum(n, 1)[:, None]
    # Centred on the means of all rows first, so that little cancels when each horizon's own means are taken off.
    shift, level = x.mean(0), label[paired].mean()
    z, label = x - shift, np.where(paired, label - level, 0.0)
    i, j = np.triu_indices(x.shape[1])
    mean, square = weight.T @ z / count, np.empty((horizons, x.shape[1], x.shape[1]))
    square[:, i, j] = square[:, j, i] = weight.T @ (z[:, i] * z[:, j]) / count
    above = label.sum(0) / count[:, 0]
    cov, with_y = square - mean[:, :, None] * mean[:, None, :], label.T @ z / count - mean * above[:, None]
    size = np.diagonal(square, axis1=1, axis2=2) + shift ** 2
    for h, f in np.argwhere(np.diagonal(cov, axis1=1, axis2=2) <= 1e-8 * size):
        values = x[paired[:, h], f]
        if (values == values[:1]).all():
            cov[h, f], cov[h, :, f], with_y[h, f] = 0, 0, 0
    coef = (np.linalg.pinv(cov, rcond=RCOND, hermitian=True) @ with_y[:, :, None])[:, :, 0]
    intercept = level + above - ((shift + mean) * coef).sum(1)
    return [(float(a), b) if m > 1 else None for a, b, m in zip(intercept, coef, n)]


class Series:
    """One series in time order: features and label by position, and the models of its folds."""

    def __init__(self, rows: pd.DataFrame, features: Sequence[str], label: str, time_col: str):
        rows = rows.sort_values(time_col, ignore_index=True)
        self.names, self.times = list(features), rows[time_col]
        self.x = rows[self.names].to_numpy(np.float64, na_value=np.nan)
        self.y = rows[label].to_numpy(np.float64, na_value=np.nan)
        self.complete = ~np.isnan(self.x).any(1)

    def latest(self) -> int | None:
        """Position of the last row with all features."""
        return int(np.flatnonzero(self.complete)[-1]) if self.complete.any() else None

    def pairs(self, start: int, stop: int, h: int) -> np.ndarray:
        """Origins in ``[start, stop - h)`` with all features there and a label ``h`` rows later."""
        i = np.arange(start, max(stop - h, start))
        return i[self.complete[i] & ~np.isnan(self.y[i + h])]

    def models(self, folds: Sequence[Fold], horizons: int, k: int | None) -> Iterator[tuple]:
        """For every fold and horizon: its number, the horizon, the fit (or None), training and test origins, predictions."""
        for fold, (end, start, stop) in enumerate(folds, start=1):
            for h in range(1, horizons + 1):
                train, test = self.pairs(0, end, h), self.pairs(start, stop, h)
                fit = fit_linear(self.x[train], self.y[train + h], self.names, k)
                yield fold, h, fit, train, test, fit[0] + self.x[test] @ fit[1] if fit else None


def _grouped(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str], time_col: str, extra: str, rows_of) -> DataFrame:
    held = df.select(*keys, *dict.fromkeys([time_col, *features, label]))
    schema = T.StructType([*(df.schema[k] for k in keys), *T.StructType.fromDDL(extra)])

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = [(*key, *r) for r in rows_of(Series(rows, features, label, time_col))]
        frame = pd.DataFrame(out, columns=schema.names)
        return frame.astype({c: "datetime64[us]" for c in frame if c.endswith("ts")})

    return held.groupBy(*keys).applyInPandas(run, schema)


def linear_models(
    df: DataFrame,
    features: Sequence[str],
    folds: Callable[[int], Sequence[Fold]],
    horizons: int,
    label: str = "price",
    k: int | None = None,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "ts",
) -> DataFrame:
    """Fit and test one model per series, fold and horizon; one row each, also without pairs.

    ``df`` holds every step of each series' regular grid; ``folds`` gives the folds of
    a series of that many rows. Returns ``keys`` and ``fold`` (from 1), ``horizon``,
    ``n_train``, ``n_test``, ``test_mse`` (NULL without a model or test pairs), ``intercept``,
    ``coef``, ``features`` (in order of rank, if ``k`` limits them), ``origin_ts`` (the latest row
    with all features), ``last_ts`` (the last row) and ``forecast`` (the model's from the origin). A model needs two
    training pairs; without them its columns are NULL.
    """
    def rows_of(s: Series) -> Iterator[tuple]:
        latest = s.latest()
        for fold, h, fit, train, test, predicted in s.models(folds(len(s.y)), horizons, k):
            mse = float(((predicted - s.y[test + h]) ** 2).mean()) if fit and len(test) else None
            intercept, coef, chosen = fit or (None, None, None)
            forecast = float(intercept + s.x[latest] @ coef) if fit and latest is not None else None
            yield (fold, h, len(train), len(test), mse, intercept, None if fit is None else coef.tolist(),
                   None if fit is None else [s.names[i] for i in chosen],
                   None if latest is None else s.times[latest], s.times.iloc[-1], forecast)

    return _grouped(df, features, label, keys, time_col,
                    "fold int, horizon int, n_train bigint, n_test bigint, test_mse double, intercept double, "
                    "coef array<double>, features array<string>, origin_ts timestamp_ntz, last_ts timestamp_ntz, forecast double", rows_of)


def linear_predictions(
    df: DataFrame,
    features: Sequence[str],
    folds: Callable[[int], Sequence[Fold]],
    horizons: int,
    label: str = "price",
    k: int | None = None,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "ts",
) -> DataFrame:
    """The prediction of every test pair by the model of its series, fold and horizon, beside the actual value.

    Returns ``keys``, ``fold``, ``horizon``, ``origin_ts``, ``ts`` (the label's time), ``prediction`` and
    ``actual``. Folds without a model give no rows.
    """
    def rows_of(s: Series) -> Iterator[tuple]:
        for fold, h, fit, _, test, predicted in s.models(folds(len(s.y)), horizons, k):
            if fit:
                yield from zip([fold] * len(test), [h] * len(test), s.times[test], s.times[test + h], predicted, s.y[test + h])

    return _grouped(df, features, label, keys, time_col,
                    "fold int, horizon int, origin_ts timestamp_ntz, ts timestamp_ntz, prediction double, actual double", rows_of)
