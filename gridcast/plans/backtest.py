"""Per-series, per-horizon backtests of price models.

A pair is an origin hour and the label ``h`` hours later. ``labelled_pairs`` makes all
pairs in one sorted window per series, for statistics over pairs. Models are fitted
and tested series by series (``gridcast.models.linear``), so a backtest reads the
hourly table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import HORIZONS
from gridcast.models.linear import Fold, linear_models, linear_predictions
from gridcast.operators.splits import split_bounds, with_future


def last_part(n: int) -> list[Fold]:
    """One fold: fit on the first 95 % of the hours before the last two, test on the rest of them but one."""
    b = (n - 2) * 19 // 20
    return [(b, b + 1, n - 2)]


def successive_periods(n: int, periods: int = 5, gap: int = 24) -> list[Fold]:
    """Test on each of ``periods`` equal periods after the first, training on all hours that end ``gap`` before it."""
    cuts = [k * n // (periods + 1) for k in range(1, periods + 2)]
    return [(start - gap, start, stop) for start, stop in zip(cuts, cuts[1:])]


def labelled_pairs(
    features: DataFrame,
    value_cols,
    label_col: str = "price",
    horizons: int = HORIZONS,
    keys=("dataset_id",),
    time_col: str = "ts",
) -> DataFrame:
    """Origin rows with ``horizon``, ``label`` and a ``pair`` tag ('fit', 'test' or NULL).

    ``value_cols`` are the origin columns to keep. Positions and lengths come
    from the regular grid (``position``, ``n_rows``).
    """
    d = with_future(features.select(*keys, time_col, "position", "n_rows", *dict.fromkeys([*value_cols, label_col])),
                    label_col, keys, time_col, horizons, "_future")
    d = d.select(*keys, time_col, "position", "n_rows", *value_cols,
                 F.posexplode("_future").alias("_h", "label"))
    d = d.withColumn("horizon", (F.col("_h") + 1).cast("int")).drop("_h").withColumns(split_bounds("n_rows"))
    pos, h = F.col("position"), F.col("horizon")
    tag = F.when(pos + h < F.col("_b"), F.lit("fit")).when(
        (pos >= F.col("_b") + 1) & (pos + h < F.col("_m")), F.lit("test")
    )
    return d.withColumn("pair", tag).drop("_m", "_a", "_b")


def price_horizon_slice(features: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """How well this hour's price predicts the price ``h`` hours later: a line and its test error per series and horizon."""
    m = linear_models(features, ["price"], last_part, horizons)
    return m.select("dataset_id", "horizon", "n_train", "n_test", "intercept", F.col("coef")[0].alias("slope"), "test_mse")


def spike_test(features: DataFrame, feature_cols, k: int | None = None, share: float = 0.95, horizons: int = HORIZONS) -> DataFrame:
    """How well the linear forecasts foresee price spikes, per series and horizon.

    A spike is a price above its series' ``share`` percentile over the fitting hours, so
    test prices never move the threshold. Counts of spikes, of hours foreseen as spikes
    and of both, and the mean squared error in spike hours and in all others.
    """
    d = features.withColumns(split_bounds("n_rows"))
    threshold = d.where(F.col("position") < F.col("_b")).groupBy("dataset_id").agg(F.percentile("price", share).alias("threshold"))
    scored = linear_predictions(features, feature_cols, last_part, horizons, k=k).join(threshold, "dataset_id")
    spike, foreseen = F.col("actual") > F.col("threshold"), F.col("prediction") > F.col("threshold")
    error = F.pow(F.col("prediction") - F.col("actual"), 2)
    return scored.groupBy("dataset_id", "horizon", "threshold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(spike).alias("n_spikes"), F.count_if(foreseen).alias("n_foreseen"),
        F.count_if(spike & foreseen).alias("n_hits"), F.avg(F.when(spike, error)).alias("spike_mse"),
        F.avg(F.when(~spike, error)).alias("calm_mse"))


def latest_complete(features: DataFrame, feature_cols) -> DataFrame:
    """Each series' latest row with every feature present (its forecast origin)."""
    cond = F.lit(True)
    for c in feature_cols:
        cond = cond & F.col(c).isNotNull()
    latest = features.where(cond).groupBy("dataset_id").agg(
        F.max_by(F.struct("ts", *feature_cols), F.col("ts")).alias("r"))
    return latest.select("dataset_id", "r.*")
