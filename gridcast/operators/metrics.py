"""Forecast error metrics, model leaderboards and winner selection.

Predictions are lined up with actuals by key (series and time), never by
position. All metrics are one grouped aggregation with map-side partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.names import name_region
from gridcast.operators.resample import bucket_start

GROUP = ("model", "dataset_id", "horizon")


def attach_actuals(
    predictions: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "ts",
    actual_col: str = "actual",
) -> DataFrame:
    """Each prediction with the non-NULL actual of its series and time; others are dropped."""
    a = actuals.where(F.col(actual_col).isNotNull()).select(*keys, time_col, actual_col)
    return predictions.join(a, [*keys, time_col], "inner")


def _err(p: str, a: str) -> Column:
    return F.col(p) - F.col(a)


def error_metrics(
    joined: DataFrame,
    group: Sequence[str] = GROUP,
    pred_col: str = "prediction",
    actual_col: str = "actual",
) -> DataFrame:
    """n, MSE, RMSE, MAE and mean absolute percentage error per group.

    The percentage error skips zero actuals (counted in ``n_zero``) and is NULL
    when every actual is zero.
    """
    both = joined.where(F.col(pred_col).isNotNull() & F.col(actual_col).isNotNull())
    e = _err(pred_col, actual_col)
    a = F.col(actual_col)
    agg = both.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.count(F.when(a == 0, F.lit(1))).alias("n_zero"),
        F.avg(F.when(a != 0, F.lit(100.0) * F.abs(e) / F.abs(a))).alias("rel_error"),
    )
    return agg.withColumn("rmse", F.sqrt("mse")).withColumn("n", F.col("n").cast("long")).withColumn(
        "n_zero", F.col("n_zero").cast("long"))


def error_report(metrics: DataFrame, group: Sequence[str] = GROUP, digits: int = 3) -> DataFrame:
    """MSE and relative error rounded half to even to ``digits`` places.

    Values are first rounded to 9 places, so floating-point noise in the sums
    cannot move an exact tie (such as 0.0625) to either side.
    """
    def r(c):
        return F.bround(F.bround(c, 9), digits)

    return metrics.select(*group, r("mse").alias("mse"), r("rel_error").alias("rel_error"))


def leaderboard(metrics: DataFrame, keys: Sequence[str] = ("model", "dataset_id")) -> DataFrame:
    """Unweighted mean of the per-horizon MSEs per model and series, and its square root."""
    agg = metrics.where(F.col("mse").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_horizons"), F.avg("mse").alias("mean_mse"))
    return agg.withColumn("rmse", F.sqrt("mean_mse"))


def winners(board: DataFrame, model_order: Sequence[str], series: Sequence[str] = ("dataset_id",),
            digits: int = 9) -> DataFrame:
    """Per series, the model with the lowest mean MSE; ties go to the earlier model in ``model_order``.

    Mean MSEs are compared rounded to ``digits`` places, so equal errors summed
    in a different order still tie.
    """
    order = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    return board.where(F.col("mean_mse").isNotNull()).groupBy(*series).agg(
        F.min_by("model", F.struct(F.bround("mean_mse", digits), order)).alias("model"))


def best_forecast(
    board: DataFrame,
    forecasts: DataFrame,
    model_order: Sequence[str],
    series: Sequence[str] = ("dataset_id",),
) -> DataFrame:
    """The winning model's forecast rows per series.

    The winners table holds one row per series, so the semi-join to the
    forecasts is a small lookup.
    """
    return forecasts.join(winners(board, model_order, series), [*series, "model"], "left_semi")


def published_scores(entries: DataFrame, batches: DataFrame, datasets: DataFrame, hourly: DataFrame, signal: str = "price",
                     bounds: tuple[str, str] = ("price_lower", "price_upper"), kind: str = "electricity") -> DataFrame:
    """Score published forecasts against the hourly prices of every dataset of ``kind`` in the same region, by lead time.

    ``entries`` are the accepted records of upload batches, one row per signal. A
    record's bounds are those it states itself; a forecast without both is not counted
    in ``n_bounded``. The lead time is the number of hours from the one in which the
    batch was submitted to the forecast one.
    """
    named = [F.max(F.when(F.col("signal") == s, F.col("value"))).alias(c) for s, c in zip((signal, *bounds), ("forecast", "_low", "_high"))]
    forecasts = entries.where(F.col("target_dataset_id").isNotNull()).groupBy("batch_id", "record_no", "target_dataset_id", "t").agg(
        *named).where(F.col("forecast").isNotNull())
    region = datasets.select("dataset_id", "kind", name_region("name").alias("region"))
    forecasts = (forecasts.join(batches.select("batch_id", "submitted_ts"), "batch_id")
                 .join(region.select(F.col("dataset_id").alias("target_dataset_id"), "region"), "target_dataset_id")
                 .join(region.where(F.col("kind") == kind).select("dataset_id", "region"), "region")
                 .withColumn("hour", bucket_start("t")))
    scored = forecasts.join(hourly.where(F.col("price").isNotNull()).select("dataset_id", "hour", "price"), ["dataset_id", "hour"])
    bounded = F.col("_low").isNotNull() & F.col("_high").isNotNull()
    return scored.groupBy("target_dataset_id", "dataset_id", F.timestamp_diff(
        "HOUR", bucket_start("submitted_ts"), F.col("hour")).cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("forecast") - F.col("price"), 2)).alias("mse"),
        F.count_if(bounded).alias("n_bounded"), F.count_if(F.col("price").between(F.col("_low"), F.col("_high"))).alias("n_inside"))
