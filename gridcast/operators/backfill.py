"""Filling the hours a feed lacks from another source, value by value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.names import name_region
from gridcast.operators.resample import bucket_means, signal_avg


def export_hours(lines: DataFrame, datasets: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Hourly means of parsed export lines (``region``, ``ts`` and the signals) for every dataset of the same region.

    Lines without a time are left out. Repeated lines count each time.
    """
    per_ts = signal_avg(lines.where(F.col("ts").isNotNull()), list(signals), keys=("region",), count_col=None, dedupe=False)
    hourly = bucket_means(per_ts, list(signals), keys=("region",))
    return hourly.join(datasets.select("dataset_id", name_region("name").alias("region")), "region").drop("region")


def filled_from(feed: DataFrame, other: DataFrame, sources: Mapping[str, str], key: Sequence[str] = ("dataset_id", "hour"),
                names: tuple[str, str] = ("feed", "export")) -> DataFrame:
    """Every key of either table with the feed's values, and the other's only where the feed has none.

    ``sources`` maps each value column to the column that says where its value comes from.
    """
    both = feed.select(*key, *sources).join(other.select(*key, *[F.col(c).alias(f"_{c}") for c in sources]), list(key), "full_outer")
    out = []
    for c, source in sources.items():
        out += [F.coalesce(c, f"_{c}").alias(c), F.when(F.col(c).isNotNull(), names[0]).when(F.col(f"_{c}").isNotNull(), names[1]).alias(source)]
    return both.select(*key, *out)
