"""Scans of the raw tables, with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.schemas import TABLES

#: Rows that one task groups: some 700 bytes of memory each, while their hourly means are taken.
TASK_ROWS = 500_000


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def dealt(df: DataFrame, *columns: str, tasks: int = 0) -> DataFrame:
    """The rows dealt by ``columns`` to as many tasks as the session has shuffle partitions, or to ``tasks``, if these are more.

    Left to itself, Spark joins partitions up to a compressed size that takes over ten
    times as much memory once the rows are sorted and grouped.
    """
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *columns)


def tasks_needed(events: DataFrame) -> int:
    """Tasks that group ``events`` with at most about ``TASK_ROWS`` rows each.

    The session's number of shuffle partitions is fixed, so a task's memory would grow
    with the feed. Counting a stored table reads little more than its file footers.
    """
    return events.count() // TASK_ROWS + 1


def distinct_events(events: DataFrame, key: str = "event_id", near: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """One row per event id.

    Repeated rows of an event are exact copies, so any copy serves. The rows are
    dealt by event id, which spreads a hot dataset evenly over the tasks, or by the
    columns ``near``, if later steps group by these; ``within`` then names columns,
    ``near`` among them, that copies share. They are dealt before repeats are looked
    for: text columns make Spark sort the rows for that, and a task's share of the
    shuffle is much smaller than its share of a well compressed file.
    """
    return dealt(events, *(near or [key]), tasks=tasks_needed(events)).dropDuplicates([key, *within])
