"""Per-series window operators: differences, shifts and row positions.

Every window here is partitioned by the series keys, so a task holds one
series' grid rows (bounded by the time span and step), never the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import shared_root


def _series_window(keys: Sequence[str], time_col: str):
    return Window.partitionBy(*keys).orderBy(time_col)


def add_diffs(
    df: DataFrame,
    cols: Sequence[str] | Mapping[str, str],
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "hour",
    period: int = 1,
) -> DataFrame:
    """Add ``d_<c>``: the value minus the value ``period`` rows earlier.

    A negative period compares with a later row. On a gap-free grid one row is
    one step, so the diff is NULL on the first ``period`` rows, and wherever
    either value is NULL. ``cols`` may map source columns to output names.
    """
    names = dict(cols) if isinstance(cols, Mapping) else {c: f"d_{c}" for c in cols}
    w = _series_window(keys, time_col)
    other = (lambda c: F.lag(c, period).over(w)) if period >= 0 else (lambda c: F.lead(c, -period).over(w))
    return df.withColumns({out: F.col(c) - other(c) for c, out in names.items()})


def time_shift(
    df: DataFrame,
    cols: Sequence[str],
    n: int,
    fill=None,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "hour",
    suffix: str = "",
) -> DataFrame:
    """Move columns ``n`` rows earlier (the value of row ``i + n`` lands on row ``i``).

    Only the ``n`` rows left empty at the end of each series take ``fill``;
    NULLs already in the data stay NULL. A negative ``n`` moves rows later.
    """
    w = _series_window(keys, time_col)
    if n >= 0:
        shifted = {c + suffix: F.lead(c, n, fill).over(w) for c in cols}
    else:
        shifted = {c + suffix: F.lag(c, -n, fill).over(w) for c in cols}
    return df.withColumns(shifted)


def row_position(
    df: DataFrame,
    keys: Sequence[str] = ("dataset_id",),
    time_col: str = "ts",
    tie_col: str | None = None,
    out_col: str = "position",
    count_col: str | None = "n_rows",
) -> DataFrame:
    """0-based position of each row in time order within its series, and the row count.

    With keys, a window per series does it. Without keys a single ordered window
    would run in one task, so positions come from per-day counts instead: count
    rows per day (a small table), take the running sum of earlier days, and add
    the row number within the day.
    """
    order = [time_col] + ([tie_col] if tie_col else [])
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn(out_col, F.row_number().over(w) - 1)
        if count_col:
            out = out.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        return out
    day = F.to_date(time_col)
    counts = df.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_day",
        (F.sum("_cnt").over(Window.orderBy("_day")) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy(day).orderBy(*order)
    out = df.withColumn("_day", day).join(offsets, "_day").withColumn(
        out_col, F.col("_offset") + F.row_number().over(within) - 1
    )
    if count_col:
        out = out.withColumn(count_col, F.col("_total"))
    return out.drop("_day", "_offset", "_total")


def global_position(df: DataFrame, order_cols: Sequence[str], out_col: str = "position") -> DataFrame:
    """0-based position of every row in a total order, without a single-task sort.

    The rows are sorted into ranges, a task each, and written to the checkpoint
    folder, so that a recomputed task cannot shift a range. A row's position is its
    place in its range after the count of all earlier ranges: one line per task.
    """
    shared_root(df.sparkSession)
    # The upper bits of the id are the task's number, the lower 33 the row's place there.
    rows = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn(
        "_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return rows.join(F.broadcast(before), part == F.col("_part")).withColumn(
        out_col, F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).drop("_id", "_part", "_before")
