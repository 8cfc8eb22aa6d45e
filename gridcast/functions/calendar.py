"""Calendar parts of a timestamp, as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts) -> dict[str, Column]:
    """year, month, day, dayofweek (Monday 0), dayofyear, is_quarter_end and hour.

    ``weekday`` already counts Monday as 0. A quarter ends on the last day of
    March, June, September and December.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "dayofweek": F.weekday(t),
        "dayofyear": F.dayofyear(t),
        "is_quarter_end": (F.month(t) % 3 == 0) & (F.to_date(t) == F.last_day(t)),
        "hour": F.hour(t),
    }
