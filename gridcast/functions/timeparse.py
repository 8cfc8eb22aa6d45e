"""Parsing of export time text into zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first export time: d/m/yyyy H:MM with optional :SS (one- or two-digit day,
# month and hour).
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:([0-5]\d))?$"
# ISO time: yyyy-mm-dd HH:MM:SS.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_time(text) -> Column:
    """Parse trimmed time text, day first, else ISO, into TIMESTAMP_NTZ.

    Parts are extracted by pattern and assembled with ``try_make_timestamp_ntz``,
    so no session time zone is involved and impossible dates (31/02, month 13,
    hour 24, second 60) give NULL instead of an error.
    """
    t = F.col(text) if isinstance(text, str) else text
    t = F.regexp_replace(t, r"^ +| +$", "")
    p = DAY_FIRST_PATTERN
    sec = F.when(F.regexp_extract(t, p, 7) == "", F.lit(0)).otherwise(_part(t, p, 7))
    day_first = F.try_make_timestamp_ntz(
        _part(t, p, 3), _part(t, p, 2), _part(t, p, 1), _part(t, p, 4), _part(t, p, 5), sec
    )
    q = ISO_PATTERN
    iso = F.try_make_timestamp_ntz(
        _part(t, q, 1), _part(t, q, 2), _part(t, q, 3), _part(t, q, 4), _part(t, q, 5), _part(t, q, 6)
    )
    return F.when(t.rlike(p), day_first).when(t.rlike(q), iso)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a Python datetime, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
