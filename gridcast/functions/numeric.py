"""Numeric cleaning as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as 'NaN' or 'inf' are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col) -> Column:
    """Missing is NULL, never NaN: NaN becomes NULL, other values pass."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_decimal(text) -> Column:
    """Read text as a finite decimal number, else NULL.

    The text must already be trimmed as the caller wants it. Infinite results
    (for example an exponent beyond the double range) become NULL too.
    """
    t = F.col(text) if isinstance(text, str) else text
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def trim_spaces(text) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(t)


def strip_quotes(text) -> Column:
    """Remove one pair of surrounding double quotes, if present."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r'^"(.*)"$', "$1")
