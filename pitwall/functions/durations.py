"""Durations: nanosecond integers and timedelta text to seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timedelta text as written by the timing feed, e.g. "0 days 00:01:15.096000".
DURATION_TEXT_PATTERN = r"^(\d+) days (\d{1,2}):(\d{2}):(\d{2}(?:\.\d{1,9})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nanos_to_seconds(c: Column | str) -> Column:
    """int64 nanoseconds to fractional seconds; null stays null."""
    return _col(c).cast("double") / F.lit(1e9)


def duration_text_seconds(c: Column | str) -> Column:
    """``D days HH:MM:SS.ffffff`` text to seconds as DOUBLE.

    The parts are summed as an exact decimal and converted once, so the
    result is the double nearest to the written duration.  Null, empty,
    ``NaT`` and any text that does not match the pattern give null.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DURATION_TEXT_PATTERN, i)

    total = (part(1).cast("decimal(20,0)") * 86400
             + part(2).cast("decimal(20,0)") * 3600
             + part(3).cast("decimal(20,0)") * 60
             + part(4).cast("decimal(20,9)"))
    return F.when(c.rlike(DURATION_TEXT_PATTERN), total.cast("double"))
