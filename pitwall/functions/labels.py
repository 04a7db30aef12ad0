"""Display values: colours, placeholders, signed labels, bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the two venues of a freight leg.
SEGMENT_ARROW = " → "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_hex(c: Column | str) -> Column:
    """Prefix ``#`` to a colour that lacks it; null stays null, case is kept."""
    c = _col(c)
    return F.when(c.startswith("#"), c).otherwise(F.concat(F.lit("#"), c))


def default_if_blank(c: Column | str, default: str) -> Column:
    """Replace null, the text ``None`` or white space only with ``default``."""
    c = _col(c)
    blank = c.isNull() | (c == F.lit("None")) | c.rlike(r"^\s*$")
    return F.when(blank, F.lit(default)).otherwise(c)


def position_delta(grid: Column | str, finish: Column | str, absolute: bool = False) -> Column:
    """Places gained: grid minus finish (positive is a gain)."""
    delta = _col(grid) - _col(finish)
    return F.abs(delta) if absolute else delta


def segment_label(event_from: Column | str, event_to: Column | str) -> Column:
    """``from → to``; null when either venue is null."""
    return F.concat(_col(event_from), F.lit(SEGMENT_ARROW), _col(event_to))


def severity_band(count: Column | str) -> Column:
    """DNF count band: low up to 2, medium up to 5, high above."""
    c = _col(count)
    return F.when(c <= 2, "low").when(c <= 5, "medium").when(c > 5, "high")


def signed_label(delta: Column | str, missing: str = "") -> Column:
    """Integer text of a delta truncated toward zero, ``+`` only when delta > 0."""
    d = _col(delta)
    text = d.cast("long").cast("string")
    return (F.when(d.isNull(), F.lit(missing))
             .when(d > 0, F.concat(F.lit("+"), text))
             .otherwise(text))


def pit_duration(pit_in: Column | str = "PitInTime", pit_out: Column | str = "PitOutTime") -> Column:
    """Seconds in the pit lane: exit time minus entry time; null when either is missing."""
    return _col(pit_out) - _col(pit_in)
