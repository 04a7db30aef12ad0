"""Column expressions used across the library.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_text_seconds, nanos_to_seconds
from pitwall.functions.geo import haversine_km, round_half_even, with_co2
from pitwall.functions.labels import (
    default_if_blank,
    normalize_hex,
    pit_duration,
    position_delta,
    segment_label,
    severity_band,
    signed_label,
)
from pitwall.functions.status import is_dnf, not_classified, not_finished, retired_or_dsq


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; every other value, null included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def to_int(c: Column | str) -> Column:
    """An integral float column as INT, with NaN and null giving null."""
    return nan_to_null(c).cast("int")


__all__ = [
    "default_if_blank",
    "duration_text_seconds",
    "haversine_km",
    "is_dnf",
    "nan_to_null",
    "nanos_to_seconds",
    "normalize_hex",
    "not_classified",
    "not_finished",
    "pit_duration",
    "position_delta",
    "retired_or_dsq",
    "round_half_even",
    "segment_label",
    "severity_band",
    "signed_label",
    "to_int",
    "with_co2",
]
