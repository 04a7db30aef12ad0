"""Retirement rules over the classification ``Status`` text.

Status is compared exactly: case, spaces and accents matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINISHED = "Finished"
LAPPED = "Lapped"
# Status values counted as a retirement or disqualification.
RETIRED_OR_DSQ = ("Retired", "Disqualified")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_finished(status: Column | str = "Status") -> Column:
    """Anything but ``Finished``; a null status counts as not finished."""
    return ~_col(status).eqNullSafe(FINISHED)


def not_classified(status: Column | str = "Status") -> Column:
    """Neither ``Finished`` nor ``Lapped``; null and older texts count."""
    return ~F.coalesce(_col(status).isin(FINISHED, LAPPED), F.lit(False))


def retired_or_dsq(status: Column | str = "Status") -> Column:
    """Exactly ``Retired`` or ``Disqualified``; null is false."""
    return F.coalesce(_col(status).isin(*RETIRED_OR_DSQ), F.lit(False))


_RULES = {
    "not_finished": not_finished,
    "not_classified": not_classified,
    "retired_or_dsq": retired_or_dsq,
}


def is_dnf(status: Column | str = "Status", rule: str = "not_finished") -> Column:
    """The named retirement rule applied to a status column."""
    return _RULES[rule](status)
