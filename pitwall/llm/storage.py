"""Intermediate results on the cluster's shared folder, and joins that check a side's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import shared_root

# An id table of at most this many rows (16 MB) is sent to every executor.
BROADCAST_IDS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a reliable checkpoint; lost executors don't lose it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_IDS) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
