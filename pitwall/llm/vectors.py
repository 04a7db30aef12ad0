"""Vector columns: which rows can be used, and their Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is there and whose entries are all there and finite."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return vector.isNotNull() & F.coalesce(sound, F.lit(False))


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """(id, vector) of the rows with a finite vector, and the vectors' length.

    Vectors can only be compared when they are equally long, so rows of
    another length than the commonest (of equally common ones, the longest)
    are left out.  The length is 0 when no row is left.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_finite(F.col("vector")))
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = commonest["length"] if commonest else 0
    return rows.where(F.size("vector") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column whose lists all have ``length`` entries, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
