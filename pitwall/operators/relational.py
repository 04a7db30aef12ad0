"""Generic relational helpers shared by the racing operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
           rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` within each partition in the given order."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition, numbered in ``rank_col``.

    The ``row_number() <= k`` filter is planned as a group limit, so each
    task keeps only its local top ``k`` per partition key before the
    shuffle and a large partition never travels whole.
    """
    return ranked(df, partition_by, order_by, rank_col).where(F.col(rank_col) <= k)


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` so following groupings and windows on them share one exchange.

    Use it where every later grouping key starts with ``keys`` and each key
    holds a bounded number of rows (one driver's starts in a season, say),
    so skipping the map-side combine costs nothing and saves a shuffle.
    """
    return df.repartition(*keys)


def nulls_last_key(c: str) -> list[Column]:
    """Sort-key parts that order a column ascending with nulls last."""
    return [F.col(c).isNull(), F.col(c)]


def order_key(*parts: Column) -> Column:
    """A struct usable as the ordering argument of ``min_by`` / ``max_by``."""
    return F.struct(*[p.alias(f"_k{i}") for i, p in enumerate(parts)])


def result_row_order() -> Column:
    """Row order of classification rows: round, Position (nulls last), DriverId."""
    return order_key(F.col("round"), F.col("Position").isNull(),
                     F.coalesce(F.col("Position"), F.lit(0)), F.col("DriverId"))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the listed columns."""
    return df.dropna(subset=list(cols))


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Audit rows where any of the listed columns is missing."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def slice_by(df: DataFrame, **keys) -> DataFrame:
    """Filter on column equality for each keyword given a non-None value."""
    for name, value in keys.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Fill nulls of the listed columns with a constant."""
    return df.fillna(value, subset=list(cols))


def union_rounds(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates and null-filling absent columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def densify(df: DataFrame, partition_by: Sequence[str], row_keys: Sequence[str], col_keys: Sequence[str],
            fill: dict | None = None) -> DataFrame:
    """Every (row key, column key) pair within each partition, with the frame's values joined on.

    The frame is the partition's distinct row keys equi-joined on the
    partition columns to its distinct column keys, so its size is rows x
    columns per partition (the matrix itself); missing cells are null or
    take ``fill``.
    """
    part = list(partition_by)
    if not part:
        raise ValueError("densify needs partition columns; a whole-table product is not supported")
    rows = df.select(*part, *row_keys).distinct()
    cols = df.select(*part, *col_keys).distinct()
    frame = rows.join(cols, part, "inner")
    out = frame.join(df, [*part, *row_keys, *col_keys], "left")
    return out.fillna(fill) if fill else out


def sql_with(*views: tuple[str, str], body: str) -> str:
    """Compose a SQL statement from named ``WITH`` views and a final query."""
    if not views:
        return body
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views) + "\n" + body
