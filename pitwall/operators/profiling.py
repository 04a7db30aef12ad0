"""Data-quality profiling of the stored tables.

Each profile is a handful of global aggregations per table.  All of them
combine partially on the executors, so a table is scanned once per profile
and only per-column summaries travel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import round_half_even
from pitwall.operators.ordering import ordered_totals
from pitwall.operators.relational import top_k

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.ByteType, T.FloatType)
TEXT_TYPES = (T.StringType, T.BooleanType)
QUARTILES = (("25%", 0.25), ("50%", 0.5), ("75%", 0.75))
# Ordered buckets per column used to rank its distinct values.
QUANTILE_BUCKETS = 64


def quantile_bounds(value: str, buckets: int = QUANTILE_BUCKETS):
    """Aggregates giving the cut points (``_b``) and count (``_n``) that :func:`exact_quantiles` needs."""
    cuts = [i / buckets for i in range(1, buckets)]
    return [F.percentile_approx(value, cuts, 10 * buckets).alias("_b"), F.count(value).alias("_n")]


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    bounds: DataFrame | None = None, buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Exact quantiles (linear interpolation at rank (n - 1) x p) of ``value`` per ``key``.

    No task holds a key's values: distinct values are counted with a
    map-side combine, cut into ordered buckets at approximate-quantile
    boundaries (so buckets are balanced), ranked with per-bucket offsets,
    and the values at the two ranks around each target come out of one
    conditional aggregation.  ``bounds`` (``key``, ``_b``, ``_n`` from
    :func:`quantile_bounds`) may come from an aggregation the caller runs
    anyway.  Returns the keys and ``q`` (one entry per p).
    """
    keys = list(keys)
    vc = (long.where(F.col(value).isNotNull()).groupBy(*keys, value)
          .agg(F.count(F.lit(1)).alias("_c")))
    if bounds is None:
        bounds = long.groupBy(*keys).agg(*quantile_bounds(value, buckets))
    framed = vc.join(F.broadcast(bounds.select(*keys, "_b", "_n")), keys, "inner")
    bucket = F.aggregate("_b", F.lit(0), lambda acc, b: acc + F.when(F.col(value) > b, 1).otherwise(0))
    ranked_values = ordered_totals(framed, bucket, keys, [F.asc(value)], sums=["_c"])
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        aggs.append(F.min(F.when(F.col("cum__c") > F.floor(h), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("cum__c") > F.ceil(h), F.col(value))).alias(f"_hi{i}"))
    at = ranked_values.groupBy(*keys).agg(F.first("_n").alias("_n"), *aggs)
    qs = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        qs.append(lo + (h - F.floor(h)) * (hi - lo))
    return at.select(*keys, F.array(*qs).alias("q"))


def missing_report(tables: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """Per table, the ``k`` columns with the highest share of nulls.

    ``missing_pct`` is ``100 x nulls / rows`` at 2 decimals (halves to
    even); ties go to the column name.  Empty tables give no rows.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        long = counts.unpivot(["_rows"], df.columns, "column_name", "missing_count")
        parts.append(long.where(F.col("_rows") > 0)
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("missing_count").cast("long").alias("missing_count"),
                             round_half_even(F.lit(100.0) * F.col("missing_count") / F.col("_rows"))
                             .alias("missing_pct")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return (top_k(report, ["table_name"], [F.desc("missing_pct"), F.asc("column_name")], k)
            .select("table_name", "column_name", "missing_count", "missing_pct", "rank"))


def _numeric_long(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("x"))
                                for c in cols]))
    return df.select(F.lit(name).alias("table_name"), pairs.alias("_p")).select("table_name", "_p.*")


def _text_long(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
                                for c in cols]))
    return df.select(F.lit(name).alias("table_name"), pairs.alias("_p")).select("table_name", "_p.*")


KEYS = ["table_name", "column_name"]


def _every_column(spark, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per (table, column), so that columns of empty tables are reported too."""
    return spark.createDataFrame(columns, "table_name string, column_name string")


def _numeric_stats(long: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Moments and exact quartiles per (table, column) over a long (table, column, x) form.

    Every column of every table is its own group, summarised in parallel by
    partial aggregations; quartiles come from :func:`exact_quantiles`, which
    never holds a column's values in one task.
    """
    moments = (long.groupBy(*KEYS)
               .agg(F.count("x").cast("double").alias("n"), F.avg("x").alias("mean"),
                    F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max")))
    quartiles = exact_quantiles(long, KEYS, "x", [q for _, q in QUARTILES])
    per_col = (_every_column(long.sparkSession, columns).join(moments, KEYS, "left").join(quartiles, KEYS, "left")
               .withColumn("n", F.coalesce("n", F.lit(0.0))))
    stats = [("count", F.col("n")), ("mean", F.col("mean")), ("std", F.when(F.col("n") >= 2, F.col("std"))),
             ("min", F.col("min"))]
    stats += [(label, F.col("q")[j]) for j, (label, _) in enumerate(QUARTILES)]
    stats += [("max", F.col("max"))]
    cells = F.array(*[F.struct(F.lit(s).alias("stat"), v.cast("double").alias("value")) for s, v in stats])
    return (per_col.select(*KEYS, F.explode(cells).alias("_c"))
            .select(*KEYS, "_c.stat", "_c.value", F.lit(None).cast("string").alias("text_value")))


def _text_stats(long: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per (table, text column).

    Two aggregations: value counts, then per column the value with the
    highest count (ties to the smallest value, via ``min_by`` on
    (-count, value)).  Nulls keep a group of their own, so a column with no
    values still gives its row, with no join.
    """
    counts = long.groupBy(*KEYS, "v").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("v").isNotNull()
    per_col = (counts.groupBy(*KEYS)
               .agg(F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("count"),
                    F.count_if(present).alias("unique"),
                    F.min_by(F.when(present, F.col("v")),
                             F.when(present, F.struct((-F.col("n")).alias("_neg"), F.col("v")))).alias("top"),
                    F.max(F.when(present, F.col("n"))).alias("freq")))
    per_col = (_every_column(long.sparkSession, columns).join(per_col, KEYS, "left")
               .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("count", "unique")}))
    cells = F.array(
        F.struct(F.lit("count").alias("stat"), F.col("count").cast("double").alias("value"),
                 F.lit(None).cast("string").alias("text_value")),
        F.struct(F.lit("unique").alias("stat"), F.col("unique").cast("double").alias("value"),
                 F.lit(None).cast("string").alias("text_value")),
        F.struct(F.lit("top").alias("stat"), F.lit(None).cast("double").alias("value"),
                 F.col("top").alias("text_value")),
        F.struct(F.lit("freq").alias("stat"), F.col("freq").cast("double").alias("value"),
                 F.lit(None).cast("string").alias("text_value")))
    return (per_col.select(*KEYS, F.explode(cells).alias("_c"))
            .select(*KEYS, "_c.stat", "_c.value", "_c.text_value"))


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_tables(tables: Mapping[str, DataFrame], with_text: set[str] = frozenset()) -> DataFrame:
    """Long-form summary statistics of several tables at once.

    Numeric columns get count, mean, sample std, min, exact linear-interpolated
    quartiles and max; tables named in ``with_text`` also get count, unique,
    top (ties to the smallest value) and freq for text and boolean columns.
    All tables share one long form per statistic family, so each family is
    one set of aggregations whatever the number of tables.
    """
    numeric, text, numeric_names, text_names = [], [], [], []
    for name, df in tables.items():
        fields = df.schema.fields
        num_cols = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
        txt_cols = [f.name for f in fields if isinstance(f.dataType, TEXT_TYPES)]
        if num_cols:
            numeric.append(_numeric_long(name, df, num_cols))
            numeric_names += [(name, c) for c in num_cols]
        if name in with_text and txt_cols:
            text.append(_text_long(name, df, txt_cols))
            text_names += [(name, c) for c in txt_cols]
    parts = []
    if numeric:
        parts.append(_numeric_stats(_union(numeric), numeric_names))
    if text:
        parts.append(_text_stats(_union(text), text_names))
    return _union(parts)


def describe_table(name: str, df: DataFrame, include_text: bool = False) -> DataFrame | None:
    """Summary statistics of one table (see :func:`describe_tables`)."""
    return describe_tables({name: df}, {name} if include_text else set())


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    One aggregation computes the co-moments of each unordered pair; a pair
    with fewer than two complete rows or a constant column gives null.  The
    diagonal is 1 whenever it is defined.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{i}"),
                 F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}")]
    one = df.agg(*aggs)
    cells = []
    for i, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{p}{i}") for p in ("n", "sxy", "sxx", "syy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        corr = F.when(defined, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
        for ca, cb in {(a, b), (b, a)}:
            cells.append(F.struct(F.lit(ca).alias("col_a"), F.lit(cb).alias("col_b"),
                                  corr.alias("corr"), n.cast("long").alias("n")))
    return one.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
