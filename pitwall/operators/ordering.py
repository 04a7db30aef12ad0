"""Exact global ranks and running totals without a single-partition window.

A global ``row_number`` or running sum over a whole table is one window
partition, i.e. one task.  Here the rows are first cut into ordered buckets
(every row of bucket ``b`` sorts before every row of bucket ``b + 1``);
per-bucket counts and sums form a table whose size is the number of
buckets, its prefix sums give each bucket's offset, and a window per bucket
finishes the job.  Ranks and totals are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a 64-bit hash as a bucket id that orders like the hash.

    Within one bucket every hash shares its sign bit, so signed comparison
    of the raw hash orders rows inside the bucket the same way.
    """
    return F.shiftrightunsigned(h, 64 - bits)


def unit_bucket(x: Column, buckets: int) -> Column:
    """Bucket a value in [0, 1] into ``buckets`` ordered ranges."""
    return F.least(F.floor(x * buckets), F.lit(buckets - 1)).cast("int")


def ordered_totals(df: DataFrame, bucket: Column, partition_by: Sequence[str], order_by: Sequence[Column],
                   sums: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Global 1-based rank and running sums in ``order_by`` within ``partition_by``.

    ``bucket`` must be monotone in ``order_by``.  Each running sum covers
    the current row and every row before it.
    """
    part = list(partition_by)
    framed = df.withColumn("_bucket", bucket)
    per_bucket = (framed.groupBy(*part, "_bucket")
                  .agg(F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{c}") for c in sums]))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *part, "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums])
    within = (Window.partitionBy(*part, "_bucket").orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = framed.join(F.broadcast(offsets), [*part, "_bucket"], "inner")
    out = out.withColumn(rank_col, (F.row_number().over(within) + F.col("_off_n")).cast("long"))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(within) + F.col(f"_off_{c}"))
    return out.drop("_bucket", "_off_n", *[f"_off_{c}" for c in sums])
