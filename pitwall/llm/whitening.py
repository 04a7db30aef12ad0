"""Whitening of embeddings: uncorrelated components of variance one, by principal components.

The covariance is gathered by Spark, centred before anything is multiplied.
Its eigenvectors are found in two steps of different precision: a quick
single-precision solution, then a few rounds of the Ogita-Aishima correction,
which needs only matrix products, in extended precision.  Eigenvalues too
close to be told apart in a round are solved among themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.vectors import matrix, usable_vectors

CORRECTIONS = 30         # each about doubles the number of right digits; three to five are usual
COMPONENTS = 32


def refined_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = float(np.abs(a).max(initial=0.0))
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = np.asarray(a, np.longdouble) / size
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # else rounding, divided by a small gap, would turn two vectors towards each other
        values = np.diag(s) / (1 - np.diag(r))
        unsure = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        step = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ step
        if np.linalg.norm(step) < 1e-17 * len(a):
            break
        order = np.argsort(values, kind="stable")
        x, values = x[:, order], values[order]
        for near in np.split(np.arange(len(a)), np.flatnonzero(np.diff(values) > unsure) + 1):
            if len(near) > 1:  # seen from their own mean, close eigenvalues are far apart again
                own = x[:, near]
                within = own.T @ (a @ own - values[near].mean() * own)
                within = (within + within.T) / 2
                scale = np.abs(within).max()
                if scale:
                    x[:, near] = own @ np.linalg.eigh((within / scale).astype(np.float64))[1]
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), x[:, order].astype(np.float64)


class Whitening(NamedTuple):
    """A fitted transformation.  ``origin + shift`` is the mean; ``origin`` is whole, so that whole vectors lose no digit."""
    length: int
    rows: int
    sums: list
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray   # one column each, unit length
    variances: np.ndarray    # of each component, falling
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.origin) - self.shift) @ (self.components / np.sqrt(self.variances))


def _sums_of_products(vectors: DataFrame, length: int, transform, size: int) -> np.ndarray:
    """Sum of z z' over all rows, where z (``size`` entries) is ``transform`` of a row's vector."""

    def multiply(batches):
        total = np.zeros((size, size))
        for batch in batches:
            z = transform(matrix(batch.column(0), length))
            total += z.T @ z
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    sums = vectors.select("vector").mapInArrow(multiply, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["v"]
    return out


def fit(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the transformation from all rows of ``vectors`` (id, vector of ``length`` entries); None without rows.

    Components without variance can't be scaled to one and are left out, so
    fewer than asked for may remain.  Only matrices of length x length
    entries reach Spark's driver.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    whole = kind in ("bigint", "int", "smallint", "tinyint")

    def add(batches):
        total, rows = np.zeros(length, np.int64 if whole else np.float64), 0
        for batch in batches:
            total, rows = total + matrix(batch.column(0), length).sum(axis=0, dtype=total.dtype), rows + len(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(np.full(length, rows)), pa.array(total)], ["i", "n", "s"])

    found = (vectors.select("vector").mapInArrow(add, f"i long, n long, s {'long' if whole else 'double'}")
             .groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("i").collect())
    rows = found[0]["n"] if found else 0
    if not rows:
        return None
    sums = [r["s"] for r in found]
    origin = np.array([s // rows if whole else np.rint(s / rows) for s in sums], np.float64)
    shift = np.array([(s - int(o) * rows) / rows if whole else s / rows - o for s, o in zip(sums, origin)])
    covariance = _sums_of_products(vectors, length, lambda x: (x - origin) - shift, length) / rows
    variances, axes = refined_eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = min(components, int((variances > length * np.finfo(float).eps * total).sum()))
    return Whitening(length, rows, sums, origin, shift, axes[:, :kept], variances[:kept], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity, measured over all rows."""
    size = len(model.variances)
    # One more entry, always 1, adds up the means in the same pass.
    with_one = lambda x: np.column_stack([model.apply(x), np.ones(len(x))])
    sums = _sums_of_products(vectors, model.length, with_one, size + 1) / model.rows
    covariance = sums[:size, :size] - np.outer(sums[size, :size], sums[size, :size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with the column ``whitened``: the row's value on each component."""
    at = vectors.columns.index("vector")
    size = len(model.variances)

    def project(batches):
        for batch in batches:
            z = model.apply(matrix(batch.column(at), model.length))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1, dtype=np.int32) * size), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    return vectors.mapInArrow(project, vectors.select("*", F.array(F.lit(0.0)).alias("whitened")).schema)


def whitened_embeddings(spark, root: str) -> DataFrame:
    """Every embedding on the 32 components of largest variance, one row per embedding and component.

    Entries are taken in whole 64ths, counted from -1,000,000, which keeps
    counts, sums and each row's squared deviation exact.  Embeddings that are
    null, hold null or non-finite entries, or are not as long as most are
    left out; repeated rows each count.  A deviation beyond the range of a
    long is null.  Without embeddings the result is empty.
    """
    usable, length = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    vectors = usable.select("id", F.transform("vector", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("vector"))
    model = fit(vectors, length) if length else None
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    n = F.lit(model.rows).cast("long")
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return (whiten(vectors.withColumn("deviation", deviation), model)
            .select(F.col("id").cast("long").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error")))
