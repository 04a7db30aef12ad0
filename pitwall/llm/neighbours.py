"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are turned by pseudo-rotations (sign flips and Hadamard transforms)
and fall into the cell of the signed axis they lie closest to; several such
tables are kept.  A query looks into every cell whose axis lies close enough
to it, in any table, and the candidates found there are ranked by their exact
inner products.

How close is close enough is measured, not guessed: for a bounded sample of
queries the true neighbours are searched for among all rows, and the limit is
set so that the wanted share of them would have been found.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import small_side, stored
from pitwall.llm.vectors import matrix, usable_vectors

TABLES = 4
CELL_ROWS = 2_000        # a further rotation joins the cells' keys when cells would hold more rows on average
BLOCK_ROWS = 20_000      # a cell with more candidates or queries is dealt out in blocks of about this many
SAMPLE_QUERIES = 256     # queries whose true neighbours set the limit
RECALL = 0.95            # share of the sample's true neighbours that must be within reach
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths; rows have a power of two entries."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / math.sqrt(n)


class Index(NamedTuple):
    """The rotations' signs, (tables, rotations per key, 3, width), and the length of the longest vector."""
    signs: np.ndarray
    longest: float

    @property
    def cells(self) -> int:
        """Cells of one table."""
        return (2 * self.signs.shape[3]) ** self.signs.shape[1]

    def _axes(self, x: np.ndarray) -> np.ndarray:
        """Closeness of each row to every signed axis: (rows, tables, rotations, 2 x width)."""
        tables, rotations, _, width = self.signs.shape
        out = np.empty((len(x), tables, rotations, 2 * width), np.float32)
        for t in range(tables):
            for r in range(rotations):
                turned = reduce(lambda y, flips: hadamard(y * flips), self.signs[t, r], x)
                out[:, t, r, :width], out[:, t, r, width:] = turned, -turned
        return out

    def _padded(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        x = np.zeros((len(vectors), self.signs.shape[3]), np.float32)
        x[:, :vectors.shape[1]], x[:, vectors.shape[1]] = vectors, extra
        return x

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each candidate in each table.

        One more entry brings all candidates to the same length, so that the
        largest inner product is also the smallest angle.
        """
        x = vectors / self.longest
        best = self._axes(self._padded(x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1))))).argmax(axis=3)
        return reduce(lambda key, axis: key * (2 * self.signs.shape[3]) + axis, np.moveaxis(best, 2, 0))

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """How close each query lies to every cell: (rows, tables, cells)."""
        x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        axes = self._axes(self._padded(x, 0))
        return reduce(lambda sums, more: (sums[..., None] + more[:, :, None]).reshape(*sums.shape[:2], -1), np.moveaxis(axes, 2, 0))


def build_index(rows: int, length: int, longest: float, tables: int = TABLES) -> Index:
    """Rotations for ``rows`` candidates; keys get as many rotations as keep cells near ``CELL_ROWS`` rows."""
    width = 1 << length.bit_length()  # a power of two above the length: there is room for one more entry
    rotations = max(1, round(math.log(max(1, rows / CELL_ROWS), 2 * width)))
    signs = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (tables, rotations, 3, width))
    return Index(signs, longest)


def _best(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
    """For each query the places and exact inner products of its k nearest candidates, ties to smaller ids."""
    rough = queries @ candidates.T
    slack = 1e-9 * np.abs(rough).max(initial=0.0)
    least = np.partition(rough, -k, axis=1)[:, -k] if len(candidates) > k else np.full(len(queries), -np.inf)
    for q in range(len(queries)):
        near = np.flatnonzero(rough[q] >= least[q] - slack)
        exact = (queries[q] * candidates[near]).sum(axis=1)  # summed the same way wherever the pair meets
        order = np.lexsort((ids[near], -exact))[:k]
        yield near[order], exact[order]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    turn = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(turn)).where(F.col("rank") <= k)


def _limit(index: Index, queries: DataFrame, candidates: DataFrame, length: int, k: int, recall: float) -> float:
    """The least closeness at which cells must be searched to reach ``recall`` of the true neighbours.

    Measured with at most ``SAMPLE_QUERIES`` queries, drawn by a hash of
    their ids, against every candidate.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toPandas()
    asked, vectors = sample["id"].to_numpy(np.int64), np.array(sample["vector"].to_list(), np.float64)
    close = index.closeness(vectors)

    def search(batches):
        for batch in batches:
            ids, there = batch.column(0).to_numpy(), matrix(batch.column(1), length).astype(np.float64)
            homes = index.homes(there)
            for q, (near, scores) in enumerate(_best(vectors, there, ids, k + 1)):
                reach = close[q][np.arange(homes.shape[1]), homes[near]].max(axis=1)
                other = ids[near] != asked[q]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(other.sum(), asked[q])), pa.array(ids[near][other]), pa.array(scores[other]), pa.array(reach[other], pa.float64())],
                    ["query_id", "vec_id", "score", "reach"])

    found = candidates.select("id", "vector").mapInArrow(search, "query_id long, vec_id long, score double, reach double")
    reach = _ranked(found, k).select("reach").toPandas()["reach"].to_numpy()
    return float(np.quantile(reach, 1 - recall, method="lower")) if len(reach) else 0.0


def nearest(queries: DataFrame, candidates: DataFrame, length: int, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` candidates of largest inner product found for each query: (query_id, rank, vec_id, score).

    Both tables hold (id, vector) with non-zero vectors of ``length``
    entries.  A candidate with the query's own id is no answer.  Scores are
    exact; ties go to the smaller id.  Of candidates with equal vectors only
    the k + 1 smallest ids can ever be answers, so the others are set aside
    first.  Repeated ids count once.  An empty table gives an empty result.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = stored(candidates.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector"))
    about = candidates.agg(F.count(F.lit(1)).alias("rows"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double"))).alias("square")).first()
    if not about["rows"] or queries.isEmpty():
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = build_index(about["rows"], length, math.sqrt(about["square"]))
    limit = _limit(index, queries, candidates, length, k, recall)

    def cells_of(choose):
        def rows(batches):
            for batch in batches:
                vectors = matrix(batch.column(1), length).astype(np.float64)
                for start in range(0, len(vectors), step := max(1, (1 << 24) // (len(index.signs) * index.cells))):
                    row, cell = choose(vectors[start:start + step])
                    yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), *(c.take(pa.array(row + start)) for c in batch.columns)],
                                                     ["cell", "id", "vector"])
        return rows

    def home(vectors):
        cells = index.homes(vectors) + np.arange(len(index.signs)) * index.cells
        return np.repeat(np.arange(len(vectors)), cells.shape[1]), cells.ravel()

    def close_enough(vectors):
        row, table, cell = np.nonzero(index.closeness(vectors) >= limit)
        return row, table * index.cells + cell

    kind = f"cell long, id long, vector {candidates.schema['vector'].dataType.simpleString()}"
    placed, asking = candidates.mapInArrow(cells_of(home), kind), queries.select("id", "vector").mapInArrow(cells_of(close_enough), kind)

    # Large cells are cut into blocks of candidates and of queries; every two blocks of a cell meet in a group of their own.
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    sizes = small_side(stored(blocks(placed.select("cell"), "c").join(blocks(asking.select("cell"), "q"), "cell")))
    spread = lambda own, other: F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
    own_block = lambda own: F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(f"{own}_block")
    placed = placed.join(sizes, "cell").select("cell", own_block("c"), spread("c", "q"), "id", "vector")
    asking = asking.join(sizes, "cell").select("cell", own_block("q"), spread("q", "c"), "id", "vector")

    def rank_block(here: pa.Table, asked: pa.Table) -> pa.Table:
        ids, queries_here = (t.column("id").to_numpy() for t in (here, asked))
        there, vectors = (matrix(t.column("vector").combine_chunks(), length).astype(np.float64) if len(t) else np.zeros((0, length)) for t in (here, asked))
        out = []
        for start in range(0, len(vectors) if len(ids) else 0, 1_000):
            some = queries_here[start:start + 1_000]
            for q, (near, scores) in enumerate(_best(vectors[start:start + 1_000], there, ids, k + 1)):
                other = ids[near] != some[q]
                out.append((np.full(other.sum(), some[q]), ids[near][other], scores[other]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    key = ["cell", "c_block", "q_block"]
    met = placed.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(rank_block, "query_id long, vec_id long, score double")
    return _ranked(met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product.

    Embeddings that are null, zero, hold null or non-finite entries, or are
    not as long as most take no part.
    """
    usable, length = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    vectors = usable.where(F.exists("vector", lambda c: c != 0)).select(F.col("id").cast("long").alias("id"), "vector")
    return nearest(vectors.where("id % 20 = 0"), vectors, length)
