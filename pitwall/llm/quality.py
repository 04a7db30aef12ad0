"""Text quality by a sparse ensemble of readable rules.

Small trees are grown over text statistics.  Each path in them is a rule such
as "few distinct words and many symbols"; a lasso logistic regression weighs
the rules and drops most.  The rest is one Spark column expression.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.language_id import fold
from pitwall.llm.storage import stored
from pitwall.llm.trees import read_tree
from pitwall.llm.wordhash import text_blocks, words_of

STATISTICS = ["log_words", "word_bytes", "upper", "digits", "symbols", "stops", "lines", "distinct", "repeated_next",
              "commonest", "long_words", "capitalised"]
# About this many labelled documents train the rules.
TRAINING_ROWS = 40_000
LASSO = 0.0005

# Byte kinds: 0 other, 1 upper-case, 2 digit, 3 symbol, 4 sentence mark, 5 line end.
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[list(b"#$%&*|!<>{}[]\\^~_=+@/")] = 3
_KINDS[list(b".,;:?")] = 4
_KINDS[10] = 5


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of numbers (``STATISTICS``) per text; all are 0 for null, empty and blank texts."""

    def measure(batches):
        for batch in batches:
            out = np.zeros((len(batch), len(STATISTICS)))
            for start, end, data, offsets in text_blocks(batch.column(1)):
                rows, sizes = end - start, np.diff(offsets)
                kinds = np.bincount(np.repeat(np.arange(rows) * 6, sizes) + _KINDS[data], minlength=rows * 6).reshape(rows, 6)
                hashes, first, begin = words_of(data, offsets)
                capital = np.concatenate([[0], np.cumsum(_KINDS[data[begin]] == 1)])
                lengths = np.diff(begin, append=len(data))
                long = np.concatenate([[0], np.cumsum(lengths > 14)])
                for i in range(rows):
                    a, b = first[i], first[i + 1]
                    n = b - a
                    if n:
                        words = hashes[a:b]
                        counts = np.unique(words, return_counts=True)[1]
                        share = kinds[i] / sizes[i]
                        out[start + i] = [np.log1p(n), sizes[i] / n, *share[1:5], kinds[i][5] / n, len(counts) / n,
                                          np.count_nonzero(words[1:] == words[:-1]) / n, counts.max() / n,
                                          (long[b] - long[a]) / n, (capital[b] - capital[a]) / n]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out.T.copy())], [id_col, *STATISTICS])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


class Rules(NamedTuple):
    """Conjunctions of (statistic, is at most, threshold) with their weights."""
    bias: float
    weighted: list[tuple[float, tuple[tuple[str, bool, float], ...]]]

    def score(self) -> Column:
        """Probability of good quality, over a table that has the statistics."""
        total = reduce(lambda a, b: a + b, [F.when(condition(rule), weight).otherwise(0.0) for weight, rule in self.weighted], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def condition(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(name) <= at if most else F.col(name) > at for name, most, at in rule])


def fit(labelled: DataFrame, id_col: str = "doc_id", seed: int = 3) -> Rules:
    """Rules from a table of statistics with ``label`` (1 good, 0 bad); rows without a label are left out.

    Beyond TRAINING_ROWS rows, a share drawn by a hash of their ids is used, so
    copies of one text are drawn no more often than other texts.  With one kind
    of label only, every text scores that label's side; without any, 0.5.
    """
    labelled = labelled.where("label IS NOT NULL")
    share = min(1.0, TRAINING_ROWS / max(1, labelled.count()))
    # The same rows in the same order every time, so that a seeded fit repeats exactly.
    drawn = stored(labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))
                   .repartition(8, id_col).sortWithinPartitions(id_col)
                   .select(*STATISTICS, F.col("label").cast("double").alias("label")))
    labels = sorted(r[0] for r in drawn.select("label").distinct().collect())
    if len(labels) < 2:
        return Rules(0.0 if not labels else 4.0 if labels[0] else -4.0, [])
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(drawn)
    forest = RandomForestClassifier(numTrees=24, maxDepth=4, minInstancesPerNode=5, seed=seed).fit(vectors)
    rules = set()
    for tree in map(read_tree, forest.trees):
        paths = [(0, ())]
        while paths:
            node, path = paths.pop()
            if path:
                rules.add(path)
            if tree.feature[node] >= 0:
                name, at = STATISTICS[tree.feature[node]], float(tree.threshold[node])
                paths += [(tree.left[node], (*path, (name, True, at))), (tree.right[node], (*path, (name, False, at)))]
    ordered = sorted(rules)
    flags = F.array(*[condition(rule).cast("double") for rule in ordered])
    from pyspark.ml.functions import array_to_vector

    model = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=60).fit(
        drawn.select("label", array_to_vector(flags).alias("features")))
    return Rules(float(model.intercept), [(float(w), rule) for w, rule in zip(model.coefficients.toArray(), ordered) if abs(w) > 1e-6])


def document_quality(spark, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    statistics = stored(text_statistics(spark.read.parquet(f"{root}/documents.parquet")))
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rules = fit(statistics.where(~held_out).join(labels, "doc_id"))
    return (statistics.select("doc_id", held_out.alias("held_out"), rules.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
