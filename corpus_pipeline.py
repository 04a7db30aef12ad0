"""A training corpus from raw documents: five stages from language check to packed sequences.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
it kept and ``root`` is the folder of the source tables.  ``run`` applies them
to the ``documents`` table and stores each stage's result in the shared
folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, language_id, ngram_join, packing, secret_scan
from pitwall.session import shared_root


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose text fits the language models learned from the documents that name their language.

    Null texts and texts without a letter have no language and go.  When no
    document names its language there is nothing to judge by, and all stay.
    """
    models = language_id.fit(docs)
    if not models.languages:
        return docs
    judged = language_id.identify(docs, models)
    return judged.where("lang_accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    groups = ngram_join.similar_documents(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents contaminated with passages of the benchmark items."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = found.where(decontamination.is_contaminated(F.size("hit_words"), F.col("n_words")))
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep every document, with its secrets replaced."""
    return secret_scan.redact(docs, secret_scan.scan(docs))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the ``documents`` table under ``root`` and return the last one's result."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
