"""Passages that repeat across documents, removed from all but the first document that has them.

Every run of k words is an edge of the corpus's de Bruijn graph.  Only edges
that occur in several documents matter, and they are a small part of it, so
the job first finds short word grams, picked by winnowing, that documents
share; every repeated edge contains one.  It then joins just the edges
around those grams, finds the first document of each, and compacts the
repeated edges that follow each other in a document into paths.  The words on
those paths are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.wordhash import run_hashes, text_blocks, words_of

EDGE_WORDS = 13
GRAM = 6


def _edge_grams(words: np.ndarray, length: int) -> np.ndarray:
    """The smallest gram hash inside each run of ``length`` words: equal runs have equal grams."""
    gram = min(GRAM, length)
    if len(words) < length:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(run_hashes(words, gram), length - gram + 1).min(axis=1).view(np.int64)


def _texts_words(column: pa.Array):
    """(row, word hashes) of each text of a column."""
    for start, end, data, offsets in text_blocks(column):
        hashes, first, _ = words_of(data, offsets)
        for i in range(end - start):
            yield start + i, hashes[first[i]:first[i + 1]]


def _packed(texts: DataFrame) -> DataFrame:
    """Texts compressed for the way through a shuffle: (doc, size, packed)."""

    def pack(batches):
        for batch in batches:
            raw = [(t or "").encode() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(r) for r in raw], pa.int64()),
                                              pa.array([pa.compress(r, "zstd", asbytes=True) for r in raw], pa.binary())], ["doc", "size", "packed"])

    return texts.mapInArrow(pack, "doc long, size long, packed binary")


def _unpacked(batch: pa.RecordBatch) -> list[bytes]:
    return [pa.decompress(p, n, "zstd", asbytes=True) if n else b"" for n, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]


def repeated_edges(texts: DataFrame, length: int = EDGE_WORDS) -> DataFrame:
    """(doc, edge, source) for each different run of ``length`` words that a document with a smaller id also has.

    ``texts`` has ``doc`` (long) and ``text``; ``edge`` is the run's hash and
    ``source`` the smallest such id.
    """

    def grams(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [(ids[row], np.unique(_edge_grams(words, length))) for row, words in _texts_words(batch.column(1))]
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([d for d, _ in found], [len(g) for _, g in found])),
                    pa.array(np.concatenate([g for _, g in found]))], ["doc", "gram"])

    def edges(batches):
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids, shared = part.column(0).to_numpy(), part.column(3)
                docs, hashes = [], []
                for row, words in _texts_words(pa.array(_unpacked(part), pa.large_binary()).cast(pa.large_string())):
                    near = np.isin(_edge_grams(words, length), shared[row].values.to_numpy())
                    hashes.append(np.unique(run_hashes(words, length)[near]).view(np.int64))
                    docs.append(np.full(len(hashes[-1]), ids[row]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(docs)), pa.array(np.concatenate(hashes))], ["doc", "edge"])

    # A document lists a gram or an edge once, so no group is larger than the number of documents.
    holders = Window.partitionBy("gram")
    shared = (texts.mapInArrow(grams, "doc long, gram long")
              .withColumns({"lo": F.min("doc").over(holders), "hi": F.max("doc").over(holders)}).where("lo < hi")
              .groupBy("doc").agg(F.collect_list("gram").alias("grams")))
    return (_packed(texts).join(shared, "doc").select("doc", "size", "packed", "grams").mapInArrow(edges, "doc long, edge long")
            .withColumn("source", F.min("doc").over(Window.partitionBy("edge"))).where("doc > source"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = EDGE_WORDS) -> DataFrame:
    """Remove each word that lies in a run of ``length`` words found in a document with a smaller id.

    Returns (id, n_words, n_removed, text) for every row; ``text`` has the
    kept words joined by single spaces.  Words are runs of anything but ASCII
    white space, in their own spelling.  Repeats within one document stay.
    Null, empty and short texts lose nothing; a null text comes back empty.
    Ids must be integral, unique and not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    repeats = repeated_edges(texts, length).groupBy("doc").agg(F.collect_list("edge").alias("edges"))

    def keep(batches):
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                raw = _unpacked(part)
                totals, removed, kept = [], [], []
                hashed = _texts_words(pa.array(raw, pa.large_binary()).cast(pa.large_string()))
                for text, edges, (_, hashes) in zip(raw, part.column(3), hashed):
                    words = text.split()
                    gone = np.zeros(len(words), bool)
                    if edges.is_valid:
                        # Consecutive repeated edges make one path; its words go together.
                        starts = np.flatnonzero(np.isin(run_hashes(hashes, length), edges.values.to_numpy().view(np.uint64)))
                        steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + length, minlength=len(words) + 1)
                        gone = np.cumsum(steps)[:-1] > 0
                    totals.append(len(words))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.string())], ["doc", "n_words", "n_removed", "text"])

    return (_packed(texts).join(repeats, "doc", "left").select("doc", "size", "packed", "edges")
            .mapInArrow(keep, "doc long, n_words long, n_removed long, text string").withColumnRenamed("doc", id_col))


def documents_without_repeats(spark, root: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed; the text by digest."""
    cleaned = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
