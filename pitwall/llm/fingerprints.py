"""Document fingerprints by context-triggered piecewise hashing.

A hash rolling over the last bytes of a text decides where chunks end, so an
edit changes the chunks around it and no others.  Each chunk gives one
character of the signature.  A fingerprint holds the signature at the finest
chunk size that stays within 64 characters, and the one at twice that size;
two fingerprints are compared by edit distance at a size both have.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.wordhash import mix

SIGNATURE = 64
ROLLING_BYTES = 7
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

_TRIGGER = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_CONTENT = (mix(np.arange(1001, 1257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> str:
    """``size:signature:signature at twice the size``; equal texts have equal fingerprints, and an empty text has ``0::``."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return "0::"
    total = np.cumsum(_TRIGGER[data], dtype=np.uint32)
    window = total.copy()
    window[ROLLING_BYTES:] -= total[:-ROLLING_BYTES]
    window *= np.uint32(0x9E3779B1)
    window ^= window >> np.uint32(15)
    ends = np.arange(len(data))
    size = 0
    while len(ends) >= SIGNATURE:
        size += 1
        ends = ends[window[ends] & np.uint32((1 << size) - 1) == 0]
    # A chunk's content hash weighs each byte by the ones before it in the chunk's own window sums.
    content = np.cumsum(_CONTENT[data] * (window | np.uint32(1)), dtype=np.uint32)

    def signature(ends: np.ndarray) -> str:
        if not len(ends) or ends[-1] != len(data) - 1:
            ends = np.append(ends, len(data) - 1)
        sums = np.diff(content[ends], prepend=np.uint32(0)) * np.uint32(0x85EBCA6B)
        return ALPHABET[sums >> np.uint32(26)].tobytes().decode()

    return f"{size}:{signature(ends)}:{signature(ends[window[ends] & np.uint32((2 << size) - 1) == 0])}"


def _codes(signatures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in signatures])
    table = np.zeros((len(signatures), SIGNATURE), np.int64)
    lookup = np.zeros(256, np.int64)
    lookup[ALPHABET] = np.arange(64)
    for i, s in enumerate(signatures):
        table[i, :len(s)] = lookup[np.frombuffer(s.encode(), np.uint8)]
    return table, lengths


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Levenshtein distance of each pair of signatures, all pairs at once with one bit per character."""
    one = np.uint64(1)
    a, la = _codes(left)
    b, lb = _codes(right)
    rows = np.arange(len(left))
    where = np.zeros((len(left), 64), np.uint64)
    for j in range(SIGNATURE):
        live = j < la
        where[rows[live], a[live, j]] |= one << np.uint64(j)
    last = one << np.maximum(la - 1, 0).astype(np.uint64)
    up, down, distance = np.full(len(left), ~np.uint64(0)), np.zeros(len(left), np.uint64), la.astype(np.int64)
    for j in range(int(lb.max(initial=0))):
        same = where[rows, b[:, j]]
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        more, less = down | ~(horizontal | up), up & horizontal
        live = j < lb
        distance += np.where(live, ((more & last) != 0).astype(np.int64) - ((less & last) != 0), 0)
        more, less = (more << one) | one, less << one
        up = np.where(live, less | ~(vertical | more), up)
        down = np.where(live, more & vertical, down)
    return np.where(la == 0, lb, distance)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """0 to 1 for each pair of fingerprints: 1 for equal ones, 0 when no chunk size is common to both."""
    pairs = []
    for x, y in zip(left, right):
        (i, *a), (j, *b) = x.split(":"), y.split(":")
        step = int(i) - int(j)
        pairs.append((a[0], b[0]) if step == 0 else (a[0], b[1]) if step == 1 else (a[1], b[0]) if step == -1 else None)
    out = np.zeros(len(pairs))
    known = [i for i, p in enumerate(pairs) if p is not None]
    if known:
        a, b = [pairs[i][0] for i in known], [pairs[i][1] for i in known]
        longest = np.array([max(len(x), len(y), 1) for x, y in zip(a, b)])
        out[known] = 1 - edit_distances(a, b) / longest
    out[[i for i, (x, y) in enumerate(zip(left, right)) if x == y]] = 1.0
    return out


def replace_second_half(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as many first characters of another text, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(ids: list[int], texts: list[str], following: list[str], prints: list[str], next_prints: list[str]) -> list[pa.Array]:
    edited = [replace_second_half(a, b) for a, b in zip(texts, following)]
    edited_prints = [fingerprint(t) for t in edited]
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], pa.string()), pa.array(prints, pa.string()),
            pa.array(edited_prints, pa.string()), pa.array(likeness(prints, edited_prints)), pa.array(likeness(prints, next_prints))]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version of it, and say how alike the two are.

    The edit puts the beginning of the next document (by id; the first one
    follows the last) in place of the text's second half.  ``near_edited``
    compares the text with its edited version, ``near_next`` with the next
    document.  A null text counts as empty.  Ids must be integral, unique and
    not null; other columns are ignored.

    Documents are sorted by id across the cluster, so nearly all neighbours
    meet in one task.  Only the first and last document of each task are kept
    aside and compared in a second, small step.
    """
    names = [part.split()[0] for part in _RESULT.split(", ")]

    def run(batches):
        first, held = None, None
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids, texts = part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]
                prints = [fingerprint(t) for t in texts]
                if first is None and ids:
                    first = (ids[0], texts[0])
                if held:
                    ids, texts, prints = [held[0], *ids], [held[1], *texts], [held[2], *prints]
                if ids:
                    held = ids[-1], texts[-1], prints[-1]
                    done = _compared(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
                    yield pa.RecordBatch.from_arrays([*done, pa.nulls(len(ids) - 1, pa.string()), pa.nulls(len(ids) - 1, pa.bool_())], [*names, "text", "last"])
        if held:
            edges = [(*first, False), (held[0], held[1], True)]
            yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in edges], pa.int64()), *[pa.nulls(2, t) for t in (
                pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())],
                pa.array([e[1] for e in edges], pa.string()), pa.array([e[2] for e in edges])], [*names, "text", "last"])

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
               .repartitionByRange("doc").sortWithinPartitions("doc"))
    found = stored(ordered.mapInArrow(run, f"{_RESULT}, text string, last boolean"))
    edges = found.where("last IS NOT NULL")
    # Two ids per task: a table as small as the number of tasks, whatever their size.
    order = Window.orderBy("doc", "last")
    following = (edges.select("doc", "last", F.lead("doc").over(order).alias("next"), F.min("doc").over(Window.partitionBy(F.lit(1))).alias("start"))
                 .where("last").select("doc", F.coalesce("next", "start").alias("next")))
    texts = edges.select("doc", "text").dropDuplicates(["doc"])
    pairs = following.join(texts, "doc").join(texts.select(F.col("doc").alias("next"), F.col("text").alias("following")), "next")

    def finish(batches):
        for batch in batches:
            ids, texts, following = (batch.column(i).to_pylist() for i in range(3))
            yield pa.RecordBatch.from_arrays(_compared(ids, texts, following, [fingerprint(t) for t in texts],
                                                       [fingerprint(t) for t in following]), names)

    rest = pairs.select("doc", "text", "following").mapInArrow(finish, _RESULT)
    return found.where("last IS NULL").select(*names).unionByName(rest).withColumnRenamed("doc", id_col)


def document_fingerprints(spark, root: str) -> DataFrame:
    """Fingerprints of all documents, and how well they recognise a half-edited text."""
    return compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))
