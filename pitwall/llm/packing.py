"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Which lengths share a sequence is decided on the histogram of lengths, which
has one entry per possible length however large the corpus is.  Patterns of
up to three lengths that fill a sequence exactly are fitted to the histogram
by non-negative least squares, their repeat counts are rounded, and what is
left is packed by best fit, longest first.  Spark then numbers the pieces of
each length and hands each its place.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
FIT_STEPS = 300
# A task keeps the ids of this many different words.
CACHED_WORDS = 800_000
# The byte-level tokenizer's own split of a text into words, given letters, numbers and space; no token crosses these pieces.
WORD_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"


def _word_splitter():
    """A function from text to its words.

    The standard ``re`` splits nearly twice as fast as ``regex``, but has no
    classes for letters and numbers.  They are spelled out for it up to
    U+FFFF; texts with characters beyond are left to ``regex``.
    """
    import regex

    kinds = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    every = "".join(map(chr, range(0x10000)))
    ranges = {k: "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(f"{kind}+", every)) for k, kind in kinds.items()}
    common, full = re.compile(WORD_PATTERN.format(**ranges)).findall, regex.compile(WORD_PATTERN.format(**kinds)).findall
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: full(text) if not text.isascii() and beyond(text) else common(text)


class _WordIds(dict):
    """The ids of words, worked out by ``encode`` when first asked for; those long unused are forgotten."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: chr(0x100 + i) for i, byte in enumerate(b for b in range(0x100) if b not in seen)}


def _splits_as_usual(tokenizer) -> bool:
    """Whether the tokenizer merges the bytes of each word of ``WORD_PATTERN`` by itself, the text unchanged."""
    parts = json.loads(tokenizer.to_str())
    before = parts["pre_tokenizer"] or {}
    return (parts["model"]["type"] == "BPE" and parts["normalizer"] is None and before.get("type") == "ByteLevel"
            and not before["add_prefix_space"] and before.get("use_regex", True))


@lru_cache(maxsize=1)
def _tokenizer(path: str, changed: int):
    """(tokenizer, whether it splits as usual, word splitter), kept for a worker's next tasks until the file's time of change differs."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return tokenizer, _splits_as_usual(tokenizer), _word_splitter()


def _encoder(path: str, changed: int):
    """A function from text to its ids as little-endian 32-bit bytes.

    The words it knows go with it.  A worker that kept them after its task
    would hold up to 200 MB while it does other work.
    """
    tokenizer, by_word, split = _tokenizer(path, changed)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    merge, letters = tokenizer.model.tokenize, _byte_letters()

    def encode_word(word: str) -> bytes:
        tokens = merge(word.encode().decode("latin-1").translate(letters))
        return pack_ids(f"<{len(tokens)}I", *[t.id for t in tokens])

    known = _WordIds(encode_word)

    def encode(text: str) -> bytes:
        if not by_word or any(s in text for s in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(known.__getitem__, split(text)))

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents: (id, piece, start, length, ids), ids as little-endian unsigned 32-bit numbers.

    Each document ends with the end-of-text id, so a null or empty text is
    that id alone.  Only documents longer than ``capacity`` are cut; all
    their pieces but the first are full.  A byte-level BPE with the usual word
    split is the fastest tokenizer.  Other columns are ignored.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                doc, piece, start, length, ids = [], [], [], [], []
                for row in range(len(part)):
                    tokens = encode(part.column(1)[row].as_py() or "") + end
                    n = len(tokens) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        doc.append(row)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(tokens[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(ids, pa.binary())], [id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def _patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a sequence; the middle length of three is a multiple of 8."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    middle = np.concatenate([[0], np.arange(8, capacity, 8)])
    small, mid = np.meshgrid(np.arange(capacity), middle, indexing="ij")
    large = capacity - small - mid
    keep = (large >= 1) & (large >= small) & present[small] & present[mid] & present[np.maximum(large, 0)]
    rows = np.sort(np.stack([small[keep], mid[keep], large[keep]], axis=1), axis=1)
    return np.unique(rows, axis=0)


def best_fit(histogram: np.ndarray) -> Counter:
    """Sequences by their lengths when each piece, longest first, goes where it leaves the least room."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    room: dict[int, Counter] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            space = next((s for s in range(length, capacity) if room.get(s)), None)
            if space is None:
                content, times = (), int(left[length])
            else:
                content, times = next(iter(room[space].items()))
                times = min(times, int(left[length]))
                room[space][content] -= times
                if not room[space][content]:
                    del room[space][content]
            left[length] -= times
            rest = (capacity if space is None else space) - length
            room.setdefault(rest, Counter())[(*content, length)] += times
    out: Counter = Counter()
    for contents in room.values():
        out.update(contents)
    return out


def fit_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each pattern of lengths, so that every piece of ``histogram`` (count by length) is used once.

    Returns (lengths, repeats).  The number of sequences is close to the
    total length over the capacity, which no packing can beat.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    out: Counter = Counter()
    patterns = _patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        target = left.astype(float)
        target[0] = 0
        uses = np.full(len(patterns), target.sum() / len(patterns) / 3 + 1e-9)
        used = (patterns > 0).astype(float)
        pull = (target[patterns] * used).sum(axis=1)
        for _ in range(FIT_STEPS):  # multiplicative steps keep every use non-negative and lower the squared error
            fitted = np.bincount(patterns.ravel(), (uses[:, None] * used).ravel(), minlength=capacity + 1)
            uses *= pull / np.maximum((fitted[patterns] * used).sum(axis=1), 1e-12)
        # Rounding the running total keeps its error below one sequence over any stretch of patterns.
        repeats = np.diff(np.floor(np.concatenate([[0.0], np.cumsum(uses)]) + 0.5)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            parts = Counter(int(x) for x in patterns[i] if x)
            times = min(int(repeats[i]), *(int(left[x]) // k for x, k in parts.items()))
            if times > 0:
                out[tuple(sorted(parts.elements(), reverse=True))] += times
                for x, k in parts.items():
                    left[x] -= times * k
    # In a small corpus the rounding can cost more than the fit gains; then best fit alone serves.
    return sorted(min((out + best_fit(left), best_fit(histogram)), key=lambda c: sum(c.values())).items())


def pack(pieces: DataFrame, keys: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in it, in as few sequences as the fit allows.

    ``pieces`` has ``length`` (1 to ``capacity``) and unique ``keys``; it is
    read twice, so store it first if it is costly.  Pieces of one length are
    numbered by key within hash buckets, so no length is sorted in one task.
    Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    bucketed = pieces.drop("sequence_id", "offset").withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(1024)))
    counts = bucketed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values(["length", "_bucket"])
    counts["before"] = counts.groupby("length")["n"].cumsum() - counts["n"]
    histogram = np.bincount(counts["length"].to_numpy(np.int64), counts["n"].to_numpy(float), minlength=capacity + 1).astype(np.int64)
    slots, taken, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in fit_patterns(histogram):
        offset = 0
        for length in lengths:
            slots.append((length, int(taken[length]), sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    if not slots:
        return pieces.drop("sequence_id", "offset").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    # Both tables are bounded by the capacity: lengths x buckets, and the places of the fitted patterns.
    before = F.broadcast(spark.createDataFrame(pa.Table.from_pandas(counts[["length", "_bucket", "before"]], preserve_index=False)))
    table = np.array(slots, np.int64)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    by_length = {int(x): table[table[:, 0] == x] for x in np.unique(table[:, 0])}
    shared = spark.sparkContext.broadcast(by_length)

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length, number):
        import pandas as pd

        out = np.zeros((len(length), 2), np.int64)
        of, n = length.to_numpy(), number.to_numpy()
        for x in np.unique(of):
            rows = np.flatnonzero(of == x)
            own = shared.value[int(x)]
            slot = own[np.searchsorted(own[:, 1], n[rows], "right") - 1]
            out[rows, 0] = slot[:, 2] + n[rows] - slot[:, 1]
            out[rows, 1] = slot[:, 3]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    within = Window.partitionBy("length", "_bucket").orderBy(*keys)
    return (bucketed.join(before, ["length", "_bucket"]).withColumn("_number", F.row_number().over(within) - 1 + F.col("before"))
            .withColumn("_place", place("length", "_number"))
            .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's tokens go: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    The token ids themselves come from ``token_pieces``; here a checksum
    stands for them.  ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in
    the folder named by TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, tokenizer_file).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(pieces, ["doc_id", "piece"])


def packed_corpus(spark, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
