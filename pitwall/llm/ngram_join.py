"""Near-duplicate documents by word n-gram overlap, with a vertically partitioned similarity join.

A document's set is its distinct word shingles, sorted in one global order
that puts shingles from common passages last.  Two documents link when the
Jaccard similarity of their sets reaches the threshold.  The job:

1. counts shingle occurrences in hash buckets over the whole corpus, which
   fixes the global order;
2. folds documents with equal sets into one class, so copies cost one row;
3. finds candidate pairs through the first, rarest fragment of each set: two
   sets above the threshold always share one of those shingles.  A group that
   shares a shingle first meets only a few of its members, and only members
   that are still unconnected after that meet each other;
4. cuts the sets of candidates into fragments of the global order, counts the
   overlap of each fragment on its own and sums the counts of each pair;
5. turns links into connected components.

The result is exact: every filter is a bound on the similarity, never a cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.storage import small_side, stored
from pitwall.llm.wordhash import mix, shingles, text_blocks, words_of

ORDER_BITS = 18          # buckets of the occurrence count: 2 ** 18
SKETCH_WORDS = 16        # a set's parity sketch has 16 x 64 bits
FRAGMENTS = 4
LEADERS = 24             # members of a group that all others meet first


def _document_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingle hashes) for each text of a batch whose second column is the text."""
    for start, end, data, offsets in text_blocks(batch.column(1)):
        hashes, first, _ = words_of(data, offsets, lower=True)
        for i in range(end - start):
            yield start + i, shingles(hashes[first[i]:first[i + 1]], words)


def global_order(texts: DataFrame, words: int) -> np.ndarray:
    """Commonness level (0-127) of each hash bucket, from counts over every shingle of the corpus."""

    def count(batches):
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            for _, tokens in _document_sets(batch, words):
                np.add.at(total, (tokens >> np.uint64(64 - ORDER_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << ORDER_BITS)
    total[rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
    return np.minimum(127, 4 * np.log2(1 + total)).astype(np.uint64)


def _ordered(tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingles as sorted numbers of the global order: the level, then 56 bits of the hash."""
    level = levels[(tokens >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
    return np.sort((level << np.uint64(56) | mix(tokens) >> np.uint64(8)).astype(np.int64))


def _set_rows(texts: DataFrame, levels, words: int, num: int, den: int) -> DataFrame:
    """One row per document: set size, identity, parity sketch and the rarest shingles."""

    def describe(batches):
        for batch in batches:
            n, ids, sketches, rare = [], [], [], []
            for _, tokens in _document_sets(batch, words):
                order = _ordered(tokens, levels.value)
                size = len(order)
                n.append(size)
                scrambled = mix(order.astype(np.uint64))
                ids.append((scrambled.sum(), mix(scrambled).sum()))
                sketches.append(_parity_sketch(order, 64 * SKETCH_WORDS))
                rare.append(order[:size - -(-num * size // den) + 1] if size else order)
            key = np.array(ids, np.uint64).view(np.int64).reshape(-1, 2)
            lengths = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(n) * SKETCH_WORDS + 1, SKETCH_WORDS, dtype=np.int32)),
                                         pa.array(np.concatenate(sketches) if n else np.zeros(0, np.int64))),
                pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(rare) if n else np.zeros(0, np.int64)))],
                ["doc", "n", "key1", "key2", "sketch", "rare"])

    return texts.mapInArrow(describe, "doc long, n long, key1 long, key2 long, sketch array<long>, rare array<long>")


def _may_reach(num: int, den: int, n1: Column, n2: Column, at1: Column, at2: Column) -> Column:
    """Whether sets of these sizes that first meet at these places of the global order can reach the threshold."""
    most = F.least(n1 - at1, n2 - at2)
    return den * most >= num * (n1 + n2 - most)


def _sketches_allow(num: int, den: int, a: str, b: str) -> Column:
    """Parity sketches differ in at most as many bits as the sets differ in shingles."""
    apart = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS))
    size = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (den + num) * apart <= (den - num) * size


def _parity_sketch(order: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` buckets, whether the set has an odd number of shingles there."""
    found = np.bincount((mix(order.astype(np.uint64)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(found.astype(np.uint8)).view(np.int64)


def _within_reach(texts: DataFrame, pairs: DataFrame, levels, words: int, num: int, den: int) -> DataFrame:
    """The pairs that sketches of four to eight bits a shingle allow.

    The sketches that every document carries are too short for long texts;
    these are as long as the pair's larger set asks for, and made only for
    candidates.  They are a tenth of the size of the sets they save.
    """
    bits = F.greatest(F.lit(64.0), F.pow(F.lit(2.0), F.ceil(F.log2(4.0 * F.greatest("na", "nb"))))).cast("long")
    ends = pairs.select(F.struct("a", "b", "na", "nb").alias("pair"), bits.alias("bits"), F.explode(F.array("a", "b")).alias("doc"))

    def sketch(batches):
        for batch in batches:
            wanted = batch.column(2).to_pylist()
            made = [_parity_sketch(_ordered(tokens, levels.value), wanted[row]) for row, tokens in _document_sets(batch, words)]
            lengths = np.cumsum([0, *map(len, made)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.ListArray.from_arrays(
                pa.array(lengths), pa.array(np.concatenate(made) if made else np.zeros(0, np.int64)))], ["doc", "bits", "sketch"])

    sketches = (texts.join(small_side(ends.select("doc", "bits").distinct()), "doc").select("doc", "text", "bits")
                .mapInArrow(sketch, "doc long, bits long, sketch array<long>"))
    both = sketches.join(small_side(ends), ["doc", "bits"]).groupBy("pair").agg(F.collect_list("sketch").alias("both"))
    apart = F.aggregate(F.zip_with(F.col("both")[0], F.col("both")[1], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)
    return both.where((den + num) * apart <= (den - num) * (F.col("pair.na") + F.col("pair.nb"))).select("pair.*")


def _true_links(texts: DataFrame, pairs: DataFrame, levels, words: int, num: int, den: int) -> DataFrame:
    """The pairs (a, b, na, nb) that reach the threshold, by overlap counts per fragment of the global order."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    weights = np.bincount(levels.value.astype(np.int64), minlength=128) * (2.0 ** (np.arange(128) / 4) - 1)
    share = np.cumsum(weights) / max(weights.sum(), 1)
    # Cut points of the global order with about equal numbers of occurrences between them.
    cuts = []
    for part in np.arange(1, FRAGMENTS) / FRAGMENTS:
        level = min(127, int(np.searchsorted(share, part)))
        before = share[level - 1] if level else 0.0
        within = min(1.0, (part - before) / max(share[level] - before, 1e-12))
        cuts.append(min((level << 56) + int(within * (1 << 56)), (1 << 63) - 1))
    cuts = np.array(cuts, np.int64)

    def fragments(batches):
        # Whole sets are larger than their texts, so few are held at a time.
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, len(whole), 512)):
            doc, part, tokens = [], [], []
            ids_in = batch.column(0).to_pylist()
            for row, found in _document_sets(batch, words):
                for f, piece in enumerate(np.split(order := _ordered(found, levels.value), np.searchsorted(order, cuts))):
                    if len(piece):
                        doc.append(ids_in[row])
                        part.append(f)
                        tokens.append(piece)
            ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc, pa.int64()), pa.array(part, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens) if doc else np.zeros(0, np.int64)))],
                ["doc", "part", "tokens"])

    # Each document's text is read once, and a fragment travels once for each pair that needs it.
    sets = texts.join(small_side(ids), "doc", "left_semi").mapInArrow(fragments, "doc long, part int, tokens array<long>")
    pair = F.struct("a", "b", "na", "nb")
    ends = pairs.select(pair.alias("pair"), F.explode(F.array("a", "b")).alias("doc"))
    overlap = (sets.join(small_side(ends), "doc").groupBy("pair", "part").agg(F.collect_list("tokens").alias("both"))
               .where(F.size("both") == 2).groupBy("pair")
               .agg(F.sum(F.size(F.array_intersect(F.col("both")[0], F.col("both")[1]))).alias("common")).select("pair.*", "common"))
    return overlap.where(den * F.col("common") >= num * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _busiest_partners(pairs: DataFrame) -> DataFrame:
    """For each document the pair with its partner of most pairs.

    Near copies have a leader in common, so these pairs alone connect most
    groups, and the others need no comparison any more.
    """
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("doc"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("doc"), F.col("a").alias("other")))).alias("end")).select("end.*")
    busy = ends.groupBy(F.col("doc").alias("other")).agg(F.count(F.lit(1)).alias("pairs"))
    best = ends.join(busy, "other").groupBy("doc").agg(F.max_by("other", F.struct("pairs", -F.col("other"))).alias("other"))
    chosen = best.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
    return pairs.join(chosen, ["a", "b"], "left_semi")


def _between_components(pairs: DataFrame, settled: DataFrame) -> DataFrame:
    """The pairs whose documents aren't connected yet."""
    a, b = (settled.select(F.col("node").alias(c), F.col("component").alias(f"component_{c}")) for c in "ab")
    return (pairs.join(a, "a", "left").join(b, "b", "left")
            .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select(*pairs.columns))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      similarity: tuple[int, int] = (8, 10)) -> DataFrame:
    """Group near-duplicate documents: (id, n_shingles, component_id) for every row of ``docs``.

    ``similarity`` is the threshold as a fraction (numerator, denominator),
    compared in whole numbers.  ``component_id`` is the smallest id reachable
    through links, the row's own id included.  Words are runs of anything but
    ASCII white space with A-Z lower-cased; a text of fewer than ``words``
    words is one shingle.  Null, empty and blank texts have no shingles and
    link with nothing.  Ids must be integral, unique and not null; other
    columns, whatever their names, are ignored.  An empty table gives an
    empty result.
    """
    num, den = similarity
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(global_order(texts, words))
    sets = stored(_set_rows(texts, levels, words, num, den))
    identity = ["n", "key1", "key2"]
    classes = sets.where("n > 0").groupBy(*identity).agg(F.min("doc").alias("doc"))
    firsts = stored(sets.join(classes.select("doc"), "doc", "left_semi").select("doc", "n", "sketch", "rare"))

    places = firsts.select("doc", "n", F.posexplode("rare").alias("at", "token"))
    shared = stored(places.groupBy("token").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    members = stored(places.join(small_side(shared), "token"))
    # One order of documents for all shingles: near copies share many, and so meet the same few leaders at each.
    turn = Window.partitionBy("token").orderBy(F.xxhash64("doc"), "doc")
    leaders = members.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= LEADERS)
    sizes = firsts.select("doc", "n", "sketch")

    def with_sketches(pairs: DataFrame) -> DataFrame:
        a, b = sizes.alias("a"), sizes.alias("b")
        return (pairs.join(a, F.col("a.doc") == F.col("x")).join(b, F.col("b.doc") == F.col("y"))
                .where(_sketches_allow(num, den, "a", "b"))
                .select(F.col("x").alias("a"), F.col("y").alias("b"), F.col("a.n").alias("na"), F.col("b.n").alias("nb")))

    l, m = leaders.alias("l"), members.alias("m")
    reach = _may_reach(num, den, F.col("l.n"), F.col("m.n"), F.col("l.at"), F.col("m.at"))
    met = l.join(m, (F.col("l.token") == F.col("m.token")) & (F.col("l.doc") != F.col("m.doc")) & reach)
    pairs = stored(with_sketches(met.select(F.least("l.doc", "m.doc").alias("x"), F.greatest("l.doc", "m.doc").alias("y")).distinct()))
    near = stored(_within_reach(texts, pairs, levels, words, num, den))
    links = stored(_true_links(texts, stored(_busiest_partners(near)), levels, words, num, den))
    settled = connected_components(links)
    others = stored(_between_components(near, settled))
    if not others.isEmpty():
        settled = connected_components(links.unionByName(_true_links(texts, others, levels, words, num, den)))

    # Members of larger groups that their leaders did not connect meet each other.
    placed = (members.where(F.col("members") > LEADERS).join(settled.withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    mixed = placed.groupBy("token").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 < c2").select("token")
    apart = placed.join(mixed, "token", "left_semi").join(sizes.select("doc", "sketch"), "doc")
    l, m = apart.alias("l"), apart.alias("m")
    met = l.join(m, (F.col("l.token") == F.col("m.token")) & (F.col("l.doc") < F.col("m.doc"))
                 & (F.col("l.component") != F.col("m.component")) & reach & _sketches_allow(num, den, "l", "m"))
    more = stored(met.select(F.col("l.doc").alias("a"), F.col("m.doc").alias("b"), F.col("l.n").alias("na"), F.col("m.n").alias("nb"))
                  .distinct().join(pairs, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        found = settled.select(F.col("node").alias("a"), F.col("component").alias("b"))
        settled = connected_components(found.unionByName(_true_links(texts, more, levels, words, num, den)))

    groups = (classes.join(settled.withColumnRenamed("node", "doc"), "doc", "left")
              .select(*identity, F.coalesce("component", "doc").alias("component_id")))
    return (sets.join(groups, identity, "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")))


def document_groups(spark, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 % or more."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), words=3, similarity=(90, 100))
