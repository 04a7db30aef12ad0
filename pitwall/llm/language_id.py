"""Language identification with interpolated Kneser-Ney character models.

Character four-grams are counted in Spark over every training text.  The
counts become one smoothed model per language, kept whole in sorted arrays of
packed grams, and a text gets the language whose model has the lowest
cross-entropy per character.  Letters are lower-cased; everything else counts
as a word boundary.  Models too large to hand to every task stay in Spark
tables, which are joined to the texts' grams with the same result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from pitwall.llm.storage import stored
from pitwall.llm.wordhash import text_blocks

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75
UNDETERMINED = "und"
# Models of at most this many grams (about 100 MB) are handed to every task; a corpus of half a gigabyte has 300,000.
ARRAY_GRAMS = 4_000_000
# Beyond that, texts are scored in blocks of about this size.
BLOCK_BYTES = 8 << 20
# A text is rejected when its cross-entropy exceeds the model's own by this many nats,
# plus this many standard errors for its length.
SLACK = 0.8
ERRORS = 6.0

_U = np.uint64
_symbols: list[np.ndarray] = []


def _symbol_table() -> np.ndarray:
    """Lower-case letter of each code point of the basic plane; 0 for what is not a letter."""
    if not _symbols:
        _symbols.append(np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(1 << 16)], _U))
    return _symbols[0]


def character_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed four-grams, each text's first gram and the end, letters of each text) of a block.

    One gram ends at every letter and at every boundary after a letter; the
    newest character is in the lowest bits.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    rare = points >> 16 > 0
    symbols = _symbol_table()[np.where(rare, 0, points)]
    for point in np.unique(points[rare]):  # letters beyond the basic plane share its private-use area
        if chr(point).isalpha():
            symbols[points == point] = 0xE000 + int(point) % 4096
    grams = symbols.copy()
    before = symbols
    for back in range(1, ORDER):
        before = np.concatenate([np.zeros(1, _U), before[:-1]])
        inside = starts[:-1][starts[:-1] < len(symbols)]
        before[inside] = 0
        grams |= before << _U(SYMBOL_BITS * back)
    scored = (grams & _U((1 << 2 * SYMBOL_BITS) - 1)) != 0
    letters = np.concatenate([[0], np.cumsum(symbols != 0)])[starts]
    return grams[scored], np.concatenate([[0], np.cumsum(scored)])[starts], np.diff(letters)


class Models(NamedTuple):
    languages: list[str]
    levels: list[DataFrame]     # (lang, gram, n) of each order, lowest first
    expected: np.ndarray        # each model's mean cost on its own language
    spread: np.ndarray          # and the standard deviation of a character's cost


def _levels(counts: DataFrame) -> list[DataFrame]:
    """Counts for the highest order; below it, in how many different longer grams each gram ends."""
    out = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << SYMBOL_BITS * order) - 1)).alias("gram")
        out.append(stored(out[-1].select("lang", shorter).groupBy("lang", "gram").agg(F.count("*").alias("n"))))
    return out[::-1]


def _probabilities(levels: list[DataFrame], wanted: DataFrame) -> DataFrame:
    """(lang, gram, n, p) of distinct (lang, gram): the count, null if unseen, and the interpolated probability
    of the gram's last character after the ones before it.

    Shorter grams are made distinct before they are looked up, so no common ending gathers many rows.
    """
    order = len(levels)
    context = F.shiftrightunsigned("gram", SYMBOL_BITS).alias("context")
    contexts = levels[-1].groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    if order == 1:
        rows = wanted.select("lang", "gram", context, F.lit(1.0 / (1 << SYMBOL_BITS)).alias("below"))
    else:
        ending = F.col("gram").bitwiseAND(F.lit((1 << SYMBOL_BITS * (order - 1)) - 1))
        shorter = _probabilities(levels[:-1], wanted.select("lang", ending.alias("gram")).distinct())
        rows = (wanted.select("lang", "gram", context, ending.alias("ending"))
                .join(shorter.select("lang", F.col("gram").alias("ending"), F.col("p").alias("below")), ["lang", "ending"]))
    left = F.coalesce(DISCOUNT * F.col("kinds") / F.col("total"), F.lit(1.0))
    own = F.coalesce((F.col("n") - DISCOUNT) / F.col("total"), F.lit(0.0))
    return (rows.join(contexts, ["lang", "context"], "left").join(levels[-1], ["lang", "gram"], "left")
            .select("lang", "gram", "n", (left * F.col("below") + own).alias("p")))


def fit(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Models:
    """Models of every language in ``texts``, from the four-grams of all its rows; rows without text or language are left out."""

    def count(batches):
        totals: dict[str, list] = {}

        def rows():
            for lang, parts in totals.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            langs, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            for start, end, data, offsets in text_blocks(batch.column(1)):
                grams, first, _ = character_grams(data, offsets)
                owner = np.repeat(codes[start:end], np.diff(first))
                for code in np.unique(codes[start:end]):
                    totals.setdefault(langs[code], []).append(np.unique(grams[owner == code], return_counts=True))
            if sum(len(g) for parts in totals.values() for g, _ in parts) > 4_000_000:
                yield from rows()
                totals.clear()
        yield from rows()

    counts = (texts.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    levels = _levels(stored(counts))
    cost = -F.log("p")
    own = (_probabilities(levels, levels[-1].select("lang", "gram")).groupBy("lang")
           .agg((F.sum(F.col("n") * cost) / F.sum("n")).alias("mean"), (F.sum(F.col("n") * cost * cost) / F.sum("n")).alias("square")))
    rows = sorted(own.collect(), key=lambda r: r["lang"])
    expected = np.array([r["mean"] for r in rows])
    spread = np.sqrt(np.maximum(np.array([r["square"] for r in rows]) - expected ** 2, 0))
    return Models([r["lang"] for r in rows], levels, expected, spread)


class SortedGrams(NamedTuple):
    """One order of a language's model: what its grams add, and what their contexts leave to shorter grams."""
    grams: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def sorted_arrays(models: Models) -> list[list[SortedGrams]] | None:
    """Each language's model as sorted arrays, lowest order first; None when they hold more than ``ARRAY_GRAMS`` grams."""
    if sum(level.count() for level in models.levels) > ARRAY_GRAMS:
        return None
    out: list[list[SortedGrams]] = [[] for _ in models.languages]
    for level in models.levels:
        rows = level.toPandas()
        for model, lang in zip(out, models.languages):
            mine = rows[rows["lang"] == lang]
            grams, n = mine["gram"].to_numpy(np.int64).view(_U), mine["n"].to_numpy(float)
            order = np.argsort(grams)
            grams, n = grams[order], n[order]
            contexts, first, kinds = np.unique(grams >> _U(SYMBOL_BITS), return_index=True, return_counts=True)
            total = np.add.reduceat(n, first)
            model.append(SortedGrams(grams, (n - DISCOUNT) / np.repeat(total, kinds), contexts, DISCOUNT * kinds / total))
    return out


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def array_costs(arrays: list[list[SortedGrams]], grams: np.ndarray) -> np.ndarray:
    """Cost in nats of each gram (rows) under each language (columns)."""
    out = np.empty((len(grams), len(arrays)), np.float32)
    for column, model in enumerate(arrays):
        p = np.full(len(grams), 1.0 / (1 << SYMBOL_BITS))
        for order, level in enumerate(model, 1):
            ending = grams & _U((1 << SYMBOL_BITS * order) - 1)
            p = p * _found(level.contexts, level.left, ending >> _U(SYMBOL_BITS), 1.0) + _found(level.grams, level.own, ending, 0.0)
        out[:, column] = -np.log(p)
    return out


def _text_costs(costs_of, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean cost per character and language, characters, letters) of each text of a block; ``costs_of`` gives the costs of its grams."""
    grams, first, letters = character_grams(data, offsets)
    n = np.diff(first)
    sums = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(column, dtype=float)])[first]) for column in costs_of(grams).T], axis=1)
    return sums / np.maximum(n, 1)[:, None], n, letters


def _gram_costs(models: Models, grams: DataFrame) -> DataFrame:
    """(gram, costs) of distinct grams: the cost in nats under each language, in the order of ``models.languages``."""
    wanted = grams.select("gram", F.explode(F.array(*map(F.lit, models.languages))).alias("lang"))
    by_language = F.sort_array(F.collect_list(F.struct("lang", (-F.log("p")).cast("float").alias("cost"))))
    return _probabilities(models.levels, wanted).groupBy("gram").agg(by_language["cost"].alias("costs"))


def _blocks(rows: DataFrame, text_col: str) -> DataFrame:
    """(block, rows, grams): compressed groups of rows with BLOCK_BYTES of text or a little more, and their distinct four-grams."""
    at = rows.columns.index(text_col)

    def gather(batches):
        number = TaskContext.get().partitionId() << 32
        parts, grams, size = [], [], 0

        def block():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in parts:
                    out.write_batch(part)
            distinct = np.unique(np.concatenate(grams)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                                               pa.array([distinct], pa.list_(pa.int64()))], ["block", "rows", "grams"])

        for batch in batches:
            for start, end, data, offsets in text_blocks(batch.column(at)):
                parts.append(batch.slice(start, end - start))
                grams.append(np.unique(character_grams(data, offsets)[0]))
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield block()
                    number, parts, grams, size = number + 1, [], [], 0
        if parts:
            yield block()

    return rows.mapInArrow(gather, "block long, rows binary, grams array<long>")


def identify(docs: DataFrame, models: Models, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` to every row.

    Columns of these names are replaced; all others stay.  A null text, a text
    without a letter, and every text when nothing was learned get ``und``,
    score 0 and are not accepted.  Equal costs go to the language first in
    alphabetical order.  A text is not accepted either when it fits its best
    language far worse than that language's own texts do.

    Texts never leave their task while the models fit into sorted arrays.
    """
    added = ["lang_pred", "lang_score", "lang_accepted"]
    kept = [c for c in docs.columns if c not in added]
    if not models.languages:
        unknown = zip([UNDETERMINED, 0.0, False], added)
        return docs.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(value).alias(name) for value, name in unknown])
    rows = docs.select(*[F.col(f"`{c}`") for c in [*kept, *{text_col} - {*kept}]])
    text_at = rows.columns.index(text_col)
    languages, expected, spread = models.languages, models.expected, models.spread
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema.fields[:len(kept)]]
                        + [StructField(name, kind) for name, kind in zip(added, [StringType(), DoubleType(), BooleanType()])])

    def verdicts(batch, costs_of):
        """The rows of ``batch`` with their languages; ``costs_of`` gives the costs of a block's grams."""
        for start, end, data, offsets in text_blocks(batch.column(text_at)):
            cost, n, letters = _text_costs(costs_of, data, offsets)
            best = cost.argmin(axis=1)
            lowest = cost[np.arange(len(cost)), best]
            # Odds against the other languages from at most a line of text, so that long texts do not all score 1.
            weight = np.exp(-(cost - lowest[:, None]) * np.minimum(n, 40)[:, None])
            any_letter = letters > 0
            accepted = any_letter & (lowest <= expected[best] + SLACK + ERRORS * spread[best] / np.sqrt(np.maximum(n, 1)))
            names = [languages[b] if k else UNDETERMINED for b, k in zip(best, any_letter)]
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(start, end - start).columns[:len(kept)], pa.array(names, pa.string()),
                 pa.array(np.where(any_letter, 1 / weight.sum(axis=1), 0)), pa.array(accepted)], [*kept, *added])

    arrays = sorted_arrays(models)
    if arrays is not None:
        shared = docs.sparkSession.sparkContext.broadcast(arrays)

        def look_up(grams):
            distinct, where = np.unique(grams, return_inverse=True)
            return array_costs(shared.value, distinct)[where]

        return rows.mapInArrow(lambda batches: (out for batch in batches for out in verdicts(batch, look_up)), schema)

    def judge(block, known):
        order = np.argsort(grams := known["gram"].to_numpy().view(_U))
        grams, costs = grams[order], known["costs"].combine_chunks().flatten().to_numpy().reshape(-1, len(languages))[order]
        return pa.Table.from_batches([out for part in pa.ipc.open_stream(block["rows"][0].as_buffer())
                                      for out in verdicts(part, lambda wanted: costs[np.searchsorted(grams, wanted)])])

    blocks = stored(_blocks(rows, text_col))
    grams = blocks.select(F.col("block").alias("of_block"), F.explode("grams").alias("gram"))
    costs = grams.join(_gram_costs(models, grams.select("gram").distinct()), "gram")
    return blocks.select("block", "rows").groupBy("block").cogroup(costs.groupBy("of_block")).applyInArrow(judge, schema)


def fold(id_col: Column, folds: int) -> Column:
    """A stable fold number of a row, from the checksum of its id."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def document_languages(spark, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents that name theirs."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    models = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
