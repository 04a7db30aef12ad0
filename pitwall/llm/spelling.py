"""Spelling variants: words one edit apart, grouped under their commonest form.

Close words are found through an index of grams of variable length.  Grams
that are common in the vocabulary are extended by a letter until they are
rare or as long as the word allows, so lists of words with the same gram stay
short.  One edit can only change the grams around it; the most it can change
is worked out for each word.  Sorted from rare to common, two words one edit
apart must therefore share one of their first grams, at matching places.
Only words that do are compared letter by letter.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

SHORTEST_WORD = 7
SHORTEST_GRAM = 2
LONGEST_GRAM = 6
WORDS_PER_TASK = 20_000  # finding a word's grams takes longer than reading it
COMMON_GRAMS = 50_000    # a gram is common when it makes up more than this fraction of all grams; so fewer than that many are
CLEAR_MAJORITY = 10      # a variant's form is at least this many times as frequent
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST_WORD) -> DataFrame:
    """(id, word) for every run of at least ``shortest`` Latin letters in the texts, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def common_grams(vocabulary: DataFrame) -> dict[str, int]:
    """The grams that make up more than one in ``COMMON_GRAMS`` of all grams of the words, with their numbers."""
    lengths = F.explode(F.array(*map(F.lit, range(SHORTEST_GRAM, LONGEST_GRAM + 1))))
    grams = stored(vocabulary.select("word", lengths.alias("length"))
                   .select("word", "length", F.explode(F.sequence(F.lit(1), F.char_length("word") - F.col("length") + 1)).alias("at"))
                   .groupBy(F.substring("word", F.col("at"), F.col("length")).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    total = grams.agg(F.sum("n")).first()[0] or 0
    return {r.gram: r.n for r in grams.where(F.col("n") * COMMON_GRAMS > total).collect()}


def variable_grams(word: str, longest: int, common: dict[str, int]) -> list[tuple[int, str]]:
    """(place, gram) from left to right: at each place the gram grows while it is common; grams inside the one before are left out."""
    grams, reached = [], 0
    for at in range(len(word) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end - at < longest and end < len(word) and word[at:end] in common:
            end += 1
        if end > reached:
            grams.append((at, word[at:end]))
            reached = end
    return grams


def most_affected(grams: list[tuple[int, str]], length: int, longest: int) -> int:
    """The most grams that one edit can change, wherever it falls.

    An edit at place i leaves grams alone that end more than ``longest``
    places after it, or start so early that they could not have grown to it.
    """
    most = first = last = 0
    for i in range(length + 1):
        while first < len(grams) and grams[first][0] <= i - longest:
            first += 1
        while last < len(grams) and grams[last][0] + len(grams[last][1]) <= i + longest:
            last += 1
        most = max(most, last - first)
    return most


def index_keys(word: str, shorter: int, common: dict[str, int]) -> list[int]:
    """Keys under which ``word`` meets words one edit away, in pairs whose shorter word has ``shorter`` letters.

    Grams are at most half as long as the shorter word, so that one edit
    always leaves a gram alone.  The longer word of a pair is listed at both
    places that a gram can have in the shorter one.  Different grams may get
    the same key, which costs a comparison and changes no result.
    """
    longest = min(LONGEST_GRAM, shorter // 2)
    grams = variable_grams(word, longest, common)
    needed = most_affected(grams, len(word), longest) + 1
    rarest = sorted(grams, key=lambda g: (common.get(g[1], 0), g[1], g[0]))[:needed]
    shifts = (0, 1) if len(word) > shorter else (0,)
    return [zlib.crc32(gram.encode()) << 24 ^ (shorter & 4095) << 12 ^ (at - shift) & 4095 for at, gram in rarest for shift in shifts if at >= shift]


def close_words(vocabulary: DataFrame, shortest: int = SHORTEST_WORD) -> DataFrame:
    """(word, n, near, near_n) for every two words of ``vocabulary`` (word, n) that are one edit apart, in both directions."""
    common = vocabulary.sparkSession.sparkContext.broadcast(common_grams(vocabulary))
    # Whether each of 64 classes of letters occurs an odd number of times; one edit changes at most two of these bits.
    letters = F.aggregate(F.split("word", ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))
    listed = vocabulary.select("word", "n", letters.alias("letters")).repartition(vocabulary.count() // WORDS_PER_TASK + 1)

    def keys(batches):
        for batch in batches:
            rows, longer, key = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                for is_longer in (False, True) if len(word) > shortest else (False,):
                    found = index_keys(word, len(word) - is_longer, common.value)
                    rows += [row] * len(found)
                    longer += [is_longer] * len(found)
                    key += found
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(longer, pa.bool_()), *(c.take(pa.array(rows, pa.int64())) for c in batch.columns)],
                                             ["key", "longer", *batch.schema.names])

    index = stored(listed.mapInArrow(keys, "key long, longer boolean, word string, n long, letters long"))
    a, b = index.where("NOT longer").alias("a"), index.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("b.longer") | (F.col("a.word") < F.col("b.word")))
                 & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2) & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = met.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links of ``forms`` (word, form) end.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = stored(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = SHORTEST_WORD, least: int = 2) -> DataFrame:
    """Group the spellings found among ``words``, one row per occurrence in its column ``word``.

    One row per distinct word of at least ``shortest`` letters and ``least``
    occurrences (``n``): ``n_near`` words are one inserted, deleted or
    replaced letter away; ``form`` is the commonest of them (of equally
    common ones, the first in code-point order) when it is at least ten times
    as common as the word, with ``form_n`` occurrences; ``root`` is where
    following the forms ends, the word itself without a form.  Null words
    don't count, other columns are ignored and an empty table gives an empty
    result.  Case and accents make different letters.
    """
    if shortest < 2 * SHORTEST_GRAM:
        raise ValueError(f"words of fewer than {2 * SHORTEST_GRAM} letters can't be told apart by their grams")
    vocabulary = stored(words.select("word").where(F.char_length("word") >= shortest)
                        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    commonest = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = stored(close_words(vocabulary, shortest).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), commonest.alias("best")))
    forms = near.where(-F.col("best.n") >= CLEAR_MAJORITY * F.col("n")).select("word", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))
    return (vocabulary.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left").join(last_forms(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def document_spellings(spark, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(text_words(spark.read.parquet(f"{root}/documents.parquet")))
