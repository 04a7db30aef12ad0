"""Benchmark decontamination: passages of test items found in training documents.

A window is a fixed number of consecutive words of an item.  Both sides are
fingerprinted by winnowing: a window is represented by the smallest hash
among its word k-grams, and equal windows have the same smallest k-gram at
the same place.  So every window an item shares with a document is met in a
join of fingerprints, and each meeting is then extended to the whole window
and compared word by word.  Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import small_side, stored

WINDOW = 13              # words in a window
GRAM = 6                 # words in a fingerprint's k-gram
PLACE_BITS = 30          # low bits of a packed fingerprint hold the k-gram's place in the text
HASH_MASK = (1 << 33) - 1

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are runs of ASCII digits and letters and everything outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Words of a text in their own spelling; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def _gram_hash(hashes: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[hashes[at + j] for j in range(length)]).bitwiseAND(F.lit(HASH_MASK))


def _grams(hashes: Column, size: Column, length: int) -> Column:
    """Packed (hash, place) of every run of ``length`` words, in order."""
    def pack(i: Column) -> Column:
        return F.shiftleft(_gram_hash(hashes, i, length), PLACE_BITS) + i
    return F.when(size >= length, F.transform(F.sequence(F.lit(0), size - length), pack)).otherwise(F.array().cast("array<bigint>"))


def _window_minima(grams: Column, size: Column) -> Column:
    """The packed fingerprint of each full window, in order of the windows."""
    per_window = WINDOW - GRAM + 1
    return F.when(size >= WINDOW, F.transform(
        F.sequence(F.lit(0), size - WINDOW), lambda i: F.least(*[grams[i + j] for j in range(per_window)])
    )).otherwise(F.array().cast("array<bigint>"))


def _with_grams(df: DataFrame) -> DataFrame:
    """Adds word hashes and k-grams to a table that has ``words``.

    Hashes fold the case of every letter, which is quicker than folding A-Z
    alone; the comparison of whole windows settles the difference.
    """
    return (df.withColumn("size", F.size("words"))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
            .withColumn("grams", _grams(F.col("hashes"), F.col("size"), GRAM)))


def benchmark_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, print, offset, window): each distinct window with its fingerprint and that k-gram's place in it.

    An item of fewer words than a window, but not none, is one window and is
    its own k-gram.
    """
    listed = stored(_with_grams(items.select(F.col(id_col).cast("string").alias("item"), word_list(lower_ascii(F.col(text_col))).alias("words"))))
    full = (stored(listed.where(F.col("size") >= WINDOW).withColumn("minima", _window_minima(F.col("grams"), F.col("size"))))
            .select("item", "words", F.posexplode("minima").alias("at", "packed"))
            .select("item", F.shiftright("packed", PLACE_BITS).alias("print"),
                    (F.col("packed").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) - F.col("at")).alias("offset"),
                    F.slice("words", F.col("at") + 1, WINDOW).alias("window")))
    whole = F.coalesce(*[F.when(F.col("size") == n, _gram_hash(F.col("hashes"), F.lit(0), n)) for n in range(1, WINDOW)])
    short = listed.where(F.col("size").between(1, WINDOW - 1)).select(
        "item", whole.alias("print"), F.lit(0).cast("bigint").alias("offset"), F.col("words").alias("window"))
    return stored(full.unionByName(short).distinct())


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Mark the words of each document that belong to passages of benchmark items.

    Returns every row's id with ``n_words``, ``hit_words`` (sorted places,
    from 0, of words inside a shared window) and ``items`` (sorted ids, as
    text, of the items with shared windows).  Null and empty texts have no
    words and no hits; an item without an id marks words but is not listed;
    repeated items count once.  Other columns are ignored.
    """
    windows = benchmark_windows(items, item_id_col, item_text_col)
    # An item shorter than a window has no room for winnowing: its own length is looked up at every place.
    lengths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect() if r[0] < WINDOW)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    grams = _with_grams(texts.select("doc", word_list(F.col("text")).alias("words")))
    looked_up = [F.array_distinct(_window_minima(F.col("grams"), F.col("size")))]
    looked_up += [_grams(F.col("hashes"), F.col("size"), length) for length in lengths]
    prints = (grams.select("doc", F.explode(F.concat(*looked_up)).alias("packed"))
              .select("doc", F.shiftright("packed", PLACE_BITS).alias("print"),
                      F.col("packed").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place")))
    # Only the benchmark's fingerprints travel to every task; its windows follow the few places that have one.
    known = small_side(windows.select("print").distinct())
    met = (prints.join(known, "print", "left_semi").join(windows, "print").where("place >= offset")
           .groupBy("doc").agg(F.collect_set(F.struct((F.col("place") - F.col("offset")).cast("int").alias("start"), "window", "item")).alias("met")))

    def same_words(words: Column, hit: Column) -> Column:
        length = F.size(hit["window"])
        return (hit["start"] + length <= F.size(words)) & F.forall(
            F.sequence(F.lit(0), length - 1),
            lambda j: lower_ascii(F.get(words, hit["start"] + j)) == F.get(hit["window"], j))

    return (texts.join(met, "doc", "left")
            .select("doc", "met", word_list(F.col("text")).alias("words"))
            .select("doc", F.size("words").alias("n_words"),
                    F.filter(F.coalesce("met", F.array()), lambda hit: same_words(F.col("words"), hit)).alias("hits"))
            .select(F.col("doc").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(
                        h["start"], h["start"] + F.size(h["window"]) - 1))))).alias("hit_words"),
                    F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda h: h["item"])))).alias("items")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document counts as contaminated when at least a twentieth of its words are benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_contamination(spark, root: str) -> DataFrame:
    """Share of benchmark passages in each document, and the items they come from."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return (found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                         F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words"))))
