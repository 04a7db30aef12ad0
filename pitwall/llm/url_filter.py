"""URL filter rules, matched by a sorted sweep over reversed host names.

A rule names a host and a path prefix.  Written with its host reversed
(``net.example#/en/``) it covers exactly the keys that start with it, which is
an interval of the sort order, and intervals of different rules are nested or
apart.  URLs and rules are sorted together: the last rule before a URL carries
the stack of rules around it, and the innermost one that covers the URL is
its longest match.  Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.decontamination import lower_ascii

BUCKETS_PER_PARTITION = 8


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    # '#' occurs in neither a host nor a path, so a host never runs into a longer one.
    return F.concat(F.array_join(labels, "."), F.lit("#"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """(key, stack) per rule key: the rule and all rules around it, outermost first."""
    keyed = (rules.select(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .where("host <> ''").withColumn("key", _key(_reversed_labels(F.col("host")), F.col("path")))
             # Of rules for one place, block wins over allow.
             .groupBy("key").agg(F.max("verdict").alias("verdict"), F.first(F.concat("host", "path")).alias("rule")))
    prefixes = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", 1, n))).alias("outer"))
    around = keyed.select(F.col("key").alias("outer"), "rule", "verdict")
    return prefixes.join(around, "outer").groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
        F.length("outer").alias("length"), F.col("outer"), F.col("rule"), F.col("verdict")))).alias("stack"))


def apply_rules(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL: (id, host, path, rule, verdict).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains when the URL's path starts with
    the rule's; the rule with the most characters wins.  A URL that no rule
    fits, a null URL and one without ``://`` get a null rule and ``default``.
    Ids must be unique; other columns are ignored.

    A URL is looked up once for each parent domain of its host.  Rows are
    dealt out by id, never by host, and each bucket reads all rules, so a host
    with most of the rows costs no more than others.
    """
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = _reversed_labels(F.col("host"))
    lookups = parts.select(
        F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"), "id", "host", "path",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, 1, n), F.col("path")))).alias("key"))
    stacks = rule_stacks(rules).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"), "key", "stack")
    swept = (lookups.withColumn("is_url", F.lit(True)).unionByName(stacks.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
             .withColumn("open", F.last("stack", ignorenulls=True).over(
                 Window.partitionBy("bucket").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .where("is_url"))
    covering = F.filter(F.coalesce("open", F.array()), lambda r: F.startswith(F.col("key"), r["outer"]))
    best = swept.select("bucket", "id", "host", "path", F.try_element_at(covering, F.lit(-1)).alias("match"))
    return (best.groupBy("bucket", "id").agg(F.first("host").alias("host"), F.first("path").alias("path"), F.max("match").alias("match"))
            .select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.lit(default)).alias("verdict")))


# The rules of the page report: host, path, verdict.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_pages(spark, root: str) -> DataFrame:
    """Every page's host, path and verdict under the page rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return apply_rules(spark.read.parquet(f"{root}/pages.parquet"), rules)
