"""Batch jobs that store the cleaned season tables, and the stored-result cache.

All stores are :class:`~pitwall.sources.versioned.VersionedStore` folders:
writes go to new version folders and become current through one commit
write, so reruns replace rather than append and an interrupted run leaves
nothing visible behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import championship, ingest, logistics, profiling
from pitwall.plans.season_data import SeasonData
from pitwall.session import scoped_path
from pitwall.sources.airport_list import parse_airport_lines
from pitwall.sources.feeds import read_feed
from pitwall.sources.versioned import VersionedStore, new_version

SEASON_TABLES = ("results", "qualifying", "pitstops", "weather", "driver_standings", "team_standings",
                 "flightlegs")
ROUND_TABLES = ("results", "qualifying", "pitstops", "weather", "driver_standings", "team_standings")


def _row_counts(store: VersionedStore, schemas: dict) -> DataFrame:
    parts = [store.read(name, ["season"], schemas[name]).groupBy("season")
             .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "season",
                                                               "row_count")
             for name in SEASON_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_season_tables(spark: SparkSession, root: str, out_root: str | None = None,
                        as_of=None) -> DataFrame:
    """Landed feeds to the seven cleaned tables, stored by season.

    The cleaned results feed every other table, so they are persisted for
    the run.  Each table is written partitioned by season into a new
    version; one commit then makes that version current for the seasons of
    this run only, so other seasons keep their stored rows.  The
    missing-value report of the run is stored beside the tables.  Returns
    the stored row count per table and season.
    """
    out_root = out_root or scoped_path(spark, "season_tables", root)
    store = VersionedStore(spark, out_root)
    data = SeasonData(spark, root, as_of)
    data.results.persist()
    try:
        tables = data.stored_tables()
        version = new_version()
        for name, df in tables.items():
            store.write(name, df, version, ["season"])
        store.write("missing_report", profiling.missing_report(tables), version)
        seasons = data.results.select("season").distinct()
        entries = (store.entries(SEASON_TABLES, seasons)
                   .unionByName(store.entries(["missing_report"]), allowMissingColumns=True))
        store.commit(entries, version)
        schemas = {n: df.schema for n, df in tables.items()}
    finally:
        data.results.unpersist()
    return _row_counts(store, schemas)


def stored_season_table(spark: SparkSession, out_root: str, name: str, schema=None) -> DataFrame:
    """Read the current rows of one stored season table."""
    return VersionedStore(spark, out_root).read(name, ["season"], schema)


def materialize(spark: SparkSession, path: str, build, refresh: bool = False, name: str = "result") -> DataFrame:
    """Serve a stored result from ``path``, building and storing it on first use or on refresh.

    ``build`` returns the DataFrame to store.  When a committed result
    exists and ``refresh`` is false it is read back without recomputing;
    otherwise it is computed, stored as a new version and committed, which
    replaces the earlier one for readers.  A partly written result is never
    committed, so it never counts as stored.
    """
    store = VersionedStore(spark, path)
    current = store.current_keys(name, [])
    if not refresh and current is not None and not current.where("version IS NOT NULL").isEmpty():
        return store.read(name, [])
    result = build()
    version = new_version()
    store.write(name, result, version)
    store.commit(store.entries([name]), version)
    return store.read(name, [], result.schema)


def result_cache(spark: SparkSession, root: str, path: str | None = None, refresh: bool = False) -> DataFrame:
    """The championship progression page, served from storage once built."""
    path = path or scoped_path(spark, "result_cache", root)
    return materialize(spark, path, lambda: championship.championship_progress(SeasonData(spark, root).results),
                       refresh, name="championship_progress")


def load_airport_list(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The airports of the published text list that have a three-character code, with their line numbers.

    Bad lines are stored apart, unchanged, as the table ``bad_airport_lines``.
    """
    parsed = parse_airport_lines(read_feed(spark, root, "airport_lines").select("line_no", "line"))
    store, version = VersionedStore(spark, out_root or scoped_path(spark, "airport_list", root)), new_version()
    store.write("bad_airport_lines", parsed.where("is_bad").select("line_no", "line"), version)
    store.commit(store.entries(["bad_airport_lines"]), version)
    return logistics.valid_airports(parsed.where("NOT is_bad").drop("line", "is_bad"))


# Incremental load -------------------------------------------------------------

ROUND_FEEDS = ("race_results", "qualifying_results", "lap_timing", "weather_samples")
PROGRESS = "_rounds"


def _hash_terms(df: DataFrame) -> list:
    # The hash skips nulls, so their places are hashed as well.
    cells = [F.col(f"`{c}`") for c in df.columns]
    h = F.xxhash64(*cells, *[c.isNull() for c in cells])
    low = F.pmod(h, F.lit(2 ** 31)).cast("long")
    high = F.pmod(F.shiftright(h, 31), F.lit(2 ** 31)).cast("long")
    return [F.count(F.lit(1)), F.sum(low), F.sum(high)]


def landed_fingerprints(data: SeasonData, rounds: DataFrame) -> DataFrame:
    """An order-free fingerprint of everything landed for each round.

    Per feed and round: the row count and two sums of 31-bit slices of a
    row hash (partial aggregates, so no row travels), plus the round's venue
    and fingerprints of the alias list, the airports and the venue map.  Any landed, changed or re-delivered
    row changes it; an unchanged round keeps it across runs.
    """
    lists = [df.agg(F.concat_ws(":", *[t.cast("string") for t in _hash_terms(df)]).alias("_a"))
             for df in (data.aliases, data.airports, data.circuits)]
    alias_fp = lists[0].unionByName(lists[1]).unionByName(lists[2]).agg(F.array_join(F.array_sort(F.collect_list("_a")), ",").alias("_a"))
    parts = []
    for name in ROUND_FEEDS:
        feed = data.feed(name)
        terms = _hash_terms(feed)
        parts.append(feed.join(rounds.select("season", "round"), ["season", "round"], "left_semi")
                     .groupBy("season", "round")
                     .agg(F.concat_ws(":", *[t.cast("string") for t in terms]).alias(f"_fp_{name}")))
    fp = rounds
    for p in parts:
        fp = fp.join(p, ["season", "round"], "left")
    text = F.concat_ws("|", F.col("event"), *[F.coalesce(F.col(f"_fp_{n}"), F.lit("-")) for n in ROUND_FEEDS],
                       F.col("_a"))
    return (fp.withColumn("_one", F.lit(1))
            .join(F.broadcast(alias_fp.withColumn("_one", F.lit(1))), "_one", "left")
            .select("season", "round", F.sha2(text, 256).alias("fingerprint")))


def incremental_season_load(spark: SparkSession, root: str, rounds: DataFrame | None = None,
                            out_root: str | None = None, as_of=None) -> DataFrame:
    """Merge newly landed or changed rounds into the stored round tables.

    Rounds whose landed-data fingerprint matches their committed one are
    skipped, so a rerun with no new data changes nothing and a restarted
    run resumes where the last commit left off.  Reloaded rounds are
    written as a new version and committed together with the recomputed
    flight legs of their seasons and the progress records, in one commit.
    ``rounds`` (``season``, ``round``) limits the run to some rounds.
    Returns the stored results per round: event and row count.
    """
    out_root = out_root or scoped_path(spark, "incremental", root)
    store = VersionedStore(spark, out_root)
    data = SeasonData(spark, root, as_of)
    loaded = ingest.loaded_rounds(data.results)
    if rounds is not None:
        loaded = loaded.join(rounds.select("season", "round").distinct(), ["season", "round"], "left_semi")
    fingerprints = landed_fingerprints(data, loaded)
    commits = store.commits()
    todo = fingerprints
    if commits is not None and "fingerprint" in commits.columns:
        done = (commits.where(F.col("table_name") == PROGRESS)
                .groupBy("season", "round").agg(F.max_by("fingerprint", "version").alias("fingerprint")))
        todo = fingerprints.join(done, ["season", "round", "fingerprint"], "left_anti")
    todo = todo.persist()
    schemas = {n: df.schema for n, df in data.stored_tables().items()}
    try:
        if not todo.isEmpty():
            _load_rounds(spark, store, data, todo, schemas)
    finally:
        todo.unpersist()
    stored = store.read("results", ["season", "round"], schemas["results"])
    return (stored.groupBy("season", "round")
            .agg(F.first("event").alias("event"), F.count(F.lit(1)).alias("results_rows")))


def _load_rounds(spark: SparkSession, store: VersionedStore, data: SeasonData, todo: DataFrame,
                 schemas: dict) -> None:
    keys = todo.select("season", "round")
    part = SeasonData(spark, data.root, data.as_of)
    part.results = data.results.join(keys, ["season", "round"], "left_semi").persist()
    try:
        version = new_version()
        tables = part.stored_tables()
        for name in ROUND_TABLES:
            store.write(name, tables[name], version, ["season"])
        seasons = keys.select("season").distinct()
        kept = store.read("results", ["season", "round"], schemas["results"])
        venues = (kept.select("season", "round", "event").join(keys, ["season", "round"], "left_anti")
                  .join(seasons, "season", "left_semi")
                  .unionByName(part.results.select("season", "round", "event")))
        legs = logistics.flight_legs(venues, part.circuits, part.airports)
        store.write("flightlegs", legs, version, ["season"])
        entries = (store.entries(ROUND_TABLES, keys)
                   .unionByName(store.entries(["flightlegs"], seasons), allowMissingColumns=True)
                   .unionByName(store.entries([PROGRESS], todo), allowMissingColumns=True))
        store.commit(entries, version)
    finally:
        part.results.unpersist()


def stored_round_table(spark: SparkSession, out_root: str, name: str, schema=None) -> DataFrame:
    """Current rows of one table of the incremental store."""
    keys = ["season"] if name == "flightlegs" else ["season", "round"]
    return VersionedStore(spark, out_root).read(name, keys, schema)
