"""Live views over the landing feeds with Structured Streaming.

Each view reads a feed as a file stream and keeps one small state entry per
key in Spark's state store:

* running order: per (season, round, Driver), the lap-number set, last lap,
  position on the last lap, best lap and last arrival;
* pit stops: per (season, round, Driver), the set of that driver's laps of
  the race, from which the stops are re-derived whenever a lap lands;
* podium odds: per (season, round, Driver), the driver's place after each lap;
* championship: per (season, round, DriverId), that driver's result.

Which rounds count, their events, the drivers' names and the model behind the
podium odds are looked up when a view is read, so feeds may land in any order.

Set-valued state and max/min aggregates make re-delivered copies change
nothing, and no watermark is used, so late rows are always accepted.
Updated keys are upserted in ``foreachBatch`` into a versioned store whose
version is the micro-batch id: a batch replayed after a failure rewrites
the same version, and the Spark checkpoint records which batches are done,
so a restart neither loses nor repeats output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import nan_to_null, nanos_to_seconds, to_int
from pitwall.operators import championship, ingest, strategy
from pitwall.operators.podium_odds import podium_odds
from pitwall.plans.season_data import SeasonData
from pitwall.session import scoped_path
from pitwall.sources.feeds import read_feed_stream
from pitwall.sources.versioned import VersionedStore, batch_version

RUNNING_ORDER_KEYS = ["season", "round", "Driver"]
STANDINGS_KEYS = ["season", "round", "DriverId"]

RUNNING_ORDER_DDL = (
    "season INT, round INT, Driver STRING, laps BIGINT, last_lap INT, position INT, best_lap_time DOUBLE, "
    "last_received TIMESTAMP_NTZ")
PITSTOP_DDL = (
    "season INT, round INT, Driver STRING, DriverNumber STRING, TeamName STRING, LapIn INT, "
    "LapOut INT, PitInTime DOUBLE, PitOutTime DOUBLE, CompoundIn STRING, CompoundOut STRING, TyreLifeIn INT, "
    "TyreLifeOut INT, PositionIn INT, PositionOut INT")
LAP_PLACES_DDL = "season INT, round INT, Driver STRING, LapNumber INT, Position INT"
STANDINGS_DDL = "season INT, round INT, DriverId STRING, FirstName STRING, FullName STRING, Points DOUBLE"

_LAP_FIELDS = ["LapNumber", "Stint", "Compound", "PitInTime", "PitOutTime", "TyreLife", "Position",
               "DriverNumber", "Team"]


@dataclass
class LiveView:
    """Where a live view keeps its checkpoint and its upserted result."""

    spark: SparkSession
    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def store(self) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.folder}/store")


def view_folder(spark: SparkSession, root: str, name: str) -> LiveView:
    return LiveView(spark, f"{scoped_path(spark, 'live', root)}/{name}")


def _lap_stream(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    laps = read_feed_stream(spark, root, "lap_timing", max_files)
    for c in ["LapTime", "PitOutTime", "PitInTime"]:
        laps = laps.withColumn(c, nanos_to_seconds(c))
    for c in ["LapNumber", "Stint", "TyreLife", "Position"]:
        laps = laps.withColumn(c, to_int(c))
    return laps


# Micro-batches between two compactions of a live table.
COMPACT_EVERY = 100


def _upsert(view: LiveView, table: str, keys: list[str], rows_of, ddl: str):
    """``foreachBatch`` body: write the batch's rows, commit its keys, compact now and then."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            version = batch_version(batch_id)
            store = view.store
            store.write(table, rows_of(batch), version)
            store.commit(store.entries([table], batch.select(*keys).distinct()), version)
            if batch_id and batch_id % COMPACT_EVERY == 0:
                store.compact(table, keys, T.StructType.fromDDL(ddl))
        finally:
            batch.unpersist()
    return write


def _run(query, view: LiveView, trigger_once: bool):
    writer = query.option("checkpointLocation", view.checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    handle = writer.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


def start_running_order(spark: SparkSession, root: str, view: LiveView, max_files: int | None = None,
                        trigger_once: bool = True):
    """Start (or resume) the running-order stream."""
    laps = _lap_stream(spark, root, max_files)
    state = (laps.groupBy(*RUNNING_ORDER_KEYS)
             .agg(F.size(F.collect_set("LapNumber")).cast("long").alias("laps"),
                  F.max("LapNumber").alias("last_lap"),
                  F.max_by("Position", "LapNumber").alias("position"),
                  F.min("LapTime").alias("best_lap_time"),
                  F.max("received_at").alias("last_received")))
    sink = _upsert(view, "running_order", RUNNING_ORDER_KEYS, lambda b: b, RUNNING_ORDER_DDL)
    return _run(state.writeStream.outputMode("update").foreachBatch(sink), view, trigger_once)


def start_pitstop_detection(spark: SparkSession, root: str, view: LiveView, max_files: int | None = None,
                            trigger_once: bool = True):
    """Start (or resume) the pit-stop stream."""
    laps = _lap_stream(spark, root, max_files)
    state = (laps.groupBy(*RUNNING_ORDER_KEYS)
             .agg(F.collect_set(F.struct(*_LAP_FIELDS)).alias("_laps")))

    def stops(batch: DataFrame) -> DataFrame:
        exploded = (batch.select(*RUNNING_ORDER_KEYS, F.explode("_laps").alias("_l"))
                    .select(*RUNNING_ORDER_KEYS, *[F.col(f"_l.{c}").alias(c) for c in _LAP_FIELDS])
                    .dropDuplicates([*RUNNING_ORDER_KEYS, "LapNumber"]).withColumn("event", F.lit(None).cast("string")))
        return strategy.extract_pitstops(exploded).select(*T.StructType.fromDDL(PITSTOP_DDL).fieldNames())

    sink = _upsert(view, "pitstops", RUNNING_ORDER_KEYS, stops, PITSTOP_DDL)
    return _run(state.writeStream.outputMode("update").foreachBatch(sink), view, trigger_once)


def start_podium_odds(spark: SparkSession, root: str, view: LiveView, max_files: int | None = None, trigger_once: bool = True):
    """Start (or resume) the stream of places after each lap, which the podium odds are read from."""
    state = (_lap_stream(spark, root, max_files).groupBy(*RUNNING_ORDER_KEYS)
             .agg(F.collect_set(F.struct("LapNumber", "Position")).alias("laps")))
    sink = _upsert(view, "lap_places", RUNNING_ORDER_KEYS, lambda b: b.select(*RUNNING_ORDER_KEYS, F.inline("laps")), LAP_PLACES_DDL)
    return _run(state.writeStream.outputMode("update").foreachBatch(sink), view, trigger_once)


def start_championship_standings(spark: SparkSession, root: str, view: LiveView,
                                 max_files: int | None = None, trigger_once: bool = True):
    """Start (or resume) the championship stream."""
    rows = read_feed_stream(spark, root, "race_results", max_files).withColumn("Points", nan_to_null("Points"))
    # Rows of one key are copies, so the first to arrive stands for the result.
    state = rows.select(*STANDINGS_KEYS, "FirstName", "FullName", "Points").dropDuplicates(STANDINGS_KEYS)
    sink = _upsert(view, "standings", STANDINGS_KEYS, lambda b: b, STANDINGS_DDL)
    return _run(state.writeStream.outputMode("update").foreachBatch(sink), view, trigger_once)


# Reading the live tables ----------------------------------------------------

def read_running_order(view: LiveView, root: str) -> DataFrame:
    """Current running order of the rounds whose race classification has landed."""
    rounds = ingest.loaded_rounds(SeasonData(view.spark, root).results)
    table = view.store.read("running_order", RUNNING_ORDER_KEYS, T.StructType.fromDDL(RUNNING_ORDER_DDL))
    return table.join(rounds, ["season", "round"], "left_semi")


def read_pitstops(view: LiveView, root: str) -> DataFrame:
    """Current pit stops of the rounds whose race classification has landed."""
    rounds = ingest.loaded_rounds(SeasonData(view.spark, root).results)
    table = view.store.read("pitstops", RUNNING_ORDER_KEYS, T.StructType.fromDDL(PITSTOP_DDL))
    return table.join(rounds, ["season", "round"], "inner").select(*strategy.PITSTOP_COLUMNS)


def read_podium_odds(view: LiveView, root: str, under_way: bool = False) -> DataFrame:
    """Podium chances after each lap so far; ``under_way`` adds the races whose classification hasn't landed."""
    data = SeasonData(view.spark, root)
    rounds = ingest.loaded_rounds(data.results)
    if under_way:
        planned = ingest.event_availability(data.schedule).select("season", "round", "event").dropDuplicates(["season", "round"])
        rounds = rounds.unionByName(planned.join(rounds, ["season", "round"], "left_anti"))
    laps = view.store.read("lap_places", RUNNING_ORDER_KEYS, T.StructType.fromDDL(LAP_PLACES_DDL))
    return podium_odds(laps.join(rounds, ["season", "round"]), data.results)


def read_standings(view: LiveView, root: str) -> DataFrame:
    """Current championship table under the drivers' present names."""
    data = SeasonData(view.spark, root)
    table = view.store.read("standings", STANDINGS_KEYS, T.StructType.fromDDL(STANDINGS_DDL))
    events = ingest.completed_events(data.schedule).select("season", "round").distinct()
    named = ingest.canonicalize_names(table.join(events, ["season", "round"], "left_semi"), data.aliases)
    return championship.live_table(named)


# Jobs: run every landed file through the stream, then serve the table --------

def live_running_order(spark: SparkSession, root: str) -> DataFrame:
    view = view_folder(spark, root, "running_order")
    start_running_order(spark, root, view)
    return read_running_order(view, root)


def live_pitstop_detection(spark: SparkSession, root: str) -> DataFrame:
    view = view_folder(spark, root, "pitstops")
    start_pitstop_detection(spark, root, view)
    return read_pitstops(view, root)


def live_podium_odds(spark: SparkSession, root: str) -> DataFrame:
    view = view_folder(spark, root, "podium_odds")
    start_podium_odds(spark, root, view)
    return read_podium_odds(view, root)


def live_championship_standings(spark: SparkSession, root: str) -> DataFrame:
    view = view_folder(spark, root, "standings")
    start_championship_standings(spark, root, view)
    return read_standings(view, root)


def batch_equivalents(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The batch tables each live view converges to, for reconciliation."""
    data = SeasonData(spark, root)
    return {
        "running_order": strategy.running_order(data.lap_columns(strategy.RUNNING_ORDER_INPUTS)),
        "pitstops": data.pitstops,
        "standings": championship.live_table(data.results),
    }
