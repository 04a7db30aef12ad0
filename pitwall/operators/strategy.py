"""Tyre strategy and pace: pit stops, quick laps, lap and pit quantiles.

Lap windows are partitioned by (season, round, Driver): one driver's laps
of one race, bounded by the race distance, so no window partition grows
with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import pit_duration
from pitwall.operators.ingest import INGEST_LAPS_SQL, ROUNDS_VIEWS
from pitwall.operators.records import TOP_FINISHERS_VIEWS, top_finishers
from pitwall.operators.relational import cluster_by, ranked, sql_with

PITSTOP_COLUMNS = ["season", "round", "event", "Driver", "DriverNumber", "TeamName", "LapIn", "LapOut",
                   "PitInTime", "PitOutTime", "CompoundIn", "CompoundOut", "TyreLifeIn", "TyreLifeOut",
                   "PositionIn", "PositionOut"]

# Lap columns that pit-stop detection reads.
PITSTOP_INPUTS = ["season", "round", "event", "Driver", "DriverNumber", "Team", "LapNumber", "Stint", "Compound",
                  "PitOutTime", "PitInTime", "TyreLife", "Position"]
QUICK_LAP_INPUTS = ["season", "round", "event", "Driver", "Team", "LapNumber", "LapTime"]
RUNNING_ORDER_INPUTS = ["season", "round", "Driver", "LapNumber", "Position", "LapTime", "received_at"]

# Quick laps are those within this factor of the driver's best lap.
QUICK_LAP_THRESHOLD = 1.07
# Relative accuracy handed to percentile_approx (1 / accuracy is the rank error).
QUANTILE_ACCURACY = 10000


def extract_pitstops(laps: DataFrame) -> DataFrame:
    """Real pit stops: adjacent laps whose stint and compound both change.

    Each lap is paired with the previous lap of the same driver and race in
    ``LapNumber`` order, whatever the gap.  Both stints must be present and
    differ; compounds are compared null-safely (two nulls are equal).  The
    ``*In`` fields come from the earlier lap, the rest from the later one.
    """
    w = Window.partitionBy("season", "round", "Driver").orderBy("LapNumber")
    prev = F.lag(F.struct("LapNumber", "Stint", "Compound", "PitInTime", "TyreLife", "Position")).over(w)
    paired = laps.select("season", "round", "event", "Driver", "DriverNumber", "Team", "LapNumber",
                         "Stint", "Compound", "PitOutTime", "TyreLife", "Position",
                         prev.alias("_in"))
    stop = (F.col("_in.Stint").isNotNull() & F.col("Stint").isNotNull()
            & (F.col("_in.Stint") != F.col("Stint"))
            & ~F.col("_in.Compound").eqNullSafe(F.col("Compound")))
    return (paired.where(stop)
            .select("season", "round", "event", "Driver", "DriverNumber",
                    F.col("Team").alias("TeamName"),
                    F.col("_in.LapNumber").alias("LapIn"), F.col("LapNumber").alias("LapOut"),
                    F.col("_in.PitInTime").alias("PitInTime"), "PitOutTime",
                    F.col("_in.Compound").alias("CompoundIn"), F.col("Compound").alias("CompoundOut"),
                    F.col("_in.TyreLife").alias("TyreLifeIn"), F.col("TyreLife").alias("TyreLifeOut"),
                    F.col("_in.Position").alias("PositionIn"), F.col("Position").alias("PositionOut")))


def pit_stop_durations(pitstops: DataFrame) -> DataFrame:
    """Time in the pit lane per stop; null when either time is missing."""
    return pitstops.select("season", "round", "Driver", "LapIn", "TeamName", "CompoundIn", "CompoundOut",
                           pit_duration("PitInTime", "PitOutTime").alias("PitDuration"))


def pitstops_missing_times(pitstops: DataFrame) -> DataFrame:
    """Audit: stops lacking a pit-entry or pit-exit time."""
    return (pitstops.where(F.col("PitInTime").isNull() | F.col("PitOutTime").isNull())
            .select("season", "round", "event", "Driver", "TeamName", "LapIn", "LapOut", "PitInTime",
                    "PitOutTime", "CompoundIn", "CompoundOut"))


def compound_usage(pitstops: DataFrame) -> DataFrame:
    """How often each compound was the one removed, per season."""
    counts = (pitstops.where(F.col("CompoundIn").isNotNull())
              .groupBy("season", "CompoundIn").agg(F.count(F.lit(1)).alias("stops")))
    return ranked(counts, ["season"], [F.desc("stops"), F.asc("CompoundIn")])


def stops_by_team_compound(pitstops: DataFrame) -> DataFrame:
    """Season stop counts per team and removed compound."""
    return (pitstops.dropna(subset=["TeamName", "CompoundIn", "CompoundOut"])
            .groupBy("season", "TeamName", "CompoundIn").agg(F.count(F.lit(1)).alias("stops")))


def pit_strategy(pitstops: DataFrame, event: str | None = None) -> DataFrame:
    """Stops per team and removed compound in each race, with the team total.

    One exchange by race serves the count, the team total (a window over
    the team's rows) and the team rank (a dense rank over the race's teams);
    a race has a bounded number of stops, so the race key never runs hot.
    """
    rows = pitstops.dropna(subset=["CompoundIn", "CompoundOut", "event", "TeamName"])
    if event is not None:
        rows = rows.where(F.col("event") == F.lit(event))
    counts = (cluster_by(rows, ["season", "round"]).groupBy("season", "round", "TeamName", "CompoundIn")
              .agg(F.first("event").alias("event"), F.count(F.lit(1)).alias("stops")))
    total = F.sum("stops").over(Window.partitionBy("season", "round", "TeamName"))
    rank = F.dense_rank().over(Window.partitionBy("season", "round")
                               .orderBy(F.desc("team_total"), F.asc("TeamName")))
    return (counts.withColumn("team_total", total.cast("long"))
            .withColumn("team_rank", rank)
            .select("season", "round", "event", "TeamName", "CompoundIn", "stops", "team_total", "team_rank"))


STINT_INPUTS = ["season", "round", "event", "Driver", "LapNumber", "Stint", "Compound", "LapTime"]


def stint_summary(laps: DataFrame) -> DataFrame:
    """Each driver's stints in a race: compound on the stint's first lap, lap range, laps run, best lap.

    Laps without a stint number belong to no stint.  One aggregation per
    (season, round, Driver, Stint); a stint is bounded by the race distance.
    """
    return (laps.where(F.col("Stint").isNotNull())
            .groupBy("season", "round", "Driver", "Stint")
            .agg(F.first("event").alias("event"), F.min_by("Compound", "LapNumber").alias("Compound"),
                 F.min("LapNumber").alias("first_lap"), F.max("LapNumber").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"), F.min("LapTime").alias("best_lap_time"))
            .select("season", "round", "event", "Driver", "Stint", "Compound", "first_lap", "last_lap", "laps",
                    "best_lap_time"))


def quick_laps(laps: DataFrame, threshold: float = QUICK_LAP_THRESHOLD, also: Sequence[str] = ()) -> DataFrame:
    """Each driver's laps faster than ``threshold`` times their best lap of the race, with the columns in ``also``."""
    best = F.min("LapTime").over(Window.partitionBy("season", "round", "Driver"))
    return (laps.select("season", "round", "event", "Driver", "Team", "LapNumber", "LapTime", *also)
            .withColumn("_best", best)
            .where(F.col("LapTime").isNotNull() & (F.col("LapTime") < F.lit(threshold) * F.col("_best")))
            .drop("_best"))


def leader_lap_times(results: DataFrame, laps: DataFrame, n: int = 5,
                     threshold: float = QUICK_LAP_THRESHOLD) -> DataFrame:
    """Quick laps of the first ``n`` finishers of each season's latest race.

    Laps are cut to those finishers' races with a semi-join before the
    best-lap window, so only the latest race's laps are windowed.
    """
    leaders = top_finishers(results, n).select("season", "round", F.col("Abbreviation").alias("Driver"),
                                               "rank", "FullName", "TeamName")
    keys = leaders.select("season", "round", "Driver")
    mine = laps.join(keys, ["season", "round", "Driver"], "left_semi")
    return (quick_laps(mine, threshold).join(leaders, ["season", "round", "Driver"], "inner")
            .select("season", "round", "rank", "FullName", "TeamName", "LapNumber", "LapTime"))


def lap_time_quantiles_approx(laps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate lap-time quartiles per race from a mergeable sketch."""
    timed = laps.where(F.col("LapTime").isNotNull())
    q = F.percentile_approx("LapTime", [0.25, 0.5, 0.75], accuracy)
    return (timed.groupBy("season", "round")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("season", "round", "laps", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def pit_duration_quantiles_approx(pitstops: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p10 / median / p90 pit-lane time per team and season."""
    d = pit_stop_durations(pitstops).where((F.col("PitDuration") > 0) & F.col("TeamName").isNotNull())
    q = F.percentile_approx("PitDuration", [0.1, 0.5, 0.9], accuracy)
    return (d.groupBy("season", "TeamName")
            .agg(F.count(F.lit(1)).alias("stops"), q.alias("_q"))
            .select("season", "TeamName", "stops", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def running_order(laps: DataFrame) -> DataFrame:
    """Per driver and race: laps done, latest position, best lap, last arrival."""
    return (laps.groupBy("season", "round", "Driver")
            .agg(F.count_distinct("LapNumber").alias("laps"),
                 F.max("LapNumber").alias("last_lap"),
                 F.max_by("Position", "LapNumber").alias("position"),
                 F.min("LapTime").alias("best_lap_time"),
                 F.max("received_at").alias("last_received")))


# Equivalent DuckDB SQL (feeds registered as views under their names) -------

EXTRACT_PITSTOPS_BODY = """
SELECT season, round, event, Driver, DriverNumber, Team AS TeamName, pLap AS LapIn, LapNumber AS LapOut,
       pPit AS PitInTime, PitOutTime, pComp AS CompoundIn, Compound AS CompoundOut,
       pTyre AS TyreLifeIn, TyreLife AS TyreLifeOut, pPos AS PositionIn, Position AS PositionOut
FROM (SELECT *, lag(LapNumber) OVER w AS pLap, lag(Stint) OVER w AS pStint, lag(Compound) OVER w AS pComp,
             lag(PitInTime) OVER w AS pPit, lag(TyreLife) OVER w AS pTyre, lag(Position) OVER w AS pPos
      FROM ingest_laps WINDOW w AS (PARTITION BY season, round, Driver ORDER BY LapNumber))
WHERE pStint IS NOT NULL AND Stint IS NOT NULL AND pStint <> Stint AND pComp IS DISTINCT FROM Compound
"""
LAPS_VIEWS = ROUNDS_VIEWS + (("ingest_laps", INGEST_LAPS_SQL),)
PITSTOP_VIEWS = LAPS_VIEWS + (("pitstops", EXTRACT_PITSTOPS_BODY),)

EXTRACT_PITSTOPS_SQL = sql_with(*PITSTOP_VIEWS, body="SELECT * FROM pitstops")

PIT_STOP_DURATIONS_SQL = sql_with(*PITSTOP_VIEWS, body="""
SELECT season, round, Driver, LapIn, TeamName, CompoundIn, CompoundOut, PitOutTime - PitInTime AS PitDuration
FROM pitstops
""")

PITSTOPS_MISSING_TIMES_SQL = sql_with(*PITSTOP_VIEWS, body="""
SELECT season, round, event, Driver, TeamName, LapIn, LapOut, PitInTime, PitOutTime, CompoundIn, CompoundOut
FROM pitstops WHERE PitInTime IS NULL OR PitOutTime IS NULL
""")

COMPOUND_USAGE_SQL = sql_with(*PITSTOP_VIEWS, body="""
SELECT season, CompoundIn, stops,
       CAST(row_number() OVER (PARTITION BY season ORDER BY stops DESC, CompoundIn) AS INTEGER) AS rank
FROM (SELECT season, CompoundIn, count(*) AS stops FROM pitstops WHERE CompoundIn IS NOT NULL GROUP BY ALL)
""")

STOPS_BY_TEAM_COMPOUND_SQL = sql_with(*PITSTOP_VIEWS, body="""
SELECT season, TeamName, CompoundIn, count(*) AS stops FROM pitstops
WHERE TeamName IS NOT NULL AND CompoundIn IS NOT NULL AND CompoundOut IS NOT NULL GROUP BY ALL
""")

PIT_STRATEGY_SQL = sql_with(*PITSTOP_VIEWS, ("c", """
SELECT season, round, event, TeamName, CompoundIn, count(*) AS stops FROM pitstops
WHERE CompoundIn IS NOT NULL AND CompoundOut IS NOT NULL AND event IS NOT NULL AND TeamName IS NOT NULL
GROUP BY ALL
"""), body="""
SELECT season, round, event, TeamName, CompoundIn, stops, team_total,
       CAST(dense_rank() OVER (PARTITION BY season, round ORDER BY team_total DESC, TeamName) AS INTEGER)
         AS team_rank
FROM (SELECT *, CAST(sum(stops) OVER (PARTITION BY season, round, TeamName) AS BIGINT) AS team_total FROM c)
""")

QUICK_LAPS_BODY = """
SELECT season, round, event, Driver, Team, LapNumber, LapTime FROM (
  SELECT *, min(LapTime) OVER (PARTITION BY season, round, Driver) AS best FROM ingest_laps)
WHERE LapTime IS NOT NULL AND LapTime < 1.07 * best
"""
QUICK_LAPS_SQL = sql_with(*LAPS_VIEWS, body=QUICK_LAPS_BODY)

LEADER_LAP_TIMES_SQL = sql_with(*LAPS_VIEWS, *TOP_FINISHERS_VIEWS[1:], ("q", QUICK_LAPS_BODY), body="""
SELECT t.season, t.round, t.rank, t.FullName, t.TeamName, q.LapNumber, q.LapTime
FROM top_finishers t JOIN q ON q.season = t.season AND q.round = t.round AND q.Driver = t.Abbreviation
""")

STINT_SUMMARY_SQL = sql_with(*LAPS_VIEWS, body="""
SELECT season, round, any_value(event) AS event, Driver, Stint, first(Compound ORDER BY LapNumber) AS Compound,
       min(LapNumber) AS first_lap, max(LapNumber) AS last_lap, count(*) AS laps, min(LapTime) AS best_lap_time
FROM ingest_laps WHERE Stint IS NOT NULL
GROUP BY season, round, Driver, Stint
""")
