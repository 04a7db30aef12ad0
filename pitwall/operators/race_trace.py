"""Lap-by-lap views of a race: gaps, changes of order and tyre wear."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.relational import sql_with
from pitwall.operators.strategy import LAPS_VIEWS, QUICK_LAP_THRESHOLD, QUICK_LAPS_BODY, quick_laps


def lap_gap_to_leader(laps: DataFrame) -> DataFrame:
    """Each driver's gap, in seconds of race time, to the first driver to end the same lap.

    Lapped drivers are compared with the leader's end of that lap number.
    The window holds one lap of one race: a row per car.
    """
    first = F.min(F.struct("Time", "Driver")).over(Window.partitionBy("season", "round", "LapNumber"))
    return (laps.select("season", "round", "event", "Driver", "LapNumber", "Time").withColumn("_first", first)
            .select("season", "round", "event", "Driver", "LapNumber", F.col("_first.Driver").alias("leader"),
                    (F.col("Time") - F.col("_first.Time")).alias("gap")))


def overtakes(laps: DataFrame) -> DataFrame:
    """Every pair of drivers whose order changed from one lap's end to the next.

    Order is the time at the end of equal lap numbers, so lapping a slower car
    is no overtake, and equal times on either lap are none.  ``on_track`` is
    false when either driver entered or left the pits on that lap.
    """
    own = Window.partitionBy("season", "round", "Driver").orderBy("LapNumber")
    steps = (laps.select("season", "round", "event", "Driver", "LapNumber", "Time",
                         (F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()).alias("pits"))
             .withColumn("before", F.when(F.lag("LapNumber").over(own) == F.col("LapNumber") - 1, F.lag("Time").over(own)))
             .where(F.col("before").isNotNull()))
    a, b = steps.alias("a"), steps.select("season", "round", "LapNumber", "Driver", "Time", "before", "pits").alias("b")
    met = a.join(b, ["season", "round", "LapNumber"]).where((F.col("a.before") > F.col("b.before")) & (F.col("a.Time") < F.col("b.Time")))
    return met.select("season", "round", "event", "LapNumber", F.col("a.Driver").alias("passer"), F.col("b.Driver").alias("passed"),
                      (~F.col("a.pits") & ~F.col("b.pits")).alias("on_track"))


TYRE_COLUMNS = ["Stint", "Compound", "TyreLife", "PitInTime", "PitOutTime"]


def tyre_degradation(laps: DataFrame, threshold: float = QUICK_LAP_THRESHOLD) -> DataFrame:
    """Seconds a lap gets slower per lap of tyre age, for each compound and race.

    Least squares over quick laps outside the pits.  A run (one driver, stint
    and compound) has its own level and all runs share the slope, so it is the
    sum of the runs' covariances over the sum of their variances; both are
    built from partial sums.  The slope is null when no run has tyres of two ages.
    """
    raced = (quick_laps(laps, threshold, TYRE_COLUMNS).where("PitInTime IS NULL AND PitOutTime IS NULL")
             .dropna(subset=["Stint", "Compound", "TyreLife"]))
    runs = (raced.groupBy("season", "round", "event", "Compound", "Driver", "Stint")
            .agg(F.count(F.lit(1)).alias("laps"), F.regr_sxy("LapTime", "TyreLife").alias("sxy"), F.regr_sxx("LapTime", "TyreLife").alias("sxx")))
    return (runs.groupBy("season", "round", "event", "Compound")
            .agg(F.sum("laps").alias("laps"), F.count(F.lit(1)).alias("runs"), F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("seconds_per_lap"))
            .select("season", "round", "event", "Compound", "laps", "runs", "seconds_per_lap"))


# Equivalent DuckDB SQL (feeds registered as views under their names) -------

LAP_GAP_TO_LEADER_SQL = sql_with(*LAPS_VIEWS, ("fastest", """
SELECT season, round, LapNumber, min(Time) AS Time FROM ingest_laps GROUP BY ALL
"""), ("leaders", """
SELECT l.season, l.round, l.LapNumber, f.Time, min(l.Driver) AS leader
FROM ingest_laps l JOIN fastest f USING (season, round, LapNumber, Time) GROUP BY ALL
"""), body="""
SELECT l.season, l.round, l.event, l.Driver, l.LapNumber, s.leader, l.Time - s.Time AS gap
FROM ingest_laps l JOIN leaders s USING (season, round, LapNumber)
""")

OVERTAKES_SQL = sql_with(*LAPS_VIEWS, body="""
SELECT a.season, a.round, a.event, a.LapNumber, a.Driver AS passer, b.Driver AS passed,
       coalesce(a.PitInTime, a.PitOutTime, b.PitInTime, b.PitOutTime) IS NULL AS on_track
FROM ingest_laps a
JOIN ingest_laps b ON b.season = a.season AND b.round = a.round AND b.LapNumber = a.LapNumber AND a.Time < b.Time
JOIN ingest_laps c ON c.season = a.season AND c.round = a.round AND c.LapNumber = a.LapNumber - 1 AND c.Driver = a.Driver
JOIN ingest_laps d ON d.season = a.season AND d.round = a.round AND d.LapNumber = a.LapNumber - 1 AND d.Driver = b.Driver
WHERE c.Time > d.Time
""")

TYRE_DEGRADATION_SQL = sql_with(*LAPS_VIEWS, ("quick", QUICK_LAPS_BODY), ("raced", """
SELECT season, round, l.event, Driver, l.Compound, l.Stint, l.TyreLife AS x, l.LapTime AS y,
       avg(l.TyreLife) OVER run AS mx, avg(l.LapTime) OVER run AS my
FROM ingest_laps l SEMI JOIN quick USING (season, round, Driver, LapNumber)
WHERE PitInTime IS NULL AND PitOutTime IS NULL AND Stint IS NOT NULL AND Compound IS NOT NULL AND TyreLife IS NOT NULL
WINDOW run AS (PARTITION BY season, round, Driver, Compound, Stint)
"""), body="""
SELECT season, round, event, Compound, count(*) AS laps, count(DISTINCT (Driver, Stint)) AS runs,
       CASE WHEN sum((x - mx) ^ 2) > 1e-9 THEN sum((x - mx) * (y - my)) / sum((x - mx) ^ 2) END AS seconds_per_lap
FROM raced GROUP BY ALL
""")
