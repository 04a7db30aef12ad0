"""Cleaning of the landed feeds into the stored season tables.

A round is *loaded* when its race classification landed for a calendar
event that is not a test and took place by the cut-off date.  Every other
feed keeps only loaded rounds and takes the round's venue (``event``) from
the calendar.  Exact re-deliveries collapse to one row per natural key; the
deduplication aggregates map-side first, so a key with many copies never
lands in one task as many rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import duration_text_seconds, nan_to_null, nanos_to_seconds, to_int
from pitwall.operators.relational import sql_with

# Default data cut-off: rounds on or before this instant are expected to
# have landed.
DEFAULT_AS_OF = dt.datetime(2026, 9, 15, 0, 0, 0)

TESTING = "testing"

RESULTS_COLUMNS = [
    "season", "round", "event", "DriverNumber", "BroadcastName", "Abbreviation", "DriverId",
    "TeamName", "TeamColor", "TeamId", "FirstName", "LastName", "FullName", "HeadshotUrl",
    "CountryCode", "Position", "ClassifiedPosition", "GridPosition", "Time", "Status", "Points",
]
QUALIFYING_COLUMNS = [
    "season", "round", "event", "DriverNumber", "BroadcastName", "Abbreviation", "DriverId",
    "TeamName", "TeamColor", "TeamId", "FirstName", "LastName", "FullName", "HeadshotUrl",
    "CountryCode", "Position", "ClassifiedPosition", "Status", "Q1", "Q2", "Q3",
]
LAPS_COLUMNS = [
    "season", "round", "event", "Driver", "DriverNumber", "Team", "LapNumber", "Time", "LapTime",
    "Stint", "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time", "Sector3Time",
    "IsPersonalBest", "Compound", "TyreLife", "FreshTyre", "LapStartTime", "LapStartDate",
    "TrackStatus", "Position", "Deleted", "DeletedReason", "IsAccurate", "received_at",
]
WEATHER_COLUMNS = [
    "season", "round", "event", "Time", "AirTemp", "Humidity", "Pressure", "Rainfall",
    "TrackTemp", "WindDirection", "WindSpeed",
]

_LAP_DURATIONS = ["Time", "LapTime", "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time",
                  "Sector3Time", "LapStartTime"]
_LAP_COUNTERS = ["LapNumber", "Stint", "TyreLife", "Position"]


def _as_of(as_of: dt.datetime | str | None):
    value = DEFAULT_AS_OF if as_of is None else as_of
    return F.lit(value).cast("timestamp_ntz")


def _not_testing(fmt="EventFormat"):
    return ~F.col(fmt).eqNullSafe(TESTING)


def _ordered(df: DataFrame, first: list[str]) -> DataFrame:
    """Put the named columns first; any other columns follow unchanged."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def completed_events(schedule: DataFrame, as_of=None) -> DataFrame:
    """Calendar events held by ``as_of``, testing excluded: the rounds to load."""
    return (schedule
            .where(_not_testing() & (F.col("EventDate") <= _as_of(as_of)))
            .select("event_key", "season", F.col("RoundNumber").alias("round"),
                    F.col("Location").alias("event"), "EventName", "EventDate"))


def event_availability(schedule: DataFrame, as_of=None) -> DataFrame:
    """Every non-testing round flagged available (held by ``as_of``) or pending."""
    available = F.coalesce(F.col("EventDate") <= _as_of(as_of), F.lit(False))
    w = Window.partitionBy("season").orderBy("round", "event_key")
    return (schedule.where(_not_testing())
            .select("event_key", "season", F.col("RoundNumber").alias("round"),
                    F.col("Location").alias("event"), "EventDate")
            .withColumn("available", available)
            .withColumn("status", F.when(F.col("available"), "available").otherwise("pending"))
            .withColumn("rank", F.row_number().over(w)))


def canonicalize_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rewrite ``FirstName`` and ``FullName`` from the alias list by ``DriverId``."""
    a = aliases.select(F.col("DriverId").alias("_alias_id"),
                       F.col("FirstName").alias("_alias_first"),
                       F.col("FullName").alias("_alias_full"))
    matched = F.col("_alias_id").isNotNull()
    return (df.join(a, df["DriverId"] == a["_alias_id"], "left")
              .withColumn("FirstName", F.when(matched, F.col("_alias_first")).otherwise(F.col("FirstName")))
              .withColumn("FullName", F.when(matched, F.col("_alias_full")).otherwise(F.col("FullName")))
              .drop("_alias_id", "_alias_first", "_alias_full"))


def ingest_results(race_results: DataFrame, schedule: DataFrame, aliases: DataFrame,
                   as_of=None) -> DataFrame:
    """Clean race classification: loaded rounds, event tag, canonical names, types."""
    events = (completed_events(schedule, as_of)
              .select("season", "round", "event")
              .dropDuplicates(["season", "round"]))
    rows = (race_results.dropDuplicates(["season", "round", "DriverId"])
            .join(events, ["season", "round"], "inner"))
    rows = canonicalize_names(rows, aliases)
    rows = drop_session_columns(rows.withColumn("Position", to_int("Position"))
                                .withColumn("GridPosition", to_int("GridPosition"))
                                .withColumn("Time", nanos_to_seconds("Time"))
                                .withColumn("Points", nan_to_null("Points")), "race")
    return _ordered(rows, RESULTS_COLUMNS)


# Columns a classification keeps only for one kind of session.
SESSION_ONLY_COLUMNS = {
    "race": ["Q1", "Q2", "Q3"],
    "qualifying": ["Points", "Time", "GridPosition"],
}


def drop_session_columns(df: DataFrame, kind: str) -> DataFrame:
    """Drop the columns that do not belong to a race or qualifying table; absent names are ignored."""
    return df.drop(*SESSION_ONLY_COLUMNS[kind])


def loaded_rounds(results: DataFrame) -> DataFrame:
    """Distinct ``(season, round, event)`` of cleaned results."""
    return results.select("season", "round", "event").distinct()


def ingest_qualifying(qualifying_results: DataFrame, results: DataFrame,
                      aliases: DataFrame) -> DataFrame:
    """Clean qualifying of loaded rounds: event tag, names, times in seconds."""
    rows = (qualifying_results.dropDuplicates(["season", "round", "DriverId"])
            .join(loaded_rounds(results), ["season", "round"], "inner"))
    rows = canonicalize_names(rows, aliases)
    rows = drop_session_columns(rows.withColumn("Position", to_int("Position"))
                                .withColumn("Q1", duration_text_seconds("Q1"))
                                .withColumn("Q2", duration_text_seconds("Q2"))
                                .withColumn("Q3", duration_text_seconds("Q3")), "qualifying")
    return _ordered(rows, QUALIFYING_COLUMNS)


LAP_KEY = ["season", "round", "Driver", "LapNumber"]
WEATHER_KEY = ["season", "round", "Time"]


def _with_extras(declared: list[str], feed: DataFrame) -> list[str]:
    """The declared columns, then what else the feed has."""
    return [*declared, *[c for c in feed.columns if c not in declared]]


def _of_loaded_rounds(feed: DataFrame, results: DataFrame, tasks: int | None) -> DataFrame:
    """The feed's rows of loaded rounds with their ``event``, whole races dealt among ``tasks`` tasks, if given.

    The rows are dealt before the join, and the rounds alike, so the join, the
    removal of copies and windows within a race all follow in those tasks.
    """
    rounds = loaded_rounds(results)
    if tasks is not None:
        feed, rounds = (df.repartition(tasks, "season", "round") for df in (feed, rounds))
    return feed.join(rounds, ["season", "round"], "inner")


def ingest_laps(lap_timing: DataFrame, results: DataFrame, columns: list[str] | None = None,
                tasks: int | None = None) -> DataFrame:
    """Clean lap timing of loaded rounds: seconds, integer counters, one row per lap.

    ``columns`` (default: all, extra ones included) picks the output columns; the lap key is
    always kept.  Re-delivered laps are exact copies, so a hash ``distinct``
    over the projection leaves one row per lap, and only the requested
    columns are read.  ``tasks`` deals whole races among so many tasks
    (see :func:`_of_loaded_rounds`).  Without it, copies are combined before the shuffle.
    """
    wanted = (_with_extras(LAPS_COLUMNS, lap_timing) if columns is None
              else [c for c in LAPS_COLUMNS if c in set(columns) | set(LAP_KEY)])
    raw = [c for c in wanted if c != "event"]
    rows = _of_loaded_rounds(lap_timing.select(*raw), results, tasks)
    for c in _LAP_DURATIONS:
        if c in wanted:
            rows = rows.withColumn(c, nanos_to_seconds(c))
    for c in _LAP_COUNTERS:
        if c in wanted:
            rows = rows.withColumn(c, to_int(c))
    return rows.select(*wanted).distinct()


def ingest_weather(weather_samples: DataFrame, results: DataFrame, columns: list[str] | None = None,
                   tasks: int | None = None) -> DataFrame:
    """Clean weather samples of loaded rounds: seconds, NaN to null, one row per sample.

    As for laps, repeated samples are exact copies and collapse in a hash
    ``distinct`` over the requested columns (the sample key always kept),
    in so many ``tasks`` of whole races.
    """
    wanted = (_with_extras(WEATHER_COLUMNS, weather_samples) if columns is None
              else [c for c in WEATHER_COLUMNS if c in set(columns) | set(WEATHER_KEY)])
    raw = [c for c in wanted if c != "event"]
    rows = _of_loaded_rounds(weather_samples.select(*raw), results, tasks)
    for c in ["AirTemp", "Humidity", "Pressure", "TrackTemp", "WindSpeed"]:
        if c in wanted:
            rows = rows.withColumn(c, nan_to_null(c))
    rows = rows.withColumn("Time", nanos_to_seconds("Time"))
    return rows.select(*wanted).distinct()


def landed_rows(feed: DataFrame, rounds: DataFrame) -> DataFrame:
    """(season, round, n): how many different rows landed for each of ``rounds``; repeated rows count once.

    Rows are compared by a hash of all their cells, in which nulls and NaN
    equal each other, so only the hashes are moved.  Two different rows of one
    round with the same 128 bits are not to be expected.
    """
    cells = [(F.col(f"`{c}`") + F.lit(0.0)).alias(c) if t in ("double", "float") else F.col(f"`{c}`") for c, t in feed.dtypes]
    row = [*cells, *[F.col(f"`{c}`").isNull() for c in feed.columns]]
    return (feed.join(rounds.select("season", "round").distinct(), ["season", "round"], "left_semi")
            .select("season", "round", F.xxhash64(*row).alias("_h1"), F.xxhash64(F.lit(1), *reversed(row)).alias("_h2")).distinct()
            .groupBy("season", "round").agg(F.count(F.lit(1)).alias("n")))


def session_load_report(schedule: DataFrame, race: DataFrame, qualifying: DataFrame, laps: DataFrame, weather: DataFrame,
                        as_of=None) -> DataFrame:
    """For every completed event, the rows landed in each feed and whether the round loads.

    A round loads when its race classification has landed; what else is
    missing is told by the counts, and by the status for qualifying.
    """
    out = completed_events(schedule, as_of).select("event_key", "season", "round", "event")
    for name, feed in {"results_rows": race, "qualifying_rows": qualifying, "lap_rows": laps, "weather_rows": weather}.items():
        out = (out.join(landed_rows(feed, out).withColumnRenamed("n", name), ["season", "round"], "left")
               .withColumn(name, F.coalesce(name, F.lit(0)).cast("long")))
    status = F.when(F.col("results_rows") == 0, "race missing").when(F.col("qualifying_rows") == 0, "qualifying missing").otherwise("loaded")
    return out.select("event_key", "season", "round", "event", "results_rows", "qualifying_rows", "lap_rows", "weather_rows", status.alias("status"))


def driver_name_changes(race_results: DataFrame, qualifying_results: DataFrame,
                        results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows of the kept rounds whose names the alias list rewrites."""
    rounds = loaded_rounds(results).select("season", "round")
    a = aliases.select("DriverId", F.col("FirstName").alias("new_FirstName"),
                       F.col("FullName").alias("new_FullName"))

    def audit(feed: DataFrame, session: str) -> DataFrame:
        rows = (feed.dropDuplicates(["season", "round", "DriverId"])
                .join(rounds, ["season", "round"], "inner")
                .join(a, "DriverId", "inner")
                .where(~F.col("FirstName").eqNullSafe(F.col("new_FirstName"))
                       | ~F.col("FullName").eqNullSafe(F.col("new_FullName"))))
        return rows.select(F.lit(session).alias("session"), "season", "round", "DriverId",
                           F.col("FirstName").alias("old_FirstName"),
                           F.col("FullName").alias("old_FullName"),
                           "new_FirstName", "new_FullName")

    return audit(race_results, "race").unionByName(audit(qualifying_results, "qualifying"))


# Equivalent DuckDB SQL (feeds registered as views under their names) -------

COMPLETED_EVENTS_SQL = """
SELECT event_key, season, RoundNumber AS round, Location AS event, EventName, EventDate
FROM schedule
WHERE EventFormat IS DISTINCT FROM 'testing' AND EventDate <= TIMESTAMP '2026-09-15 00:00:00'
"""

EVENT_AVAILABILITY_SQL = """
SELECT event_key, season, RoundNumber AS round, Location AS event, EventDate,
       coalesce(EventDate <= TIMESTAMP '2026-09-15 00:00:00', false) AS available,
       CASE WHEN coalesce(EventDate <= TIMESTAMP '2026-09-15 00:00:00', false)
            THEN 'available' ELSE 'pending' END AS status,
       CAST(row_number() OVER (PARTITION BY season ORDER BY RoundNumber, event_key) AS INTEGER) AS rank
FROM schedule
WHERE EventFormat IS DISTINCT FROM 'testing'
"""

INGEST_RESULTS_SQL = """
SELECT r.season, r.round, e.Location AS event, r.DriverNumber, r.BroadcastName, r.Abbreviation,
       r.DriverId, r.TeamName, r.TeamColor, r.TeamId,
       CASE WHEN a.DriverId IS NOT NULL THEN a.FirstName ELSE r.FirstName END AS FirstName,
       r.LastName,
       CASE WHEN a.DriverId IS NOT NULL THEN a.FullName ELSE r.FullName END AS FullName,
       r.HeadshotUrl, r.CountryCode,
       CAST(CASE WHEN isnan(r.Position) THEN NULL ELSE r.Position END AS INTEGER) AS Position,
       r.ClassifiedPosition,
       CAST(CASE WHEN isnan(r.GridPosition) THEN NULL ELSE r.GridPosition END AS INTEGER) AS GridPosition,
       CAST(r.Time AS DOUBLE) / 1e9 AS Time, r.Status,
       CASE WHEN isnan(r.Points) THEN NULL ELSE r.Points END AS Points
FROM (SELECT DISTINCT * FROM race_results) r
JOIN (SELECT DISTINCT season, RoundNumber, Location FROM schedule
      WHERE EventFormat IS DISTINCT FROM 'testing'
        AND EventDate <= TIMESTAMP '2026-09-15 00:00:00') e
  ON e.season = r.season AND e.RoundNumber = r.round
LEFT JOIN driver_aliases a ON a.DriverId = r.DriverId
"""

LOADED_ROUNDS_SQL = "SELECT DISTINCT season, round, event FROM ingest_results"

_QTIME = r"""CASE WHEN regexp_full_match({c}, '(\d+) days (\d{{1,2}}):(\d{{2}}):(\d{{2}}(?:\.\d{{1,9}})?)')
     THEN CAST(CAST(regexp_extract({c}, '(\d+) days', 1) AS DECIMAL(20,0)) * 86400
             + CAST(regexp_extract({c}, ' (\d{{1,2}}):', 1) AS DECIMAL(20,0)) * 3600
             + CAST(regexp_extract({c}, ':(\d{{2}}):', 1) AS DECIMAL(20,0)) * 60
             + CAST(regexp_extract({c}, ':(\d{{2}}(?:\.\d{{1,9}})?)$', 1) AS DECIMAL(20,9)) AS DOUBLE)
     END"""

INGEST_QUALIFYING_SQL = f"""
SELECT q.season, q.round, l.event, q.DriverNumber, q.BroadcastName, q.Abbreviation, q.DriverId,
       q.TeamName, q.TeamColor, q.TeamId,
       CASE WHEN a.DriverId IS NOT NULL THEN a.FirstName ELSE q.FirstName END AS FirstName,
       q.LastName,
       CASE WHEN a.DriverId IS NOT NULL THEN a.FullName ELSE q.FullName END AS FullName,
       q.HeadshotUrl, q.CountryCode,
       CAST(CASE WHEN isnan(q.Position) THEN NULL ELSE q.Position END AS INTEGER) AS Position,
       q.ClassifiedPosition, q.Status,
       {_QTIME.format(c="q.Q1")} AS Q1,
       {_QTIME.format(c="q.Q2")} AS Q2,
       {_QTIME.format(c="q.Q3")} AS Q3
FROM (SELECT DISTINCT * FROM qualifying_results) q
JOIN loaded_rounds l ON l.season = q.season AND l.round = q.round
LEFT JOIN driver_aliases a ON a.DriverId = q.DriverId
"""


def _int(c: str) -> str:
    return f"CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS INTEGER)"


def _secs(c: str) -> str:
    return f"CAST({c} AS DOUBLE) / 1e9"


INGEST_LAPS_SQL = f"""
SELECT DISTINCT t.season, t.round, l.event, t.Driver, t.DriverNumber, t.Team,
       {_int("t.LapNumber")} AS LapNumber, {_secs("t.Time")} AS Time, {_secs("t.LapTime")} AS LapTime,
       {_int("t.Stint")} AS Stint, {_secs("t.PitOutTime")} AS PitOutTime, {_secs("t.PitInTime")} AS PitInTime,
       {_secs("t.Sector1Time")} AS Sector1Time, {_secs("t.Sector2Time")} AS Sector2Time,
       {_secs("t.Sector3Time")} AS Sector3Time, t.IsPersonalBest, t.Compound,
       {_int("t.TyreLife")} AS TyreLife, t.FreshTyre, {_secs("t.LapStartTime")} AS LapStartTime,
       t.LapStartDate, t.TrackStatus, {_int("t.Position")} AS Position, t.Deleted, t.DeletedReason,
       t.IsAccurate, t.received_at
FROM lap_timing t
JOIN loaded_rounds l ON l.season = t.season AND l.round = t.round
"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


INGEST_WEATHER_SQL = f"""
SELECT DISTINCT w.season, w.round, l.event, {_secs("w.Time")} AS Time, {_nn("w.AirTemp")} AS AirTemp,
       {_nn("w.Humidity")} AS Humidity, {_nn("w.Pressure")} AS Pressure, w.Rainfall,
       {_nn("w.TrackTemp")} AS TrackTemp, w.WindDirection, {_nn("w.WindSpeed")} AS WindSpeed
FROM weather_samples w
JOIN loaded_rounds l ON l.season = w.season AND l.round = w.round
"""

DRIVER_NAME_CHANGES_SQL = """
SELECT 'race' AS session, r.season, r.round, r.DriverId, r.FirstName AS old_FirstName,
       r.FullName AS old_FullName, a.FirstName AS new_FirstName, a.FullName AS new_FullName
FROM (SELECT DISTINCT * FROM race_results) r
JOIN (SELECT DISTINCT season, round FROM loaded_rounds) l ON l.season = r.season AND l.round = r.round
JOIN driver_aliases a ON a.DriverId = r.DriverId
WHERE r.FirstName IS DISTINCT FROM a.FirstName OR r.FullName IS DISTINCT FROM a.FullName
UNION ALL
SELECT 'qualifying', q.season, q.round, q.DriverId, q.FirstName, q.FullName, a.FirstName, a.FullName
FROM (SELECT DISTINCT * FROM qualifying_results) q
JOIN (SELECT DISTINCT season, round FROM loaded_rounds) l ON l.season = q.season AND l.round = q.round
JOIN driver_aliases a ON a.DriverId = q.DriverId
WHERE q.FirstName IS DISTINCT FROM a.FirstName OR q.FullName IS DISTINCT FROM a.FullName
"""

RESULTS_VIEWS = (("ingest_results", INGEST_RESULTS_SQL),)
ROUNDS_VIEWS = RESULTS_VIEWS + (("loaded_rounds", LOADED_ROUNDS_SQL),)

CLEANED_RESULTS_SQL = sql_with(*RESULTS_VIEWS, body="SELECT * FROM ingest_results")
CLEANED_QUALIFYING_SQL = sql_with(*ROUNDS_VIEWS, body=INGEST_QUALIFYING_SQL)
CLEANED_LAPS_SQL = sql_with(*ROUNDS_VIEWS, body=INGEST_LAPS_SQL)
CLEANED_WEATHER_SQL = sql_with(*ROUNDS_VIEWS, body=INGEST_WEATHER_SQL)
NAME_CHANGES_SQL = sql_with(*ROUNDS_VIEWS, body=DRIVER_NAME_CHANGES_SQL)

SESSION_LOAD_REPORT_SQL = sql_with(("completed", COMPLETED_EVENTS_SQL), *[(f"rows_{feed}", f"""
SELECT season, round, count(*) AS n FROM (SELECT DISTINCT * FROM {feed}) GROUP BY ALL
""") for feed in ("race_results", "qualifying_results", "lap_timing", "weather_samples")], body="""
SELECT e.event_key, e.season, e.round, e.event, coalesce(r.n, 0) AS results_rows, coalesce(q.n, 0) AS qualifying_rows,
       coalesce(l.n, 0) AS lap_rows, coalesce(w.n, 0) AS weather_rows,
       CASE WHEN r.n IS NULL THEN 'race missing' WHEN q.n IS NULL THEN 'qualifying missing' ELSE 'loaded' END AS status
FROM completed e
LEFT JOIN rows_race_results r USING (season, round) LEFT JOIN rows_qualifying_results q USING (season, round)
LEFT JOIN rows_lap_timing l USING (season, round) LEFT JOIN rows_weather_samples w USING (season, round)
""")
