"""Race records: comebacks, retirements, position matrices and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import is_dnf, not_classified, not_finished, position_delta, severity_band, signed_label
from pitwall.operators.ingest import RESULTS_VIEWS, ROUNDS_VIEWS
from pitwall.operators.relational import ranked, sql_with, top_k


def grid_vs_finish(results: DataFrame) -> DataFrame:
    """Grid, finish and points of every result."""
    return results.select("season", "round", "event", "DriverId", "FullName", "TeamName",
                          "GridPosition", "Position", "Points")


def event_calendar(results: DataFrame) -> DataFrame:
    """Loaded races of each season in calendar order."""
    rounds = results.select("season", "round", "event").dropDuplicates(["season", "round"])
    return ranked(rounds, ["season"], [F.asc("round")])


def team_list(results: DataFrame) -> DataFrame:
    """Teams of each season in binary alphabetical order."""
    teams = results.select("season", "TeamName").distinct()
    return ranked(teams, ["season"], [F.asc("TeamName")])


def _ranked_deltas(results: DataFrame, absolute: bool) -> DataFrame:
    both = F.col("GridPosition").isNotNull() & F.col("Position").isNotNull()
    out = (results.where(both)
           .withColumn("delta", position_delta("GridPosition", "Position")))
    if absolute:
        out = out.withColumn("abs_delta", F.abs(F.col("delta")))
    return out


def top_comebacks(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest grid-to-finish gains per season."""
    rows = _ranked_deltas(results, absolute=False)
    return (top_k(rows, ["season"], [F.desc("delta"), F.asc("round"), F.asc("DriverId")], k)
            .select("season", "rank", "round", "event", "DriverId", "FullName", "TeamName",
                    "GridPosition", "Position", "delta"))


def position_outliers(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` results per season with the largest absolute position change."""
    rows = _ranked_deltas(results, absolute=True)
    return (top_k(rows, ["season"], [F.desc("abs_delta"), F.asc("round"), F.asc("DriverId")], k)
            .select("season", "rank", "round", "event", "DriverId", "FullName", "TeamName",
                    "GridPosition", "Position", "delta", "abs_delta"))


def dnf_flags(results: DataFrame) -> DataFrame:
    """Every result flagged under the three retirement rules."""
    return results.select("season", "round", "DriverId", "FullName", "Status",
                          is_dnf("Status", "not_finished").alias("not_finished"),
                          is_dnf("Status", "not_classified").alias("not_classified"),
                          is_dnf("Status", "retired_or_dsq").alias("retired_or_dsq"))


def dnf_by_driver(results: DataFrame, k: int = 8) -> DataFrame:
    """Drivers with most retirements or disqualifications, top ``k`` per season."""
    per_driver = (results.groupBy("season", "FullName")
                  .agg(F.count_if(is_dnf("Status", "retired_or_dsq")).alias("dnfs"))
                  .where(F.col("dnfs") > 0))
    return (top_k(per_driver, ["season"], [F.desc("dnfs"), F.asc("FullName")], k)
            .select("season", "rank", "FullName", "dnfs"))


def dnf_by_event(results: DataFrame) -> DataFrame:
    """Non-finishers in every loaded race, zero-filled, with calendar rank."""
    counted = F.col("FullName").isNotNull() & not_finished()
    per_round = (results.groupBy("season", "round")
                 .agg(F.first("event").alias("event"), F.count_if(counted).alias("dnf")))
    return ranked(per_round, ["season"], [F.asc("round")]).select("season", "round", "event", "dnf", "rank")


def dnf_by_event_unclassified(results: DataFrame) -> DataFrame:
    """Retirements per race under the stricter rule; races without any are left out."""
    counted = F.col("FullName").isNotNull() & not_classified()
    return (results.groupBy("season", "round")
            .agg(F.first("event").alias("event"), F.count_if(counted).alias("dnf"))
            .where(F.col("dnf") >= 1))


def dnf_severity_by_event(results: DataFrame) -> DataFrame:
    """Non-finishers per race with a low / medium / high band."""
    return (dnf_by_event(results)
            .select("season", "round", "event", "dnf", severity_band("dnf").alias("band")))


def most_chaotic_event(results: DataFrame) -> DataFrame:
    """The race with most non-finishers per season; the earliest wins a tie."""
    return (top_k(dnf_by_event(results).drop("rank"), ["season"], [F.desc("dnf"), F.asc("round")], 1,
                  rank_col="_r")
            .select("season", "round", "event", "dnf"))


def latest_race_results(results: DataFrame) -> DataFrame:
    """All results of each season's most recent loaded race.

    The latest round comes from a grouped maximum (combined map-side) and
    is applied as a semi-join, so a large season is never gathered into one
    window partition.
    """
    latest = results.groupBy("season").agg(F.max("round").alias("round"))
    return (results.join(latest, ["season", "round"], "left_semi")
            .select("season", "round", "event", "DriverId", "FullName", "Abbreviation",
                    "TeamName", "Position", "Status", "Points"))


def top_finishers(results: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` classified drivers of each season's latest race."""
    latest = latest_race_results(results)
    return (top_k(latest, ["season"], [F.asc_nulls_last("Position"), F.asc("DriverId")], n)
            .select("season", "rank", "round", "DriverId", "FullName", "Abbreviation", "TeamName",
                    "Position"))


def results_missing_time(results: DataFrame) -> DataFrame:
    """Audit: cleaned results with no race time."""
    return (results.where(F.col("Time").isNull())
            .select("season", "round", "event", "DriverId", "FullName", "TeamName", "Status",
                    "Position"))


def driver_order(results: DataFrame) -> DataFrame:
    """Drivers by the sum of their finishing positions, lowest first."""
    per_driver = (results.groupBy("season", "FullName")
                  .agg(F.coalesce(F.sum("Position"), F.lit(0)).cast("long").alias("position_sum")))
    return ranked(per_driver, ["season"], [F.asc("position_sum"), F.asc("FullName")])


def position_matrix(results: DataFrame) -> DataFrame:
    """Dense driver x race matrix of mean grid, finish and places gained, long form.

    The frame is every (driver, round) pair of a season: the season's
    distinct drivers joined on ``season`` to its distinct rounds.  The
    output is that matrix by definition; its size per season is drivers
    times rounds.  Cell values come from one grouped pass and a left join.
    """
    both = F.col("GridPosition").isNotNull() & F.col("Position").isNotNull()
    cells = (results.groupBy("season", "FullName", "round")
             .agg(F.avg("GridPosition").alias("GridPosition"),
                  F.avg("Position").alias("Position"),
                  F.avg(F.when(both, F.col("GridPosition") - F.col("Position"))).alias("delta")))
    drivers = results.select("season", "FullName").distinct()
    rounds = results.select("season", "round", "event").dropDuplicates(["season", "round"])
    frame = drivers.join(rounds, "season", "inner")
    return (frame.join(cells, ["season", "FullName", "round"], "left")
            .select("season", "FullName", "round", "event", "GridPosition", "Position", "delta"))


def position_matrix_wide(results: DataFrame, value: str = "delta") -> DataFrame:
    """One row per (season, driver), one column per round holding ``value``.

    The round list is read first (one small distinct query) and handed to
    ``pivot``, so the pivot needs no extra pass and no value cap applies.
    """
    matrix = position_matrix(results)
    rounds = sorted(r[0] for r in results.select("round").distinct().collect())
    return (matrix.groupBy("season", "FullName").pivot("round", rounds)
            .agg(F.first(value, ignorenulls=True)))


# A season's usual rounds; a wide matrix always has a column for each.
USUAL_ROUNDS = 24


def position_matrix_columns(results: DataFrame) -> DataFrame:
    """The driver x race matrices with a column ``round_N`` per round, one row per driver and measure.

    Rounds beyond the usual ones get columns after those, so none is lost.
    """
    rounds = {r[0] for r in results.select("round").distinct().collect()}
    columns = [*range(1, USUAL_ROUNDS + 1), *sorted(rounds - set(range(1, USUAL_ROUNDS + 1)))]
    measures = ["GridPosition", "Position", "delta"]
    long = position_matrix(results).select("season", "FullName", "round", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("cell"))
    wide = (long.groupBy("season", "FullName", "cell.measure")
            .agg(*[F.max(F.when(F.col("round") == n, F.col("cell.value"))).alias(f"round_{n}") for n in columns]))
    order = driver_order(results).select("season", "FullName", F.col("rank").alias("driver_rank"))
    return wide.join(order, ["season", "FullName"], "left").select("season", "FullName", "measure", "driver_rank", *[f"round_{n}" for n in columns])


def position_heatmap_labels(results: DataFrame, missing: str = "") -> DataFrame:
    """Heatmap cells of places gained with signed labels and display ranks."""
    matrix = position_matrix(results)
    drivers = driver_order(results).select("season", "FullName", F.col("rank").alias("driver_rank"))
    rounds = event_calendar(results).select("season", "round", F.col("rank").alias("round_rank"))
    return (matrix.join(drivers, ["season", "FullName"], "left")
            .join(rounds, ["season", "round"], "left")
            .select("season", "FullName", "round", "delta",
                    signed_label("delta", missing).alias("label"), "driver_rank", "round_rank"))


# Equivalent DuckDB SQL (feeds registered as views under their names) -------

GRID_VS_FINISH_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, round, event, DriverId, FullName, TeamName, GridPosition, Position, Points FROM ingest_results
""")

EVENT_CALENDAR_BODY = """
SELECT season, round, event, CAST(row_number() OVER (PARTITION BY season ORDER BY round) AS INTEGER) AS rank
FROM loaded_rounds
"""
EVENT_CALENDAR_SQL = sql_with(*ROUNDS_VIEWS, body=EVENT_CALENDAR_BODY)

TEAM_LIST_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, TeamName, CAST(row_number() OVER (PARTITION BY season ORDER BY TeamName) AS INTEGER) AS rank
FROM (SELECT DISTINCT season, TeamName FROM ingest_results)
""")

_DELTA_COLS = "season, rank, round, event, DriverId, FullName, TeamName, GridPosition, Position, delta"

TOP_COMEBACKS_SQL = sql_with(*RESULTS_VIEWS, body=f"""
SELECT {_DELTA_COLS} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY delta DESC, round, DriverId) AS INTEGER) AS rank
  FROM (SELECT *, GridPosition - Position AS delta FROM ingest_results
        WHERE GridPosition IS NOT NULL AND Position IS NOT NULL))
WHERE rank <= 10
""")

POSITION_OUTLIERS_SQL = sql_with(*RESULTS_VIEWS, body=f"""
SELECT {_DELTA_COLS}, abs_delta FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY abs_delta DESC, round, DriverId)
                 AS INTEGER) AS rank
  FROM (SELECT *, GridPosition - Position AS delta, abs(GridPosition - Position) AS abs_delta
        FROM ingest_results WHERE GridPosition IS NOT NULL AND Position IS NOT NULL))
WHERE rank <= 10
""")

DNF_FLAGS_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, round, DriverId, FullName, Status,
       Status IS DISTINCT FROM 'Finished' AS not_finished,
       NOT coalesce(Status IN ('Finished', 'Lapped'), false) AS not_classified,
       coalesce(Status IN ('Retired', 'Disqualified'), false) AS retired_or_dsq
FROM ingest_results
""")

DNF_BY_DRIVER_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, rank, FullName, dnfs FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY dnfs DESC, FullName) AS INTEGER) AS rank
  FROM (SELECT season, FullName, count(*) FILTER (WHERE Status IN ('Retired', 'Disqualified')) AS dnfs
        FROM ingest_results GROUP BY ALL) WHERE dnfs > 0)
WHERE rank <= 8
""")

_DNF_BY_EVENT_VIEW = ("dnf_by_event", """
SELECT c.season, c.round, c.event, coalesce(d.dnf, 0) AS dnf, c.rank
FROM event_calendar c
LEFT JOIN (SELECT season, round,
                  count(*) FILTER (WHERE FullName IS NOT NULL AND Status IS DISTINCT FROM 'Finished') AS dnf
           FROM ingest_results GROUP BY ALL) d
  ON d.season = c.season AND d.round = c.round
""")
_DNF_VIEWS = ROUNDS_VIEWS + (("event_calendar", EVENT_CALENDAR_BODY), _DNF_BY_EVENT_VIEW)

DNF_BY_EVENT_SQL = sql_with(*_DNF_VIEWS, body="SELECT season, round, event, dnf, rank FROM dnf_by_event")

DNF_BY_EVENT_UNCLASSIFIED_SQL = sql_with(*ROUNDS_VIEWS, body="""
SELECT r.season, r.round, l.event, count(*) AS dnf
FROM ingest_results r JOIN loaded_rounds l ON l.season = r.season AND l.round = r.round
WHERE r.FullName IS NOT NULL AND NOT coalesce(r.Status IN ('Finished', 'Lapped'), false)
GROUP BY ALL
""")

DNF_SEVERITY_BY_EVENT_SQL = sql_with(*_DNF_VIEWS, body="""
SELECT season, round, event, dnf,
       CASE WHEN dnf <= 2 THEN 'low' WHEN dnf <= 5 THEN 'medium' ELSE 'high' END AS band
FROM dnf_by_event
""")

MOST_CHAOTIC_EVENT_SQL = sql_with(*_DNF_VIEWS, body="""
SELECT season, round, event, dnf FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY dnf DESC, round) AS rn FROM dnf_by_event)
WHERE rn = 1
""")

_LATEST_VIEW = ("latest", """
SELECT season, round, event, DriverId, FullName, Abbreviation, TeamName, Position, Status, Points
FROM ingest_results r
WHERE round = (SELECT max(round) FROM ingest_results m WHERE m.season = r.season)
""")

LATEST_RACE_RESULTS_SQL = sql_with(*RESULTS_VIEWS, _LATEST_VIEW, body="SELECT * FROM latest")

TOP_FINISHERS_BODY = """
SELECT season, rank, round, DriverId, FullName, Abbreviation, TeamName, Position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY Position ASC NULLS LAST, DriverId)
                 AS INTEGER) AS rank
  FROM latest) WHERE rank <= 5
"""
TOP_FINISHERS_SQL = sql_with(*RESULTS_VIEWS, _LATEST_VIEW, body=TOP_FINISHERS_BODY)
TOP_FINISHERS_VIEWS = RESULTS_VIEWS + (_LATEST_VIEW, ("top_finishers", TOP_FINISHERS_BODY))

RESULTS_MISSING_TIME_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, round, event, DriverId, FullName, TeamName, Status, Position FROM ingest_results WHERE Time IS NULL
""")

_DRIVER_ORDER_BODY = """
SELECT season, FullName, position_sum,
       CAST(row_number() OVER (PARTITION BY season ORDER BY position_sum, FullName) AS INTEGER) AS rank
FROM (SELECT season, FullName, CAST(coalesce(sum(Position), 0) AS BIGINT) AS position_sum
      FROM ingest_results GROUP BY ALL)
"""
DRIVER_ORDER_SQL = sql_with(*RESULTS_VIEWS, body=_DRIVER_ORDER_BODY)

_MATRIX_BODY = """
SELECT d.season, d.FullName, l.round, l.event, c.GridPosition, c.Position, c.delta
FROM (SELECT DISTINCT season, FullName FROM ingest_results) d
JOIN loaded_rounds l ON l.season = d.season
LEFT JOIN (SELECT season, FullName, round, avg(GridPosition) AS GridPosition, avg(Position) AS Position,
                  avg(CASE WHEN GridPosition IS NOT NULL AND Position IS NOT NULL
                           THEN GridPosition - Position END) AS delta
           FROM ingest_results GROUP BY ALL) c
  ON c.season = d.season AND c.FullName = d.FullName AND c.round = l.round
"""
POSITION_MATRIX_SQL = sql_with(*ROUNDS_VIEWS, body=_MATRIX_BODY)

POSITION_HEATMAP_LABELS_SQL = sql_with(*ROUNDS_VIEWS, ("m", _MATRIX_BODY), ("o", _DRIVER_ORDER_BODY),
                                       ("c", EVENT_CALENDAR_BODY), body="""
SELECT m.season, m.FullName, m.round, m.delta,
       CASE WHEN m.delta IS NULL THEN ''
            WHEN m.delta > 0 THEN '+' || CAST(CAST(trunc(m.delta) AS BIGINT) AS VARCHAR)
            ELSE CAST(CAST(trunc(m.delta) AS BIGINT) AS VARCHAR) END AS label,
       o.rank AS driver_rank, c.rank AS round_rank
FROM m JOIN o ON o.season = m.season AND o.FullName = m.FullName
JOIN c ON c.season = m.season AND c.round = m.round
""")

POSITION_MATRIX_WIDE_SQL = sql_with(("matrix", POSITION_MATRIX_SQL), ("ranks", DRIVER_ORDER_SQL), ("long", """
SELECT * FROM (SELECT season, FullName, round, GridPosition, Position, delta FROM matrix)
UNPIVOT INCLUDE NULLS (value FOR measure IN (GridPosition, Position, delta))
"""), body="SELECT l.season, l.FullName, l.measure, any_value(r.rank) AS driver_rank, " + ", ".join(
    f"max(value) FILTER (round = {n}) AS round_{n}" for n in range(1, USUAL_ROUNDS + 1)) + """
FROM long l JOIN ranks r USING (season, FullName) GROUP BY l.season, l.FullName, l.measure
""")
