"""Championship views over cleaned race results.

Every grouping, window and join is keyed by ``season`` first, so seasons are
independent units of parallelism.  Per-driver windows are bounded by the
number of races a driver starts in a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import default_if_blank, normalize_hex, not_finished
from pitwall.operators.ingest import INGEST_QUALIFYING_SQL, RESULTS_VIEWS, ROUNDS_VIEWS
from pitwall.operators.relational import cluster_by, order_key, ranked, result_row_order, sql_with, top_k

# Image shown for a driver whose headshot is missing or blank.
PLACEHOLDER_URL = "https://img.freepik.com/premium-photo/race-car-driver-with-helmet_155807-30671.jpg?w=740"
# Headshot, team and colour used when a standings row has no matching result.
FALLBACK_URL = "https://media.formula1.com/d_driver_fallback_i"
FALLBACK_TEAM = "N/A"
FALLBACK_COLOR = "#cccccc"

STANDINGS_COLUMNS = ["season", "round", "event", "DriverId", "DriverNumber", "FullName",
                     "HeadshotUrl", "TeamName", "Position", "GridPosition", "Points", "Status"]


def _points_sum():
    return F.coalesce(F.sum("Points"), F.lit(0.0))


def _running(partition: list[str]):
    return (Window.partitionBy(*partition).orderBy("round")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def driver_standings(results: DataFrame) -> DataFrame:
    """Per-race driver rows of the championship: points of that race only."""
    return results.select(*STANDINGS_COLUMNS)


def team_standings(results: DataFrame) -> DataFrame:
    """Per-race team points, one row per colour spelling the team showed.

    One aggregation per (season, round, TeamName) sums the points and keeps
    the set of colour spellings (null is a spelling of its own); exploding
    that small set gives the rows, so no join back is needed.
    """
    per_team = (results.groupBy("season", "round", "TeamName")
                .agg(F.first("event").alias("event"),
                     _points_sum().alias("Points"),
                     F.collect_set(F.struct("TeamColor")).alias("_colors")))
    return (per_team.select("season", "round", "event", "TeamName",
                            F.explode("_colors").alias("_c"), "Points")
            .select("season", "round", "event", "TeamName", F.col("_c.TeamColor").alias("TeamColor"),
                    "Points"))


def cumulative_points(standings: DataFrame) -> DataFrame:
    """Each driver's running season total, one row per round raced."""
    per_round = (cluster_by(standings, ["season", "FullName"]).groupBy("season", "FullName", "round")
                 .agg(_points_sum().alias("Points")))
    return (per_round.withColumn("PointsCum", F.sum("Points").over(_running(["season", "FullName"])))
            .select("season", "FullName", "round", "Points", "PointsCum"))


def team_cumulative_points(standings: DataFrame, team: str | None = None) -> DataFrame:
    """Running totals counted only while a driver drives for the team."""
    if team is not None:
        standings = standings.where(F.col("TeamName") == F.lit(team))
    per_round = (cluster_by(standings, ["season", "TeamName", "FullName"])
                 .groupBy("season", "TeamName", "FullName", "round")
                 .agg(_points_sum().alias("Points")))
    w = _running(["season", "TeamName", "FullName"])
    return (per_round.withColumn("PointsCum", F.sum("Points").over(w))
            .select("season", "TeamName", "FullName", "round", "Points", "PointsCum"))


def championship_progress(results: DataFrame, fallback_url: str = FALLBACK_URL) -> DataFrame:
    """Running points with event, team, colour and headshot: the bar-race data.

    The per-round points and the round's first classification row (by
    Position, nulls last, then DriverId) come out of the same aggregation,
    so the team lookup costs no extra join or shuffle.
    """
    first = order_key(F.col("Position").isNull(), F.coalesce(F.col("Position"), F.lit(0)),
                      F.col("DriverId"))
    per_round = (cluster_by(results, ["season", "FullName"]).groupBy("season", "FullName", "round")
                 .agg(_points_sum().alias("Points"),
                      F.min_by(F.struct("event", "TeamName", "TeamColor", "HeadshotUrl"), first)
                       .alias("_row")))
    matched = F.col("_row").isNotNull()
    return (per_round
            .withColumn("PointsCum", F.sum("Points").over(_running(["season", "FullName"])))
            .select("season", "FullName", "round", F.col("_row.event").alias("event"), "Points",
                    "PointsCum",
                    F.when(matched, F.col("_row.TeamName")).otherwise(F.lit(FALLBACK_TEAM)).alias("TeamName"),
                    F.when(matched, normalize_hex("_row.TeamColor")).otherwise(F.lit(FALLBACK_COLOR))
                     .alias("TeamColor"),
                    F.when(matched, F.col("_row.HeadshotUrl")).otherwise(F.lit(fallback_url))
                     .alias("HeadshotUrl")))


def attach_team(df: DataFrame, results: DataFrame, fallback_url: str = FALLBACK_URL) -> DataFrame:
    """Look up team, colour and headshot by (season, round, FullName).

    The first classification row of the key wins.  Defaults apply only when
    the key is absent; a matched row with a null team keeps the null.
    """
    first = order_key(F.col("Position").isNull(), F.coalesce(F.col("Position"), F.lit(0)),
                      F.col("DriverId"))
    dim = (results.groupBy("season", "round", "FullName")
           .agg(F.min_by(F.struct("TeamName", "TeamColor", "HeadshotUrl"), first).alias("_team")))
    out = df.join(dim, ["season", "round", "FullName"], "left")
    matched = F.col("_team").isNotNull()
    return (out.withColumn("TeamName", F.when(matched, F.col("_team.TeamName")).otherwise(F.lit(FALLBACK_TEAM)))
               .withColumn("TeamColor", F.when(matched, normalize_hex("_team.TeamColor"))
                           .otherwise(F.lit(FALLBACK_COLOR)))
               .withColumn("HeadshotUrl", F.when(matched, F.col("_team.HeadshotUrl"))
                           .otherwise(F.lit(fallback_url)))
               .drop("_team"))


def attach_event(df: DataFrame, results: DataFrame) -> DataFrame:
    """Look up each row's ``event`` by (season, round); a miss gives null."""
    events = results.select("season", "round", "event").dropDuplicates(["season", "round"])
    return df.join(events, ["season", "round"], "left")


def attach_position(df: DataFrame, results: DataFrame) -> DataFrame:
    """Look up the finishing position by (season, round, FullName); the largest DriverId wins."""
    pos = (results.groupBy("season", "round", "FullName")
           .agg(F.max_by("Position", "DriverId").alias("Position")))
    return df.join(pos, ["season", "round", "FullName"], "left")


def distinct_teams(results: DataFrame) -> DataFrame:
    """Distinct (TeamName, TeamColor) spellings per race."""
    return results.select("season", "round", "TeamName", "TeamColor").distinct()


def season_kpis(results: DataFrame) -> DataFrame:
    """Races, venues, drivers, teams and the non-finisher count and share."""
    return (results.groupBy("season")
            .agg(F.count_distinct("round").alias("races"),
                 F.count_distinct("event").alias("events"),
                 F.count_distinct("FullName").alias("drivers"),
                 F.count_distinct("TeamName").alias("teams"),
                 F.count_if(not_finished()).alias("dnf"),
                 F.count(F.lit(1)).alias("_rows"))
            .withColumn("dnf_pct", F.lit(100.0) * F.col("dnf") / F.col("_rows"))
            .drop("_rows"))


def top_winner(results: DataFrame, placeholder_url: str = PLACEHOLDER_URL) -> DataFrame:
    """The driver with most wins per season, with the team of the first start."""
    per_driver = (results.groupBy("season", "FullName")
                  .agg(F.count_if(F.col("Position") == 1).alias("wins"),
                       F.min_by(F.struct("TeamName", "HeadshotUrl"), result_row_order()).alias("_first"))
                  .where(F.col("wins") > 0))
    best = top_k(per_driver, ["season"], [F.desc("wins"), F.asc("FullName")], 1)
    return best.select("season", "FullName", "wins", F.col("_first.TeamName").alias("TeamName"),
                       default_if_blank("_first.HeadshotUrl", placeholder_url).alias("HeadshotUrl"))


def podium_finishes(results: DataFrame) -> DataFrame:
    """Podium and win flags for every result; a null position is neither."""
    pos = F.col("Position")
    return results.select("season", "round", "DriverId", "FullName", "Position",
                          F.coalesce((pos <= 3).cast("int"), F.lit(0)).alias("is_podium"),
                          F.coalesce((pos == 1).cast("int"), F.lit(0)).alias("is_win"))


def podium_share(results: DataFrame) -> DataFrame:
    """Each driver's share of the season's podium finishes."""
    per_driver = (results.where(F.col("Position") <= 3)
                  .groupBy("season", "FullName").agg(F.count(F.lit(1)).alias("podiums")))
    season_total = F.sum("podiums").over(Window.partitionBy("season"))
    out = per_driver.withColumn("share", F.col("podiums") / season_total)
    return ranked(out, ["season"], [F.desc("podiums"), F.asc("FullName")])


def top_podium_drivers(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most podiums per season."""
    per_driver = (results.where(F.col("Position") <= 3)
                  .groupBy("season", "FullName").agg(F.count(F.lit(1)).alias("podiums")))
    return (top_k(per_driver, ["season"], [F.desc("podiums"), F.asc("FullName")], k)
            .select("season", "rank", "FullName", "podiums"))


def team_points(results: DataFrame) -> DataFrame:
    """Season points per team, ranked."""
    per_team = results.groupBy("season", "TeamName").agg(_points_sum().alias("points"))
    return ranked(per_team, ["season"], [F.desc("points"), F.asc("TeamName")])


def teammate_points(results: DataFrame) -> DataFrame:
    """Points each driver scored for each team, ranked within the team."""
    per_driver = (results.groupBy("season", "TeamName", "FullName")
                  .agg(_points_sum().alias("points"), F.count(F.lit(1)).alias("starts")))
    return ranked(per_driver, ["season", "TeamName"], [F.desc("points"), F.asc("FullName")])


def head_to_head(results: DataFrame) -> DataFrame:
    """Teammate duels for teams that ran exactly two drivers in a season.

    Both drivers' positions of a round come out of one grouped pass over
    the team's rows (no self-join): the shared races and each side's wins
    are conditional counts over those per-round pairs.
    """
    mates = teammate_points(results)
    w_team = Window.partitionBy("season", "TeamName")
    pairs = (mates.withColumn("_n", F.count(F.lit(1)).over(w_team)).where(F.col("_n") == 2)
             .groupBy("season", "TeamName")
             .agg(F.max(F.when(F.col("rank") == 1, F.col("FullName"))).alias("driver_1"),
                  F.max(F.when(F.col("rank") == 2, F.col("FullName"))).alias("driver_2"),
                  F.max(F.when(F.col("rank") == 1, F.col("points"))).alias("points_1"),
                  F.max(F.when(F.col("rank") == 2, F.col("points"))).alias("points_2")))
    rows = results.select("season", "TeamName", "round", "FullName", "Position")
    per_round = (rows.join(pairs, ["season", "TeamName"], "inner")
                 .groupBy("season", "TeamName", "round")
                 .agg(F.min(F.when(F.col("FullName") == F.col("driver_1"), F.col("Position"))).alias("p1"),
                      F.min(F.when(F.col("FullName") == F.col("driver_2"), F.col("Position"))).alias("p2")))
    duels = (per_round.groupBy("season", "TeamName")
             .agg(F.count_if(F.col("p1").isNotNull() & F.col("p2").isNotNull()).alias("shared_races"),
                  F.count_if(F.col("p1") < F.col("p2")).alias("wins_1"),
                  F.count_if(F.col("p2") < F.col("p1")).alias("wins_2")))
    return (pairs.join(duels, ["season", "TeamName"], "left")
            .select("season", "TeamName", "driver_1", "driver_2", "points_1", "points_2",
                    F.coalesce("shared_races", F.lit(0)).cast("long").alias("shared_races"),
                    F.coalesce("wins_1", F.lit(0)).cast("long").alias("wins_1"),
                    F.coalesce("wins_2", F.lit(0)).cast("long").alias("wins_2")))


def teammate_qualifying_duel(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """For teams with exactly two drivers in a season, how often each out-qualified the other.

    Drivers and their order come from the season's points (as in
    :func:`head_to_head`); a weekend counts when both have a qualifying
    position for that team, the better (smaller) best position wins and a
    tie counts for neither.
    """
    mates = teammate_points(results)
    pairs = (mates.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("season", "TeamName")))
             .where(F.col("_n") == 2)
             .groupBy("season", "TeamName")
             .agg(F.max(F.when(F.col("rank") == 1, F.col("FullName"))).alias("driver_1"),
                  F.max(F.when(F.col("rank") == 2, F.col("FullName"))).alias("driver_2")))
    rows = (qualifying.where(F.col("Position").isNotNull())
            .select("season", "TeamName", "round", "FullName", "Position"))
    per_round = (rows.join(pairs, ["season", "TeamName"], "inner")
                 .groupBy("season", "TeamName", "round")
                 .agg(F.min(F.when(F.col("FullName") == F.col("driver_1"), F.col("Position"))).alias("q1"),
                      F.min(F.when(F.col("FullName") == F.col("driver_2"), F.col("Position"))).alias("q2")))
    duels = (per_round.groupBy("season", "TeamName")
             .agg(F.count_if(F.col("q1").isNotNull() & F.col("q2").isNotNull()).alias("weekends"),
                  F.count_if(F.col("q1") < F.col("q2")).alias("ahead_1"),
                  F.count_if(F.col("q2") < F.col("q1")).alias("ahead_2")))
    return (pairs.join(duels, ["season", "TeamName"], "left")
            .select("season", "TeamName", "driver_1", "driver_2",
                    F.coalesce("weekends", F.lit(0)).cast("long").alias("weekends"),
                    F.coalesce("ahead_1", F.lit(0)).cast("long").alias("ahead_1"),
                    F.coalesce("ahead_2", F.lit(0)).cast("long").alias("ahead_2")))


def longest_points_streak(results: DataFrame, k: int = 10) -> DataFrame:
    """Longest run of consecutive scoring starts per driver, top ``k`` per season.

    Gaps and islands: a running count of non-scoring rows numbers the runs,
    each run's length is its count of scoring rows, and the driver's streak
    is the longest run.  Missed rounds have no row, so they do not break a
    run; zero or null points do.
    """
    scoring = F.coalesce(F.col("Points") > 0, F.lit(False))
    w = (Window.partitionBy("season", "FullName")
         .orderBy("round", F.asc_nulls_last("Position"), "DriverId")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    islands = (cluster_by(results, ["season", "FullName"])
               .select("season", "FullName", "round", "Position", "DriverId", scoring.alias("_scoring"))
               .withColumn("_island", F.sum(F.when(~F.col("_scoring"), 1).otherwise(0)).over(w)))
    runs = (islands.groupBy("season", "FullName", "_island")
            .agg(F.count_if("_scoring").alias("_run")))
    per_driver = runs.groupBy("season", "FullName").agg(F.max("_run").cast("long").alias("streak"))
    return (top_k(per_driver, ["season"], [F.desc("streak"), F.asc("FullName")], k)
            .select("season", "rank", "FullName", "streak"))


def top_scorers_per_round(standings: DataFrame, k: int = 10) -> DataFrame:
    """Best ``k`` scorers of each race, points of that race only."""
    per_driver = (standings.groupBy("season", "round", "FullName")
                  .agg(F.max("Points").alias("Points"),
                       F.first("event").alias("event"),
                       F.max_by("Position", "DriverId").alias("Position")))
    ranked_rows = top_k(per_driver, ["season", "round"],
                        [F.desc_nulls_last("Points"), F.asc("FullName")], k)
    return ranked_rows.select("season", "round", "rank", "event", "FullName", "Points", "Position")


def driver_team_lookup(results: DataFrame) -> DataFrame:
    """Team, headshot and abbreviation per driver from the latest result."""
    last = (results.groupBy("season", "FullName")
            .agg(F.max_by(F.struct("TeamName", "HeadshotUrl", "Abbreviation"), result_row_order())
                 .alias("_last")))
    return last.select("season", "FullName", "_last.TeamName", "_last.HeadshotUrl", "_last.Abbreviation")


def team_palette(results: DataFrame) -> DataFrame:
    """One display colour per team, from the team's first result row."""
    first = (results.groupBy("season", "TeamName")
             .agg(F.min_by("TeamColor", result_row_order()).alias("TeamColor")))
    return first.select("season", "TeamName", normalize_hex("TeamColor").alias("TeamColor"))


def live_table(results: DataFrame) -> DataFrame:
    """Championship table: total points and starts per driver, ranked."""
    per_driver = (results.groupBy("season", "FullName")
                  .agg(_points_sum().alias("points"), F.count(F.lit(1)).alias("races")))
    return ranked(per_driver, ["season"], [F.desc("points"), F.asc("FullName")])


# Equivalent DuckDB SQL (feeds registered as views under their names) -------


_FIRST_ROW_SQL = """
SELECT season, round, FullName, TeamName, TeamColor, HeadshotUrl,
       row_number() OVER (PARTITION BY season, round, FullName
                          ORDER BY Position ASC NULLS LAST, DriverId) AS rn
FROM ingest_results
"""

_PER_ROUND_SQL = """
SELECT season, FullName, round, coalesce(sum(Points), 0) AS Points
FROM ingest_results GROUP BY season, FullName, round
"""

CUMULATIVE_POINTS_SQL = sql_with(*RESULTS_VIEWS, ("per_round", _PER_ROUND_SQL), body="""
SELECT season, FullName, round, Points,
       sum(Points) OVER (PARTITION BY season, FullName ORDER BY round
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PointsCum
FROM per_round
""")

CHAMPIONSHIP_PROGRESS_SQL = sql_with(*ROUNDS_VIEWS, ("per_round", _PER_ROUND_SQL),
                                     ("first_row", _FIRST_ROW_SQL), body=f"""
SELECT p.season, p.FullName, p.round, l.event, p.Points,
       sum(p.Points) OVER (PARTITION BY p.season, p.FullName ORDER BY p.round
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PointsCum,
       CASE WHEN f.rn IS NULL THEN '{FALLBACK_TEAM}' ELSE f.TeamName END AS TeamName,
       CASE WHEN f.rn IS NULL THEN '{FALLBACK_COLOR}'
            WHEN starts_with(f.TeamColor, '#') THEN f.TeamColor
            ELSE '#' || f.TeamColor END AS TeamColor,
       CASE WHEN f.rn IS NULL THEN '{FALLBACK_URL}' ELSE f.HeadshotUrl END AS HeadshotUrl
FROM per_round p
JOIN loaded_rounds l ON l.season = p.season AND l.round = p.round
LEFT JOIN first_row f ON f.season = p.season AND f.round = p.round AND f.FullName = p.FullName AND f.rn = 1
""")

TEAM_CUMULATIVE_POINTS_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, TeamName, FullName, round, Points,
       sum(Points) OVER (PARTITION BY season, TeamName, FullName ORDER BY round
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PointsCum
FROM (SELECT season, TeamName, FullName, round, coalesce(sum(Points), 0) AS Points
      FROM ingest_results GROUP BY ALL)
""")

DRIVER_STANDINGS_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, round, event, DriverId, DriverNumber, FullName, HeadshotUrl, TeamName, Position,
       GridPosition, Points, Status
FROM ingest_results
""")

TEAM_STANDINGS_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT c.season, c.round, c.event, c.TeamName, c.TeamColor, t.Points
FROM (SELECT DISTINCT season, round, event, TeamName, TeamColor FROM ingest_results) c
JOIN (SELECT season, round, TeamName, coalesce(sum(Points), 0) AS Points
      FROM ingest_results GROUP BY ALL) t
  ON t.season = c.season AND t.round = c.round AND t.TeamName IS NOT DISTINCT FROM c.TeamName
""")

SEASON_KPIS_BODY = """
SELECT season, count(DISTINCT round) AS races, count(DISTINCT event) AS events,
       count(DISTINCT FullName) AS drivers, count(DISTINCT TeamName) AS teams,
       count(*) FILTER (WHERE Status IS DISTINCT FROM 'Finished') AS dnf,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE Status IS DISTINCT FROM 'Finished') / count(*) AS dnf_pct
FROM ingest_results GROUP BY season
"""
SEASON_KPIS_SQL = sql_with(*RESULTS_VIEWS, body=SEASON_KPIS_BODY)

TOP_WINNER_BODY = f"""
SELECT b.season, b.FullName, b.wins, f.TeamName,
       CASE WHEN f.HeadshotUrl IS NULL OR f.HeadshotUrl = 'None' OR regexp_full_match(f.HeadshotUrl, '\\s*')
            THEN '{PLACEHOLDER_URL}' ELSE f.HeadshotUrl END AS HeadshotUrl
FROM (SELECT season, FullName, wins,
             row_number() OVER (PARTITION BY season ORDER BY wins DESC, FullName) AS rk
      FROM (SELECT season, FullName, count(*) FILTER (WHERE Position = 1) AS wins
            FROM ingest_results GROUP BY ALL) WHERE wins > 0) b
JOIN (SELECT season, FullName, TeamName, HeadshotUrl,
             row_number() OVER (PARTITION BY season, FullName
                                ORDER BY round, Position ASC NULLS LAST, DriverId) AS rn
      FROM ingest_results) f
  ON f.season = b.season AND f.FullName = b.FullName AND f.rn = 1
WHERE b.rk = 1
"""
TOP_WINNER_SQL = sql_with(*RESULTS_VIEWS, body=TOP_WINNER_BODY)

_PODIUMS_SQL = """
SELECT season, FullName, count(*) AS podiums FROM ingest_results WHERE Position <= 3 GROUP BY ALL
"""

PODIUM_SHARE_SQL = sql_with(*RESULTS_VIEWS, ("p", _PODIUMS_SQL), body="""
SELECT season, FullName, podiums, podiums / sum(podiums) OVER (PARTITION BY season) AS share,
       CAST(row_number() OVER (PARTITION BY season ORDER BY podiums DESC, FullName) AS INTEGER) AS rank
FROM p
""")

TOP_PODIUM_DRIVERS_SQL = sql_with(*RESULTS_VIEWS, ("p", _PODIUMS_SQL), body="""
SELECT season, rank, FullName, podiums FROM (
  SELECT season, FullName, podiums,
         CAST(row_number() OVER (PARTITION BY season ORDER BY podiums DESC, FullName) AS INTEGER) AS rank
  FROM p) WHERE rank <= 10
""")

PODIUM_FINISHES_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, round, DriverId, FullName, Position,
       CASE WHEN Position <= 3 THEN 1 ELSE 0 END AS is_podium,
       CASE WHEN Position = 1 THEN 1 ELSE 0 END AS is_win
FROM ingest_results
""")

TEAM_POINTS_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, TeamName, points,
       CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC, TeamName) AS INTEGER) AS rank
FROM (SELECT season, TeamName, coalesce(sum(Points), 0) AS points FROM ingest_results GROUP BY ALL)
""")

_TEAMMATES_SQL = """
SELECT season, TeamName, FullName, points, starts,
       CAST(row_number() OVER (PARTITION BY season, TeamName ORDER BY points DESC, FullName) AS INTEGER) AS rank
FROM (SELECT season, TeamName, FullName, coalesce(sum(Points), 0) AS points, count(*) AS starts
      FROM ingest_results GROUP BY ALL)
"""

TEAMMATE_POINTS_SQL = sql_with(*RESULTS_VIEWS, body=_TEAMMATES_SQL)

HEAD_TO_HEAD_SQL = sql_with(*RESULTS_VIEWS, ("tp", _TEAMMATES_SQL), ("pairs", """
SELECT season, TeamName, max(CASE WHEN rank = 1 THEN FullName END) AS d1,
       max(CASE WHEN rank = 2 THEN FullName END) AS d2,
       max(CASE WHEN rank = 1 THEN points END) AS p1, max(CASE WHEN rank = 2 THEN points END) AS p2
FROM tp GROUP BY ALL HAVING count(*) = 2
"""), ("pos", """
SELECT season, TeamName, round, FullName, min(Position) AS pos
FROM ingest_results WHERE Position IS NOT NULL GROUP BY ALL
"""), ("shared", """
SELECT pr.season, pr.TeamName, a.round, a.pos AS pos1, b.pos AS pos2
FROM pairs pr
JOIN pos a ON a.season = pr.season AND a.TeamName = pr.TeamName AND a.FullName = pr.d1
JOIN pos b ON b.season = pr.season AND b.TeamName = pr.TeamName AND b.FullName = pr.d2 AND b.round = a.round
"""), body="""
SELECT pr.season, pr.TeamName, pr.d1 AS driver_1, pr.d2 AS driver_2, pr.p1 AS points_1, pr.p2 AS points_2,
       count(s.round) AS shared_races,
       count(*) FILTER (WHERE s.pos1 < s.pos2) AS wins_1,
       count(*) FILTER (WHERE s.pos2 < s.pos1) AS wins_2
FROM pairs pr LEFT JOIN shared s ON s.season = pr.season AND s.TeamName = pr.TeamName
GROUP BY ALL
""")

TEAMMATE_QUALIFYING_DUEL_SQL = sql_with(*RESULTS_VIEWS, ("loaded_rounds", "SELECT DISTINCT season, round, event FROM ingest_results"),
                                       ("ingest_qualifying", INGEST_QUALIFYING_SQL), ("tp", _TEAMMATES_SQL), ("pairs", """
SELECT season, TeamName, max(CASE WHEN rank = 1 THEN FullName END) AS d1, max(CASE WHEN rank = 2 THEN FullName END) AS d2
FROM tp GROUP BY ALL HAVING count(*) = 2
"""), ("q", """
SELECT season, TeamName, round, FullName, min(Position) AS pos
FROM ingest_qualifying WHERE Position IS NOT NULL GROUP BY ALL
"""), ("shared", """
SELECT pr.season, pr.TeamName, a.round, a.pos AS pos1, b.pos AS pos2
FROM pairs pr
JOIN q a ON a.season = pr.season AND a.TeamName = pr.TeamName AND a.FullName = pr.d1
JOIN q b ON b.season = pr.season AND b.TeamName = pr.TeamName AND b.FullName = pr.d2 AND b.round = a.round
"""), body="""
SELECT pr.season, pr.TeamName, pr.d1 AS driver_1, pr.d2 AS driver_2, count(s.round) AS weekends,
       count(*) FILTER (WHERE s.pos1 < s.pos2) AS ahead_1, count(*) FILTER (WHERE s.pos2 < s.pos1) AS ahead_2
FROM pairs pr LEFT JOIN shared s ON s.season = pr.season AND s.TeamName = pr.TeamName
GROUP BY ALL
""")

LONGEST_POINTS_STREAK_SQL = sql_with(*RESULTS_VIEWS, ("o", """
SELECT season, FullName, coalesce(Points > 0, false) AS s,
       row_number() OVER (PARTITION BY season, FullName ORDER BY round, Position ASC NULLS LAST, DriverId) AS i
FROM ingest_results
"""), ("g", """
SELECT season, FullName, s, i - row_number() OVER (PARTITION BY season, FullName, s ORDER BY i) AS grp FROM o
"""), ("best", """
SELECT d.season, d.FullName, coalesce(max(r.len), 0) AS streak
FROM (SELECT DISTINCT season, FullName FROM ingest_results) d
LEFT JOIN (SELECT season, FullName, grp, count(*) AS len FROM g WHERE s GROUP BY ALL) r
  ON r.season = d.season AND r.FullName = d.FullName
GROUP BY ALL
"""), body="""
SELECT season, rank, FullName, CAST(streak AS BIGINT) AS streak FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY streak DESC, FullName) AS INTEGER) AS rank
  FROM best) WHERE rank <= 10
""")

TOP_SCORERS_PER_ROUND_SQL = sql_with(*ROUNDS_VIEWS, ("p", """
SELECT season, round, FullName, max(Points) AS Points FROM ingest_results GROUP BY ALL
"""), ("pos", """
SELECT season, round, FullName, Position,
       row_number() OVER (PARTITION BY season, round, FullName ORDER BY DriverId DESC) AS rn
FROM ingest_results
"""), body="""
SELECT season, round, rank, event, FullName, Points, Position FROM (
  SELECT p.season, p.round, l.event, p.FullName, p.Points, pos.Position,
         CAST(row_number() OVER (PARTITION BY p.season, p.round ORDER BY p.Points DESC NULLS LAST, p.FullName)
              AS INTEGER) AS rank
  FROM p JOIN loaded_rounds l ON l.season = p.season AND l.round = p.round
  JOIN pos ON pos.season = p.season AND pos.round = p.round AND pos.FullName = p.FullName AND pos.rn = 1)
WHERE rank <= 10
""")

DRIVER_TEAM_LOOKUP_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, FullName, TeamName, HeadshotUrl, Abbreviation FROM (
  SELECT *, row_number() OVER (PARTITION BY season, FullName
                               ORDER BY round DESC, Position DESC NULLS FIRST, DriverId DESC) AS rn
  FROM ingest_results) WHERE rn = 1
""")

TEAM_PALETTE_SQL = sql_with(*RESULTS_VIEWS, body="""
SELECT season, TeamName,
       CASE WHEN starts_with(TeamColor, '#') THEN TeamColor ELSE '#' || TeamColor END AS TeamColor
FROM (SELECT *, row_number() OVER (PARTITION BY season, TeamName
                                   ORDER BY round, Position ASC NULLS LAST, DriverId) AS rn
      FROM ingest_results) WHERE rn = 1
""")


def team_duel(results: DataFrame, team: str | None = None, placeholder_url: str = PLACEHOLDER_URL) -> DataFrame:
    """Team page data for one team (or every team), in long form by ``section``.

    * ``points``: each driver's points for the team (teams with two or more
      drivers);
    * ``progression``: each driver's running points while at the team;
    * ``head_to_head``: for a two-driver team, each driver's wins against
      the teammate over shared races (``opponent``, ``wins``,
      ``shared_races``);
    * ``card``: for a team of three or more drivers, the top three by points
      with headshot (placeholder when blank).

    A team with a single driver gives no rows.
    """
    if team is not None:
        results = results.where(F.col("TeamName") == F.lit(team))
    mates = teammate_points(results)
    sized = mates.withColumn("_drivers", F.count(F.lit(1)).over(Window.partitionBy("season", "TeamName")))
    teams = sized.where(F.col("_drivers") >= 2).select("season", "TeamName", "_drivers").distinct()
    cols = ["season", "TeamName", "section", "FullName", "round", "points", "points_cum", "rank", "opponent",
            "wins", "shared_races", "HeadshotUrl"]

    def shape(df: DataFrame, section: str) -> DataFrame:
        out = df.withColumn("section", F.lit(section))
        for c, t in [("round", "int"), ("points", "double"), ("points_cum", "double"), ("rank", "int"),
                     ("opponent", "string"), ("wins", "long"), ("shared_races", "long"),
                     ("HeadshotUrl", "string")]:
            out = out.withColumn(c, F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t))
        return out.select(*cols)

    points = sized.where(F.col("_drivers") >= 2).select("season", "TeamName", "FullName", "points", "rank")
    progression = (team_cumulative_points(driver_standings(results))
                   .join(teams, ["season", "TeamName"], "left_semi")
                   .select("season", "TeamName", "FullName", "round", F.col("Points").alias("points"),
                           F.col("PointsCum").alias("points_cum")))
    duels = head_to_head(results)
    h2h = (duels.select("season", "TeamName", F.col("driver_1").alias("FullName"),
                        F.col("driver_2").alias("opponent"), F.col("wins_1").alias("wins"), "shared_races",
                        F.lit(1).alias("rank"))
           .unionByName(duels.select("season", "TeamName", F.col("driver_2").alias("FullName"),
                                     F.col("driver_1").alias("opponent"), F.col("wins_2").alias("wins"),
                                     "shared_races", F.lit(2).alias("rank"))))
    lookup = (results.groupBy("season", "TeamName", "FullName")
              .agg(F.max_by("HeadshotUrl", result_row_order()).alias("HeadshotUrl")))
    cards = (sized.where((F.col("_drivers") >= 3) & (F.col("rank") <= 3))
             .join(lookup, ["season", "TeamName", "FullName"], "left")
             .select("season", "TeamName", "FullName", "points", "rank",
                     default_if_blank("HeadshotUrl", placeholder_url).alias("HeadshotUrl")))
    return (shape(points, "points").unionByName(shape(progression, "progression"))
            .unionByName(shape(h2h, "head_to_head")).unionByName(shape(cards, "card")))
