"""The team page in one row shape: points, progression, duel and driver cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import default_if_blank
from pitwall.operators.championship import PLACEHOLDER_URL
from pitwall.operators.ingest import RESULTS_VIEWS
from pitwall.operators.relational import cluster_by, order_key, sql_with

TEAM = ["season", "TeamName"]


def team_duel_rows(results: DataFrame, team: str | None = None, placeholder_url: str = PLACEHOLDER_URL) -> DataFrame:
    """Rows of the team page by ``section``, for one team or all with two or more drivers.

    * ``points``: each driver's points for the team;
    * ``progression``: the running points after each race;
    * ``head_to_head``: for exactly two drivers, each one's better finishes in
      races where both have a position;
    * ``card``: the three best drivers with points and headshot.

    ``rank`` is the driver's place within the team by points, then name.  A
    team's rows of a season meet in one task, and every step after that works
    there: the sections cost no further exchange.
    """
    if team is not None:
        results = results.where(F.col("TeamName") == F.lit(team))
    driver, race = Window.partitionBy(*TEAM, "FullName").orderBy("round"), Window.partitionBy(*TEAM, "round")
    in_order = order_key(F.col("Position").isNull(), F.coalesce("Position", F.lit(0)), F.col("DriverId"))
    starts = (cluster_by(results, TEAM).groupBy(*TEAM, "FullName", "round")
              .agg(F.first("event").alias("event"), F.coalesce(F.sum("Points"), F.lit(0.0)).alias("points"), F.min("Position").alias("finish"),
                   F.min_by(F.struct("HeadshotUrl"), in_order).alias("shot"))
              .withColumn("so_far", F.sum("points").over(driver.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("won", (F.count("finish").over(race) == 2) & (F.col("finish") == F.min("finish").over(race))
                          & (F.min("finish").over(race) < F.max("finish").over(race))))
    drivers = (starts.groupBy(*TEAM, "FullName")
               .agg(F.sum("points").alias("points"), F.count_if("won").alias("wins"), F.min_by("shot", "round").alias("shot"),
                    F.collect_list(F.struct("round", "event", "so_far")).alias("races"))
               .withColumn("rank", F.row_number().over(Window.partitionBy(*TEAM).orderBy(F.desc("points"), "FullName")))
               .withColumn("mates", F.count(F.lit(1)).over(Window.partitionBy(*TEAM))).where("mates >= 2"))

    def row(section, value, rnd=F.lit(None), event=F.lit(None), url=F.lit(None)):
        return F.struct(F.lit(section).alias("section"), rnd.cast("int").alias("round"), event.cast("string").alias("event"),
                        value.cast("double").alias("value"), url.cast("string").alias("HeadshotUrl"))

    points = F.col("points")
    always = F.concat(F.array(row("points", points)), F.transform("races", lambda r: row("progression", r["so_far"], r["round"], r["event"])))
    duel = F.when(F.col("mates") == 2, F.array(row("head_to_head", F.col("wins"))))
    card = F.when(F.col("rank") <= 3, F.array(row("card", points, url=default_if_blank(F.col("shot.HeadshotUrl"), placeholder_url))))
    rows = F.flatten(F.array_compact(F.array(always, duel, card)))
    return (drivers.select(*TEAM, "FullName", "rank", F.explode(rows).alias("row"))
            .select(*TEAM, "row.section", "FullName", "row.round", "row.event", "rank", "row.value", "row.HeadshotUrl"))


# Equivalent DuckDB SQL (feeds registered as views under their names) -------

TEAM_DUEL_ROWS_SQL = sql_with(*RESULTS_VIEWS, ("mates", """
SELECT season, TeamName, FullName, coalesce(sum(Points), 0) AS points,
       CAST(row_number() OVER (PARTITION BY season, TeamName ORDER BY coalesce(sum(Points), 0) DESC, FullName) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY season, TeamName) AS n
FROM ingest_results GROUP BY season, TeamName, FullName
"""), ("places", "SELECT season, TeamName, round, FullName, min(Position) AS p FROM ingest_results GROUP BY ALL"), ("shots", """
SELECT season, TeamName, FullName, HeadshotUrl FROM ingest_results
QUALIFY row_number() OVER (PARTITION BY season, TeamName, FullName ORDER BY round, Position NULLS LAST, DriverId) = 1
"""), ("running", """
SELECT season, TeamName, FullName, round, any_value(event) AS event,
       sum(coalesce(sum(Points), 0)) OVER (PARTITION BY season, TeamName, FullName ORDER BY round) AS value
FROM ingest_results GROUP BY season, TeamName, FullName, round
"""), body=f"""
SELECT season, TeamName, 'points' AS section, FullName, NULL AS round, NULL AS event, rank, points AS value, NULL AS HeadshotUrl
FROM mates WHERE n >= 2
UNION ALL
SELECT m.season, m.TeamName, 'progression', m.FullName, r.round, r.event, m.rank, r.value, NULL
FROM mates m JOIN running r USING (season, TeamName, FullName) WHERE n >= 2
UNION ALL
SELECT season, TeamName, 'head_to_head', FullName, NULL, NULL, rank,
       (SELECT count(*) FROM places a JOIN places b USING (season, TeamName, round)
        WHERE a.season = m.season AND a.TeamName = m.TeamName AND a.FullName = m.FullName AND b.FullName <> a.FullName AND a.p < b.p), NULL
FROM mates m WHERE n = 2
UNION ALL
SELECT season, TeamName, 'card', FullName, NULL, NULL, rank, points,
       CASE WHEN HeadshotUrl IS NULL OR HeadshotUrl = 'None' OR regexp_full_match(HeadshotUrl, '\\s*') THEN '{PLACEHOLDER_URL}' ELSE HeadshotUrl END
FROM mates JOIN shots USING (season, TeamName, FullName) WHERE n >= 2 AND rank <= 3
""")
