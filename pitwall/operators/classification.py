"""Final championship tables of a season, with ties broken by countback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ingest import RESULTS_VIEWS
from pitwall.operators.relational import ranked, sql_with

# Ends every list of finishes, so that one more finish beats none.
NO_MORE_FINISHES = 2_147_483_647


def championship_classification(races: DataFrame, sprints: DataFrame) -> DataFrame:
    """Drivers' and teams' championships: race and sprint points, wins and rank.

    Equal points are settled by countback: more first places, then more second
    places, and so on.  Comparing the sorted lists of race finishes does just
    that, since the first difference is where one side runs out of a place the
    other still has.  Sprint finishes settle nothing; what is still equal goes
    by name.  A list holds at most the races a team or driver ran in a season.
    """
    race = races.select("season", "FullName", "TeamName", F.col("Points").alias("race"), F.lit(None).cast("double").alias("sprint"), "Position")
    sprint = sprints.select("season", "FullName", "TeamName", F.lit(None).cast("double").alias("race"), F.col("Points").alias("sprint"),
                            F.lit(None).cast("int").alias("Position"))
    entrant = F.explode(F.array(F.struct(F.lit("drivers").alias("championship"), F.col("FullName").alias("name")),
                                F.struct(F.lit("teams").alias("championship"), F.col("TeamName").alias("name"))))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    tables = (race.unionByName(sprint).select("season", entrant.alias("entrant"), "race", "sprint", "Position")
              .groupBy("season", "entrant.championship", "entrant.name")
              .agg(total("race").alias("race_points"), total("sprint").alias("sprint_points"),
                   F.count_if(F.col("Position") == 1).alias("wins"), F.sort_array(F.collect_list("Position")).alias("finishes"))
              .withColumn("points", F.col("race_points") + F.col("sprint_points"))
              .withColumn("finishes", F.concat("finishes", F.array(F.lit(NO_MORE_FINISHES)))))
    return (ranked(tables, ["season", "championship"], [F.desc("points"), F.asc("finishes"), F.asc("name")])
            .select("season", "championship", "name", "race_points", "sprint_points", "points", "wins", "rank"))


# Equivalent DuckDB SQL (feeds registered as views under their names) -------

_SPRINTS_SQL = dict(RESULTS_VIEWS)["ingest_results"].replace("race_results", "sprint_results")

CHAMPIONSHIP_CLASSIFICATION_SQL = sql_with(*RESULTS_VIEWS, ("sprints", _SPRINTS_SQL), ("both_sessions", """
SELECT season, FullName, TeamName, Points AS race, NULL AS sprint, Position FROM ingest_results
UNION ALL
SELECT season, FullName, TeamName, NULL, Points, NULL FROM sprints
"""), ("entrants", """
SELECT season, 'drivers' AS championship, FullName AS name, race, sprint, Position FROM both_sessions
UNION ALL
SELECT season, 'teams', TeamName, race, sprint, Position FROM both_sessions
"""), ("totals", """
SELECT season, championship, name, coalesce(sum(race), 0) AS race_points, coalesce(sum(sprint), 0) AS sprint_points,
       count(*) FILTER (Position = 1) AS wins, list(Position) FILTER (Position IS NOT NULL) AS finishes
FROM entrants GROUP BY ALL
"""), body="""
SELECT season, championship, name, race_points, sprint_points, race_points + sprint_points AS points, wins,
       CAST(row_number() OVER (PARTITION BY season, championship ORDER BY race_points + sprint_points DESC,
         [len(list_filter(coalesce(finishes, []), lambda f: f = place)) for place in range(1, 60)] DESC, name) AS INTEGER) AS rank
FROM totals
""")
