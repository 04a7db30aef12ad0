"""Podium chances during a race, from how often such a place ended on the podium in other races.

The model is a table of counts: for every place and stage of a race, how many
laps other races had there and how many of those drivers finished in the top
three.  A race's own counts are subtracted from the totals, so one table
serves all races and none of them learns from its own outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAGE_LAPS = 10
# A place's share counts as much as this many laps when a stage is rare; likewise the overall share for a rare place.
PRIOR_LAPS = 20.0

ODDS_COLUMNS = ["season", "round", "event", "Driver", "LapNumber", "Position", "podium_probability"]


def _cells(laps: DataFrame) -> DataFrame:
    """Laps with their place (0 if unknown) and stage."""
    return laps.withColumns({"place": F.coalesce("Position", F.lit(0)), "stage": F.floor(F.col("LapNumber") / STAGE_LAPS)})


def podium_odds(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Chance of a podium after each lap of ``laps``, learned from all other races in ``results``.

    A lap's chance depends on its number and place only.  Laps without a
    place are judged by other such laps.  Drivers without a finishing position
    count as off the podium.  Races missing from ``results``, such as one under
    way, are judged but not learned from.  The chance is null only when no
    other race has laps.
    """
    podiums = (results.where(F.col("Position") <= 3).groupBy("season", "round", F.col("Abbreviation").alias("Driver"))
               .agg(F.min("Position").alias("podium")))
    races = results.groupBy("season", "round").agg(F.count("Abbreviation").alias("finished"))
    counts = (_cells(laps).join(podiums, ["season", "round", "Driver"], "left").join(races, ["season", "round"], "left")
              .groupBy("season", "round", "place", "stage")
              .agg(F.count("finished").alias("laps"), F.count("podium").alias("podiums")))

    def elsewhere(column: str, *cell: str) -> Column:
        """Sum over the same cell of all other races."""
        everywhere = F.sum(column).over(Window.partitionBy(*cell)) if cell else counts.agg(F.sum(column)).scalar()
        return everywhere - F.sum(column).over(Window.partitionBy("season", "round", *cell))

    share = elsewhere("podiums") / F.nullif(elsewhere("laps"), F.lit(0))
    for cell in (["place"], ["place", "stage"]):
        share = (elsewhere("podiums", *cell) + PRIOR_LAPS * share) / (elsewhere("laps", *cell) + PRIOR_LAPS)
    model = counts.select("season", "round", "place", "stage", share.alias("podium_probability"))
    return _cells(laps).join(model, ["season", "round", "place", "stage"]).select(*ODDS_COLUMNS)
