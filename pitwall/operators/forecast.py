"""Podium forecasts from qualifying alone, for races not yet run or classified."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ingest import TESTING, loaded_rounds
from pitwall.operators.modelling import SEED, deterministic_order
from pitwall.operators.relational import ranked

KEYS = ["season", "round", "DriverId"]
SESSIONS = ["Q1", "Q2", "Q3"]
FEATURES = ["place", *[f"{q}_gap" for q in SESSIONS]]
NO_PLACE = 99            # stands for a missing place, behind every real one
NO_TIME = 1.0            # stands for a missing time: twice the best one
TREES = 100
DEPTH = 6
ROWS_PER_TASK = 10_000


def pending_rounds(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """(season, round, event) of the calendar's races without a loaded classification."""
    return (schedule.where(~F.col("EventFormat").eqNullSafe(TESTING))
            .select("season", F.col("RoundNumber").alias("round"), F.col("Location").alias("event")).dropDuplicates(["season", "round"])
            .join(loaded_rounds(results), ["season", "round"], "left_anti"))


def qualifying_features(qualifying: DataFrame) -> DataFrame:
    """Place and relative gaps to the round's best time of each session.

    A missing place or time becomes a value behind all others, which trees can
    split on, so nobody is left out for not reaching a session.
    """
    race = Window.partitionBy("season", "round")
    gaps = [F.coalesce(F.try_divide(F.col(q), F.min(q).over(race)) - 1, F.lit(NO_TIME)).alias(f"{q}_gap") for q in SESSIONS]
    return qualifying.select(*KEYS, "event", "FullName", "TeamName", "Position", F.coalesce("Position", F.lit(NO_PLACE)).cast("double").alias("place"), *gaps)


def podium_forecast(results: DataFrame, qualifying: DataFrame, pending: DataFrame, seed: int = SEED) -> DataFrame:
    """Podium probability of every driver in ``pending`` (cleaned qualifying rows of unclassified rounds).

    A random forest learns from every race result, with the driver's
    qualifying where there is one.  When the results don't hold both podiums
    and other finishes, the probability is the share of podiums among them.
    """
    learned = qualifying_features(qualifying).drop("event", "FullName", "TeamName", "Position")
    podium = F.coalesce((F.col("Position") <= 3).cast("double"), F.lit(0.0))
    known = (results.select(*KEYS, "TeamName", podium.alias("podium")).join(learned, KEYS, "left")
             .fillna({"place": NO_PLACE, **{f"{q}_gap": NO_TIME for q in SESSIONS}})).persist()
    asked = qualifying_features(pending)
    try:
        rows, podiums = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("podium"), F.lit(0.0))).first()
        if 0 < podiums < rows:
            team = StringIndexer(inputCol="TeamName", outputCol="team", stringOrderType="alphabetAsc", handleInvalid="keep")
            forest = RandomForestClassifier(labelCol="podium", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=seed)
            model = Pipeline(stages=[team, OneHotEncoder(inputCol="team", outputCol="teams", dropLast=False),
                                     VectorAssembler(inputCols=[*FEATURES, "teams"], outputCol="features"), forest]
                             ).fit(deterministic_order(known, KEYS, rows // ROWS_PER_TASK + 1))
            scored = model.transform(asked).withColumn("podium_probability", vector_to_array("probability")[1])
        else:
            scored = asked.withColumn("podium_probability", F.lit(podiums / rows if rows else 0.0))
    finally:
        known.unpersist()
    return (ranked(scored, ["season", "round"], [F.desc("podium_probability"), F.asc("DriverId")])
            .select("season", "round", "event", "DriverId", "FullName", "TeamName", F.col("Position").alias("QualiPosition"), "podium_probability", "rank"))
