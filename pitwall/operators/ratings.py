"""Drivers on one scale across teams and seasons, and the odds of titles still open."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ingest import TESTING, _as_of

# An average driver's rating; 400 points more mean ten wins for each loss.
AVERAGE_RATING = 1500.0
POINTS_PER_UNIT = 400 / math.log(10)

RATING_COLUMNS = "DriverId string, FullName string, duels bigint, wins bigint, rating double"

SEASONS_DRAWN = 40_000
DRAWS_PER_TASK_ROW = 2_000


def teammate_duels(results: DataFrame) -> DataFrame:
    """(winner, loser, duels) of teammates in the same race; the smaller Position wins, whatever the status.

    A team's cars of one race meet in one row, so no rows are joined with each other.
    """
    entered = results.where("Position IS NOT NULL AND TeamName IS NOT NULL AND DriverId IS NOT NULL")
    cars = entered.groupBy("season", "round", "TeamName").agg(F.collect_list(F.struct("Position", "DriverId")).alias("cars"))
    beaten = lambda a: F.transform(F.filter("cars", lambda b: b.Position > a.Position),
                                   lambda b: F.struct(a.DriverId.alias("winner"), b.DriverId.alias("loser")))
    return (cars.select(F.explode(F.flatten(F.transform("cars", beaten))).alias("duel"))
            .groupBy("duel.winner", "duel.loser").agg(F.count(F.lit(1)).alias("duels")))


def driver_ratings(results: DataFrame) -> DataFrame:
    """Every driver's rating from duels with teammates, so that the car doesn't count.

    A duel is one row of a logistic regression without intercept: +1 for the
    winner, -1 for the loser.  Its weights are the ratings under which expected
    and actual wins agree.  One win and one loss of each driver against an
    average one keep ratings finite and comparable between teams that never
    shared a driver.  Only counts per pair of drivers are trained on.
    """
    spark = results.sparkSession
    duels = teammate_duels(results).persist()
    try:
        sides = duels.select(F.explode(F.array(F.struct(F.col("winner").alias("DriverId"), F.col("duels").alias("wins"), "duels"),
                                               F.struct(F.col("loser").alias("DriverId"), F.lit(0).cast("long").alias("wins"), "duels"))).alias("side"))
        totals = sides.groupBy("side.DriverId").agg(F.sum("side.duels").alias("duels"), F.sum("side.wins").alias("wins"))
        drivers = StringIndexer(inputCol="DriverId", outputCol="place", stringOrderType="alphabetAsc").fit(totals)
        size = len(drivers.labels)
        if not size:
            return spark.createDataFrame([], RATING_COLUMNS)

        @F.udf(VectorUDT())
        def signs(winner, loser):
            return Vectors.sparse(size, {int(winner): 1.0} if loser is None else {int(winner): 1.0, int(loser): -1.0})

        numbered = lambda df, name: drivers.transform(df.withColumnRenamed(name, "DriverId")).drop("DriverId").withColumnRenamed("place", name)
        met = numbered(numbered(duels, "winner"), "loser").select(signs("winner", "loser").alias("features"), F.lit(1.0).alias("label"),
                                                                 F.col("duels").cast("double").alias("weight"))
        alone = drivers.transform(totals).withColumn("features", signs("place", F.lit(None).cast("double")))
        average = alone.select("features", F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label"), F.lit(1.0).alias("weight"))
        model = LogisticRegression(fitIntercept=False, regParam=0.0, maxIter=1_000, tol=1e-15, weightCol="weight").fit(met.unionByName(average))
    finally:
        duels.unpersist()
    names = (results.groupBy("DriverId").agg(F.max_by("FullName", F.struct("season", "round")).alias("FullName")))
    rating = AVERAGE_RATING + POINTS_PER_UNIT * vector_to_array("rawPrediction")[1]
    return model.transform(alone).join(names, "DriverId").select("DriverId", "FullName", "duels", "wins", rating.alias("rating"))


def title_odds(results: DataFrame, sprints: DataFrame, schedule: DataFrame, as_of=None) -> DataFrame:
    """Each driver's chance to become champion of a season with rounds still to come.

    A remaining round repeats everybody's scores of one of the rounds run so
    far.  The season is completed SEASONS_DRAWN times; drivers level at the top
    share a title.  One season's scores are one small row, and the draws are
    dealt over the tasks with seeds of their own, so results repeat.
    """
    remaining = (schedule.where(~F.col("EventFormat").eqNullSafe(TESTING) & (F.col("EventDate") > _as_of(as_of)))
                 .groupBy("season").agg(F.count(F.lit(1)).cast("int").alias("remaining_rounds")))
    rounds = results.groupBy("season").agg(F.sort_array(F.collect_set("round")).alias("rounds"))
    columns = ["season", "round", "FullName", "Points"]
    scores = (results.select(columns).unionByName(sprints.select(columns))
              .groupBy("season", "FullName", "round").agg(F.coalesce(F.sum("Points"), F.lit(0.0)).alias("score"))
              .groupBy("season", "FullName").agg(F.sum("score").alias("points"), F.map_from_entries(F.collect_list(F.struct("round", "score"))).alias("by_round")))
    seasons = (scores.join(remaining, "season").join(rounds, "season")
               .withColumn("scores", F.transform("rounds", lambda r: F.coalesce(F.try_element_at("by_round", r), F.lit(0.0))))
               .groupBy("season", "remaining_rounds").agg(F.sort_array(F.collect_list(F.struct("FullName", "points", "scores"))).alias("drivers")))
    blocks = F.explode(F.sequence(F.lit(0), F.lit(SEASONS_DRAWN // DRAWS_PER_TASK_ROW - 1))).alias("block")

    def complete(batches):
        for batch in batches:
            for season, left, drivers, block in batch.itertuples(index=False):
                so_far = np.array([d["points"] for d in drivers])
                by_round = np.array([list(d["scores"]) for d in drivers])
                rng = np.random.default_rng([season, block])
                repeats = rng.multinomial(left, np.full(by_round.shape[1], 1 / by_round.shape[1]), DRAWS_PER_TASK_ROW)
                final = so_far + repeats @ by_round.T
                first = final == final.max(axis=1, keepdims=True)
                yield pd.DataFrame({"season": season, "FullName": [d["FullName"] for d in drivers], "points": so_far, "remaining_rounds": left,
                                    "titles": (first / first.sum(axis=1, keepdims=True)).sum(axis=0)})

    drawn = (seasons.select("season", "remaining_rounds", "drivers", blocks).repartition("season", "block")
             .mapInPandas(complete, "season int, FullName string, points double, remaining_rounds int, titles double"))
    return (drawn.groupBy("season", "FullName", "points", "remaining_rounds")
            .agg((F.sum(F.col("titles").cast("decimal(20,9)")).cast("double") / SEASONS_DRAWN).alias("title_probability")))
