"""Modelling and profiling jobs over a landed-feed folder.

Fitted models are kept under the session's shared folder, keyed by the
input folder, so the importance report reads the same forests the scoring
jobs produced.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import modelling as ml
from pitwall.operators import forecast, profiling, ratings, records
from pitwall.plans.season_data import SeasonData
from pitwall.session import scoped_path, shared_root
from pitwall.sources.feeds import feed_path
from pitwall.sources.store import folder_state, is_complete, list_children
from pitwall.sources.versioned import new_version


def _data(spark: SparkSession, root: str | SeasonData) -> SeasonData:
    return root if isinstance(root, SeasonData) else SeasonData(spark, root)


# Profiling ------------------------------------------------------------------

def _profile(spark: SparkSession, tables: dict, build) -> DataFrame:
    """Run a profile over persisted inputs and keep its (small) result as a checkpoint.

    Profiles read every table several times (one pass per statistic
    family), so the inputs are persisted for the run; the result is written
    to the shared checkpoint folder, which cuts its lineage, and the inputs
    are released before returning.
    """
    shared_root(spark)
    for df in tables.values():
        df.persist()
    result = build(tables).persist()
    try:
        return result.checkpoint(eager=True)
    finally:
        result.unpersist()
        for df in tables.values():
            df.unpersist()


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    return _profile(spark, _data(spark, root).stored_tables(), profiling.missing_report)


DESCRIBED = ("results", "qualifying", "pitstops", "driver_standings", "team_standings")
DESCRIBED_WITH_TEXT = {"pitstops", "driver_standings", "team_standings"}


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    tables = _data(spark, root).stored_tables()
    return _profile(spark, {n: tables[n] for n in DESCRIBED},
                    lambda t: profiling.describe_tables(t, DESCRIBED_WITH_TEXT))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    rows = records.grid_vs_finish(_data(spark, root).results)
    return profiling.correlation_matrix(rows, ["GridPosition", "Position", "Points"])


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    return ml.pca_projection(records.grid_vs_finish(_data(spark, root).results))


# Feature rows and splits ----------------------------------------------------

def start_weather(spark: SparkSession, root: str) -> DataFrame:
    return ml.start_weather(_data(spark, root).start_weather_rows)


def best_qualifying(spark: SparkSession, root: str) -> DataFrame:
    return ml.best_qualifying(_data(spark, root).qualifying)


def podium_features(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return ml.podium_features(d.results, d.qualifying, d.start_weather_rows)


def pit_features(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return ml.pit_features(d.pitstops, d.start_weather_rows)


def _podium_split(spark: SparkSession, root: str) -> DataFrame:
    return ml.stratified_holdout(podium_features(spark, root))


def _pit_split(spark: SparkSession, root: str) -> DataFrame:
    return ml.random_holdout(pit_features(spark, root))


def stratified_holdout(spark: SparkSession, root: str) -> DataFrame:
    return _podium_split(spark, root).select("season", "round", "DriverId", "is_podium", "is_test")


def random_holdout(spark: SparkSession, root: str) -> DataFrame:
    return _pit_split(spark, root).select("season", "round", "Driver", "LapIn", "is_test")


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    return ml.balanced_class_weights(_podium_split(spark, root))


def driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    """All drivers of all seasons on one scale, by their duels with teammates."""
    return ratings.driver_ratings(SeasonData(spark, root).results)


def title_odds(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each driver's chance of the title in seasons with rounds still to come."""
    d = SeasonData(spark, root, as_of)
    return ratings.title_odds(d.results, d.sprints, d.schedule, as_of)


def podium_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Podium chances in the races that have been qualified for but not classified."""
    d = _data(spark, root)
    return forecast.podium_forecast(d.results, d.qualifying, d.pending_qualifying)


# Models -----------------------------------------------------------------------
#
# Each fit is stored as a new version folder under the model folder:
# ``<version>/encoder``, ``<version>/forest`` and ``<version>/scores`` (the
# scored test rows).  The latest version whose three parts finished writing
# is the current model, so an interrupted fit is never picked up and no
# earlier fit is overwritten.

_PARTS = ("encoder", "forest", "scores")
# Models fitted or loaded in this application, by model folder.
_FITTED: dict[tuple[str, str], tuple] = {}


# What the features are made of; a stored model counts only while these files are unchanged.
_MODEL_FEEDS = ("schedule", "race_results", "qualifying_results", "lap_timing", "weather_samples", "driver_aliases")


def _model_dir(spark: SparkSession, root: str, name: str) -> str:
    state = "".join(folder_state(spark, feed_path(root, feed)) for feed in _MODEL_FEEDS)
    return f"{scoped_path(spark, 'models', root + state)}/{name}"


def _latest(spark: SparkSession, folder: str) -> str | None:
    complete = [v for v in list_children(spark, folder)
                if all(is_complete(spark, f"{folder}/{v}/{p}" + ("" if p == "scores" else "/metadata"))
                       for p in _PARTS)]
    return f"{folder}/{max(complete)}" if complete else None


def _fitted(spark: SparkSession, root: str, name: str, fit, forest_class, refit: bool) -> tuple:
    """(encoder, forest, scores) of a model: from this session, from storage, or freshly fitted."""
    folder = _model_dir(spark, root, name)
    key = (spark.sparkContext.applicationId, folder)
    if not refit and key in _FITTED:
        return _FITTED[key]
    path = None if refit else _latest(spark, folder)
    if path is None:
        encoder, forest, scores = fit()
        path = f"{folder}/{new_version()}"
        encoder.write().save(f"{path}/encoder")
        forest.write().save(f"{path}/forest")
        scores.write.parquet(f"{path}/scores")
        models = (encoder, forest, spark.read.parquet(f"{path}/scores"))
    else:
        models = (PipelineModel.load(f"{path}/encoder"), forest_class.load(f"{path}/forest"),
                  spark.read.parquet(f"{path}/scores"))
    _FITTED[key] = models
    return models


def _stored_split(spark: SparkSession, features: DataFrame, holdout) -> DataFrame:
    """The split feature rows of a fit as checkpoints, without the plan that made them.

    Splitting reads the features three times, so they are stored first.  A fit
    reads the split in dozens of jobs, and tasks over a cached one would still
    report on every step behind it to the Spark driver.
    """
    shared_root(spark)
    return holdout(features.checkpoint()).checkpoint()


def podium_model(spark: SparkSession, root: str, refit: bool = False) -> tuple:
    """The podium encoder, forest and scored test rows, fitted and stored on first use."""
    def fit():
        split = _stored_split(spark, podium_features(spark, root), ml.stratified_holdout)
        weights = ml.balanced_class_weights(split)
        encoder, forest = ml.fit_podium_classifier(split, weights)
        return encoder, forest, ml.score_podium(encoder, forest, split)

    return _fitted(spark, root, "podium", fit, RandomForestClassificationModel, refit)


def pit_model(spark: SparkSession, root: str, refit: bool = False) -> tuple:
    """The pit-duration encoder, forest and scored test rows, fitted and stored on first use."""
    def fit():
        split = _stored_split(spark, pit_features(spark, root), ml.random_holdout)
        encoder, forest = ml.fit_pit_regressor(split)
        return encoder, forest, ml.score_pit(encoder, forest, split)

    return _fitted(spark, root, "pit_duration", fit, RandomForestRegressionModel, refit)


def podium_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training rows (storing the model) and score every test row."""
    return podium_model(spark, root, refit=True)[2]


def podium_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ml.classification_report(podium_model(spark, root)[2])


def podium_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return ml.roc_curve(podium_model(spark, root)[2])


def pit_duration_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training rows (storing the model) and predict every test stop."""
    return pit_model(spark, root, refit=True)[2]


def pit_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ml.regression_metrics(pit_model(spark, root)[2])


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Top twelve impurity importances of both stored models."""
    rows = []
    encoder, forest, _ = podium_model(spark, root)
    rows += ml.feature_importances("podium", forest,
                                   ml.feature_names(encoder, ml.PODIUM_NUMERIC, ml.PODIUM_CATEGORICAL))
    encoder, forest, _ = pit_model(spark, root)
    rows += ml.feature_importances("pit_duration", forest,
                                   ml.feature_names(encoder, ml.PIT_NUMERIC, ml.PIT_CATEGORICAL))
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")

