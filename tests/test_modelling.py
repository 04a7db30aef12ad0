"""Splits, weights, metrics, ROC, PCA and forest laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pitwall.operators import modelling as ml
from pitwall.plans import modelling as jobs


@pytest.fixture(scope="module")
def features(spark):
    return jobs.podium_features(spark, data_dir("sf0.01")).cache()


def test_stratified_split_counts(features):
    split = ml.stratified_holdout(features).collect()
    n = len(split)
    assert sum(r.is_test for r in split) == math.ceil(0.3 * n - 1e-9)
    for k in (0, 1):
        rows = [r for r in split if r.is_podium == k]
        assert abs(sum(r.is_test for r in rows) - 0.3 * len(rows)) <= 1


def test_split_ignores_order_and_partitioning(features):
    a = {(r.season, r.round, r.DriverId): r.is_test for r in ml.stratified_holdout(features).collect()}
    shuffled = features.repartition(7).orderBy(F.rand(3))
    b = {(r.season, r.round, r.DriverId): r.is_test for r in ml.stratified_holdout(shuffled).collect()}
    assert a == b


def test_random_split_exact_size(spark):
    df = spark.range(1003).select(F.lit(1).alias("season"), F.col("id").cast("int").alias("round"),
                                  F.lit("D").alias("Driver"), F.lit(1).alias("LapIn"))
    rows = ml.exact_split(df, ml.PIT_KEYS, 0.2, bucket_bits=3).collect()
    assert sum(r.is_test for r in rows) == math.ceil(0.2 * 1003)


def test_balanced_weights_equalise_classes(features):
    w = ml.balanced_class_weights(ml.stratified_holdout(features)).collect()
    totals = [r.weight * r.train_rows for r in w]
    assert len(w) == 2 and totals[0] == pytest.approx(totals[1])


SCORED = [(1, 0.9, 1), (1, 0.6, 1), (1, 0.4, 0), (0, 0.7, 1), (0, 0.4, 0), (0, 0.2, 0), (0, 0.1, 0)]


def brute_auc(rows):
    pos = [s for y, s, _ in rows if y == 1]
    neg = [s for y, s, _ in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classification_report_matches_counts(spark):
    df = spark.createDataFrame(SCORED, "is_podium int, podium_probability double, predicted int")
    got = {(r.label, r.metric): r.value for r in ml.classification_report(df).collect()}
    tp1, fp1, fn1 = 2, 1, 1
    p1, r1 = tp1 / (tp1 + fp1), tp1 / (tp1 + fn1)
    assert got[("1", "precision")] == pytest.approx(p1)
    assert got[("1", "recall")] == pytest.approx(r1)
    assert got[("1", "fscore")] == pytest.approx(2 * p1 * r1 / (p1 + r1))
    assert got[("0", "support")] == 4.0
    assert got[("overall", "accuracy")] == pytest.approx(5 / 7)
    assert got[("overall", "roc_auc")] == pytest.approx(brute_auc(SCORED))
    assert got[("macro avg", "recall")] == pytest.approx((r1 + 3 / 4) / 2)


def test_roc_curve_points(spark):
    df = spark.createDataFrame(SCORED, "is_podium int, podium_probability double, predicted int")
    pts = sorted(ml.roc_curve(df).collect(), key=lambda r: r["rank"])
    assert pts[0].threshold is None and (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    thresholds = sorted({s for _, s, _ in SCORED}, reverse=True)
    assert [p.threshold for p in pts[1:]] == thresholds
    for p in pts[1:]:
        assert p.tpr == pytest.approx(sum(1 for y, s, _ in SCORED if y == 1 and s >= p.threshold) / 3)
        assert p.fpr == pytest.approx(sum(1 for y, s, _ in SCORED if y == 0 and s >= p.threshold) / 4)
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


def test_regression_metrics(spark):
    pairs = [(3.0, 2.5), (1.0, 1.5), (4.0, 4.0), (2.0, 3.0)]
    got = {r.metric: r.value for r in ml.regression_metrics(
        spark.createDataFrame(pairs, "actual double, predicted double")).collect()}
    a = np.array([p[0] for p in pairs])
    p = np.array([p[1] for p in pairs])
    assert got["mae"] == pytest.approx(np.mean(np.abs(a - p)))
    assert got["r2"] == pytest.approx(1 - np.sum((a - p) ** 2) / np.sum((a - a.mean()) ** 2))


def test_pca_laws(spark):
    rows = jobs.pca_projection(spark, data_dir("sf0.01")).toPandas()
    assert abs(rows.PC1.sum()) < 1e-6 and abs(rows.PC2.sum()) < 1e-6
    assert abs(np.corrcoef(rows.PC1, rows.PC2)[0, 1]) < 1e-6
    assert rows.PC1.var() >= rows.PC2.var()


def test_forest_laws_at_scale(spark):
    root = data_dir("sf0.1")
    scored = jobs.podium_classifier(spark, root)
    assert scored.count() >= 500
    auc = {(r.label, r.metric): r.value for r in jobs.podium_model_metrics(spark, root).collect()}
    assert auc[("overall", "roc_auc")] >= 0.8
    stops = jobs.pit_duration_regressor(spark, root).toPandas()
    assert len(stops) >= 500
    train = jobs.random_holdout(spark, root).join(jobs.pit_features(spark, root),
                                                  ["season", "round", "Driver", "LapIn"])
    mean = train.where(~F.col("is_test")).agg(F.avg("pit_duration")).collect()[0][0]
    assert np.mean(np.abs(stops.actual - stops.predicted)) < np.mean(np.abs(stops.actual - mean))
    imp = jobs.feature_importances(spark, root).collect()
    for model in ("podium", "pit_duration"):
        mine = [r for r in imp if r.model == model]
        assert [r["rank"] for r in mine] == list(range(1, 13))
        assert all(r.importance >= 0 for r in mine) and sum(r.importance for r in mine) <= 1 + 1e-9
    again = {(r.season, r["round"], r.DriverId): r.podium_probability
             for r in jobs.podium_classifier(spark, root).collect()}
    first = {(r.season, r["round"], r.DriverId): r.podium_probability for r in scored.collect()}
    assert again == first


def test_training_tasks_follow_the_rows():
    assert [ml.training_tasks(rows, 8) for rows in (0, 400_000, 400_001, 5_000_000)] == [8, 8, 9, 100]


def test_regressor_holds_few_split_statistics_at_once(spark):
    rows = spark.range(40).selectExpr(
        "1 AS season", "int(id) AS round", "'ABC' AS Driver", "int(id % 7) AS LapIn", "1.0D AS PositionIn", "double(id % 5) AS TyreLifeIn",
        "20.0D AS AirTemp", "false AS Rainfall", "30.0D AS TrackTemp", "'Made up' AS TeamName", "'SOFT' AS CompoundIn",
        "'HARD' AS CompoundOut", "double(id % 7) AS pit_duration", "id % 5 = 0 AS is_test")
    _, forest = ml.fit_pit_regressor(rows, num_trees=2, max_depth=2)
    assert forest.getNumTrees == 2 and forest.getMaxMemoryInMB() <= 256


def test_fits_read_stored_rows_not_the_plan_behind_them(spark, tmp_path, monkeypatch):
    spark.range(50).selectExpr("1 AS season", "int(id) AS round", "'ABC' AS Driver", "9 AS LapIn").write.parquet(str(tmp_path / "rows"))
    features = spark.read.parquet(str(tmp_path / "rows"))
    seen = []

    def fit(split):
        seen.append(split)
        raise InterruptedError

    monkeypatch.setattr(jobs, "pit_features", lambda *_: features)
    monkeypatch.setattr(jobs, "_model_dir", lambda *_: str(tmp_path / "models"))
    monkeypatch.setattr(jobs.ml, "fit_pit_regressor", fit)
    with pytest.raises(InterruptedError):
        jobs.pit_model(spark, str(tmp_path), refit=True)
    assert "parquet" not in seen[0]._jdf.queryExecution().toString()
    assert sorted(seen[0].collect()) == sorted(ml.random_holdout(features).collect())
