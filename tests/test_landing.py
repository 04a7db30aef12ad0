"""Feeds that change shape between files, results stored side by side, and changes an incremental load must see."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import ingest, race_trace
from pitwall.operators.modelling import start_weather
from pitwall.plans import etl, season_data
from pitwall.sources.feeds import read_feed
from pitwall.sources.store import folder_state


def test_a_file_without_a_column_hides_nothing(spark, tmp_path):
    path = str(tmp_path / "weather_samples.parquet")
    spark.createDataFrame([(1, 1, 5)], "season int, round int, Time long").coalesce(1).write.parquet(f"{path}/a")
    spark.createDataFrame([(1, 1, 6, 30.5, "x")], "season int, round int, Time long, TrackTemp double, note string").coalesce(1).write.parquet(f"{path}/b")
    for name in ("a", "b"):
        part = next((tmp_path / "weather_samples.parquet" / name).glob("*.parquet"))
        part.rename(tmp_path / "weather_samples.parquet" / f"{name}.parquet")
    rows = read_feed(spark.newSession(), str(tmp_path), "weather_samples")
    assert {(r.Time, r.TrackTemp, r.note) for r in rows.collect()} == {(5, None, None), (6, 30.5, "x")}
    results = spark.createDataFrame([(1, 1, "Aldmoor")], "season int, round int, event string")
    assert "note" in ingest.ingest_weather(rows, results).columns


def test_files_with_different_types_lose_nothing(spark, tmp_path):
    path = str(tmp_path / "race_results.parquet")
    for n, (rows, schema) in enumerate([
            ([(1, 1, "a", 3)], "season int, round int, DriverId string, Points long"),
            ([(1, 2, "a", 2.5), (1, 2, "b", None), (1, 2, "b", None)], "season int, round int, DriverId string, Points double"),
            ([(1, 3, "a", 7, "x")], "season int, round int, DriverId string, Position long, note string"),
            ([(1, 4, "a", float("nan"), 2.0)], "season int, round int, DriverId string, Points double, Position double")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    rows = read_feed(spark, str(tmp_path), "race_results")
    assert dict(rows.dtypes)["Points"] == dict(rows.dtypes)["Position"] == "double"
    got = sorted((r["round"], r.DriverId, repr(r.Points), r.Position, r.note) for r in rows.collect())
    assert got == [(1, "a", "3.0", None, None), (2, "a", "2.5", None, None), (2, "b", "None", None, None), (2, "b", "None", None, None),
                   (3, "a", "None", 7.0, "x"), (4, "a", "nan", 2.0, None)]


def test_types_of_many_files_are_read_together(spark, tmp_path):
    path = str(tmp_path / "race_results.parquet")
    for kind in ("long", "double"):
        rows = spark.range(40).selectExpr("1 AS season", "int(id) AS round", "'a' AS DriverId", f"CAST(id AS {kind}) AS Points")
        rows.repartitionByRange(40, "round").write.mode("append").parquet(path)
    latest_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    before = latest_job()
    rows = read_feed(spark, str(tmp_path), "race_results")
    assert sorted(r.Points for r in rows.collect()) == sorted([float(n) for n in range(40)] * 2)
    assert latest_job() - before < 40, "reading 80 files must not take a job for each"


def test_two_results_share_a_path(spark, tmp_path):
    path = str(tmp_path / "store")
    one = etl.materialize(spark, path, lambda: spark.range(1), name="one")
    two = etl.materialize(spark, path, lambda: spark.range(2), name="two")
    assert (one.count(), two.count()) == (1, 2)


def test_a_value_moved_between_columns_changes_the_row_hash(spark):
    rows = spark.createDataFrame([(1, None), (None, 1)], "a long, b long")
    sums = {tuple(rows.where(c).agg(*etl._hash_terms(rows)).first()) for c in ("a = 1", "b = 1")}
    assert len(sums) == 2


def test_folder_state_follows_its_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    before = folder_state(spark, str(tmp_path / "t"))
    assert before == folder_state(spark, str(tmp_path / "t"))
    spark.range(3).select(F.col("id") + 1).write.mode("append").parquet(str(tmp_path / "t"))
    assert before != folder_state(spark, str(tmp_path / "t"))


def test_laps_are_dealt_among_more_tasks_as_they_grow(spark, tmp_path, monkeypatch):
    laps = spark.range(600).selectExpr("1 AS season", "int(id div 20) AS round", "'ABC' AS Driver", "double(id % 20 + 1) AS LapNumber",
                                       "double(id % 20 div 10) AS Stint", "IF(id % 20 < 10, 'SOFT', 'HARD') AS Compound")
    laps.unionByName(laps.where("round = 3")).write.parquet(str(tmp_path / "lap_timing.parquet"))
    monkeypatch.setattr(season_data, "LAPS_A_TASK", 100)
    data = season_data.SeasonData(spark, str(tmp_path))
    data.results = spark.range(30).selectExpr("1 AS season", "int(id) AS round", "'Aldmoor' AS event")
    stops = data.pitstops
    assert stops.rdd.getNumPartitions() == 7
    assert sorted((r["round"], r.LapIn, r.LapOut) for r in stops.collect()) == [(n, 10, 11) for n in range(30)]


def test_laps_and_weather_are_dealt_once_before_their_rounds_are_joined(spark, tmp_path, monkeypatch):
    keys = ["int(id div 600 + 1) AS season", "int(id div 20) AS round"]
    spark.range(600).selectExpr(*keys, "id * 1000000000 AS Time", "'ABC' AS Driver", "double(id % 20 + 1) AS LapNumber").write.parquet(str(tmp_path / "lap_timing.parquet"))
    spark.range(600).selectExpr(*keys, "id * 1000000000 AS Time", "30.5 AS AirTemp").write.parquet(str(tmp_path / "weather_samples.parquet"))
    monkeypatch.setattr(season_data, "LAPS_A_TASK", 100)
    monkeypatch.setattr(season_data, "SAMPLES_A_TASK", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    data = season_data.SeasonData(session, str(tmp_path))
    data.results = session.range(30).selectExpr("int(id div 30 + 1) AS season", "int(id) AS round", "'Aldmoor' AS event")
    for rows, tasks in ((race_trace.lap_gap_to_leader(data.lap_columns(["event", "Time"])), 6), (start_weather(data.start_weather_rows), 3)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        joined = plan[plan.index("SortMergeJoin"):]
        assert "Exchange" not in plan[:plan.index("SortMergeJoin")]
        assert joined.count(f", {tasks}), REPARTITION_BY_NUM") == 2 and joined.count("ENSURE_REQUIREMENTS") == 1  # that one finds the rounds
        assert rows.count() == (600 if tasks == 6 else 30)
