"""Stored tables: full builds, incremental loads, the result cache and partial writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pitwall.operators import championship
from pitwall.plans import etl
from pitwall.plans.season_data import SeasonData
from pitwall.sources.versioned import VersionedStore, new_version


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def data(spark):
    return SeasonData(spark, data_dir("odd"))


def test_build_is_repeatable_and_complete(spark, data, tmp_path):
    out = str(tmp_path / "tables")
    first = rows(etl.build_season_tables(spark, data_dir("odd"), out))
    second = rows(etl.build_season_tables(spark, data_dir("odd"), out))
    assert first == second
    for name, want in data.stored_tables().items():
        assert rows(etl.stored_season_table(spark, out, name, want.schema)) == rows(want)
        counts = {season: n for table, season, n in first if table == name}
        assert counts == {r.season: r["count"] for r in want.groupBy("season").count().collect()}


def test_incremental_load_in_pieces_equals_full_build(spark, data, tmp_path):
    out = str(tmp_path / "inc")
    root = data_dir("odd")
    rounds = data.results.select("season", "round").distinct()
    late = rounds.where(F.col("round") > 8)
    early = rounds.where(F.col("round") <= 8)
    etl.incremental_season_load(spark, root, late, out)
    etl.incremental_season_load(spark, root, early, out)
    etl.incremental_season_load(spark, root, early, out)
    summary = rows(etl.incremental_season_load(spark, root, None, out))
    versions = VersionedStore(spark, out).committed_versions()
    assert len(versions) == 2, "reruns without new data must not commit"
    for name, want in data.stored_tables().items():
        assert rows(etl.stored_round_table(spark, out, name, want.schema)) == rows(want)
    expected = (data.results.groupBy("season", "round")
                .agg(F.first("event").alias("event"), F.count(F.lit(1)).alias("results_rows")))
    assert summary == rows(expected)


def test_result_cache_reuses_and_refreshes(spark, tmp_path):
    path = str(tmp_path / "cache")
    root = data_dir("odd")
    want = rows(championship.championship_progress(SeasonData(spark, root).results))
    assert rows(etl.result_cache(spark, root, path)) == want
    store = VersionedStore(spark, path)
    assert len(store.committed_versions()) == 1
    assert rows(etl.result_cache(spark, root, path)) == want
    assert len(store.committed_versions()) == 1
    assert rows(etl.result_cache(spark, root, path, refresh=True)) == want
    assert len(store.committed_versions()) == 2


def test_uncommitted_write_is_invisible(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    good = spark.createDataFrame([(1, "a")], "season int, v string")
    v1 = new_version()
    store.write("t", good, v1, ["season"])
    store.commit(store.entries(["t"], good.select("season")), v1)
    v2 = new_version()
    store.write("t", spark.createDataFrame([(1, "b")], "season int, v string"), v2, ["season"])
    assert [r.v for r in store.read("t", ["season"], good.schema).collect()] == ["a"]


def test_compaction_keeps_current_rows_and_bounds_reads(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    schema = spark.createDataFrame([], "season int, k string, v int").schema
    for i in range(4):
        rows = spark.createDataFrame([(1, "a", i), (1, f"k{i}", i)], schema)
        v = new_version()
        store.write("t", rows, v, ["season"])
        store.commit(store.entries(["t"], rows.select("season", "k")), v)
    before = rows_of_store(store, schema)
    snap = store.compact("t", ["season", "k"], schema, ["season"])
    assert rows_of_store(store, schema) == before
    assert store.commits("t").select("version").distinct().count() == 1
    rows = spark.createDataFrame([(1, "a", 9)], schema)
    v = new_version()
    store.write("t", rows, v, ["season"])
    store.commit(store.entries(["t"], rows.select("season", "k")), v)
    after = dict(((r.k, r.v) for r in store.read("t", ["season", "k"], schema).collect()))
    assert after["a"] == 9 and after["k0"] == 0 and snap is not None


def rows_of_store(store, schema):
    return sorted(map(tuple, store.read("t", ["season", "k"], schema).collect()))
