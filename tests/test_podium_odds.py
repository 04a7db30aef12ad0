"""Podium chances during a race, against plain counting, and read from a stream."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from pitwall.operators.podium_odds import podium_odds
from pitwall.plans.season_data import SeasonData
from pitwall.streaming import live

LAPS = "season int, round int, event string, Driver string, LapNumber int, Position int"
RESULTS = "season int, round int, Abbreviation string, Position int"


def counted(laps, results):
    """Chances by counting the other races' laps one by one."""
    finish = {(s, r, d): p for s, r, d, p in results}
    raced = {(s, r) for s, r, _, _ in results}
    tally = {level: Counter() for level in ("all", "race")}
    cells = lambda place, lap: [(), (place or 0,), (place or 0, lap // 10)]
    for s, r, _, d, lap, place in laps:
        if (s, r) in raced:
            for cell in cells(place, lap):
                for key in (("all", cell), ("race", (s, r, cell))):
                    tally[key[0]][key[1], "laps"] += 1
                    tally[key[0]][key[1], "podiums"] += (finish.get((s, r, d)) or 99) <= 3
    out = {}
    for s, r, _, d, lap, place in laps:
        share = None
        for cell in cells(place, lap):
            n, podiums = (tally["all"][cell, k] - tally["race"][(s, r, cell), k] for k in ("laps", "podiums"))
            share = (podiums / n if n else None) if cell == () else None if share is None else (podiums + 20 * share) / (n + 20)
        out[s, r, d, lap] = share
    return out


def chances(df):
    return {(r.season, r.round, r.Driver, r.LapNumber): r.podium_probability for r in df.collect()}


def test_chances_equal_counts_of_other_races(spark):
    rng = np.random.default_rng(2)
    # Made-up races; the last one is still under way, and some places are unknown.
    laps = [(1, race, "E", f"D{d}", lap, None if rng.random() < 0.1 else int(rng.integers(1, 7)))
            for race in range(1, 6) for d in range(6) for lap in range(1, 25)]
    results = [(1, race, f"D{d}", None if d == 5 else int(p) + 1) for race in range(1, 5) for d, p in enumerate(rng.permutation(6))]
    frame = spark.createDataFrame(laps, LAPS)
    got = chances(podium_odds(frame, spark.createDataFrame(results, RESULTS)))
    assert got == pytest.approx(counted(laps, results))
    # A race's own outcome changes nothing for it.
    changed = [(s, r, d, 1 if r == 2 else p) for s, r, d, p in results]
    other = chances(podium_odds(frame, spark.createDataFrame(changed, RESULTS)))
    assert all(other[k] == v for k, v in got.items() if k[1] == 2) and other != got
    alone = podium_odds(frame.where("round = 1"), spark.createDataFrame(results, RESULTS).where("round = 1"))
    assert set(chances(alone).values()) == {None}
    assert podium_odds(frame.where("round = 0"), spark.createDataFrame(results, RESULTS)).collect() == []


def test_stream_gives_the_same_chances_as_all_laps_at_once(spark, tmp_path):
    source, root = data_dir("sf0.001"), str(tmp_path)
    for name in ("schedule", "driver_aliases", "race_results"):
        os.symlink(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    os.makedirs(f"{root}/lap_timing.parquet")
    laps = pq.read_table(f"{source}/lap_timing.parquet")
    half = laps.num_rows // 2
    view = live.view_folder(spark, root, "podium_odds")
    # The second file delivers part of the first one again.
    for n, part in enumerate([laps.slice(0, half), laps.slice(half // 2)]):
        pq.write_table(part, f"{root}/lap_timing.parquet/part-{n}.parquet")
        live.start_podium_odds(spark, root, view)
    data = SeasonData(spark, source)
    want = podium_odds(data.lap_columns(["event", "Position"]), data.results)
    got = live.read_podium_odds(view, root)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert live.read_podium_odds(view, root, under_way=True).count() >= got.count()


def test_leaders_have_the_better_chances(spark):
    data = SeasonData(spark, data_dir("sf0.1"))
    odds = podium_odds(data.lap_columns(["event", "Position"]), data.results)
    front, back = odds.selectExpr("avg(podium_probability) FILTER (WHERE Position <= 3)", "avg(podium_probability) FILTER (WHERE Position >= 11)").first()
    assert front > back
    assert odds.where("podium_probability IS NULL OR podium_probability NOT BETWEEN 0 AND 1").count() == 0
