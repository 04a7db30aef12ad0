"""Live views fed file by file, out of order and with re-deliveries, end equal to batch."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

from conftest import data_dir
from pitwall.streaming import live

STATIC_FEEDS = ["schedule", "circuit_airports", "airports", "qualifying_results",
                "weather_samples"]


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def land(src: str, dst_dir: str, chunks: int, seed: int) -> list:
    """Shuffle a feed, add re-delivered copies, and cut it into files to land one by one."""
    table = pq.read_table(src)
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    copies = rng.choice(table.num_rows, size=max(1, table.num_rows // 20), replace=False)
    order = np.concatenate([order, copies])
    os.makedirs(dst_dir)
    return [table.take(part) for part in np.array_split(order, chunks)]


def test_live_views_converge_to_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "COMPACT_EVERY", 1)
    source = data_dir("sf0.01")
    root = str(tmp_path / "landing")
    os.makedirs(root)
    for name in STATIC_FEEDS:
        os.symlink(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    lap_parts = land(f"{source}/lap_timing.parquet", f"{root}/lap_timing.parquet", 3, 7)
    result_parts = land(f"{source}/race_results.parquet", f"{root}/race_results.parquet", 3, 11)
    views = {name: live.view_folder(spark, root, name) for name in ("running_order", "pitstops", "standings")}
    # Laps land before their race's classification, and the corrected names last.
    for i in range(6):
        feed, part = ("lap_timing", lap_parts[i]) if i < 3 else ("race_results", result_parts[i - 3])
        pq.write_table(part, f"{root}/{feed}.parquet/part-{i}.parquet")
        if i < 3:
            live.start_running_order(spark, root, views["running_order"])
            live.start_pitstop_detection(spark, root, views["pitstops"])
        else:
            live.start_championship_standings(spark, root, views["standings"])
    os.symlink(f"{source}/driver_aliases.parquet", f"{root}/driver_aliases.parquet")

    want = live.batch_equivalents(spark, root)
    got = {"running_order": live.read_running_order(views["running_order"], root),
           "pitstops": live.read_pitstops(views["pitstops"], root),
           "standings": live.read_standings(views["standings"], root)}
    for name in got:
        assert rows(got[name], want[name].columns) == rows(want[name], want[name].columns), name

    before = {n: rows(df, want[n].columns) for n, df in got.items()}
    live.start_running_order(spark, root, views["running_order"])
    live.start_pitstop_detection(spark, root, views["pitstops"])
    live.start_championship_standings(spark, root, views["standings"])
    after = {"running_order": live.read_running_order(views["running_order"], root),
             "pitstops": live.read_pitstops(views["pitstops"], root),
             "standings": live.read_standings(views["standings"], root)}
    for name, df in after.items():
        assert rows(df, want[name].columns) == before[name], f"{name} changed on restart"
