"""Hand-written expectations for championship ties, the airport list, forecasts, tyre wear and the dashboard refresh."""

from __future__ import annotations

import csv

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pitwall.operators import classification, forecast, ingest, race_trace
from pitwall.plans import dashboard, etl, modelling, reports
from pitwall.sources.airport_list import parse_airport_lines
from pitwall.sources.versioned import VersionedStore

FINISH = "season int, round int, FullName string, TeamName string, Position int, Points double"


def test_countback_settles_ties_at_every_depth(spark):
    # Made-up finishes; everyone has 20 points.
    finishes = {"Ada": [1, 5, 9], "Bea": [1, 5, 8], "Cal": [2, 2, 2], "Dot": [1, 5], "Eve": [1, 5, 9, 30], "Fay": [1, 1], "Gus": [], "Abe": []}
    races = [(1, n, who, f"{who}'s team", place, 20.0 if n == 0 else None) for who, places in finishes.items() for n, place in enumerate(places)]
    sprints = [(1, 7, "Gus", "S", 1, 20.0), (1, 7, "Abe", "S", 20, 20.0), (1, 7, "Hal", "S", None, None), (1, 8, "Fay", "Fay's team", 1, None)]
    rows = classification.championship_classification(spark.createDataFrame(races, FINISH), spark.createDataFrame(sprints, FINISH)).collect()
    drivers = [r.name for r in sorted(rows, key=lambda r: r["rank"]) if r.championship == "drivers"]
    assert drivers == ["Fay", "Bea", "Eve", "Ada", "Dot", "Cal", "Abe", "Gus", "Hal"]
    of = {(r.championship, r.name): r for r in rows}
    assert (of["teams", "S"].points, of["teams", "S"].race_points, of["teams", "S"].wins, of["teams", "S"]["rank"]) == (40.0, 0.0, 0, 1)
    assert of["drivers", "Fay"].wins == 2 and of["drivers", "Hal"].points == 0.0
    total = lambda kind: sum(r.points for r in rows if r.championship == kind)
    assert total("drivers") == total("teams") == 160.0


def test_airport_lines(spark):
    # Made-up lines: what follows the id decides.
    end = '"City","Land","ABC","WXYZ",1.5,-2.5e1,+10,1,"E","Etc","airport","user"'
    good = {1: f'7,"Comma, and ""quotes""",{end}', 2: f'8,Back\\slash,{end}', 3: f'9,"",{end}', 4: f'10,"Ends with \\",{end}', 5: f"11,{'é' * 5000},{end}",
            6: '12,"X","City","Land",\\N,,1,2,3,,,,,', 7: f'13,a "quoted" part,{end}'}
    bad = {20: "", 21: f'7,"Name",{end},"more"', 22: '7,"Name","City"', 23: f'7.5,"Name",{end}', 24: f'7,"Never closed,{end}', 25: None,
           26: f'7,"Name",{end}'.replace("+10", "10.5"), 27: f'7,"Name",{end}'.replace("1.5", "north"), 28: f'99999999999999999999,"Name",{end}',
           29: f'7,"Closed" too early,{end}', 30: f'7,"Name",{end}'.replace("+10", ""), 31: f' 7,"Name",{end}'}
    rows = {r.line_no: r for r in parse_airport_lines(spark.createDataFrame([*good.items(), *bad.items()], "line_no long, line string")).collect()}
    assert {n for n, r in rows.items() if r.is_bad} == set(bad)
    assert [rows[n].Name for n in (1, 2, 3, 4, 7)] == ['Comma, and "quotes"', "Back\\slash", None, "Ends with \\", 'a "quoted" part']
    assert (rows[1].AirportID, rows[1].Latitude, rows[1].Longitude, rows[1].Altitude, rows[1].Timezone) == (7, 1.5, -25.0, 10, "1")
    assert (rows[6].IATA, rows[6].ICAO, rows[6].Source) == ("\\N", None, None)


def test_airport_list_is_loaded_and_its_bad_lines_kept(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "airports")
    lines = {r.line_no: r.line for r in spark.read.parquet(f"{root}/airport_lines.parquet").collect()}
    number = lambda text, kind: not text.strip() == "" and kind(text) is not None

    def is_good(fields):
        try:
            return len(fields) == 14 and all([int(fields[0]), 1]) and float(fields[6]) < 1e9 and float(fields[7]) < 1e9 and int(fields[8]) is not None
        except ValueError:
            return False

    split = {n: next(csv.reader([line]), []) for n, line in lines.items()}
    got = etl.load_airport_list(spark, root, out).collect()
    assert {r.line_no: (r.AirportID, r.Name, r.IATA, r.Latitude) for r in got} == {
        n: (int(f[0]), f[1] or None, f[4], float(f[6])) for n, f in split.items() if is_good(f) and len(f[4]) == 3}
    assert {r.line_no: r.line for r in VersionedStore(spark, out).read("bad_airport_lines", []).collect()} == {
        n: lines[n] for n, f in split.items() if not is_good(f)}


def test_tyre_slope_equals_a_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    rows, levels, ages, times = [], [], [], []
    for run, (driver, stint, compound) in enumerate([("A", 1, "SOFT"), ("A", 2, "SOFT"), ("B", 1, "SOFT"), ("B", 2, "HARD"), ("C", 1, "HARD")]):
        for lap in range(1 if compound == "HARD" else 9):
            age, time = lap + run, 90 + run / 4 + 0.05 * (lap + run) + rng.normal() / 50
            rows.append((1, 1, "E", driver, "T", stint * 20 + lap, float(time), stint, compound, age, None, None))
            if compound == "SOFT":
                levels.append(np.eye(5)[run])
                ages.append(age)
                times.append(time)
    rows += [(1, 1, "E", "A", "T", 70, 90.0, 3, "SOFT", 50, 1.0, None), (1, 1, "E", "A", "T", 71, 90.0, None, "SOFT", 51, None, None), (1, 1, "E", "A", "T", 72, 200.0, 3, "SOFT", 52, None, None)]
    laps = spark.createDataFrame(rows, "season int, round int, event string, Driver string, Team string, LapNumber int, LapTime double, Stint int, "
                                       "Compound string, TyreLife int, PitInTime double, PitOutTime double")
    slope = np.linalg.lstsq(np.column_stack([np.array(levels), ages]), np.array(times), rcond=None)[0][-1]
    got = {r.Compound: (r.laps, r.runs, r.seconds_per_lap) for r in race_trace.tyre_degradation(laps).collect()}
    assert got["SOFT"] == (27, 3, pytest.approx(slope, rel=1e-9))
    assert got["HARD"] == (2, 2, None)


def test_gaps_and_overtakes(spark):
    # Made-up lap ends: B passes A on lap 2, C has no lap 2, D ties with A.
    times = {"A": {1: 10.0, 2: 21.0, 3: 31.0}, "B": {1: 11.0, 2: 20.5, 3: 32.0}, "C": {1: 9.0, 3: 40.0}, "D": {1: 12.0, 2: 21.0, 3: 30.5}}
    rows = [(1, 1, "E", d, n, t, 1.0 if (d, n) == ("B", 3) else None, None) for d, laps in times.items() for n, t in laps.items()]
    laps = spark.createDataFrame(rows, "season int, round int, event string, Driver string, LapNumber int, Time double, PitInTime double, PitOutTime double")
    gaps = {(r.Driver, r.LapNumber): (r.leader, r.gap) for r in race_trace.lap_gap_to_leader(laps).collect()}
    assert len(gaps) == len(rows) and gaps["C", 1] == ("C", 0.0) and gaps["A", 2] == ("B", 0.5) and gaps["C", 3] == ("D", 9.5)
    assert {(r.LapNumber, r.passer, r.passed, r.on_track) for r in race_trace.overtakes(laps).collect()} == {
        (2, "B", "A", True), (3, "A", "B", False), (3, "D", "B", False)}


def test_forecast_scores_everyone_and_favours_the_front(spark):
    root = data_dir("sf0.01")
    rows = modelling.podium_forecast(spark, root).toPandas()
    again = modelling.podium_forecast(spark, root).toPandas()
    key = ["season", "round", "DriverId"]
    assert rows.sort_values(key, ignore_index=True).equals(again.sort_values(key, ignore_index=True))
    loaded = reports.ingest_results(spark, root).select("season", "round").distinct()
    pending = (reports.completed_events(spark, root, as_of="9999-01-01").select("season", "round").distinct().join(loaded, ["season", "round"], "left_anti"))
    entries = spark.read.parquet(f"{root}/qualifying_results.parquet").select(*key).distinct().join(pending, ["season", "round"])
    assert len(rows) == entries.count() > 0
    assert rows.podium_probability.between(0, 1).all()
    assert rows[rows.QualiPosition <= 3].podium_probability.mean() > rows[rows.QualiPosition >= 11].podium_probability.mean()


def test_forecast_without_results(spark):
    data = "season int, round int, event string, DriverId string, FullName string, TeamName string, Position int, Q1 double, Q2 double, Q3 double"
    asked = spark.createDataFrame([(1, 1, "E", "b", "B", None, None, None, None, None), (1, 1, "E", "a", "A", "T", 2, 80.0, None, None)], data)
    none = spark.createDataFrame([], data)
    rows = forecast.podium_forecast(none, none, asked).orderBy("rank").collect()
    assert [(r.DriverId, r.podium_probability, r.QualiPosition) for r in rows] == [("a", 0.0, 2), ("b", 0.0, None)]


def test_load_report_names_the_loaded_rounds(spark):
    root = data_dir("odd")
    report = reports.session_load_report(spark, root)
    loaded = {tuple(r) for r in report.where("status <> 'race missing'").select("season", "round").collect()}
    assert loaded == {tuple(r) for r in reports.ingest_results(spark, root).select("season", "round").distinct().collect()}
    feed = spark.createDataFrame([(1, 1, float("nan"), None), (1, 1, float("nan"), None), (1, 1, None, 5), (1, 1, 5.0, None), (1, 2, 0.0, 1), (1, 2, -0.0, 1)],
                                 "season int, round int, a double, b int")
    assert {(r["round"], r.n) for r in ingest.landed_rows(feed, feed).collect()} == {(1, 3), (2, 1)}


def test_dashboard_refresh_replaces_every_table(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "pages")
    first = {r.table_name: r.row_count for r in dashboard.build_dashboard_tables(spark, root, out).collect()}
    second = {r.table_name: r.row_count for r in dashboard.build_dashboard_tables(spark, root, out).collect()}
    assert first == second and len(first) == 25
    for name in ("season_overview", "team_duel_rows", "pit_strategy"):
        stored, fresh = dashboard.dashboard_table(spark, out, name), getattr(reports, name)(spark, root)
        assert stored.count() == first[name] == fresh.count()
        assert stored.exceptAll(fresh.select(stored.columns)).isEmpty()
