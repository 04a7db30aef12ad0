"""Edge cases of single operators on small hand-built frames."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pitwall.functions import (default_if_blank, duration_text_seconds, haversine_km, normalize_hex,
                               severity_band, signed_label, with_co2)
from pitwall.functions.status import not_classified, not_finished, retired_or_dsq
from pitwall.operators import championship as ch
from pitwall.operators import logistics, modelling, profiling, records, strategy

LAPS = ("season int, round int, event string, Driver string, DriverNumber string, Team string, "
        "LapNumber int, Stint int, Compound string, PitOutTime double, PitInTime double, TyreLife int, "
        "Position int")
RESULTS = ("season int, round int, event string, DriverId string, FullName string, TeamName string, "
           "TeamColor string, HeadshotUrl string, Abbreviation string, Position int, GridPosition int, "
           "Points double, Status string, Time double, DriverNumber string")


def lap(rnd, n, stint, compound, driver="AAA"):
    return (1, rnd, f"E{rnd}", driver, "1", "T", n, stint, compound, None, None, n, 1)


def result(rnd, driver, team, pos, points, status="Finished", grid=None, color="ff0000", url="u"):
    return (1, rnd, f"E{rnd}", driver.lower(), driver, team, color, url, driver[:3].upper(), pos, grid,
            points, status, None, "1")


def test_pit_stops_need_stint_and_compound_change(spark):
    rows = [lap(1, 1, 1, "SOFT"), lap(1, 2, 2, "HARD"), lap(1, 3, 3, "HARD"), lap(1, 4, None, "HARD"),
            lap(1, 5, 4, "SOFT"), lap(1, 6, 4, "MEDIUM"), lap(1, 7, 5, None), lap(2, 1, 1, "SOFT")]
    stops = strategy.extract_pitstops(spark.createDataFrame(rows, LAPS))
    got = sorted((r.round, r.LapIn, r.LapOut) for r in stops.collect())
    assert got == [(1, 1, 2), (1, 6, 7)]


def test_pit_stop_pairs_ignore_lap_number_gaps(spark):
    rows = [lap(1, 1, 1, "SOFT"), lap(1, 5, 2, "HARD")]
    stops = strategy.extract_pitstops(spark.createDataFrame(rows, LAPS)).collect()
    assert [(r.LapIn, r.LapOut, r.CompoundIn, r.CompoundOut) for r in stops] == [(1, 5, "SOFT", "HARD")]


def test_flight_legs_bridge_failed_rounds_and_drop_unmapped(spark):
    results = spark.createDataFrame(
        [(1, 1, "A"), (1, 3, "C"), (1, 4, "X"), (1, 5, "D"), (1, 6, "E")], "season int, round int, event string")
    circuits = spark.createDataFrame([("A", "AAA"), ("B", "BBB"), ("C", "CCC"), ("D", "DDD"), ("E", "EEE")],
                                     "Location string, IATA string")
    airports = spark.createDataFrame(
        [(i, code, float(i), float(i)) for i, code in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE"], 1)],
        "AirportID bigint, IATA string, Latitude double, Longitude double")
    legs = logistics.flight_legs(results, circuits, airports).collect()
    assert sorted((r["from"], r["to"]) for r in legs) == [("AAA", "CCC"), ("DDD", "EEE")]


def test_haversine_and_co2(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double")
    legs = with_co2(df.select(haversine_km("a", "b", "c", "d").alias("distance_km"))).collect()[0]
    assert legs.distance_km == pytest.approx(10007.5434, abs=1e-4)
    assert legs.CO2_kg == pytest.approx(8224199.16, abs=1e-6)
    assert legs.CO2_tonnes == pytest.approx(8224.20, abs=1e-9)


def test_haversine_null_input_gives_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).collect()[0][0] is None


def test_points_streak_survives_missed_rounds(spark):
    rows = [result(r, "Ann", "T", 1, p) for r, p in [(1, 10.0), (2, 1.0), (4, 2.0), (5, 0.0), (6, 8.0)]]
    rows.append(result(1, "Bob", "T", 2, 0.0))
    rows.append(result(2, "Bob", "T", 2, None))
    out = {r.FullName: r.streak for r in ch.longest_points_streak(spark.createDataFrame(rows, RESULTS)).collect()}
    assert out == {"Ann": 3, "Bob": 0}


def test_retirement_rules(spark):
    df = spark.createDataFrame([(s,) for s in ["Finished", "Lapped", "Retired", "Disqualified",
                                               "Did not start", None]], "Status string")
    counts = df.agg(F.count_if(not_finished()), F.count_if(not_classified()), F.count_if(retired_or_dsq()))
    assert tuple(counts.collect()[0]) == (5, 4, 2)


def test_start_weather_takes_first_non_null_per_column(spark):
    df = spark.createDataFrame([(1, 1, "E", 1.0, None, True, 30.0), (1, 1, "E", 2.0, 2.0, None, 31.0)],
                               "season int, round int, event string, Time double, AirTemp double, "
                               "Rainfall boolean, TrackTemp double")
    row = modelling.start_weather(df).collect()[0]
    assert (row.AirTemp, row.Rainfall, row.TrackTemp) == (2.0, True, 30.0)


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1,), (2,), (4,)], "x int")
    stats = {r.stat: r.value for r in profiling.describe_table("t", df).collect()}
    assert (stats["25%"], stats["50%"], stats["75%"]) == (1.5, 2.0, 3.0)
    assert stats["std"] == pytest.approx(math.sqrt(7 / 3))


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1, 2, 7), (2, 1, 7), (3, 5, 7), (None, 9, 7)], "a int, b int, c int")
    out = {(r.col_a, r.col_b): (r.corr, r.n) for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")][0] == pytest.approx(0.7205767, abs=1e-7)
    assert out[("a", "b")][1] == 3
    assert out[("a", "c")][0] is None
    assert out[("c", "c")][0] is None
    assert out[("a", "a")][0] == 1.0


def test_duration_text(spark):
    df = spark.createDataFrame([("0 days 00:01:15.096000",), ("NaT",), ("",), (None,), ("1 days 00:00:01",)],
                               "q string")
    got = [r[0] for r in df.select(duration_text_seconds("q")).collect()]
    assert got[0] == pytest.approx(75.096, abs=1e-12)
    assert got[1:4] == [None, None, None]
    assert got[4] == 86401.0


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "is_podium int, podium_probability double")
    assert modelling.roc_auc(df).collect()[0].value == pytest.approx(0.875)


def test_head_to_head_two_drivers_and_three(spark):
    pairs = [(1, 2), (5, 3), (4, None), (2, 6)]
    rows = []
    for rnd, (a, b) in enumerate(pairs, 1):
        rows.append(result(rnd, "Ann", "T", a, 10.0))
        rows.append(result(rnd, "Bob", "T", b, 1.0))
    duel = ch.head_to_head(spark.createDataFrame(rows, RESULTS)).collect()
    assert [(r.driver_1, r.wins_1, r.wins_2, r.shared_races) for r in duel] == [("Ann", 2, 1, 3)]
    rows.append(result(5, "Cid", "T", 9, 0.0))
    assert ch.head_to_head(spark.createDataFrame(rows, RESULTS)).count() == 0


def test_running_points_restart_with_new_team(spark):
    rows = [result(1, "Ann", "A", 1, 10.0), result(2, "Ann", "A", 1, 5.0), result(3, "Ann", "B", 1, 8.0)]
    standings = ch.driver_standings(spark.createDataFrame(rows, RESULTS))
    overall = [r.PointsCum for r in ch.cumulative_points(standings).orderBy("round").collect()]
    by_team = [r.PointsCum for r in ch.team_cumulative_points(standings).orderBy("round").collect()]
    assert overall == [10.0, 15.0, 23.0]
    assert by_team == [10.0, 15.0, 8.0]


def test_team_lookup_defaults_only_for_missing_keys(spark):
    results = spark.createDataFrame([result(1, "Ann", None, 1, 1.0)], RESULTS)
    wanted = spark.createDataFrame([(1, 1, "Ann"), (1, 1, "Zed")], "season int, round int, FullName string")
    out = {r.FullName: (r.TeamName, r.TeamColor) for r in ch.attach_team(wanted, results).collect()}
    assert out["Zed"] == ("N/A", "#cccccc")
    assert out["Ann"] == (None, "#ff0000")


def test_pit_features_keep_positive_durations_only(spark):
    base = dict(season=1, round=1, event="E", Driver="AAA", DriverNumber="1", TeamName="T", LapOut=2,
                CompoundIn="SOFT", CompoundOut="HARD", TyreLifeIn=3, TyreLifeOut=1, PositionIn=4, PositionOut=4)
    stops = [dict(base, LapIn=i, PitInTime=100.0, PitOutTime=out) for i, out in
             enumerate([122.5, 100.0, 99.0, None], 1)]
    weather = spark.createDataFrame([(1, 1, "E", 0.0, 20.0, False, 30.0)],
                                    "season int, round int, event string, Time double, AirTemp double, "
                                    "Rainfall boolean, TrackTemp double")
    rows = modelling.pit_features(spark.createDataFrame(stops), weather).collect()
    assert [r.pit_duration for r in rows] == [22.5]


def test_most_chaotic_event_tie_goes_to_earliest(spark):
    rows = [result(r, f"D{i}", "T", i, 0.0, status="Retired") for r in (2, 5) for i in range(3)]
    rows += [result(3, "D0", "T", 1, 0.0)]
    best = records.most_chaotic_event(spark.createDataFrame(rows, RESULTS)).collect()
    assert [(r.round, r.dnf) for r in best] == [(2, 3)]


def test_severity_band_and_signed_label(spark):
    df = spark.createDataFrame([(2, 0.5), (3, 0.0), (5, -2.5), (6, None)], "n int, d double")
    got = [(r[0], r[1]) for r in df.select(severity_band("n"), signed_label("d")).collect()]
    assert got == [("low", "+0"), ("medium", "0"), ("medium", "-2"), ("high", "")]


def test_placeholder_and_colour(spark):
    df = spark.createDataFrame([(None,), ("None",), (" \t\n",), ("",), ("x",)], "u string")
    assert [r[0] for r in df.select(default_if_blank("u", "P")).collect()] == ["P", "P", "P", "P", "x"]
    colours = spark.createDataFrame([("ff8000",), ("#FF8000",), (None,)], "c string")
    assert [r[0] for r in colours.select(normalize_hex("c")).collect()] == ["#ff8000", "#FF8000", None]


def test_densify_fills_every_pair_within_a_partition(spark):
    from pitwall.operators.relational import densify

    df = spark.createDataFrame([(1, "a", 1, 5.0), (1, "b", 2, 6.0), (2, "c", 1, 7.0)],
                               "season int, who string, r int, v double")
    out = sorted(map(tuple, densify(df, ["season"], ["who"], ["r"], {"v": 0.0}).collect()))
    assert out == [(1, "a", 1, 5.0), (1, "a", 2, 0.0), (1, "b", 1, 0.0), (1, "b", 2, 6.0), (2, "c", 1, 7.0)]


def test_airport_csv_reader_keeps_iata_text(spark, tmp_path):
    from pitwall.sources.feeds import read_airports_csv

    # Two made-up airport lines in the published file layout.
    path = tmp_path / "airports.dat"
    path.write_text('1,"Alpha Field","Town","Land","007","ABCD",1.5,-2.5,10,1,"E","Etc/UTC","airport","Src"\n'
                    '2,"Beta ""Quoted"" Strip","City","Land",\\N,\\N,3.0,4.0,20,\\N,"U",\\N,"airport","Src"\n')
    rows = read_airports_csv(spark, str(path)).orderBy("AirportID").collect()
    assert rows[0].IATA == "007" and rows[0].Latitude == 1.5
    assert rows[1].Name == 'Beta "Quoted" Strip' and rows[1].IATA == "\\N"


def test_wide_position_matrix_has_one_column_per_round(spark):
    from pitwall.operators import records as rec

    rows = [result(1, "Ann", "T", 1, 1.0, grid=3), result(2, "Bob", "T", 2, 1.0, grid=1)]
    wide = rec.position_matrix_wide(spark.createDataFrame(rows, RESULTS))
    assert wide.columns == ["season", "FullName", "1", "2"]
    got = {r.FullName: (r["1"], r["2"]) for r in wide.collect()}
    assert got == {"Ann": (2.0, None), "Bob": (None, -1.0)}
