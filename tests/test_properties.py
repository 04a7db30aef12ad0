"""Property tests: sequence operators against small plain-Python models.

Each example builds many random groups at once, so one Spark job checks
hundreds of cases; results must not depend on how the input is partitioned.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import numpy as np
from pyspark.sql import functions as F

from pitwall.operators import championship as ch
from pitwall.operators import logistics, strategy

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

COMPOUNDS = st.sampled_from(["SOFT", "MEDIUM", "HARD", None])
LAP = st.tuples(st.integers(1, 4) | st.none(), COMPOUNDS)
RACE = st.lists(LAP, min_size=1, max_size=12)


def model_pitstops(laps):
    """Stops of one driver-race: laps as (lap_number, stint, compound) in lap order."""
    out = []
    for (n0, s0, c0), (n1, s1, c1) in zip(laps, laps[1:]):
        if s0 is not None and s1 is not None and s0 != s1 and c0 != c1:
            out.append((n0, n1))
    return out


LAP_SCHEMA = ("season int, round int, event string, Driver string, DriverNumber string, Team string, "
              "LapNumber int, Stint int, Compound string, PitOutTime double, PitInTime double, TyreLife int, "
              "Position int")


@SETTINGS
@given(st.lists(RACE, min_size=1, max_size=40), st.integers(1, 6))
def test_pitstops_match_model(spark, races, parts):
    rows, want = [], set()
    for g, race in enumerate(races):
        numbers = [1 + 3 * i + (i % 2) for i in range(len(race))]
        laps = [(n, s, c) for n, (s, c) in zip(numbers, race)]
        want |= {(g, a, b) for a, b in model_pitstops(laps)}
        rows += [(1, g, "E", "D", "1", "T", n, s, c, None, None, 1, 1) for n, s, c in laps]
    df = spark.createDataFrame(rows, LAP_SCHEMA).repartition(parts)
    got = {(r.round, r.LapIn, r.LapOut) for r in strategy.extract_pitstops(df).collect()}
    assert got == want


def model_streak(points):
    best = run = 0
    for p in points:
        run = run + 1 if (p is not None and p > 0) else 0
        best = max(best, run)
    return best


RESULTS = ("season int, round int, event string, DriverId string, FullName string, TeamName string, "
           "Position int, Points double")


@SETTINGS
@given(st.lists(st.lists(st.sampled_from([0.0, 1.0, 25.0, None]), min_size=1, max_size=15), min_size=1,
                max_size=30), st.integers(1, 6))
def test_streak_matches_model(spark, drivers, parts):
    rows, want = [], {}
    for d, points in enumerate(drivers):
        name = f"D{d:02d}"
        want[name] = model_streak(points)
        rows += [(1, 2 * r + 1, "E", name.lower(), name, "T", 1, p) for r, p in enumerate(points)]
    df = spark.createDataFrame(rows, RESULTS).repartition(parts)
    got = {r.FullName: r.streak for r in ch.longest_points_streak(df, k=1000).collect()}
    assert got == want


def model_legs(rounds, coords):
    out = []
    for (r0, v0), (r1, v1) in zip(rounds, rounds[1:]):
        if v0 in coords and v1 in coords:
            out.append((r1, v0, v1))
    return out


@SETTINGS
@given(st.lists(st.sampled_from(["A", "B", "C", "D", "X"]), min_size=1, max_size=20),
       st.sets(st.integers(1, 25), min_size=1, max_size=20), st.integers(1, 6))
def test_flight_legs_match_model(spark, venues, kept, parts):
    rounds = [(r, v) for r, v in zip(sorted(kept), venues)]
    coords = {"A": (0.0, 0.0), "B": (10.0, 20.0), "C": (-30.0, 50.0), "D": (45.0, -120.0)}
    want = model_legs(rounds, coords)
    results = spark.createDataFrame([(1, r, v) for r, v in rounds], "season int, round int, event string")
    circuits = spark.createDataFrame([(v, v * 3) for v in "ABCDX"], "Location string, IATA string")
    airports = spark.createDataFrame([(i, v * 3, lat, lon) for i, (v, (lat, lon)) in enumerate(coords.items())],
                                     "AirportID bigint, IATA string, Latitude double, Longitude double")
    legs = logistics.flight_legs(results.repartition(parts), circuits, airports).collect()
    assert sorted((r["round"], r.event_from, r.event_to) for r in legs) == sorted(want)
    for r in legs:
        (la1, lo1), (la2, lo2) = coords[r.event_from], coords[r.event_to]
        p1, p2 = math.radians(la1), math.radians(la2)
        a = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
        assert r.distance_km == (6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))) or math.isclose(
            r.distance_km, 6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)), rel_tol=1e-12)


@SETTINGS
@given(st.lists(st.lists(st.integers(-5, 40) | st.none(), min_size=0, max_size=60), min_size=1, max_size=6))
def test_exact_quantiles_match_numpy(spark, columns):
    import numpy as np

    from pitwall.operators.profiling import exact_quantiles

    rows = [(f"c{i}", None if v is None else float(v)) for i, col in enumerate(columns) for v in col]
    rows.append(("empty", None))
    long = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.q for r in exact_quantiles(long, ["k"], "x", [0.25, 0.5, 0.75], buckets=4).collect()}
    for i, col in enumerate(columns):
        values = [v for v in col if v is not None]
        if not values:
            assert f"c{i}" not in got
            continue
        want = np.quantile(np.array(values, dtype=float), [0.25, 0.5, 0.75])
        assert got[f"c{i}"] == [float(w) for w in want] or np.allclose(got[f"c{i}"], want, rtol=1e-12)


def test_describe_quartiles_match_numpy(spark):
    from pitwall.operators import profiling

    df = spark.range(500).select((F.col("id") % 37).cast("double").alias("a"), (F.col("id") * 1.5).alias("b"))
    got = {(r.column_name, r.stat): r.value for r in profiling.describe_table("t", df).collect()}
    for name, values in (("a", np.arange(500) % 37), ("b", np.arange(500) * 1.5)):
        assert [got[name, q] for q in ("25%", "50%", "75%")] == np.quantile(values, [0.25, 0.5, 0.75]).tolist()


def test_describe_reports_columns_of_an_empty_table(spark):
    from pitwall.operators import profiling

    df = spark.createDataFrame([], "x double, s string")
    got = {(r.column_name, r.stat): r.value for r in profiling.describe_table("t", df, include_text=True).collect()}
    assert got["x", "count"] == 0 and got["x", "mean"] is None and got["x", "50%"] is None
    assert got["s", "count"] == 0 and got["s", "unique"] == 0 and got["s", "freq"] is None
