"""The greener calendar against every possible order of a few stops, and its promises on whole seasons."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from conftest import data_dir
from pitwall.operators import rerouting
from pitwall.plans import reports


def km(a, b) -> float:
    (p, q), (r, s) = np.radians(a), np.radians(b)
    h = np.sin((r - p) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((s - q) / 2) ** 2
    return 6371.0 * 2 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def length(stops) -> float:
    return sum(km(a, b) for a, b in zip(stops, stops[1:]))


def test_routes_of_few_stops_are_nearly_shortest():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 6, 7):
        stops = np.column_stack([rng.uniform(-60, 60, n), rng.uniform(-180, 180, n)])
        order = rerouting.shorter_route(*stops.T)
        assert sorted(order) == list(range(n))
        assert length(stops[order]) <= 1.1 * min(length(stops[list(p)]) for p in permutations(range(n)))


def test_stops_at_one_place_and_rounds_without_coordinates(spark):
    # Made-up venues: three share an airport, one has none.
    rows = [(1, 7, 1, "A", "AAA", 10.0, 20.0), (2, 7, 2, "B", None, None, None), (3, 7, 3, "C", "AAA", 10.0, 20.0), (4, 7, 3, "D", "AAA", 10.0, 20.0)]
    venues = spark.createDataFrame(rows, "event_key long, season int, round int, event string, IATA string, Latitude double, Longitude double")
    got = [tuple(r) for r in rerouting.greener_calendar(venues).orderBy("stop").collect()]
    assert got == [(1, 7, 1, "A", "AAA", 1, 0.0, 0.0, 0.0), (3, 7, 3, "C", "AAA", 2, 0.0, 0.0, 0.0), (4, 7, 3, "D", "AAA", 3, 0.0, 0.0, 0.0)]
    assert rerouting.greener_calendar(venues.where("season = 0")).collect() == []


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_no_reversal_shortens_a_season(spark, size):
    place = {r.event_key: (r.Latitude, r.Longitude) for r in reports.geocode_events(spark, data_dir(size)).collect() if r.Latitude is not None and r.Longitude is not None}
    seasons = {}
    for r in reports.greener_calendar(spark, data_dir(size)).collect():
        seasons.setdefault(r.season, []).append(r)
    assert {r.event_key for rows in seasons.values() for r in rows} == set(place)
    for rows in seasons.values():
        new = sorted(rows, key=lambda r: r.stop)
        assert [r.stop for r in new] == list(range(1, len(new) + 1))
        stops, calendar = [place[r.event_key] for r in new], sorted(rows, key=lambda r: (r.round, r.event_key))
        assert np.allclose([r.distance_km for r in new], [0, *map(km, stops, stops[1:])])
        old = [place[r.event_key] for r in calendar]
        assert np.allclose([r.calendar_km for r in calendar], [0, *map(km, old, old[1:])])
        assert all(r.CO2_tonnes == pytest.approx(r.distance_km * 0.8218, abs=0.006) for r in new)
        assert length(stops) <= length(old)
        assert all(length(stops[:i] + stops[i:j][::-1] + stops[j:]) > length(stops) - 0.001
                   for i in range(len(stops)) for j in range(i + 2, len(stops) + 1))
