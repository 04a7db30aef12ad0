"""Driver ratings against a plain Newton solution, and title odds against exact chances."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from conftest import data_dir
from pitwall.operators import ratings
from pitwall.plans import modelling, reports

FINISH = "season int, round int, DriverId string, FullName string, TeamName string, Position int, Points double"


def solved(duels: Counter) -> dict[str, float]:
    """Ratings that make expected and actual wins equal, by Newton steps on the whole matrix."""
    names = sorted({n for pair in duels for n in pair})
    at = {n: i for i, n in enumerate(names)}
    r = np.zeros(len(names))
    for _ in range(60):
        p = 1 / (1 + np.exp(-r))
        gradient, hessian = 1 - 2 * p, np.diag(2 * p * (1 - p))
        for (a, b), n in duels.items():
            i, j = at[a], at[b]
            q = 1 / (1 + np.exp(r[j] - r[i]))
            gradient[i] += n * (1 - q)
            gradient[j] -= n * (1 - q)
            hessian[[i, j], [i, j]] += n * q * (1 - q)
            hessian[[i, j], [j, i]] -= n * q * (1 - q)
        step = np.linalg.solve(hessian, gradient)
        r += step / max(1, np.abs(step).max())
    return {n: 1500 + r[i] * 400 / np.log(10) for n, i in at.items()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_ratings_balance_all_duels(spark, size):
    rows = reports.ingest_results(spark, data_dir(size)).select("season", "round", "TeamName", "DriverId", "Position").collect()
    duels, teams = Counter(), {}
    for r in rows:
        if None not in (r.TeamName, r.DriverId, r.Position):
            teams.setdefault((r.season, r["round"], r.TeamName), []).append((r.Position, r.DriverId))
    for cars in teams.values():
        duels.update((a[1], b[1]) for a, b in itertools.permutations(cars, 2) if a[0] < b[0])
    got = {r.DriverId: r for r in modelling.driver_ratings(spark, data_dir(size)).collect()}
    assert {d: r.rating for d, r in got.items()} == pytest.approx(solved(duels), abs=0.1)
    assert all(r.wins == sum(n for (a, _), n in duels.items() if a == d) for d, r in got.items())
    assert sum(r.duels for r in got.values()) == 2 * sum(duels.values())


def test_ratings_without_duels(spark):
    alone = spark.createDataFrame([(1, 1, "a", "A", "T", 1, 25.0), (1, 1, "b", "B", "T", None, 0.0), (1, 1, "c", "C", None, 3, 0.0)], FINISH)
    assert ratings.driver_ratings(alone).collect() == []


def test_title_odds_equal_exact_chances(spark):
    # Made-up season: two rounds run, two to come, and a sprint of a round that never got its race.
    races = [(1, 1, "a", "Ada", "T", 1, 10.0), (1, 1, "b", "Bea", "T", 2, 6.0), (1, 2, "b", "Bea", "T", 1, 10.0), (1, 2, "a", "Ada", "T", 2, None),
             (2, 1, "a", "Ada", "T", 1, 10.0)]
    sprints = [(1, 1, "b", "Bea", "T", 1, 1.0), (1, 9, "a", "Ada", "T", 1, 9.0), (1, 9, "c", "Cal", "T", 2, None)]
    calendar = [(1, "conventional", "2026-09-14"), (1, "conventional", "2026-09-16"), (1, "sprint", "2026-10-01"), (1, "testing", "2026-11-01"),
                (2, "conventional", "2025-01-01"), (3, "conventional", "2027-01-01")]
    schedule = spark.createDataFrame(calendar, "season int, EventFormat string, EventDate string").selectExpr(
        "season", "EventFormat", "CAST(EventDate AS timestamp_ntz) AS EventDate")
    frames = spark.createDataFrame(races, FINISH), spark.createDataFrame(sprints, FINISH), schedule
    exact = Counter()
    for drawn in itertools.product([(10, 7, 0), (0, 10, 0)], repeat=2):
        final = np.array([19, 17, 0]) + np.sum(drawn, axis=0)
        for i in np.flatnonzero(final == final.max()):
            exact[i] += 1 / 4 / (final == final.max()).sum()
    rows = ratings.title_odds(*frames).orderBy("FullName").collect()
    assert [(r.season, r.FullName, r.points, r.remaining_rounds) for r in rows] == [(1, "Ada", 19.0, 2), (1, "Bea", 17.0, 2), (1, "Cal", 0.0, 2)]
    assert [r.title_probability for r in rows] == pytest.approx([exact[0], exact[1], exact[2]], abs=0.02)
    assert ratings.title_odds(*frames).orderBy("FullName").collect() == rows


def test_title_odds_of_each_season_sum_to_one(spark):
    rows = modelling.title_odds(spark, data_dir("sf0.01")).toPandas()
    assert len(rows) and rows.groupby("season").title_probability.sum().values == pytest.approx(1)
