"""Whitening and nearest neighbours against plain numpy, on random vectors made for the test."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.llm import neighbours, whitening
from pitwall.llm.vectors import usable_vectors

ROWS = "vec_id long, embedding array<float>, vector string, id int"


@pytest.fixture(scope="module")
def vectors() -> dict[int, np.ndarray]:
    rng = np.random.default_rng(3)
    out = {i: v for i, v in enumerate(rng.normal(size=(1500, 12)).astype(np.float32))}
    out |= {i: out[7] for i in range(1500, 1700)}                                   # copies of one vector
    out |= {i: (out[8] + rng.normal(size=12) / 50).astype(np.float32) for i in range(1700, 1900)}  # a dense spot
    return out | {1900: out[9] * 3, 1901: out[9] / 4}


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(2000, None), (2001, []), (2002, [1.0, None] * 6), (2003, [float("nan")] * 12), (2004, [float("inf")] * 12), (2005, [1.0, 2.0])]
    rows = [(i, v.tolist(), "x", 1) for i, v in vectors.items()] + [(i, v, None, 2) for i, v in odd]
    return spark.createDataFrame(rows, ROWS).repartition(6)


@pytest.mark.parametrize("values", [
    [5.0, 4.0, 3.0, 2.0, 1.0, 0.5], [1.0] * 6, [2.0, 2.0, 2.0, 1.0, 1.0, 0.0], [1.0 + 1e-9, 1.0, 1.0 - 1e-9, 0.3, 0.3 + 1e-12, 0.1], [0.0] * 6])
def test_eigenvectors_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    a = (turn * values) @ turn.T
    found, x = whitening.refined_eigenvectors((a + a.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=2e-15)
    assert np.abs(x.T @ x - np.eye(6)).max() < 2e-15
    assert np.abs(a @ x - x * found).max() < 5e-15


def test_whitening_matches_a_plain_solution(table, vectors):
    usable, length = usable_vectors(table, "vec_id", "embedding")
    model = whitening.fit(usable, length, components=5)
    all_rows = np.array(list(vectors.values()), np.float64)
    values, axes = np.linalg.eigh(np.cov(all_rows.T, bias=True))
    wanted = (all_rows - all_rows.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = {r.id: r.whitened for r in whitening.whiten(usable, model).collect()}
    assert model.rows == len(vectors) and sorted(got) == sorted(vectors)
    assert np.allclose(np.abs(np.array([got[i] for i in vectors])), np.abs(wanted), atol=1e-9)
    assert whitening.identity_error(usable, model) < 1e-12


def test_whitening_without_variance_or_rows(spark, table):
    same = spark.createDataFrame([(i, [1, 2, 3]) for i in range(4)], "id long, vector array<long>")
    assert len(whitening.fit(same, 3).variances) == 0
    one_way = spark.createDataFrame([(i, [i, 2 * i, 3]) for i in range(4)], "id long, vector array<long>")
    assert len(whitening.fit(one_way, 3).variances) == 1
    none, length = usable_vectors(table.where("vec_id >= 2000 AND vec_id < 2005"), "vec_id", "embedding")
    assert length == 0
    assert whitening.fit(none.where("false"), 12) is None


def test_neighbours_reach_the_true_ones(table, vectors):
    usable, length = usable_vectors(table, "vec_id", "embedding")
    asked = usable.where("id % 25 = 0 OR id IN (7, 1501, 1701)")
    got: dict[int, list] = {}
    for r in neighbours.nearest(asked, usable.unionByName(usable.where("id = 3")), length, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    ids, rows = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    found = 0
    for q, answers in got.items():
        scores = (rows * vectors[q].astype(np.float64)).sum(axis=1)
        others = ids != q
        best = [int(i) for i in ids[others][np.lexsort((ids[others], -scores[others]))][:10]]
        assert answers == sorted(answers, key=lambda a: (-a[1], a[0])) and len(answers) == 10
        assert all(np.isclose(score, scores[i], rtol=1e-12) for i, score in answers)
        found += len({i for i, _ in answers} & set(best))
    assert len(got) == asked.count()
    assert found >= 0.9 * 10 * len(got)
    # Equal vectors tie, and the smallest ids win.
    copies = [7, 1500, *range(1502, 1700)]
    tied = [i for i, _ in got[1501] if i in copies]
    assert tied and tied == copies[:len(tied)]


def test_few_neighbours_and_none(table):
    usable, length = usable_vectors(table, "vec_id", "embedding")
    three = usable.where("id < 3")
    assert {(r.query_id, r.vec_id) for r in neighbours.nearest(three, three, length).collect()} == {(a, b) for a in range(3) for b in range(3) if a != b}
    assert neighbours.nearest(three, usable.where("false"), length).count() == 0
    assert neighbours.nearest(usable.where("false"), three, length).count() == 0
    assert neighbours.nearest(three.where("id = 1"), three.where("id = 1"), length).count() == 0


def test_blocks_of_a_large_cell_hold_every_pair(table, monkeypatch):
    usable, length = usable_vectors(table, "vec_id", "embedding")
    asked = usable.where("id % 50 = 0")
    rows = lambda: sorted(map(tuple, neighbours.nearest(asked, usable, length, k=5).collect()))
    whole = rows()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    assert rows() == whole
