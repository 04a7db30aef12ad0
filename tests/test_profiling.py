"""Profiles checked against a pandas computation over the same rows, and quantile-sketch laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import data_dir
from pitwall.plans import modelling as jobs
from pitwall.plans import reports
from pitwall.plans.season_data import SeasonData


@pytest.fixture(scope="module")
def tables(spark):
    data = SeasonData(spark, data_dir("odd"))
    return {name: df.toPandas() for name, df in data.stored_tables().items()}


def test_missing_report_matches_pandas(spark, tables):
    got = {(r.table_name, r.column_name): (r.missing_count, r.missing_pct, r["rank"])
           for r in jobs.missing_report(spark, data_dir("odd")).collect()}
    for name, pdf in tables.items():
        if pdf.empty:
            continue
        counts = pdf.isna().sum()
        pct = {c: float(np.round(100.0 * counts[c] / len(pdf), 2)) for c in pdf.columns}
        order = sorted(pdf.columns, key=lambda c: (-pct[c], c))[:10]
        for rank, c in enumerate(order, 1):
            assert got[(name, c)] == (counts[c], pct[c], rank)


def test_describe_matches_pandas(spark, tables):
    got = {(r.table_name, r.column_name, r.stat): (r.value, r.text_value)
           for r in jobs.describe_tables(spark, data_dir("odd")).collect()}
    for name in jobs.DESCRIBED:
        pdf = tables[name]
        spark_types = dict(SeasonData(spark, data_dir("odd")).stored_tables()[name].dtypes)
        for c, t in spark_types.items():
            values = pdf[c].dropna()
            if t in ("int", "bigint", "double"):
                values = values.astype(float)
                assert got[(name, c, "count")][0] == len(values)
                if len(values):
                    assert got[(name, c, "mean")][0] == pytest.approx(values.mean())
                    assert got[(name, c, "50%")][0] == pytest.approx(values.quantile(0.5))
                    assert got[(name, c, "25%")][0] == pytest.approx(values.quantile(0.25))
                    assert got[(name, c, "max")][0] == pytest.approx(values.max())
                if len(values) >= 2:
                    assert got[(name, c, "std")][0] == pytest.approx(values.std(ddof=1))
                else:
                    assert got[(name, c, "std")][0] is None
            elif name in jobs.DESCRIBED_WITH_TEXT and t in ("string", "boolean"):
                text = values.map(lambda v: str(v).lower() if isinstance(v, (bool, np.bool_)) else v)
                assert got[(name, c, "count")][0] == len(text)
                assert got[(name, c, "unique")][0] == text.nunique()
                if len(text):
                    freq = text.value_counts()
                    top = min(v for v, n in freq.items() if n == freq.max())
                    assert got[(name, c, "top")][1] == top
                    assert got[(name, c, "freq")][0] == freq.max()


def test_correlation_matches_numpy(spark):
    pdf = reports.grid_vs_finish(spark, data_dir("odd")).toPandas()
    got = {(r.col_a, r.col_b): (r.corr, r.n) for r in jobs.correlation_matrix(spark, data_dir("odd")).collect()}
    cols = ["GridPosition", "Position", "Points"]
    for a in cols:
        for b in cols:
            both = pdf[[a, b]].dropna().astype(float)
            corr, n = got[(a, b)]
            assert n == len(both)
            if a != b:
                assert corr == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], rel=1e-9)
    assert got[("Position", "Points")] == got[("Points", "Position")]


def _within_rank(sorted_values, value, p):
    n = len(sorted_values)
    exact = math.ceil(p * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - exact) <= slack for r in ranks)


def test_lap_quantile_sketch_is_within_one_percent(spark):
    root = data_dir("sf0.01")
    laps = SeasonData(spark, root).lap_columns(["LapTime"]).toPandas().dropna(subset=["LapTime"])
    for r in reports.lap_time_quantiles_approx(spark, root).collect():
        values = sorted(laps[(laps.season == r.season) & (laps["round"] == r["round"])].LapTime)
        assert r.laps == len(values)
        assert r.p25 <= r.p50 <= r.p75
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(values, v, p)


def test_pit_quantile_sketch_is_within_one_percent(spark):
    root = data_dir("sf0.01")
    d = reports.pit_stop_durations(spark, root).toPandas()
    d = d[(d.PitDuration > 0) & d.TeamName.notna()]
    for r in reports.pit_duration_quantiles_approx(spark, root).collect():
        values = sorted(d[(d.season == r.season) & (d.TeamName == r.TeamName)].PitDuration)
        assert r.stops == len(values) and r.p10 <= r.p50 <= r.p90
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(values, v, p)
