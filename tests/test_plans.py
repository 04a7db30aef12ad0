"""Physical-plan checks: native operators only, no pair explosions, pushdown and pruning."""

from __future__ import annotations

import inspect

import pytest

from conftest import data_dir
from pitwall.plans import modelling, reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = [f for n, f in inspect.getmembers(reports, inspect.isfunction)
           if f.__module__ == reports.__name__ and not n.startswith("_")]
LAZY_MODELLING = [modelling.missing_report, modelling.describe_tables, modelling.correlation_matrix,
                  modelling.start_weather, modelling.best_qualifying, modelling.podium_features,
                  modelling.pit_features, modelling.stratified_holdout, modelling.random_holdout,
                  modelling.balanced_class_weights]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS + LAZY_MODELLING, ids=lambda f: f.__name__)
def test_plan_is_native_and_pair_free(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for name in FORBIDDEN:
        assert name not in plan, f"{job.__name__} plans {name}"


def test_lap_scan_reads_only_needed_columns(spark):
    plan = plan_of(reports.extract_pitstops(spark, data_dir("sf0.01")))
    lap_scans = [line for line in plan.splitlines() if "lap_timing" in line]
    assert lap_scans
    for line in lap_scans:
        for unused in ("Sector1Time", "DeletedReason", "LapStartDate", "received_at"):
            assert unused not in line


def test_calendar_filter_reaches_the_scan(spark):
    plan = plan_of(reports.ingest_results(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "schedule" in line and "PushedFilters" in line]
    assert scans and all("EventDate" in line for line in scans)


def test_event_filter_reaches_the_scan(spark):
    plan = plan_of(reports.pit_strategy(spark, data_dir("sf0.01"), event="Nyhavet"))
    assert "Nyhavet" in plan
