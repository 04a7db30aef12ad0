"""Every report with an equivalent DuckDB statement gives the same rows on both engines.

Both engines read the same landed feeds: the sf0.01 tables and the small
table set seeded with nulls, NaN, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from pitwall.operators import championship as ch
from pitwall.operators import classification, ingest, logistics, race_trace, records, strategy, team_page
from pitwall.plans import reports

CASES = [
    ("completed_events", reports.completed_events, ingest.COMPLETED_EVENTS_SQL),
    ("event_availability", reports.event_availability, ingest.EVENT_AVAILABILITY_SQL),
    ("ingest_results", reports.ingest_results, ingest.CLEANED_RESULTS_SQL),
    ("ingest_qualifying", reports.ingest_qualifying, ingest.CLEANED_QUALIFYING_SQL),
    ("ingest_laps", reports.ingest_laps, ingest.CLEANED_LAPS_SQL),
    ("ingest_weather", reports.ingest_weather, ingest.CLEANED_WEATHER_SQL),
    ("driver_name_changes", reports.driver_name_changes, ingest.NAME_CHANGES_SQL),
    ("championship_progress", reports.championship_progress, ch.CHAMPIONSHIP_PROGRESS_SQL),
    ("cumulative_points", reports.cumulative_points, ch.CUMULATIVE_POINTS_SQL),
    ("team_cumulative_points", reports.team_cumulative_points, ch.TEAM_CUMULATIVE_POINTS_SQL),
    ("driver_standings", reports.driver_standings, ch.DRIVER_STANDINGS_SQL),
    ("team_standings", reports.team_standings, ch.TEAM_STANDINGS_SQL),
    ("season_kpis", reports.season_kpis, ch.SEASON_KPIS_SQL),
    ("top_winner", reports.top_winner, ch.TOP_WINNER_SQL),
    ("season_overview", reports.season_overview, reports.SEASON_OVERVIEW_SQL),
    ("podium_share", reports.podium_share, ch.PODIUM_SHARE_SQL),
    ("top_podium_drivers", reports.top_podium_drivers, ch.TOP_PODIUM_DRIVERS_SQL),
    ("podium_finishes", reports.podium_finishes, ch.PODIUM_FINISHES_SQL),
    ("team_points", reports.team_points, ch.TEAM_POINTS_SQL),
    ("teammate_points", reports.teammate_points, ch.TEAMMATE_POINTS_SQL),
    ("head_to_head", reports.head_to_head, ch.HEAD_TO_HEAD_SQL),
    ("longest_points_streak", reports.longest_points_streak, ch.LONGEST_POINTS_STREAK_SQL),
    ("teammate_qualifying_duel", reports.teammate_qualifying_duel, ch.TEAMMATE_QUALIFYING_DUEL_SQL),
    ("stint_summary", reports.stint_summary, strategy.STINT_SUMMARY_SQL),
    ("top_scorers_per_round", reports.top_scorers_per_round, ch.TOP_SCORERS_PER_ROUND_SQL),
    ("driver_team_lookup", reports.driver_team_lookup, ch.DRIVER_TEAM_LOOKUP_SQL),
    ("team_palette", reports.team_palette, ch.TEAM_PALETTE_SQL),
    ("grid_vs_finish", reports.grid_vs_finish, records.GRID_VS_FINISH_SQL),
    ("event_calendar", reports.event_calendar, records.EVENT_CALENDAR_SQL),
    ("team_list", reports.team_list, records.TEAM_LIST_SQL),
    ("top_comebacks", reports.top_comebacks, records.TOP_COMEBACKS_SQL),
    ("position_outliers", reports.position_outliers, records.POSITION_OUTLIERS_SQL),
    ("dnf_flags", reports.dnf_flags, records.DNF_FLAGS_SQL),
    ("dnf_by_driver", reports.dnf_by_driver, records.DNF_BY_DRIVER_SQL),
    ("dnf_by_event", reports.dnf_by_event, records.DNF_BY_EVENT_SQL),
    ("dnf_by_event_unclassified", reports.dnf_by_event_unclassified, records.DNF_BY_EVENT_UNCLASSIFIED_SQL),
    ("dnf_severity_by_event", reports.dnf_severity_by_event, records.DNF_SEVERITY_BY_EVENT_SQL),
    ("most_chaotic_event", reports.most_chaotic_event, records.MOST_CHAOTIC_EVENT_SQL),
    ("latest_race_results", reports.latest_race_results, records.LATEST_RACE_RESULTS_SQL),
    ("top_finishers", reports.top_finishers, records.TOP_FINISHERS_SQL),
    ("results_missing_time", reports.results_missing_time, records.RESULTS_MISSING_TIME_SQL),
    ("driver_order", reports.driver_order, records.DRIVER_ORDER_SQL),
    ("position_matrix", reports.position_matrix, records.POSITION_MATRIX_SQL),
    ("position_heatmap_labels", reports.position_heatmap_labels, records.POSITION_HEATMAP_LABELS_SQL),
    ("extract_pitstops", reports.extract_pitstops, strategy.EXTRACT_PITSTOPS_SQL),
    ("pit_stop_durations", reports.pit_stop_durations, strategy.PIT_STOP_DURATIONS_SQL),
    ("pitstops_missing_times", reports.pitstops_missing_times, strategy.PITSTOPS_MISSING_TIMES_SQL),
    ("compound_usage", reports.compound_usage, strategy.COMPOUND_USAGE_SQL),
    ("stops_by_team_compound", reports.stops_by_team_compound, strategy.STOPS_BY_TEAM_COMPOUND_SQL),
    ("pit_strategy", reports.pit_strategy, strategy.PIT_STRATEGY_SQL),
    ("quick_laps", reports.quick_laps, strategy.QUICK_LAPS_SQL),
    ("leader_lap_times", reports.leader_lap_times, strategy.LEADER_LAP_TIMES_SQL),
    ("valid_airports", reports.valid_airports, logistics.VALID_AIRPORTS_SQL),
    ("geocode_events", reports.geocode_events, logistics.GEOCODE_EVENTS_SQL),
    ("flight_legs", reports.flight_legs, logistics.FLIGHT_LEGS_SQL),
    ("co2_total", reports.co2_total, logistics.CO2_TOTAL_SQL),
    ("longest_legs", reports.longest_legs, logistics.LONGEST_LEGS_SQL),
    ("extreme_legs", reports.extreme_legs, logistics.EXTREME_LEGS_SQL),
    ("session_load_report", reports.session_load_report, ingest.SESSION_LOAD_REPORT_SQL),
    ("championship_classification", reports.championship_classification, classification.CHAMPIONSHIP_CLASSIFICATION_SQL),
    ("lap_gap_to_leader", reports.lap_gap_to_leader, race_trace.LAP_GAP_TO_LEADER_SQL),
    ("overtakes", reports.overtakes, race_trace.OVERTAKES_SQL),
    ("tyre_degradation", reports.tyre_degradation, race_trace.TYRE_DEGRADATION_SQL),
    ("team_duel_rows", reports.team_duel_rows, team_page.TEAM_DUEL_ROWS_SQL),
    ("position_matrix_wide", reports.position_matrix_wide, records.POSITION_MATRIX_WIDE_SQL),
    ("legs_by_emissions", reports.legs_by_emissions, logistics.LEGS_BY_EMISSIONS_SQL),
]

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    root = data_dir(request.param)
    con = duck_for(root)
    yield root, con
    con.close()


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_duckdb_sql(spark, dataset, name, report, sql):
    root, con = dataset
    assert_same_rows(report(spark, root), con.execute(sql).fetchdf())
