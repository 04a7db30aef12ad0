"""Reports over a landed-feed folder: each is ``report(spark, root) -> DataFrame``.

These are the entry points a scheduler or notebook calls.  Each one builds
the cleaned tables it needs through :class:`SeasonData` and applies one
operator; parameters keep the operator's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import championship as ch
from pitwall.operators import classification, ingest, logistics, race_trace, records, rerouting, strategy, team_page
from pitwall.plans.season_data import SeasonData


def _data(spark: SparkSession, root: str | SeasonData, as_of=None) -> SeasonData:
    """The cleaned tables over ``root``; tables that several reports share can be passed in its place."""
    return root if isinstance(root, SeasonData) else SeasonData(spark, root, as_of)


# Calendar and cleaned tables ------------------------------------------------

def completed_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ingest.completed_events(_data(spark, root).schedule, as_of)


def event_availability(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ingest.event_availability(_data(spark, root).schedule, as_of)


def session_load_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    d = _data(spark, root)
    feeds = [d.feed(name) for name in ("race_results", "qualifying_results", "lap_timing", "weather_samples")]
    return ingest.session_load_report(d.schedule, *feeds, as_of)


def ingest_results(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _data(spark, root, as_of).results


def ingest_qualifying(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _data(spark, root, as_of).qualifying


def ingest_laps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _data(spark, root, as_of).laps


def ingest_weather(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _data(spark, root, as_of).weather


def extract_pitstops(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).pitstops


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).driver_standings


def team_standings(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).team_standings


def flight_legs(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).flightlegs


def driver_name_changes(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return ingest.driver_name_changes(d.feed("race_results"), d.feed("qualifying_results"), d.results,
                                      d.aliases)


def results_missing_time(spark: SparkSession, root: str) -> DataFrame:
    return records.results_missing_time(_data(spark, root).results)


# Championship ---------------------------------------------------------------

def championship_progress(spark: SparkSession, root: str, fallback_url: str = ch.FALLBACK_URL) -> DataFrame:
    return ch.championship_progress(_data(spark, root).results, fallback_url)


def championship_classification(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return classification.championship_classification(d.results, d.sprints)


def cumulative_points(spark: SparkSession, root: str) -> DataFrame:
    return ch.cumulative_points(_data(spark, root).driver_standings)


def team_cumulative_points(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    return ch.team_cumulative_points(_data(spark, root).driver_standings, team)


def season_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ch.season_kpis(_data(spark, root).results)


def top_winner(spark: SparkSession, root: str, placeholder_url: str = ch.PLACEHOLDER_URL) -> DataFrame:
    return ch.top_winner(_data(spark, root).results, placeholder_url)


def season_overview(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers, top winner and freight CO2 of each season, one row each."""
    d = _data(spark, root)
    kpis = ch.season_kpis(d.results)
    winner = ch.top_winner(d.results).select("season", F.col("FullName").alias("winner"), "wins",
                                             F.col("TeamName").alias("winner_team"))
    co2 = logistics.co2_total(d.results, d.flightlegs).select("season", "co2_tonnes")
    return (kpis.join(winner, "season", "left").join(co2, "season", "left")
            .select("season", "races", "events", "drivers", "teams", "dnf", "dnf_pct", "winner", "wins",
                    "winner_team", F.coalesce("co2_tonnes", F.lit(0)).cast("long").alias("co2_tonnes")))


def team_duel(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    return ch.team_duel(_data(spark, root).results, team)


def team_duel_rows(spark: SparkSession, root: str, team: str | None = None,
                   placeholder_url: str = ch.PLACEHOLDER_URL) -> DataFrame:
    return team_page.team_duel_rows(_data(spark, root).results, team, placeholder_url)


def podium_share(spark: SparkSession, root: str) -> DataFrame:
    return ch.podium_share(_data(spark, root).results)


def top_podium_drivers(spark: SparkSession, root: str) -> DataFrame:
    return ch.top_podium_drivers(_data(spark, root).results)


def podium_finishes(spark: SparkSession, root: str) -> DataFrame:
    return ch.podium_finishes(_data(spark, root).results)


def team_points(spark: SparkSession, root: str) -> DataFrame:
    return ch.team_points(_data(spark, root).results)


def teammate_points(spark: SparkSession, root: str) -> DataFrame:
    return ch.teammate_points(_data(spark, root).results)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return ch.head_to_head(_data(spark, root).results)


def teammate_qualifying_duel(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return ch.teammate_qualifying_duel(d.results, d.qualifying)


def longest_points_streak(spark: SparkSession, root: str) -> DataFrame:
    return ch.longest_points_streak(_data(spark, root).results)


def top_scorers_per_round(spark: SparkSession, root: str) -> DataFrame:
    return ch.top_scorers_per_round(_data(spark, root).driver_standings)


def driver_team_lookup(spark: SparkSession, root: str) -> DataFrame:
    return ch.driver_team_lookup(_data(spark, root).results)


def team_palette(spark: SparkSession, root: str) -> DataFrame:
    return ch.team_palette(_data(spark, root).results)


# Records ------------------------------------------------------------------

def top_comebacks(spark: SparkSession, root: str) -> DataFrame:
    return records.top_comebacks(_data(spark, root).results)


def position_outliers(spark: SparkSession, root: str) -> DataFrame:
    return records.position_outliers(_data(spark, root).results)


def dnf_flags(spark: SparkSession, root: str) -> DataFrame:
    return records.dnf_flags(_data(spark, root).results)


def dnf_by_driver(spark: SparkSession, root: str) -> DataFrame:
    return records.dnf_by_driver(_data(spark, root).results)


def dnf_by_event(spark: SparkSession, root: str) -> DataFrame:
    return records.dnf_by_event(_data(spark, root).results)


def dnf_by_event_unclassified(spark: SparkSession, root: str) -> DataFrame:
    return records.dnf_by_event_unclassified(_data(spark, root).results)


def dnf_severity_by_event(spark: SparkSession, root: str) -> DataFrame:
    return records.dnf_severity_by_event(_data(spark, root).results)


def most_chaotic_event(spark: SparkSession, root: str) -> DataFrame:
    return records.most_chaotic_event(_data(spark, root).results)


def grid_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    return records.grid_vs_finish(_data(spark, root).results)


def latest_race_results(spark: SparkSession, root: str) -> DataFrame:
    return records.latest_race_results(_data(spark, root).results)


def top_finishers(spark: SparkSession, root: str) -> DataFrame:
    return records.top_finishers(_data(spark, root).results)


def event_calendar(spark: SparkSession, root: str) -> DataFrame:
    return records.event_calendar(_data(spark, root).results)


def team_list(spark: SparkSession, root: str) -> DataFrame:
    return records.team_list(_data(spark, root).results)


def driver_order(spark: SparkSession, root: str) -> DataFrame:
    return records.driver_order(_data(spark, root).results)


def position_matrix(spark: SparkSession, root: str) -> DataFrame:
    return records.position_matrix(_data(spark, root).results)


def position_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    return records.position_matrix_columns(_data(spark, root).results)


def position_heatmap_labels(spark: SparkSession, root: str) -> DataFrame:
    return records.position_heatmap_labels(_data(spark, root).results)


# Strategy -----------------------------------------------------------------

def quick_laps(spark: SparkSession, root: str) -> DataFrame:
    return strategy.quick_laps(_data(spark, root).lap_columns(strategy.QUICK_LAP_INPUTS))


def leader_lap_times(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return strategy.leader_lap_times(d.results, d.lap_columns(strategy.QUICK_LAP_INPUTS))


def lap_gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    return race_trace.lap_gap_to_leader(_data(spark, root).lap_columns(["event", "Time"]))


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    return race_trace.overtakes(_data(spark, root).lap_columns(["event", "Time", "PitInTime", "PitOutTime"]))


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    return race_trace.tyre_degradation(_data(spark, root).lap_columns(["event", "Team", "LapTime", *race_trace.TYRE_COLUMNS]))


def compound_usage(spark: SparkSession, root: str) -> DataFrame:
    return strategy.compound_usage(_data(spark, root).pitstops)


def stops_by_team_compound(spark: SparkSession, root: str) -> DataFrame:
    return strategy.stops_by_team_compound(_data(spark, root).pitstops)


def pit_strategy(spark: SparkSession, root: str, event: str | None = None) -> DataFrame:
    return strategy.pit_strategy(_data(spark, root).pitstops, event)


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return strategy.stint_summary(_data(spark, root).lap_columns(strategy.STINT_INPUTS))


def pit_stop_durations(spark: SparkSession, root: str) -> DataFrame:
    return strategy.pit_stop_durations(_data(spark, root).pitstops)


def pitstops_missing_times(spark: SparkSession, root: str) -> DataFrame:
    return strategy.pitstops_missing_times(_data(spark, root).pitstops)


def lap_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    laps = _data(spark, root).lap_columns(["LapTime"])
    return strategy.lap_time_quantiles_approx(laps)


def pit_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return strategy.pit_duration_quantiles_approx(_data(spark, root).pitstops)


# Logistics ----------------------------------------------------------------

def valid_airports(spark: SparkSession, root: str) -> DataFrame:
    return logistics.valid_airports(_data(spark, root).airports)


def geocode_events(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return logistics.geocode_events(d.schedule, d.circuits, d.airports)


def greener_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each season's races in an order that shortens the freight flights, beside the real calendar's legs."""
    return rerouting.greener_calendar(geocode_events(spark, root))


def co2_total(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return logistics.co2_total(d.results, d.flightlegs)


def longest_legs(spark: SparkSession, root: str) -> DataFrame:
    return logistics.longest_legs(_data(spark, root).flightlegs)


def extreme_legs(spark: SparkSession, root: str) -> DataFrame:
    return logistics.extreme_legs(_data(spark, root).flightlegs)


def legs_by_emissions(spark: SparkSession, root: str) -> DataFrame:
    return logistics.legs_by_emissions(_data(spark, root).flightlegs)


# Equivalent DuckDB SQL of the composite overview ----------------------------

SEASON_OVERVIEW_SQL = ch.sql_with(
    *logistics.LEGS_VIEWS, ("kpis", ch.SEASON_KPIS_BODY), ("winner", ch.TOP_WINNER_BODY),
    ("co2", logistics.CO2_TOTAL_BODY), body="""
SELECT k.season, k.races, k.events, k.drivers, k.teams, k.dnf, k.dnf_pct, w.FullName AS winner, w.wins,
       w.TeamName AS winner_team, coalesce(c.co2_tonnes, 0) AS co2_tonnes
FROM kpis k LEFT JOIN winner w ON w.season = k.season LEFT JOIN co2 c ON c.season = k.season
""")
