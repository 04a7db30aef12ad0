"""One refresh of every table behind the dashboard's pages."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import modelling, reports
from pitwall.plans.season_data import SeasonData
from pitwall.session import scoped_path
from pitwall.sources.versioned import VERSION, VersionedStore, new_version

PAGES = {
    "home": [reports.season_overview, reports.top_winner, reports.championship_progress, reports.podium_share,
             reports.team_palette, reports.driver_team_lookup],
    "strategy": [reports.event_calendar, reports.leader_lap_times, reports.position_heatmap_labels,
                 reports.dnf_severity_by_event, reports.most_chaotic_event, reports.pit_strategy],
    "duels": [reports.team_list, reports.team_duel_rows],
    "records": [reports.top_comebacks, reports.longest_points_streak, reports.dnf_by_driver, reports.top_podium_drivers],
    "carbon": [reports.legs_by_emissions, reports.extreme_legs, reports.co2_total],
    "explorer": [modelling.correlation_matrix, reports.grid_vs_finish, reports.position_outliers, modelling.pca_projection],
}
WRITES_AT_ONCE = 6       # the tables are small; writing several at once keeps the cluster busy


def build_dashboard_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Compute and store all page tables; returns (page, table_name, row_count).

    The cleaned results, pit stops and flight legs are computed once and
    shared by all reports.  One commit makes the new tables current together,
    so a page never mixes two refreshes, and a run that stops part-way changes
    nothing.  Tables without rows are stored too.
    """
    out_root = out_root or scoped_path(spark, "dashboard", root)
    store, version = VersionedStore(spark, out_root), new_version()
    data = SeasonData(spark, root)
    shared = [data.results, data.pitstops, data.flightlegs]
    for df in shared:
        df.persist()
    tables = [(page, report.__name__, report) for page, listed in PAGES.items() for report in listed]

    def refresh(table) -> DataFrame:
        page, name, report = table
        rows = report(spark, data)
        store.write(name, rows, version)
        stored = spark.read.schema(rows.schema).parquet(f"{store.table_path(name)}/{VERSION}={version}")
        return stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(page).alias("page"), F.lit(name).alias("table_name"), "row_count")

    try:
        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            counts = list(pool.map(refresh, tables))
        store.commit(store.entries([name for _, name, _ in tables]), version)
    finally:
        for df in shared:
            df.unpersist()
    return reduce(DataFrame.unionByName, counts)


def dashboard_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The current rows of one stored page table."""
    return VersionedStore(spark, out_root).read(name, [])
