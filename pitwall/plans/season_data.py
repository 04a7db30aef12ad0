"""The cleaned season tables of one landed-feed folder, built on demand."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import championship, forecast, ingest, logistics, strategy
from pitwall.sources.feeds import read_feed

# Laps and weather samples compress so well that a task sized by shuffled bytes would hold millions of them; this bounds its memory.
LAPS_A_TASK = 100_000
SAMPLES_A_TASK = 100_000


class SeasonData:
    """Lazily built DataFrames over ``root``: feeds and the tables cleaned from them.

    Nothing is computed until an action runs; each property is a plan, and
    a report that uses several of them lets Spark reuse shared exchanges.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    @cached_property
    def schedule(self) -> DataFrame:
        return self.feed("schedule")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.feed("driver_aliases")

    @cached_property
    def airports(self) -> DataFrame:
        return self.feed("airports")

    @cached_property
    def circuits(self) -> DataFrame:
        return self.feed("circuit_airports")

    @cached_property
    def results(self) -> DataFrame:
        return ingest.ingest_results(self.feed("race_results"), self.schedule, self.aliases, self.as_of)

    @cached_property
    def sprints(self) -> DataFrame:
        """Sprint classifications, cleaned like the races'; a sprint counts even when its round's race hasn't landed."""
        return ingest.ingest_results(self.feed("sprint_results"), self.schedule, self.aliases, self.as_of)

    @cached_property
    def qualifying(self) -> DataFrame:
        return ingest.ingest_qualifying(self.feed("qualifying_results"), self.results, self.aliases)

    @cached_property
    def pending_qualifying(self) -> DataFrame:
        """Qualifying of races without a loaded classification, cleaned like the others'."""
        pending = forecast.pending_rounds(self.schedule, self.results)
        return ingest.ingest_qualifying(self.feed("qualifying_results"), pending, self.aliases)

    @cached_property
    def lap_tasks(self) -> int:
        """Among how many tasks the laps are dealt; counting the landed rows reads no column."""
        return max(1, -(-self.feed("lap_timing").count() // LAPS_A_TASK))

    @cached_property
    def weather_tasks(self) -> int:
        """Among how many tasks the weather samples are dealt."""
        return max(1, -(-self.feed("weather_samples").count() // SAMPLES_A_TASK))

    @cached_property
    def laps(self) -> DataFrame:
        return ingest.ingest_laps(self.feed("lap_timing"), self.results, tasks=self.lap_tasks)

    @cached_property
    def weather(self) -> DataFrame:
        return ingest.ingest_weather(self.feed("weather_samples"), self.results, tasks=self.weather_tasks)

    def lap_columns(self, columns: list[str]) -> DataFrame:
        """Cleaned laps restricted to ``columns`` (plus the lap key), read column-pruned."""
        return ingest.ingest_laps(self.feed("lap_timing"), self.results, columns, self.lap_tasks)

    def weather_columns(self, columns: list[str]) -> DataFrame:
        """Cleaned weather samples restricted to ``columns`` (plus the sample key)."""
        return ingest.ingest_weather(self.feed("weather_samples"), self.results, columns, self.weather_tasks)

    @cached_property
    def pitstops(self) -> DataFrame:
        return strategy.extract_pitstops(self.lap_columns(strategy.PITSTOP_INPUTS))

    @cached_property
    def start_weather_rows(self) -> DataFrame:
        """Samples carrying the start-weather fields only."""
        return self.weather_columns(["event", "AirTemp", "Rainfall", "TrackTemp"])

    @cached_property
    def driver_standings(self) -> DataFrame:
        return championship.driver_standings(self.results)

    @cached_property
    def team_standings(self) -> DataFrame:
        return championship.team_standings(self.results)

    @cached_property
    def flightlegs(self) -> DataFrame:
        return logistics.flight_legs(self.results, self.circuits, self.airports)

    def stored_tables(self) -> dict[str, DataFrame]:
        """The seven cleaned tables, by their stored names."""
        return {
            "results": self.results,
            "qualifying": self.qualifying,
            "pitstops": self.pitstops,
            "weather": self.weather,
            "driver_standings": self.driver_standings,
            "team_standings": self.team_standings,
            "flightlegs": self.flightlegs,
        }
