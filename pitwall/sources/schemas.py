"""Declared schemas of the landed feeds.

Feeds are read by name and cast to these types; columns a feed carries
beyond its declaration pass through unchanged after the declared ones.
Durations land as int64 nanoseconds (or, for qualifying times, as text such
as ``0 days 00:01:15.096000``); timestamps land as microseconds without a
zone and are read as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec)


SCHEDULE = (
    "event_key BIGINT, season INT, RoundNumber INT, Country STRING, Location STRING, "
    "EventName STRING, EventDate TIMESTAMP_NTZ, EventFormat STRING"
)

_CLASSIFICATION = (
    "season INT, round INT, DriverNumber STRING, BroadcastName STRING, Abbreviation STRING, "
    "DriverId STRING, TeamName STRING, TeamColor STRING, TeamId STRING, FirstName STRING, "
    "LastName STRING, FullName STRING, HeadshotUrl STRING, CountryCode STRING, Position DOUBLE, "
    "ClassifiedPosition STRING, GridPosition DOUBLE, Q1 STRING, Q2 STRING, Q3 STRING, "
    "Time BIGINT, Status STRING, Points DOUBLE"
)
RACE_RESULTS = _CLASSIFICATION
QUALIFYING_RESULTS = _CLASSIFICATION
SPRINT_RESULTS = _CLASSIFICATION

LAP_TIMING = (
    "season INT, round INT, Time BIGINT, Driver STRING, DriverNumber STRING, LapTime BIGINT, "
    "LapNumber DOUBLE, Stint DOUBLE, PitOutTime BIGINT, PitInTime BIGINT, Sector1Time BIGINT, "
    "Sector2Time BIGINT, Sector3Time BIGINT, IsPersonalBest BOOLEAN, Compound STRING, "
    "TyreLife DOUBLE, FreshTyre BOOLEAN, Team STRING, LapStartTime BIGINT, "
    "LapStartDate TIMESTAMP_NTZ, TrackStatus STRING, Position DOUBLE, Deleted BOOLEAN, "
    "DeletedReason STRING, IsAccurate BOOLEAN, received_at TIMESTAMP_NTZ"
)

WEATHER_SAMPLES = (
    "season INT, round INT, Time BIGINT, AirTemp DOUBLE, Humidity DOUBLE, Pressure DOUBLE, "
    "Rainfall BOOLEAN, TrackTemp DOUBLE, WindDirection INT, WindSpeed DOUBLE"
)

# The airport list keeps its fourteen columns in file order; IATA is text.
AIRPORTS = (
    "AirportID BIGINT, Name STRING, City STRING, Country STRING, IATA STRING, ICAO STRING, "
    "Latitude DOUBLE, Longitude DOUBLE, Altitude INT, Timezone STRING, DST STRING, Tz STRING, "
    "Type STRING, Source STRING"
)

AIRPORT_LINES = "line_no BIGINT, line STRING"

CIRCUIT_AIRPORTS = "Location STRING, IATA STRING"

DRIVER_ALIASES = "DriverId STRING, alias_name STRING, FirstName STRING, FullName STRING"

FEEDS: dict[str, str] = {
    "schedule": SCHEDULE,
    "race_results": RACE_RESULTS,
    "qualifying_results": QUALIFYING_RESULTS,
    "sprint_results": SPRINT_RESULTS,
    "lap_timing": LAP_TIMING,
    "weather_samples": WEATHER_SAMPLES,
    "airports": AIRPORTS,
    "airport_lines": AIRPORT_LINES,
    "circuit_airports": CIRCUIT_AIRPORTS,
    "driver_aliases": DRIVER_ALIASES,
}


def feed_schema(name: str) -> T.StructType:
    """The declared ``StructType`` of a landed feed."""
    return _struct(FEEDS[name])
