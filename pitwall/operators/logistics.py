"""Freight logistics: venue geocoding, flight legs and their CO2.

The airport list and the venue map have a fixed size that does not grow
with seasons (a few thousand rows), so they are broadcast; everything that
grows with seasons is joined on keys and left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import haversine_km, segment_label, with_co2
from pitwall.operators.ingest import ROUNDS_VIEWS, TESTING
from pitwall.operators.relational import order_key, ranked, sql_with, top_k

LEG_COLUMNS = ["season", "round", "from", "to", "distance_km", "event_from", "event_to", "CO2_kg",
               "CO2_tonnes"]


def valid_airports(airports: DataFrame) -> DataFrame:
    """Airports whose IATA code is present and exactly three characters."""
    return airports.where(F.col("IATA").isNotNull() & (F.length("IATA") == 3))


def airport_coordinates(airports: DataFrame) -> DataFrame:
    """One (Latitude, Longitude) per valid IATA code: the lowest AirportID wins."""
    return (valid_airports(airports).groupBy("IATA")
            .agg(F.min_by(F.struct("Latitude", "Longitude"), "AirportID").alias("_c"))
            .select("IATA", F.col("_c.Latitude").alias("Latitude"), F.col("_c.Longitude").alias("Longitude")))


def _codes(rounds: DataFrame, circuits: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach venue code and coordinates to rows carrying an ``event`` column."""
    venue = F.broadcast(circuits.select(F.col("Location").alias("event"), "IATA"))
    coords = F.broadcast(airport_coordinates(airports))
    return rounds.join(venue, "event", "left").join(coords, "IATA", "left")


def geocode_events(schedule: DataFrame, circuits: DataFrame, airports: DataFrame) -> DataFrame:
    """Freight airport code and coordinates for every non-testing calendar round."""
    events = (schedule.where(~F.col("EventFormat").eqNullSafe(TESTING))
              .select("event_key", "season", F.col("RoundNumber").alias("round"),
                      F.col("Location").alias("event")))
    return (_codes(events, circuits, airports)
            .select("event_key", "season", "round", "event", "IATA", "Latitude", "Longitude"))


def flight_legs(results: DataFrame, circuits: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs between consecutive loaded races of a season, with distance and CO2.

    The previous loaded round is taken before unmapped venues are dropped,
    so a round without results is bridged while an unmapped venue removes
    both legs that touch it.  The window holds one season's rounds.
    """
    rounds = results.select("season", "round", "event").dropDuplicates(["season", "round"])
    coded = _codes(rounds, circuits, airports)
    w = Window.partitionBy("season").orderBy("round")
    prev = F.lag(F.struct("IATA", "Latitude", "Longitude", "event")).over(w)
    paired = coded.withColumn("_prev", prev)
    ok = (F.col("_prev.IATA").isNotNull() & F.col("IATA").isNotNull()
          & F.col("_prev.Latitude").isNotNull() & F.col("Latitude").isNotNull())
    legs = (paired.where(ok)
            .select("season", "round", F.col("_prev.IATA").alias("from"), F.col("IATA").alias("to"),
                    haversine_km("_prev.Latitude", "_prev.Longitude", "Latitude", "Longitude")
                    .alias("distance_km"),
                    F.col("_prev.event").alias("event_from"), F.col("event").alias("event_to")))
    return with_co2(legs).select(*LEG_COLUMNS)


def co2_total(results: DataFrame, legs: DataFrame) -> DataFrame:
    """Season freight CO2 in whole tonnes (exact decimal sum, truncated)."""
    seasons = results.select("season").distinct()
    sums = (legs.groupBy("season")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.sum(F.col("CO2_tonnes").cast("decimal(24,2)")).alias("_t")))
    return (seasons.join(sums, "season", "left")
            .select("season", F.coalesce("legs", F.lit(0)).cast("long").alias("legs"),
                    F.coalesce(F.col("_t").cast("long"), F.lit(0)).cast("long").alias("co2_tonnes")))


def longest_legs(legs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` longest legs per season."""
    return (top_k(legs, ["season"], [F.desc("distance_km"), F.asc("round")], k)
            .select("season", "rank", "round", "from", "to", "event_from", "event_to", "distance_km",
                    "CO2_tonnes"))


def extreme_legs(legs: DataFrame) -> DataFrame:
    """Most and least polluting leg per season; ties go to the earliest round."""
    row = F.struct("round", segment_label("event_from", "event_to").alias("segment"), "CO2_tonnes")
    agg = (legs.groupBy("season")
           .agg(F.max_by(row, order_key(F.col("CO2_tonnes"), -F.col("round"))).alias("max"),
                F.min_by(row, order_key(F.col("CO2_tonnes"), F.col("round"))).alias("min")))
    kinds = F.explode(F.array(F.struct(F.lit("max").alias("kind"), F.col("max").alias("leg")),
                              F.struct(F.lit("min").alias("kind"), F.col("min").alias("leg"))))
    return (agg.select("season", kinds.alias("_e"))
            .select("season", "_e.kind", "_e.leg.round", "_e.leg.segment", "_e.leg.CO2_tonnes"))


def legs_by_emissions(legs: DataFrame) -> DataFrame:
    """All legs of each season from least to most CO2, labelled by venue pair."""
    out = ranked(legs, ["season"], [F.asc("CO2_tonnes"), F.asc("round")])
    return out.select("season", "rank", "round", segment_label("event_from", "event_to").alias("segment"),
                      "distance_km", "CO2_tonnes")


# Equivalent DuckDB SQL (feeds registered as views under their names) -------

VALID_AIRPORTS_SQL = "SELECT * FROM airports WHERE IATA IS NOT NULL AND length(IATA) = 3"

_COORDS_VIEW = ("coords", """
SELECT IATA, Latitude, Longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY IATA ORDER BY AirportID) AS rn
  FROM airports WHERE IATA IS NOT NULL AND length(IATA) = 3) WHERE rn = 1
""")

GEOCODE_EVENTS_SQL = sql_with(_COORDS_VIEW, body="""
SELECT s.event_key, s.season, s.RoundNumber AS round, s.Location AS event, c.IATA, a.Latitude, a.Longitude
FROM schedule s
LEFT JOIN circuit_airports c ON c.Location = s.Location
LEFT JOIN coords a ON a.IATA = c.IATA
WHERE s.EventFormat IS DISTINCT FROM 'testing'
""")

FLIGHT_LEGS_BODY = """
SELECT season, round, pI AS "from", IATA AS "to", distance_km, pE AS event_from, event AS event_to,
       round_even(distance_km * 1400.0 * 0.587 * 100, 0) / 100 AS CO2_kg,
       round_even(distance_km * 1400.0 * 0.587 / 1000.0 * 100, 0) / 100 AS CO2_tonnes
FROM (
  SELECT *, 6371.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (
    SELECT *, least(pow(sin((radians(Latitude) - radians(pLat)) / 2), 2)
                    + cos(radians(pLat)) * cos(radians(Latitude)) * pow(sin((radians(Longitude) - radians(pLon)) / 2), 2),
                    1.0) AS a
    FROM (
      SELECT l.season, l.round, l.event, c.IATA, a.Latitude, a.Longitude,
             lag(c.IATA) OVER w AS pI, lag(a.Latitude) OVER w AS pLat, lag(a.Longitude) OVER w AS pLon,
             lag(l.event) OVER w AS pE
      FROM loaded_rounds l
      LEFT JOIN circuit_airports c ON c.Location = l.event
      LEFT JOIN coords a ON a.IATA = c.IATA
      WINDOW w AS (PARTITION BY l.season ORDER BY l.round))
    WHERE pI IS NOT NULL AND IATA IS NOT NULL AND pLat IS NOT NULL AND Latitude IS NOT NULL))
"""
LEGS_VIEWS = ROUNDS_VIEWS + (_COORDS_VIEW, ("flightlegs", FLIGHT_LEGS_BODY))

FLIGHT_LEGS_SQL = sql_with(*LEGS_VIEWS, body="SELECT * FROM flightlegs")

CO2_TOTAL_BODY = """
SELECT s.season, coalesce(t.legs, 0) AS legs, coalesce(CAST(trunc(t.tot) AS BIGINT), 0) AS co2_tonnes
FROM (SELECT DISTINCT season FROM ingest_results) s
LEFT JOIN (SELECT season, count(*) AS legs, sum(CAST(CO2_tonnes AS DECIMAL(24,2))) AS tot
           FROM flightlegs GROUP BY season) t ON t.season = s.season
"""
CO2_TOTAL_SQL = sql_with(*LEGS_VIEWS, body=CO2_TOTAL_BODY)

LONGEST_LEGS_SQL = sql_with(*LEGS_VIEWS, body="""
SELECT season, rank, round, "from", "to", event_from, event_to, distance_km, CO2_tonnes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY distance_km DESC, round) AS INTEGER) AS rank
  FROM flightlegs) WHERE rank <= 3
""")

EXTREME_LEGS_SQL = sql_with(*LEGS_VIEWS, body="""
SELECT season, kind, round, event_from || ' → ' || event_to AS segment, CO2_tonnes FROM (
  SELECT *, 'max' AS kind, row_number() OVER (PARTITION BY season ORDER BY CO2_tonnes DESC, round) AS rn
  FROM flightlegs
  UNION ALL
  SELECT *, 'min' AS kind, row_number() OVER (PARTITION BY season ORDER BY CO2_tonnes ASC, round) AS rn
  FROM flightlegs) WHERE rn = 1
""")

LEGS_BY_EMISSIONS_SQL = sql_with(*LEGS_VIEWS, body="""
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY CO2_tonnes, round) AS INTEGER) AS rank,
       round, event_from || ' → ' || event_to AS segment, distance_km, CO2_tonnes
FROM flightlegs
""")
