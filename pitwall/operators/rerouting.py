"""A greener calendar: each season's races reordered so that the freight flies less."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import haversine_km, with_co2
from pitwall.functions.geo import EARTH_RADIUS_KM

# A reversal must save at least this many km, so rounding errors never keep the search going.
LEAST_SAVING_KM = 1e-4


def _distances(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Lengths of all flights in km, with a last place that is 0 away from every other."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    a = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return np.pad(2 * np.arcsin(np.sqrt(np.clip(a, 0, 1))) * EARTH_RADIUS_KM, (0, 1))


def _untangle(order: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Reverse runs of stops, the most saving one first, until no reversal shortens the route."""
    nowhere = len(km) - 1
    while True:
        route = np.concatenate([[nowhere], order, [nowhere]])
        between = km[np.ix_(route, route)]
        legs = np.diagonal(between, 1)
        # Reversing stops i..j replaces the legs into i and out of j.
        saving = np.triu(legs[:-1, None] + legs[None, 1:] - between[:-2, 1:-1] - between[1:-1, 2:], 1)
        i, j = np.unravel_index(saving.argmax(), saving.shape)
        if saving[i, j] < LEAST_SAVING_KM:
            return order
        order = np.concatenate([order[:i], order[i:j + 1][::-1], order[j + 1:]])


def _nearest_next(start: int, km: np.ndarray) -> np.ndarray:
    """The route that always flies to the nearest stop left."""
    left, order = np.ones(len(km) - 1, bool), [start]
    left[start] = False
    while left.any():
        order.append(int(np.where(left, km[order[-1], :-1], np.inf).argmin()))
        left[order[-1]] = False
    return np.array(order)


def shorter_route(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Places of the stops in the shortest route found; never longer than the given order."""
    km = _distances(latitude, longitude)
    length = lambda order: km[order[:-1], order[1:]].sum()
    given = np.arange(len(latitude))
    routes = [_untangle(order, km) for order in [given, *[_nearest_next(start, km) for start in given]]]
    best = min(routes, key=length)
    # The calendar's own improvement wins unless another route is truly shorter.
    return best if length(best) < length(routes[0]) - LEAST_SAVING_KM else routes[0]


def greener_calendar(venues: DataFrame) -> DataFrame:
    """Every located round of ``venues`` (geocoded events) with its stop in a shorter order of its season.

    Rounds without coordinates are left out.  There is no flight to the first
    stop and none home.  A season is one group of a few dozen races; seasons
    are worked on side by side.
    """
    stops = (venues.where("Latitude IS NOT NULL AND Longitude IS NOT NULL")
             .select("event_key", "season", "round", "event", "IATA", "Latitude", "Longitude"))

    def reorder(season: pd.DataFrame) -> pd.DataFrame:
        season = season.sort_values(["round", "event_key"], ignore_index=True)
        route = season.iloc[shorter_route(season["Latitude"].to_numpy(float), season["Longitude"].to_numpy(float))]
        return route.assign(stop=np.arange(1, len(route) + 1))

    routed = stops.groupBy("season").applyInPandas(
        reorder, "event_key long, season int, round int, event string, IATA string, Latitude double, Longitude double, stop int")

    def flown(*order: str):
        before = F.lag(F.struct("Latitude", "Longitude")).over(Window.partitionBy("season").orderBy(*order))
        return F.coalesce(haversine_km(before["Latitude"], before["Longitude"], "Latitude", "Longitude"), F.lit(0.0))

    legs = routed.withColumns({"distance_km": flown("stop"), "calendar_km": flown("round", "event_key")})
    return with_co2(legs).select("event_key", "season", "round", "event", "IATA", "stop", "distance_km", "CO2_tonnes", "calendar_km")
