"""Great-circle distance and freight emissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean earth radius used for flight distances, in kilometres.
EARTH_RADIUS_KM = 6371.0
# Freight assumptions: tonnes of equipment flown between races, and kg of
# CO2 emitted per tonne-kilometre of air freight.
FREIGHT_MASS_T = 1400.0
CO2_KG_PER_TKM = 0.587


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is clamped to at most 1 so rounding never pushes ``sqrt(1 - a)``
    out of its domain; a null input gives null.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round the binary value to ``digits`` decimals, halves to even."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def with_co2(legs: DataFrame, mass_t: float = FREIGHT_MASS_T,
             kg_per_tkm: float = CO2_KG_PER_TKM, distance_col: str = "distance_km") -> DataFrame:
    """Add ``CO2_kg`` and ``CO2_tonnes`` (both at 2 decimals) to flight legs.

    Tonnes come from the unrounded kilograms, so rounding happens once per
    column.
    """
    kg = F.col(distance_col) * F.lit(mass_t) * F.lit(kg_per_tkm)
    return (legs.withColumn("CO2_kg", round_half_even(kg))
                .withColumn("CO2_tonnes", round_half_even(kg / F.lit(1000.0))))
