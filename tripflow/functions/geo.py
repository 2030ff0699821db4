"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def haversine_miles(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return great-circle miles between coordinates in degrees; null unless all four are finite."""
    delta_lat = F.col(to_lat) - F.col(from_lat)
    delta_lon = F.col(to_lon) - F.col(from_lon)
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    haversine_term = _haversine(delta_lat) + cos_lat_product * _haversine(delta_lon)
    # Clamp to [0, 1]: floating-point error can push the term out of range, e.g. at antipodes.
    half_angle = F.asin(
        F.sqrt(F.least(F.greatest(haversine_term, F.lit(0.0)), F.lit(1.0)))
    )
    # The sine of an infinite angle is NaN, and neither NaN nor null passes this comparison.
    return F.when(haversine_term < float("inf"), 2 * EARTH_RADIUS_MILES * half_angle)


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
