"""Geospatial distance functions. Coordinates are in degrees, in (latitude, longitude) order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt

from citylake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

_HALF_DEGREE = math.radians(0.5)


def haversine(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the haversine of two points' central angle. It is monotonic in distance, so it suffices for ranking."""
    sin_half_dlat = sin((as_column(lat2) - as_column(lat1)) * _HALF_DEGREE)
    sin_half_dlon = sin((as_column(lon2) - as_column(lon1)) * _HALF_DEGREE)
    return sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points in km, or null if any coordinate is null."""
    # Floating-point error can push the haversine just outside [0, 1]. This clamp preserves nulls; ``least`` skips them.
    half_angle = nanvl(
        asin(sqrt(F.abs(haversine(lat1, lon1, lat2, lon2)))), lit(math.pi / 2)
    )
    return half_angle * (2 * EARTH_RADIUS_KM)


def to_cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a point to Earth-centered ``x``, ``y`` and ``z`` coordinates in km.

    A grid over these coordinates has no discontinuities at the poles or the antimeridian.
    """
    lat, lon = radians(lat), radians(lon)
    return {
        "x": cos(lat) * cos(lon) * EARTH_RADIUS_KM,
        "y": cos(lat) * sin(lon) * EARTH_RADIUS_KM,
        "z": sin(lat) * EARTH_RADIUS_KM,
    }
