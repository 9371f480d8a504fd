"""Coordinates and distances on a spherical Earth.

Positions are converted to 3D Cartesian coordinates, so the antimeridian and the poles need no
special handling.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are both non-null and in range. Never returns null."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return in_range.eqNullSafe(True)


def cartesian_coordinates() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to Earth-centred `x`, `y` and `z` columns, in metres."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def vector_length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def great_circle_metres(deltas: Iterable[Column]) -> Column:
    """Return the great-circle distance, to the nearest metre, from two points' Cartesian deltas."""
    half_angle = asin(least(vector_length(deltas) / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(2 * EARTH_RADIUS_M * half_angle + 0.5)
