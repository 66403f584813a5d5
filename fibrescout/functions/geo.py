"""Geospatial column expressions, using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range and non-zero. The sources use zero for a missing location."""
    return (
        (latitude != 0)
        & (longitude != 0)
        & (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
    )


def to_cartesian(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and date line."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_M,
        "y": F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_M,
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def arc_length(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(chord_m / diameter) * diameter
