"""Coordinate and distance functions based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, greatest, lit, radians, sin, sqrt

from lodgeclime.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_position(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that coordinates are in range and not (0, 0), a common placeholder for missing data.

    Returns false for NaN and null.
    """
    lat, lng = as_column(lat), as_column(lng)
    not_null = lat.isNotNull() & lng.isNotNull()
    return (
        not_null
        & lat.between(-90, 90)
        & lng.between(-180, 180)
        & ((lat != 0) | (lng != 0))
    )


def distance_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    lat_a, lng_a, lat_b, lng_b = map(as_column, (lat_a, lng_a, lat_b, lng_b))
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlng = sin(radians(lng_b - lng_a) / 2)
    haversine = sin_half_dlat * sin_half_dlat + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * (sin_half_dlng * sin_half_dlng)
    complement = greatest(1 - haversine, lit(0.0))
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(complement))


def to_cartesian(lat: ColumnOrName, lng: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in km, avoiding pole and antimeridian edge cases."""
    lat, lng = radians(lat), radians(lng)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lng),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lng),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
