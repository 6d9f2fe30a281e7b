"""Coordinate validation and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from hazemill.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are present and within range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def has_usable_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether coordinates are valid and not (0, 0), the placeholder stations send for a missing position."""
    return is_valid_coordinate(latitude, longitude) & (
        (as_column(latitude) != 0) | (as_column(longitude) != 0)
    )


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def cartesian_km(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred x, y and z, which avoids special cases at the poles and the date line."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = cos(lat_rad) * EARTH_RADIUS_KM
    return (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_KM,
    )


def chord_km(arc_km: float) -> float:
    """Return the straight-line distance between two points that are ``arc_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
