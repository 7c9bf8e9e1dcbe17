"""Spherical geometry: coordinate validation, great-circle distance and Cartesian conversion.

Distance searches use Earth-centred Cartesian coordinates in metres. Chord distance orders pairs exactly as
great-circle distance does, and has no discontinuity at the antimeridian or the poles.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = 111195.0
COORDINATE_COLUMNS = ["latitude", "longitude"]
CARTESIAN_AXES = ("x", "y", "z")

_SHORT_CHORD_M = 2000.0


@cache
def valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return true for in-range coordinates, false for NaN or out-of-range ones, and null for missing ones."""
    return F.col(latitude).between(-90.0, 90.0) & F.col(longitude).between(
        -180.0, 180.0
    )


def coordinates_if_valid() -> list[Column]:
    """Return ``latitude`` and ``longitude``, setting both to null unless both are valid."""
    return [
        F.when(valid_coordinates(), F.col(name)).alias(name)
        for name in ("latitude", "longitude")
    ]


def _haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    return F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)


@cache
def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in metres between two points, given their coordinate column names."""
    haversine = _haversine(lat_a, lon_a, lat_b, lon_b)
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the chord distance in metres between two points, given their coordinate column names."""
    return 2 * EARTH_RADIUS_M * F.sqrt(_haversine(lat_a, lon_a, lat_b, lon_b))


@cache
def position_in_space(
    prefix: str = "", lat: str = "latitude", lon: str = "longitude"
) -> dict[str, Column]:
    """Convert columns ``lat`` and ``lon`` in degrees to Cartesian ``x``, ``y`` and ``z``, prefixed with ``prefix``."""
    latitude = F.radians(lat)
    longitude = F.radians(lon)
    xy_radius = F.cos(latitude) * EARTH_RADIUS_M
    return {
        f"{prefix}x": xy_radius * F.cos(longitude),
        f"{prefix}y": xy_radius * F.sin(longitude),
        f"{prefix}z": F.sin(latitude) * EARTH_RADIUS_M,
    }


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance.

    For short chords, a two-term Taylor series is accurate to double precision and much faster than ``asin``.
    """
    series_arc = chord_m + chord_m * chord_m * chord_m * (1 / (24 * EARTH_RADIUS_M**2))
    asin_arc = (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
    return F.when(chord_m <= _SHORT_CHORD_M, series_arc).otherwise(asin_arc)
