"""Spatial grid indexing: quadtree cells and Web Mercator tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MERCATOR_LATITUDE_LIMIT = 85.0511


def _cell_index(fraction: Column, depth: int) -> Column:
    return F.least(
        F.greatest(F.floor(fraction * float(2**depth)), F.lit(0)), F.lit(2**depth - 1)
    )


def quad_cell(longitude: Column, latitude: Column, depth: int) -> tuple[Column, Column]:
    """Return the column and row of the quadtree cell at ``depth``, with the origin in the south-west."""
    return _cell_index((longitude + 180) / 360, depth), _cell_index(
        (latitude + 90) / 180, depth
    )


def mercator(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project to Web Mercator coordinates normalized to [0, 1], increasing eastward and southward."""
    limit = F.lit(MERCATOR_LATITUDE_LIMIT)
    lat_rad = F.radians(F.least(F.greatest(latitude, -limit), limit))
    return (longitude + 180) / 360, (
        1 - F.ln(F.tan(lat_rad) + 1 / F.cos(lat_rad)) / math.pi
    ) / 2


def web_tile(longitude: Column, latitude: Column, zoom: int) -> tuple[Column, Column]:
    """Return the column and row of the Web Mercator tile at ``zoom``."""
    x, y = mercator(longitude, latitude)
    return _cell_index(x, zoom).cast("int"), _cell_index(y, zoom).cast("int")
