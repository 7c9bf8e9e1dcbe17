"""Expressions over ``polygons`` columns: arrays of parts, each a shell followed by its holes, all closed rings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from placegrid.functions.arrays import bind, sum_by
from placegrid.functions.plane import signed_area, vertex
from placegrid.functions.sphere import EARTH_RADIUS_M


def all_vertices(polygons: Column) -> Column:
    """Flatten the vertices of all rings into one array."""
    return F.flatten(F.flatten(polygons))


def element_counts(polygons: Column) -> list[Column]:
    """Count ``parts``, ``rings`` and ``vertices``. The counts are null for a null geometry."""
    return [
        F.array_size(polygons).alias("parts"),
        F.array_size(F.flatten(polygons)).alias("rings"),
        F.array_size(all_vertices(polygons)).alias("vertices"),
    ]


def map_rings(polygons: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every ring, preserving the nesting."""
    return F.transform(polygons, lambda part: F.transform(part, func))


def map_ordinates(polygons: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the x and y of every vertex."""
    return map_rings(
        polygons,
        lambda ring: F.transform(ring, lambda v: vertex(func(v["x"]), func(v["y"]))),
    )


def remove_holes(polygons: Column) -> Column:
    """Keep only the shells, so that lakes and enclaves count as part of the shape."""
    return F.transform(polygons, lambda part: F.slice(part, 1, 1))


def rings_as_parts(polygons: Column) -> Column:
    """Convert every ring to a separate shell, so that the shape covers the union of all rings."""
    return F.transform(F.flatten(polygons), lambda ring: F.array(ring))


def restore_open_rings(polygons: Column, open_rings: Column) -> Column:
    """Remove the closing vertex from rings that were originally open."""

    def reopen_ring(ring: Column, was_open: Column) -> Column:
        return F.slice(ring, 1, F.size(ring) - was_open.cast("int"))

    return F.zip_with(
        polygons,
        open_rings,
        lambda part, open_flags: F.zip_with(part, open_flags, reopen_ring),
    )


def concat_rings(polygons: Column) -> Column:
    """Concatenate all rings into one. A hole has a nonzero winding number only if it has its shell's orientation."""
    return bind(
        all_vertices(polygons),
        lambda path: F.array(F.array(F.concat(path, F.slice(path, 1, 1)))),
    )


def area_km2(polygons: Column) -> Column:
    """Compute the area of shells minus holes in the cylindrical equal-area projection."""
    radius_km = EARTH_RADIUS_M / 1000

    def project(v: Column) -> Column:
        return vertex(
            radius_km * F.radians(v["x"]), radius_km * F.sin(F.radians(v["y"]))
        )

    areas = map_rings(
        polygons, lambda ring: F.abs(bind(F.transform(ring, project), signed_area))
    )
    return sum_by(
        areas,
        lambda part: part[0]
        - sum_by(F.slice(part, 2, F.size(part)), lambda hole: hole),
    )
