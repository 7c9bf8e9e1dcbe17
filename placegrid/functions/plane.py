"""Planar geometry in degrees, where x is longitude and y is latitude.

A ring is an ``array<struct<x, y>>`` whose last vertex equals its first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from placegrid.functions.arrays import sum_by

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")


class Segment(NamedTuple):
    """Column expressions for the endpoints of a line segment."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def in_columns(cls, suffix: str = "") -> Segment:
        """Build a segment from columns ``x1``, ``y1``, ``x2`` and ``y2``, each with ``suffix`` appended."""
        return cls(*(F.col(name + suffix) for name in SEGMENT_COLUMNS))

    @classmethod
    def in_struct(cls, struct: Column) -> Segment:
        """Build a segment from a struct with fields ``x1``, ``y1``, ``x2`` and ``y2``."""
        return cls(*(struct[name] for name in SEGMENT_COLUMNS))

    def as_struct(self) -> Column:
        """Return the segment as a struct column."""
        return F.struct(
            *(value.alias(name) for name, value in zip(SEGMENT_COLUMNS, self))
        )

    def x_range(self) -> tuple[Column, Column]:
        """Return the minimum and maximum x."""
        return F.least(self.x1, self.x2), F.greatest(self.x1, self.x2)

    def y_range(self) -> tuple[Column, Column]:
        """Return the minimum and maximum y."""
        return F.least(self.y1, self.y2), F.greatest(self.y1, self.y2)

    def length(self) -> Column:
        """Return the Euclidean distance between the endpoints."""
        return F.hypot(self.x2 - self.x1, self.y2 - self.y1)

    def x_at(self, y: Column) -> Column:
        """Return the x coordinate of the segment's line at ``y``. The segment must not be horizontal."""
        return (self.x2 - self.x1) * (y - self.y1) / (self.y2 - self.y1) + self.x1

    def turn_to(self, x: Column, y: Column) -> Column:
        """Return a point's orientation: positive left of the line, negative right of it, exactly 0 at an endpoint."""
        return (self.x1 - x) * (self.y2 - y) - (self.x2 - x) * (self.y1 - y)

    def starts_at(self, x: Column, y: Column) -> Column:
        """Check whether the segment starts at the given point."""
        return (self.x1 == x) & (self.y1 == y)

    def ends_at(self, x: Column, y: Column) -> Column:
        """Check whether the segment ends at the given point."""
        return (self.x2 == x) & (self.y2 == y)


def ranges_overlap(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Check whether two closed intervals overlap."""
    return (a[0] <= b[1]) & (b[0] <= a[1])


def segments_intersect(a: Segment, b: Segment) -> Column:
    """Check whether two segments intersect, using a bounding box test and a straddle test.

    Handles crossing, touching, collinear overlap and zero-length segments.
    """

    def straddles_line(line: Segment, other: Segment) -> Column:
        return (
            F.signum(line.turn_to(other.x1, other.y1))
            * F.signum(line.turn_to(other.x2, other.y2))
            <= 0
        )

    bboxes_overlap = ranges_overlap(a.x_range(), b.x_range()) & ranges_overlap(
        a.y_range(), b.y_range()
    )
    return bboxes_overlap & straddles_line(a, b) & straddles_line(b, a)


def same_segment(a: Segment, b: Segment) -> Column:
    """Check whether two segments have the same endpoints, ignoring direction."""
    matches_forward = a.starts_at(b.x1, b.y1) & a.ends_at(b.x2, b.y2)
    return matches_forward | (a.starts_at(b.x2, b.y2) & a.ends_at(b.x1, b.y1))


def distance_from_origin(segment: Segment) -> Column:
    """Return the minimum distance from (0, 0) to the segment."""
    dx = segment.x2 - segment.x1
    dy = segment.y2 - segment.y1
    projection = F.try_divide(-(segment.x1 * dx + segment.y1 * dy), dx * dx + dy * dy)
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(segment.x1 + projection * dx, segment.y1 + projection * dy)


def vertex(x: Column, y: Column) -> Column:
    """Build a ring vertex as a ``struct<x, y>``."""
    return F.struct(x.alias("x"), y.alias("y"))


def same_vertex(a: Column, b: Column) -> Column:
    """Check whether two vertices have the same coordinates."""
    return (a["x"] == b["x"]) & (a["y"] == b["y"])


def ring_segments(ring: Column) -> Column:
    """Return the segments between a ring's consecutive vertices."""
    num_segments = F.size(ring) - 1
    return F.zip_with(
        F.slice(ring, 1, num_segments),
        F.slice(ring, 2, num_segments),
        lambda start, end: Segment(
            start["x"], start["y"], end["x"], end["y"]
        ).as_struct(),
    )


def signed_area(ring: Column) -> Column:
    """Return a ring's shoelace area, positive if counter-clockwise. Uses a vertex as the origin for precision."""
    origin = ring[0]
    return (
        sum_by(
            ring_segments(ring),
            lambda edge: Segment.in_struct(edge).turn_to(origin["x"], origin["y"]),
        )
        / 2
    )


def envelope(vertices: Column) -> list[Column]:
    """Return the bounding box of a vertex array as ``min_lon``, ``max_lon``, ``min_lat`` and ``max_lat``."""
    return [
        agg_func(vertices[axis]).alias(f"{bound}_{name}")
        for axis, name in (("x", "lon"), ("y", "lat"))
        for bound, agg_func in (("min", F.array_min), ("max", F.array_max))
    ]
