"""Point-in-polygon test by diagonal ray casting, kept for comparison with the other methods.

A point beyond a ring's bounding box is outside, and a point on a vertex is inside. Any other point is inside if an
odd number of edges intersect the segment from it to the ring's target, one degree north and east of the bounding
box. Touching counts as intersecting, so a ray through a vertex hits two edges and can misclassify an interior point.

All rays for a ring end at its target. The ring is therefore partitioned into angular wedges around the target, and
a point is tested only against the edges in its own wedge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.arrays import sum_by
from placegrid.functions.plane import Segment, ring_segments, segments_intersect
from placegrid.operators.outlines import outline_rings, ring_edges, with_envelopes
from placegrid.operators.plane_joins import bbox_join
from placegrid.runtime import prepare_lookup_table, materialize

_RING_KEY = ["region", "part_no", "ring_no"]
_TARGET_OFFSET = 1.0
_ROUNDING_MARGIN = 1e-12
_MIN_WEDGE_WIDTH = 1e-10


def _ray_target() -> tuple[Column, Column]:
    return F.col("max_lon") + _TARGET_OFFSET, F.col("max_lat") + _TARGET_OFFSET


def _bearing(x: Column, y: Column) -> Column:
    """Return the direction from the target to a point, ranging from 0 (due south) to 1 (due west)."""
    target_x, target_y = _ray_target()
    return F.try_divide(target_x - x, (target_x - x) + (target_y - y))


def _wedge_index(bearing: Column) -> Column:
    return F.floor(bearing / F.col("wedge_width"))


def _with_wedge_width(rings: DataFrame) -> DataFrame:
    """Set ``wedge_width`` to the mean angular span of the ring's edges, so an edge overlaps about two wedges."""

    def angular_span(edge: Column) -> Column:
        return F.abs(
            _bearing(edge["x2"], edge["y2"]) - _bearing(edge["x1"], edge["y1"])
        )

    mean_span = sum_by(ring_segments(F.col("ring")), angular_span) / F.size("ring")
    return rings.withColumn(
        "wedge_width", F.greatest(mean_span, F.lit(_MIN_WEDGE_WIDTH))
    )


def _edges_by_wedge(rings: DataFrame) -> DataFrame:
    edge = Segment.in_columns()
    start = _bearing(edge.x1, edge.y1)
    end = _bearing(edge.x2, edge.y2)
    first = _wedge_index(F.least(start, end) - _ROUNDING_MARGIN)
    last = _wedge_index(F.greatest(start, end) + _ROUNDING_MARGIN)
    return (
        ring_edges(rings)
        .withColumn("wedge", F.explode(F.sequence(first, last)))
        .groupBy(*_RING_KEY, "wedge")
        .agg(F.collect_list(edge.as_struct()).alias("edges"))
    )


def diagonal_ray_matches(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return one row per distinct point and containing ``region``, using the diagonal ray test."""
    rings = materialize(
        _with_wedge_width(
            with_envelopes(outline_rings(outlines.select("region", "polygons")))
        )
    )
    x, y = F.col("longitude"), F.col("latitude")
    ray = Segment(x, y, *_ray_target())
    on_vertex = F.exists("edges", lambda edge: Segment.in_struct(edge).starts_at(x, y))
    intersection_count = F.size(
        F.filter("edges", lambda edge: segments_intersect(Segment.in_struct(edge), ray))
    )
    return (
        bbox_join(points, rings.drop("ring"))
        .withColumn("wedge", _wedge_index(_bearing(x, y)))
        .join(prepare_lookup_table(_edges_by_wedge(rings)), [*_RING_KEY, "wedge"])
        .where(on_vertex | (intersection_count % 2 == 1))
        .groupBy(*points.columns, "region", "part_no")
        .agg(F.max("ring_no").alias("last_ring"))
        .where(F.col("last_ring") == 0)
        .select(*points.columns, "region")
        .distinct()
    )
