"""Region adjacency and shared border lengths. Input outlines have a unique ``region`` and ``polygons``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.plane import SEGMENT_COLUMNS, Segment, vertex
from placegrid.functions.sphere import great_circle_m
from placegrid.operators.containment import RegionIndex
from placegrid.operators.outlines import outline_rings, ring_edges
from placegrid.operators.plane_joins import segment_intersection_join
from placegrid.runtime import materialize

_PAIR_KEY = ["low", "high"]


def _sorted_endpoints(segment: Segment) -> tuple[Column, Column]:
    """Return the endpoints sorted by x and then y, which is their order along the segment's line."""
    endpoints = vertex(segment.x1, segment.y1), vertex(segment.x2, segment.y2)
    return F.least(*endpoints), F.greatest(*endpoints)


def _shared_segments(intersections: DataFrame) -> DataFrame:
    """Return the distinct collinear overlaps of non-zero length between intersecting edges."""
    a = Segment.in_columns("_a")
    b = Segment.in_columns("_b")
    starts, ends = zip(_sorted_endpoints(a), _sorted_endpoints(b))
    start, end = F.greatest(*starts), F.least(*ends)
    is_collinear = (a.turn_to(b.x1, b.y1) == 0) & (a.turn_to(b.x2, b.y2) == 0)
    overlap = (
        Segment(start["x"], start["y"], end["x"], end["y"]).as_struct().alias("stretch")
    )
    return (
        intersections.where(is_collinear & (start < end))
        .select(*_PAIR_KEY, overlap)
        .select(*_PAIR_KEY, "stretch.*")
        .distinct()
    )


def _piece_lengths(segments: DataFrame, vertices: DataFrame) -> DataFrame:
    """Split shared segments at both regions' vertices to deduplicate overlaps, and return each piece's length."""
    segments = materialize(segments)
    point_segments = vertices.select("owner", *["longitude", "latitude"] * 2).toDF(
        "owner", *SEGMENT_COLUMNS
    )
    vertex_matches = segment_intersection_join(point_segments, segments).where(
        F.col("owner_a").isin(F.col("low_b"), F.col("high_b"))
    )
    vertex_splits = vertex_matches.select(
        *(f"{name}_b" for name in segments.columns),
        vertex(F.col("x1_a"), F.col("y1_a")),
    )
    split_points = segments.withColumn(
        "cut", F.explode(F.array(*_sorted_endpoints(Segment.in_columns())))
    ).union(vertex_splits)
    previous_split = (
        F.lag("cut")
        .over(Window.partitionBy(segments.columns).orderBy("cut"))
        .alias("before")
    )
    pieces = (
        split_points.select(*_PAIR_KEY, previous_split, "cut")
        .where(F.col("before") < F.col("cut"))
        .distinct()
    )
    return pieces.select(
        *_PAIR_KEY,
        (great_circle_m("before.y", "before.x", "cut.y", "cut.x") / 1000).alias("km"),
    )


def region_neighbours(outlines: DataFrame) -> DataFrame:
    """Return each adjacent (``region``, ``neighbour``) pair in both directions, with its ``shared_km``.

    Regions are adjacent if their edges intersect or one contains a vertex of the other. Holes are included, and
    there is no gap tolerance. ``shared_km`` is the deduplicated length of the shared boundary, or 0 if there is none.
    """
    outlines = materialize(outlines.select("region", "polygons"))
    edges = materialize(
        ring_edges(outline_rings(outlines))
        .select("region", *SEGMENT_COLUMNS)
        .distinct()
    )
    vertices = edges.select("region", "x1", "y1").toDF("owner", "longitude", "latitude")
    intersections = materialize(
        segment_intersection_join(edges, edges)
        .withColumnsRenamed({"region_a": "low", "region_b": "high"})
        .where(F.col("low") < F.col("high"))
    )
    contained = (
        RegionIndex(outlines).matches(vertices).where(F.col("owner") != F.col("region"))
    )
    adjacent_pairs = intersections.select(_PAIR_KEY).union(
        contained.select(F.least("owner", "region"), F.greatest("owner", "region"))
    )
    lengths = _piece_lengths(_shared_segments(intersections), vertices).union(
        adjacent_pairs.withColumn("km", F.lit(0.0))
    )
    directed_pairs = (
        F.struct(F.col(a).alias("region"), F.col(b).alias("neighbour"))
        for a, b in (_PAIR_KEY, _PAIR_KEY[::-1])
    )
    return (
        lengths.groupBy(_PAIR_KEY)
        .agg(F.sum("km").alias("shared_km"))
        .select(F.inline(F.array(*directed_pairs)), "shared_km")
    )
