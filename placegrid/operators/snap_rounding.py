"""Snap rounding, so that outlines intersect only at shared vertices (Hobby, "Practical segment intersection", 1999).

Vertices and intersections are snapped to the pixel centres of a fine grid, and every edge is rerouted through each
such hot pixel that it intersects. Afterwards two edges of a layer are identical, share an endpoint, or are disjoint.
The pixel size is about 40 cm and a power of two, so every orientation test on the map is exact in floating point.

Spatial searches operate on short *paths* of consecutive edges. Most edges are only near their own ring, so
individual edges are compared only within the task that paired their paths, and only snap points are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.arrays import bind, collect_in_order
from placegrid.functions.plane import (
    Segment,
    envelope,
    ranges_overlap,
    same_vertex,
    segments_intersect,
    vertex,
)
from placegrid.functions.polygons import map_ordinates
from placegrid.operators.box_tree import BoxTree, Range, box_overlaps, build_box_tree
from placegrid.operators.outlines import outline_rings, path_edges
from placegrid.runtime import materialize, spread

PIXEL_DEGREES = 2.0**-18
EDGES_PER_STRETCH = 32


def _snap_to_pixel(degrees: Column) -> Column:
    return F.floor(degrees / PIXEL_DEGREES + 0.5) * PIXEL_DEGREES


def _extent(suffix: str = "") -> dict[str, Range]:
    names = {"x": "lon", "y": "lat"}
    return {
        axis: (F.col(f"min_{name}{suffix}"), F.col(f"max_{name}{suffix}"))
        for axis, name in names.items()
    }


def _extent_overlaps(extent: dict[str, Range], x: Range, y: Range) -> Column:
    return ranges_overlap(extent["x"], x) & ranges_overlap(extent["y"], y)


def _split_into_paths(ring: Column) -> Column:
    """Split a ring into contiguous paths, dropping zero-length edges. Return null if no edges remain."""

    def split_path(path: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(path) - 1, F.lit(EDGES_PER_STRETCH))
        return F.when(
            F.size(path) > 1,
            F.transform(
                starts, lambda start: F.slice(path, start, EDGES_PER_STRETCH + 1)
            ),
        )

    return bind(
        F.filter(
            ring, lambda point, i: (i == 0) | ~same_vertex(point, F.get(ring, i - 1))
        ),
        split_path,
    )


def _intersects_pixel(edge: Segment, x: Column, y: Column) -> Column:
    """Test whether an edge intersects a pixel. Only the south-west corner is inclusive, matching the rounding."""
    half_pixel = PIXEL_DEGREES / 2
    crosses_interior = F.abs(edge.turn_to(x, y)) < half_pixel * (
        F.abs(edge.x2 - edge.x1) + F.abs(edge.y2 - edge.y1)
    )
    touches_corner = edge.turn_to(x - half_pixel, y - half_pixel) == 0
    return (
        x.between(*edge.x_range())
        & y.between(*edge.y_range())
        & (crosses_interior | touches_corner)
    )


def _needs_vertex_at(edge: Segment, x: Column, y: Column) -> Column:
    return _intersects_pixel(edge, x, y) & ~edge.starts_at(x, y) & ~edge.ends_at(x, y)


def _candidate_edge_pairs(paths: DataFrame, tree: BoxTree) -> DataFrame:
    """Pair edges of the same layer whose bounding boxes intersect. The second edge's columns end in ``_b``."""
    edge = Segment.in_columns()
    other = Segment.in_columns("_b")
    other_extent = _extent("_b")
    probes = spread(paths, "path_id").toDF(
        *(name if name == "layer" else f"{name}_b" for name in paths.columns)
    )
    pairs = tree.candidates(probes, box_overlaps(**other_extent)).where(
        _extent_overlaps(_extent(), **other_extent)
    )
    candidate_edges = path_edges(pairs).where(
        _extent_overlaps(other_extent, edge.x_range(), edge.y_range())
    )
    boxes_intersect = ranges_overlap(edge.x_range(), other.x_range()) & ranges_overlap(
        edge.y_range(), other.y_range()
    )
    return path_edges(candidate_edges, "_b").where(boxes_intersect)


def _find_snap_points(paths: DataFrame) -> DataFrame:
    """Return the snap points (``bends``) per ``path_id``: hot pixels its edges intersect between their endpoints."""
    edge = Segment.in_columns()
    other = Segment.in_columns("_b")
    x = F.col("x")
    y = F.col("y")
    tree = build_box_tree(paths, _extent(), keys=["layer"])

    def to_snap_point(x: Column, y: Column) -> Column:
        projection = (x - edge.x1) * (edge.x2 - edge.x1) + (y - edge.y1) * (
            edge.y2 - edge.y1
        )
        return F.struct(
            "edge_no", projection.alias("along"), vertex(x, y).alias("vertex")
        ).alias("bend")

    start_side = other.turn_to(edge.x1, edge.y1)
    end_side = other.turn_to(edge.x2, edge.y2)
    crosses = (start_side > 0) & (end_side < 0) & segments_intersect(edge, other)
    passes_vertex = _needs_vertex_at(edge, other.x1, other.y1)
    intersections = materialize(
        _candidate_edge_pairs(paths, tree)
        .where(crosses | passes_vertex)
        .select("layer", "path_id", "edge_no", *edge, *other)
    )
    ordinates = (
        _snap_to_pixel(
            start + (end - start) * start_side / (start_side - end_side)
        ).alias(axis)
        for axis, start, end in (("x", edge.x1, edge.x2), ("y", edge.y1, edge.y2))
    )
    crossings = spread(
        intersections.where(crosses).select("layer", *ordinates).distinct(), "x", "y"
    )
    candidates = tree.candidates(crossings, box_overlaps((x, x), (y, y))).where(
        _extent_overlaps(_extent(), (x, x), (y, y))
    )
    crossing_snaps = (
        path_edges(candidates)
        .where(_needs_vertex_at(edge, x, y))
        .select("path_id", to_snap_point(x, y))
    )
    vertex_snaps = intersections.where(passes_vertex).select(
        "path_id", to_snap_point(other.x1, other.y1)
    )
    return (
        crossing_snaps.union(vertex_snaps)
        .distinct()
        .groupBy("path_id")
        .agg(F.collect_list("bend").alias("bends"))
    )


def _insert_snap_points(path: Column, snap_points: Column) -> Column:
    def to_snap_point(start: Column, index: Column) -> Column:
        return F.struct(
            index.alias("edge_no"), F.lit(0.0).alias("along"), start.alias("vertex")
        )

    return F.sort_array(F.concat(F.transform(path, to_snap_point), snap_points))[
        "vertex"
    ]


def snap_outlines(outlines: DataFrame) -> DataFrame:
    """Snap-round outlines (``layer``, ``shape_id``, ``polygons``), adding vertices at intersections within a layer.

    A ring that collapses to a single pixel is dropped, as is any part whose shell collapses.
    """
    snapped = outlines.select(
        "layer",
        "shape_id",
        map_ordinates(F.col("polygons"), _snap_to_pixel).alias("polygons"),
    )
    indexed_paths = F.posexplode(_split_into_paths(F.col("ring"))).alias(
        "stretch_no", "path"
    )
    ring_paths = outline_rings(snapped).select("*", indexed_paths).drop("ring")
    ring_paths = materialize(ring_paths.withColumn("path_hash", F.xxhash64("path")))
    # Put the hash first so that the sort-merge join rarely has to compare vertex arrays while sorting.
    join_keys = ["path_hash", "layer", "path"]
    paths = materialize(
        ring_paths.select(join_keys)
        .distinct()
        .select(
            "*",
            F.monotonically_increasing_id().alias("path_id"),
            *envelope(F.col("path")),
        )
    )
    noded_paths = paths.hint("merge").join(_find_snap_points(paths), "path_id")
    noded_paths = noded_paths.select(
        *join_keys, _insert_snap_points(F.col("path"), F.col("bends")).alias("bent")
    )
    path = F.coalesce("bent", "path")
    return (
        ring_paths.join(noded_paths.hint("merge"), join_keys, "left")
        .withColumn("starts", F.slice(path, 1, F.size(path) - 1))
        .repartition("layer", "shape_id")
        .groupBy("layer", "shape_id", "part_no", "ring_no")
        .agg(F.flatten(collect_in_order(F.col("starts"), "stretch_no")).alias("ring"))
        .groupBy("layer", "shape_id", "part_no")
        .agg(
            collect_in_order(F.concat("ring", F.slice("ring", 1, 1)), "ring_no").alias(
                "part"
            ),
            F.min("ring_no").alias("first_ring"),
        )
        .where(F.col("first_ring") == 0)
        .groupBy("layer", "shape_id")
        .agg(collect_in_order(F.col("part"), "part_no").alias("polygons"))
    )
