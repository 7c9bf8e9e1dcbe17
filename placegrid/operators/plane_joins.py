"""Planar spatial joins on longitude and latitude: point-in-box, segment intersection and point-to-edge distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.plane import Segment, distance_from_origin, segments_intersect
from placegrid.functions.sphere import METRES_PER_DEGREE, valid_coordinates
from placegrid.operators.box_tree import BoxTree, box_overlaps, build_box_tree
from placegrid.runtime import spread


def bbox_join(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to their containing boxes (``min_lon``, ``max_lon``, ``min_lat``, ``max_lat``, all inclusive)."""
    x, y = F.col("longitude"), F.col("latitude")
    bounds = {
        "x": (F.col("min_lon"), F.col("max_lon")),
        "y": (F.col("min_lat"), F.col("max_lat")),
    }
    candidates = build_box_tree(boxes, bounds).candidates(
        points.where(valid_coordinates()), box_overlaps((x, x), (y, y))
    )
    return candidates.where(x.between(*bounds["x"]) & y.between(*bounds["y"]))


def _build_segment_tree(
    segments: DataFrame, segment: Segment, keys: Sequence[str] = ()
) -> BoxTree:
    return build_box_tree(
        segments, {"x": segment.x_range(), "y": segment.y_range()}, keys=keys
    )


def _add_column_suffix(df: DataFrame, suffix: str, keys: Sequence[str]) -> DataFrame:
    return df.toDF(*(name if name in keys else name + suffix for name in df.columns))


def segment_intersection_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join segments (``x1``, ``y1``, ``x2``, ``y2``) with equal ``keys`` that cross, touch or overlap.

    Except for the join keys, columns from ``left`` get the suffix ``_a`` and columns from ``right`` get ``_b``.
    The spatial index is built on ``right``.
    """
    a = Segment.in_columns("_a")
    b = Segment.in_columns("_b")
    probes = _add_column_suffix(left, "_a", keys)
    tree = _build_segment_tree(_add_column_suffix(right, "_b", keys), b, keys)
    candidates = tree.candidates(
        spread(probes, *probes.columns), box_overlaps(a.x_range(), a.y_range())
    )
    return candidates.where(segments_intersect(a, b))


def edges_near(points: DataFrame, edges: DataFrame, radius_m: float) -> DataFrame:
    """Join points to the edges within ``radius_m``, adding ``distance_m``.

    Distances use an equirectangular projection centred on the point, which does not wrap at the antimeridian.
    """
    x = F.col("longitude")
    y = F.col("latitude")
    m_per_deg_lon = F.col("metres_per_degree_east")
    probes = points.where(valid_coordinates()).withColumn(
        "metres_per_degree_east", METRES_PER_DEGREE * F.cos(F.radians(y))
    )
    buffer_m = radius_m + 1e-3
    lon_range = (x - buffer_m / m_per_deg_lon, x + buffer_m / m_per_deg_lon)
    lat_delta = buffer_m / METRES_PER_DEGREE
    edge = Segment.in_columns()
    projected_edge = Segment(
        (edge.x1 - x) * m_per_deg_lon,
        (edge.y1 - y) * METRES_PER_DEGREE,
        (edge.x2 - x) * m_per_deg_lon,
        (edge.y2 - y) * METRES_PER_DEGREE,
    )
    return (
        _build_segment_tree(edges, edge)
        .candidates(probes, box_overlaps(lon_range, (y - lat_delta, y + lat_delta)))
        .withColumn("distance_m", distance_from_origin(projected_edge))
        .where(F.col("distance_m") <= radius_m)
        .drop("metres_per_degree_east")
    )
