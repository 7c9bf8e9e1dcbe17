"""Validate outline geometry and compute spatial relationships between two outline layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.plane import (
    Segment,
    envelope,
    ranges_overlap,
    same_segment,
    same_vertex,
    segments_intersect,
    signed_area,
)
from placegrid.operators.containment import RegionIndex
from placegrid.operators.outlines import outline_rings, path_edges, ring_edges
from placegrid.operators.plane_joins import segment_intersection_join
from placegrid.runtime import prepare_lookup_table, materialize

RING_KEY = ("layer", "shape_id", "part_no", "ring_no")
EDGES_PER_STRETCH = 32
# Up to this size, a ring's chunk count does not exceed the edges per chunk. Above it, an index prunes more pairs.
MAX_EDGES_PAIRED_LOCALLY = EDGES_PER_STRETCH**2


def find_intersecting_edges(edges: DataFrame) -> DataFrame:
    """Return intersecting edge pairs from different shapes in the same ``layer``, flagging ``identical`` edges."""
    edges = materialize(edges)
    return (
        segment_intersection_join(edges, edges, ["layer"])
        .where(F.col("shape_id_a") < F.col("shape_id_b"))
        .withColumn(
            "identical",
            same_segment(Segment.in_columns("_a"), Segment.in_columns("_b")),
        )
    )


def _drop_consecutive_duplicates(ring: Column) -> Column:
    return F.filter(
        ring, lambda vertex, i: (i == 0) | ~same_vertex(vertex, F.get(ring, i - 1))
    )


def _local_edge_intersections(rings: DataFrame) -> DataFrame:
    """Pair each edge with the later edges it intersects in the same row's ``ring``, without a shuffle.

    The ring is split into chunks, and each edge is tested only against chunks whose bounding box overlaps its own.
    """
    a = Segment.in_columns("_a")
    b = Segment.in_columns("_b")
    chunk_start = F.col("first_edge")
    chunks = rings.select(
        *RING_KEY,
        F.col("last_edge").alias("last_edge_a"),
        F.col("ring").alias("path_a"),
        F.explode(F.sequence(F.lit(0), "last_edge", F.lit(EDGES_PER_STRETCH))).alias(
            "first_edge"
        ),
    ).withColumn("path_b", F.slice("path_a", chunk_start + 1, EDGES_PER_STRETCH + 1))
    candidates = path_edges(chunks.select("*", *envelope(F.col("path_b"))), "_a").where(
        (F.col("edge_no_a") < chunk_start + EDGES_PER_STRETCH)
        & ranges_overlap(a.x_range(), (F.col("min_lon"), F.col("max_lon")))
        & ranges_overlap(a.y_range(), (F.col("min_lat"), F.col("max_lat")))
    )
    pairs = path_edges(candidates, "_b").withColumn(
        "edge_no_b", chunk_start + F.col("edge_no_b")
    )
    return pairs.where(
        (F.col("edge_no_a") < F.col("edge_no_b")) & segments_intersect(a, b)
    )


def _self_intersecting_rings(rings: DataFrame) -> DataFrame:
    """Return the keys of rings whose edges intersect anywhere but at the shared vertex of consecutive edges.

    Edges are shuffled only if their ring is too large for one task or its key is duplicated.
    """
    duplicate_keys = prepare_lookup_table(
        rings.groupBy(*RING_KEY).count().where(F.col("count") > 1)
    )
    rings = rings.select(*RING_KEY, "ring", (F.size("ring") - 2).alias("last_edge"))
    is_large = F.col("last_edge") >= MAX_EDGES_PAIRED_LOCALLY
    edges = ring_edges(
        rings.join(duplicate_keys, list(RING_KEY), "left")
        .where(is_large | (F.col("count") > 1))
        .drop("count")
    )
    a = Segment.in_columns("_a")
    b = Segment.in_columns("_b")
    index_diff = F.col("edge_no_b") - F.col("edge_no_a")
    is_consecutive = (index_diff == 1) | (index_diff == F.col("last_edge_a"))
    is_collinear = (a.turn_to(b.x1, b.y1) == 0) & (a.turn_to(b.x2, b.y2) == 0)
    is_reversed = (a.x2 - a.x1) * (b.x2 - b.x1) + (a.y2 - a.y1) * (b.y2 - b.y1) < 0
    is_invalid = (index_diff > 0) & (~is_consecutive | (is_collinear & is_reversed))
    local_pairs = _local_edge_intersections(
        rings.where(~is_large & (F.col("last_edge") > 0))
    ).where(is_invalid)
    joined_pairs = segment_intersection_join(edges, edges, RING_KEY).where(is_invalid)
    return (
        local_pairs.select(*RING_KEY).union(joined_pairs.select(*RING_KEY)).distinct()
    )


def ring_faults(outlines: DataFrame) -> DataFrame:
    """Report ``was_open``, ``zero_edges``, ``is_simple`` and ``clockwise`` (null unless simple) for each ring."""
    rings = materialize(
        outline_rings(outlines).select(
            *RING_KEY,
            F.col("open_rings")[F.col("part_no")][F.col("ring_no")].alias("was_open"),
            F.size("ring").alias("vertices"),
            _drop_consecutive_duplicates(F.col("ring")).alias("ring"),
        )
    )
    ring_metrics = rings.select(
        *RING_KEY,
        "was_open",
        (F.col("vertices") - F.size("ring")).alias("zero_edges"),
        (F.size("ring") > 3).alias("enough_edges"),
        signed_area(F.col("ring")).alias("area"),
    )
    is_simple = F.col("enough_edges") & F.col("tangled").isNull()
    return ring_metrics.join(
        _self_intersecting_rings(rings).withColumn("tangled", F.lit(True)),
        list(RING_KEY),
        "left",
    ).select(
        *RING_KEY,
        "was_open",
        "zero_edges",
        is_simple.alias("is_simple"),
        F.when(is_simple, F.col("area") < 0).alias("clockwise"),
    )


def outline_overlaps(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Return intersecting (``inner``, ``outer``) region pairs, and whether the inner region is ``wholly_inside``.

    Two outlines intersect if their edges do, or if one contains a vertex of the other. A ring that intersects no
    edge of the other outline is entirely inside or outside it, so only the first vertex of each ring is tested.
    """
    inner, outer = (
        materialize(layer.select("region", "polygons")) for layer in (inner, outer)
    )

    def get_first_vertices(outlines: DataFrame, region_alias: str) -> DataFrame:
        rings = outline_rings(
            outlines.withColumn("rings", F.size(F.flatten("polygons")))
        )
        start = F.col("ring")[0]
        return rings.select(
            F.col("region").alias(region_alias),
            "rings",
            start["y"].alias("latitude"),
            start["x"].alias("longitude"),
        )

    intersections = segment_intersection_join(
        *(ring_edges(outline_rings(layer)) for layer in (inner, outer))
    )
    outer_in_inner = RegionIndex(inner).matches(get_first_vertices(outer, "outer"))
    not_contained = intersections.select("region_a", "region_b").union(
        outer_in_inner.select("region", "outer")
    )
    inner_in_outer = (
        RegionIndex(outer)
        .matches(get_first_vertices(inner, "inner"))
        .withColumnRenamed("region", "outer")
    )
    only_contained_rings = F.count("rings") == F.count("*")
    return (
        inner_in_outer.select("inner", "outer", "rings")
        .unionByName(not_contained.toDF("inner", "outer"), allowMissingColumns=True)
        .groupBy("inner", "outer")
        .agg(
            (only_contained_rings & (F.count("*") == F.max("rings"))).alias(
                "wholly_inside"
            )
        )
    )
