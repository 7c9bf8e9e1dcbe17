"""Repair each layer of outlines into a clean polygon coverage: simple rings, no overlaps and no slivers.

The outlines are snap-rounded into a planar graph, which is split into arcs. Each side of an arc is assigned an
owner using the same rule as point lookups: the covering shape with the highest id. Arcs with the same owner on both
sides are dropped, and the remaining half-edges are linked into each owner's new rings.

A *half-edge* is a directed arc with its ``owner`` on the left and its ``neighbour`` on the right; either is null
where no shape covers the area. Its id, ``side``, is twice the ``arc_id``, plus one if it reverses the arc's path.
Its only geometry is its ``start`` and ``end``, each with the angle of the arc at that endpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.arrays import bind, collect_in_order
from placegrid.functions.plane import Segment, envelope, signed_area
from placegrid.functions.polygons import all_vertices
from placegrid.operators.arcs import outline_arcs
from placegrid.operators.box_tree import box_overlaps, build_box_tree
from placegrid.operators.components import connected_components
from placegrid.operators.containment import RegionIndex
from placegrid.operators.outlines import outline_rings, path_edges
from placegrid.operators.plane_joins import bbox_join
from placegrid.operators.snap_rounding import snap_outlines
from placegrid.runtime import (
    prepare_lookup_table,
    materialize,
    delete_intermediates,
    materialize_as_parquet,
)

MAX_VERTICES_WITHOUT_INDEX = 1024

_SIDE_COLUMNS = ("layer", "side", "owner", "neighbour", "start", "end")


def _first_edge(path: Column) -> Segment:
    return Segment(path[0]["x"], path[0]["y"], path[1]["x"], path[1]["y"])


def _midpoint(edge: Segment) -> dict[str, Column]:
    return {"longitude": (edge.x1 + edge.x2) / 2, "latitude": (edge.y1 + edge.y2) / 2}


def _covering_shapes_direct(probes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Find the shapes covering the ``left`` and ``right`` of each probe point by testing all candidate shape edges."""
    edge = Segment.in_columns()
    x = F.col("longitude")
    y = F.col("latitude")
    axes = {
        "x": (F.col("min_lon"), F.col("max_lon")),
        "y": (F.col("min_lat"), F.col("max_lat")),
    }
    boxes = outlines.select(
        "layer", "shape_id", *envelope(all_vertices(F.col("polygons")))
    )
    candidates = (
        build_box_tree(boxes, axes, keys=["layer"])
        .candidates(probes, box_overlaps((x, x), (y, y)))
        .where(x.between(*axes["x"]) & y.between(*axes["y"]))
        .join(outlines.hint("merge"), ["layer", "shape_id"])
    )
    y_direction = F.signum(edge.y2 - edge.y1)
    turn = F.signum(edge.turn_to(x, y))
    crossings = {
        "left": ((edge.y1 >= y) != (edge.y2 >= y)) & (turn == -y_direction),
        "right": ((edge.y1 <= y) != (edge.y2 <= y)) & (turn == y_direction),
    }
    # A part covers the location if its last ring with a nonzero winding number is the shell.
    return (
        path_edges(outline_rings(candidates).withColumnRenamed("ring", "path"))
        .where(crossings["left"] | crossings["right"])
        .groupBy("arc_id", "shape_id", "part_no", "ring_no")
        .agg(
            *(
                F.sum(F.when(crosses_ray, y_direction)).alias(side)
                for side, crosses_ray in crossings.items()
            )
        )
        .groupBy("arc_id", "shape_id", "part_no")
        .agg(
            *(
                F.max(F.when(F.col(side) != 0, F.col("ring_no"))).alias(side)
                for side in crossings
            )
        )
        .select(
            "arc_id",
            *(
                F.when(F.col(side) == 0, F.col("shape_id")).alias(side)
                for side in crossings
            ),
        )
    )


def _covering_shapes_indexed(probes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Indexed equivalent of ``_covering_shapes_direct``, for shapes with enough edges to justify an index."""
    regions = outlines.withColumn("region", F.struct("layer", "shape_id"))

    def find_covering_shapes(method: str, side: str) -> DataFrame:
        matches = (
            RegionIndex(regions, method)
            .matches(probes)
            .where(F.col("region.layer") == F.col("layer"))
        )
        return matches.select("arc_id", F.col("region.shape_id").alias(side))

    # A point exactly on an edge resolves to the west or south with one method, and to the east or north with the other.
    return find_covering_shapes("angle_sum", "left").unionByName(
        find_covering_shapes("winding", "right"), allowMissingColumns=True
    )


def _arcs_with_probe_points(snapped: DataFrame) -> DataFrame:
    """Return arcs with an ``arc_id`` and a probe point: the midpoint of an edge directed north or due west."""
    path = F.col("path")
    edge = _first_edge(path)
    runs_north_or_west = (edge.y1 < edge.y2) | (
        (edge.y1 == edge.y2) & (edge.x1 > edge.x2)
    )
    oriented_path = F.when(runs_north_or_west, path).otherwise(F.reverse(path))
    return materialize(
        outline_arcs(snapped)
        .withColumns({"arc_id": F.monotonically_increasing_id(), **_midpoint(edge)})
        .withColumn("path", oriented_path)
    )


def _boundary_half_edges(arcs: DataFrame, snapped: DataFrame) -> DataFrame:
    """Return both half-edges of every arc whose left and right owners differ."""
    probes = arcs.drop("path")
    is_small = F.size(all_vertices(F.col("polygons"))) <= MAX_VERTICES_WITHOUT_INDEX
    matches = _covering_shapes_direct(probes, snapped.where(is_small)).union(
        _covering_shapes_indexed(probes, snapped.where(~is_small))
    )
    owners = matches.groupBy("arc_id").agg(
        F.max("left").alias("left"), F.max("right").alias("right")
    )

    def build_endpoint(position: int, adjacent_position: int) -> Column:
        vertex = F.element_at("path", position)
        adjacent = F.element_at("path", adjacent_position)
        angle = F.atan2(adjacent["y"] - vertex["y"], adjacent["x"] - vertex["x"])
        return F.struct(
            vertex["x"].alias("x"), vertex["y"].alias("y"), angle.alias("angle")
        )

    def build_half_edge(direction_bit: int, *columns: str) -> Column:
        fields = (
            F.col(name).alias(field)
            for name, field in zip(columns, ("owner", "neighbour", "start", "end"))
        )
        return F.struct((F.col("arc_id") * 2 + direction_bit).alias("side"), *fields)

    half_edges = F.array(
        build_half_edge(0, "left", "right", "first", "last"),
        build_half_edge(1, "right", "left", "last", "first"),
    )
    return (
        arcs.select(
            "layer",
            "arc_id",
            build_endpoint(1, 2).alias("first"),
            build_endpoint(-1, -2).alias("last"),
        )
        .join(owners.hint("merge"), "arc_id")
        .where(~F.col("left").eqNullSafe(F.col("right")))
        .select("layer", F.inline(half_edges))
    )


def _with_paths(half_edges: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add each half-edge's vertex ``path``, ordered in the direction of the half-edge."""
    return (
        half_edges.withColumn("arc_id", F.shiftright("side", 1))
        .join(arcs.select("arc_id", "path").hint("merge"), "arc_id")
        .withColumn(
            "path",
            F.when(F.col("side") % 2 == 0, F.col("path")).otherwise(F.reverse("path")),
        )
    )


def _trace_cycles(
    half_edges: DataFrame, partition_cols: Sequence[str], turn_left: bool
) -> DataFrame:
    """Link each half-edge to its ``next_side`` within ``partition_cols`` and label the resulting ``cycle``.

    At a junction, taking the sharpest left turn follows the boundary of a single face.
    """
    endpoints = F.array(
        *(
            F.col(name).withField("arrives", F.lit(name == "end"))
            for name in ("start", "end")
        )
    )
    vertex_window = Window.partitionBy(*partition_cols, "x", "y").orderBy(
        F.desc("angle") if turn_left else F.asc("angle")
    )
    linked = materialize(
        half_edges.select("*", F.inline(endpoints))
        .withColumn(
            "next_side",
            F.coalesce(
                F.lead("side").over(vertex_window), F.first("side").over(vertex_window)
            ),
        )
        .where("arrives")
        .select(*_SIDE_COLUMNS, "next_side")
    )
    cycles = connected_components(
        linked.select(F.col("side").alias("a"), F.col("next_side").alias("b"))
    )
    return materialize_as_parquet(linked.join(cycles.toDF("side", "cycle"), "side"))


def _find_slivers(edges: DataFrame, max_width: Column) -> DataFrame:
    """Return the cycles of faces, including gaps, that have no holes and a mean width below ``max_width``."""
    edge = Segment.in_columns()
    cycles = materialize(
        edges.groupBy("layer", "owner", "cycle").agg(
            F.sum((edge.x1 + edge.x2) * (edge.y2 - edge.y1) / 2).alias("area"),
            F.sum(edge.length()).alias("perimeter"),
            F.min("x1").alias("min_lon"),
            F.max("x1").alias("max_lon"),
            F.min("y1").alias("min_lat"),
            F.max("y1").alias("max_lat"),
        )
    )
    thin_faces = cycles.where(
        (F.col("area") > 0) & (2 * F.col("area") < max_width * F.col("perimeter"))
    )
    holes = cycles.where(F.col("area") < 0).select(
        F.struct("layer", "owner").alias("hole_in"),
        F.col("min_lon").alias("longitude"),
        F.col("min_lat").alias("latitude"),
    )
    hole_matches = bbox_join(holes, thin_faces).where(
        F.col("hole_in") == F.struct("layer", "owner")
    )
    return thin_faces.select("cycle").join(
        hole_matches.select("cycle"), "cycle", "anti"
    )


def _merge_slivers(
    half_edges: DataFrame, arcs: DataFrame, max_width: Column
) -> DataFrame:
    """Merge each sliver into the non-sliver neighbour with the longest shared border."""
    slivers = prepare_lookup_table(
        _find_slivers(path_edges(_with_paths(half_edges, arcs)), max_width)
    )
    opposite = half_edges.select(
        F.col("side").bitwiseXOR(1).alias("side"),
        F.col("cycle").alias("opposite_cycle"),
    )
    paired = materialize(half_edges.join(opposite, "side"))
    sliver_borders = (
        paired.join(slivers, "cycle", "semi")
        .join(slivers.toDF("opposite_cycle"), "opposite_cycle", "anti")
        .where(F.col("neighbour").isNotNull())
    )
    merge_targets = prepare_lookup_table(
        path_edges(_with_paths(sliver_borders, arcs))
        .groupBy("cycle", "neighbour")
        .agg(
            F.sum(Segment.in_columns().length().cast("decimal(18,12)")).alias("shared")
        )
        .groupBy("cycle")
        .agg(F.max_by("neighbour", F.struct("shared", "neighbour")).alias("heir"))
    )
    return (
        paired.join(merge_targets, "cycle", "left")
        .join(
            merge_targets.toDF("opposite_cycle", "opposite_heir"),
            "opposite_cycle",
            "left",
        )
        .withColumns(
            {
                "owner": F.coalesce("heir", "owner"),
                "neighbour": F.coalesce("opposite_heir", "neighbour"),
            }
        )
        .where(
            F.col("owner").isNotNull() & ~F.col("owner").eqNullSafe(F.col("neighbour"))
        )
        .select(*_SIDE_COLUMNS)
    )


def _assemble_ring(steps: Column) -> Column:
    """Build a closed ring from a cycle's ``steps`` (sorted by ``side``), starting at its smallest vertex.

    The traversal order is computed by pointer doubling over the predecessor links.
    """

    def double_pointers(acc: Column, _: Column) -> Column:
        def follow_pointers(positions: Column) -> Column:
            return F.transform(positions, lambda i: acc["back"][i])

        order = F.concat(acc["order"], follow_pointers(acc["order"]))
        return F.struct(
            order.alias("order"), follow_pointers(acc["back"]).alias("back")
        )

    def rotate_and_close(vertices: Column) -> Column:
        start = F.array_position(vertices, F.array_min(vertices)).cast("int")
        return F.concat(
            F.slice(vertices, start, F.size(vertices)), F.slice(vertices, 1, start)
        )

    predecessors = F.sort_array(
        F.transform(steps, lambda step, i: F.struct(step["next_side"], i.alias("at")))
    )["at"]
    iterations = F.sequence(F.lit(0), F.floor(F.log2(F.size(steps))).cast("int"))
    traversal = F.aggregate(
        iterations,
        F.struct(F.array(F.lit(0)).alias("order"), predecessors.alias("back")),
        double_pointers,
    )["order"]
    ordered_paths = F.transform(
        F.reverse(F.slice(traversal, 1, F.size(steps))), lambda i: steps[i]["vertices"]
    )
    return bind(F.flatten(ordered_paths), rotate_and_close)


def _assemble_polygons(half_edges: DataFrame, arcs: DataFrame) -> DataFrame:
    """Assemble traced half-edges into polygons, assigning each hole to its owner's smallest enclosing shell."""
    step = F.struct(
        "next_side", F.slice("path", 1, F.size("path") - 1).alias("vertices")
    )
    rings = materialize(
        _with_paths(half_edges, arcs)
        .groupBy("layer", "owner", "cycle")
        .agg(bind(collect_in_order(step, "side"), _assemble_ring).alias("ring"))
        .withColumn("area", signed_area(F.col("ring")))
    )
    holes = rings.where(F.col("area") < 0)
    owners_with_holes = prepare_lookup_table(holes.select("layer", "owner").distinct())
    shells = rings.where(F.col("area") > 0).join(
        owners_with_holes, ["layer", "owner"], "semi"
    )
    probes = holes.withColumns(_midpoint(_first_edge(F.col("ring")))).drop("ring")
    shell = F.struct("area", "cycle", "layer", "owner").alias("region")
    parent_shells = (
        RegionIndex(shells.select(shell, F.array(F.array("ring")).alias("polygons")))
        .matches(probes)
        .where(
            (F.col("region.layer") == F.col("layer"))
            & (F.col("region.owner") == F.col("owner"))
        )
        .groupBy("cycle")
        .agg(F.min("region")["cycle"].alias("home"))
    )
    return (
        rings.join(parent_shells, "cycle", "left")
        .groupBy("layer", F.col("owner").alias("shape_id"), F.coalesce("home", "cycle"))
        .agg(collect_in_order(F.col("ring"), F.col("area") < 0).alias("part"))
        .groupBy("layer", "shape_id")
        .agg(collect_in_order(F.col("part")).alias("polygons"))
    )


def clean_coverage(outlines: DataFrame, sliver_width: Column) -> DataFrame:
    """Repair outlines (``layer``, ``shape_id``, ``polygons``) so that each point has at most one owner per layer.

    Overlaps resolve to the highest id, and shapes left empty are dropped. Faces and gaps thinner than
    ``sliver_width`` degrees, which may depend on ``layer``, are merged into a neighbour. Shells are oriented
    counter-clockwise and holes clockwise, and neighbours share their vertices exactly.
    """
    owner_key = ["layer", "owner"]
    snapped = materialize_as_parquet(snap_outlines(outlines))
    arcs = _arcs_with_probe_points(snapped)
    faces = _trace_cycles(
        _boundary_half_edges(arcs, snapped), owner_key, turn_left=True
    )
    boundaries = _trace_cycles(
        _merge_slivers(faces, arcs, sliver_width), owner_key, turn_left=True
    )
    # A face's boundary can touch itself. Retracing with right turns splits it into a shell and its holes.
    rings = _trace_cycles(boundaries, ["cycle"], turn_left=False)
    delete_intermediates(snapped, faces, boundaries)
    return _assemble_polygons(rings, arcs)
