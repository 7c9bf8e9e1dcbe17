"""Splitting snapped outlines into arcs: chains of edges with no interior junctions.

Every edge in a layer belongs to exactly one arc, regardless of how many rings share it. The faces on either side are
constant along an arc, so anything that depends only on them is computed once per arc instead of once per edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.operators.outlines import outline_rings, path_edges
from placegrid.operators.snap_rounding import PIXEL_DEGREES
from placegrid.runtime import prepare_lookup_table

MAX_ARC_EDGES = 64

_RING_KEY = ["layer", "shape_id", "part_no", "ring_no"]
_PIXEL_ROWS = round(180 / PIXEL_DEGREES) + 1


def _pixel_id(vertex: Column) -> Column:
    column, row = ((vertex[axis] / PIXEL_DEGREES).cast("long") for axis in "xy")
    return column * _PIXEL_ROWS + row


def _arc_starts(rings: DataFrame) -> DataFrame:
    """Return ``starts`` for each ring: the sorted indices of the edges that begin an arc.

    A pixel is a junction if rings pass through it with different neighbours, or if a ring starts, reverses direction
    or reaches a multiple of ``MAX_ARC_EDGES`` edges there. All rings are split at all junctions, so a shared border
    yields the same arcs in each ring.
    """
    path, edge_no = F.col("path"), F.col("edge_no")
    prev_pixel = _pixel_id(path[F.pmod(edge_no - 1, F.size(path) - 1)])
    next_pixel = _pixel_id(path[edge_no + 1])
    vertices = path_edges(rings).withColumns(
        {
            "pixel": _pixel_id(path[edge_no]),
            "low": F.least(prev_pixel, next_pixel),
            "high": F.greatest(prev_pixel, next_pixel),
        }
    )
    neighbours_differ = (F.min("low") != F.max("low")) | (
        F.min("high") != F.max("high")
    )
    is_forced_split = F.bool_or(
        (edge_no % MAX_ARC_EDGES == 0) | (F.col("low") == F.col("high"))
    )
    junctions = (
        vertices.groupBy("layer", "pixel")
        .agg((neighbours_differ | is_forced_split).alias("cuts"))
        .where("cuts")
        .drop("cuts")
    )
    return (
        vertices.join(prepare_lookup_table(junctions), ["layer", "pixel"], "semi")
        .groupBy(_RING_KEY)
        .agg(F.sort_array(F.collect_list("edge_no")).alias("starts"))
    )


def outline_arcs(snapped: DataFrame) -> DataFrame:
    """Return the ``layer`` and vertex ``path`` of each distinct arc in the output of ``snap_outlines``."""
    rings = outline_rings(snapped).withColumnRenamed("ring", "path")
    path, starts = F.col("path"), F.col("starts")

    def slice_arc(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(path) - 1)
        return F.slice(path, start + 1, end - start + 1)

    return (
        rings.hint("merge")
        .join(_arc_starts(rings), _RING_KEY)
        .select("layer", F.explode(F.transform(starts, slice_arc)).alias("arc"))
        .select("layer", F.least("arc", F.reverse("arc")).alias("path"))
        .distinct()
    )
