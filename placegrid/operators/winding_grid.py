"""Grid index over rings, so that a point-in-polygon test needs only the few edges in the point's cell.

A ring's winding number around a point is the signed count of the edges crossed by an eastward ray. Each
cell stores the edges that intersect it, plus a single winding offset, ``beyond``, for all edges farther east.
Interior cells store no edges. This follows the lattice clipping of Nehab and Hoppe, "Random-access rendering of
general vector graphics" (2008). Edges are never split, so the result is bit-for-bit identical to testing
every edge.

A grid of level ``n`` has ``2**n`` cells per degree, which makes a coordinate's cell exact in floating point.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.arrays import sum_by
from placegrid.functions.plane import Segment, ring_segments
from placegrid.operators.outlines import outline_rings, ring_edges

CELLS_PER_VERTEX = 4

_RING_ROW_KEY = ("region", "part_no", "ring_no", "row")
_COARSEST_LEVEL, _FINEST_LEVEL = -8, 20
_CELLS_PER_AXIS = 2**29
_ROUNDING_MARGIN = 1e-9
_OUT_OF_BOUNDS_COORDINATE = 1e6


@cache
def outline_measures() -> tuple[Column, ...]:
    """Return the metrics that determine an outline's grid size: ``vertices``, covered ``area`` and edge ``length``."""

    def bounding_square_area(ring: Column) -> Column:
        return F.pow(
            F.greatest(
                *(F.array_max(ring[axis]) - F.array_min(ring[axis]) for axis in "xy")
            ),
            2,
        )

    def manhattan_length(ring: Column) -> Column:
        return sum_by(
            ring_segments(ring),
            lambda e: F.abs(e["x2"] - e["x1"]) + F.abs(e["y2"] - e["y1"]),
        )

    rings = F.flatten("polygons")
    return (
        F.size(F.flatten(rings)).alias("vertices"),
        sum_by(rings, bounding_square_area).alias("area"),
        sum_by(rings, manhattan_length).alias("length"),
    )


@cache
def grid_level(measure: Callable[[str], Column]) -> Column:
    """Return the finest level at which the cell count stays proportional to the vertex count, for any shape.

    ``measure`` is ``col`` for a per-outline level, or ``sum`` for a level shared by all outlines.
    """
    vertices, area, length = map(measure, ("vertices", "area", "length"))
    cell_budget = vertices * float(CELLS_PER_VERTEX)
    cell_size = F.greatest(
        F.sqrt(area / cell_budget), 2 * length / vertices, F.lit(2.0**-_FINEST_LEVEL)
    )
    return F.greatest(F.floor(-F.log2(cell_size)), F.lit(_COARSEST_LEVEL)).cast("int")


def _cell_key(level: Column, row: Column, column: Column) -> Column:
    return (level.cast("long") * _CELLS_PER_AXIS + row) * _CELLS_PER_AXIS + column


def cell_of(x: Column, y: Column, level: Column) -> Column:
    """Return the key of the cell that contains a point."""
    scale = F.pow(2.0, level)
    return _cell_key(level, F.floor(y * scale), F.floor(x * scale))


@cache
def _endpoint_rows() -> tuple[Column, Column]:
    return tuple(F.floor(F.col(name) * F.pow(2.0, "level")) for name in ("y1", "y2"))


@cache
def _passage() -> Column:
    """Describe how an edge traverses grid row ``row``: its ``first`` and ``last`` column, its signed crossing of
    the row's southern boundary (``rise``), and the columns of any endpoints that lie in the row.
    """
    edge = Segment.in_columns()
    scale = F.pow(2.0, "level")
    row = F.col("row")
    start_row, end_row = _endpoint_rows()
    south, north = edge.y_range()
    is_horizontal = edge.y1 == edge.y2
    lower_x = F.when(is_horizontal, edge.x1).otherwise(
        edge.x_at(F.greatest(south, row / scale))
    )
    upper_x = F.when(is_horizontal, edge.x2).otherwise(
        edge.x_at(F.least(north, (row + 1) / scale))
    )
    return F.struct(
        F.floor((F.least(lower_x, upper_x) - _ROUNDING_MARGIN) * scale).alias("first"),
        F.floor((F.greatest(lower_x, upper_x) + _ROUNDING_MARGIN) * scale).alias(
            "last"
        ),
        ((start_row < row).cast("int") - (end_row < row).cast("int")).alias("rise"),
        F.when(start_row == row, F.floor(edge.x1 * scale)).alias("start_column"),
        F.when(end_row == row, F.floor(edge.x2 * scale)).alias("end_column"),
    )


@cache
def _cell_edges() -> Column:
    """Return an edge of the cell in ``column``, plus a northward extension from any endpoint farther east in its row.

    ``beyond`` counts the eastern edges at the row's southern boundary. Farther north, that count changes only where
    they connect to an edge of this cell, and the extensions apply exactly those corrections.
    """
    edge = Segment.in_columns()
    far = F.lit(_OUT_OF_BOUNDS_COORDINATE)
    column = F.col("column")
    end_extension = F.when(
        F.col("passage.end_column") > column,
        Segment(far, edge.y2, far, far).as_struct(),
    )
    start_extension = F.when(
        F.col("passage.start_column") > column,
        Segment(far, far, far, edge.y1).as_struct(),
    )
    return F.array_compact(F.array(edge.as_struct(), end_extension, start_extension))


def _cells_with_edges(outlines: DataFrame, num_partitions: int) -> DataFrame:
    """Collect the ``edges`` per ring and intersected cell, summing the ``rise`` of those that extend no farther west."""
    is_westernmost = F.col("passage.first") == F.col("column")
    return (
        ring_edges(outline_rings(outlines.select("region", "level", "polygons")))
        .withColumn("row", F.explode(F.sequence(*_endpoint_rows())))
        .repartition(num_partitions, *_RING_ROW_KEY)
        .withColumn("passage", _passage())
        .withColumn("column", F.explode(F.sequence("passage.first", "passage.last")))
        .groupBy(*_RING_ROW_KEY, "level", "column")
        .agg(
            F.flatten(F.collect_list(_cell_edges())).alias("edges"),
            F.sum(F.when(is_westernmost, F.col("passage.rise")).otherwise(0)).alias(
                "rise"
            ),
        )
    )


@cache
def _piece_columns() -> tuple[Column, ...]:
    """Return the output columns for ``filled_column``, which is a boundary cell or an interior cell west of it."""
    has_edges = F.col("filled_column") == F.col("column")
    piece = F.struct(
        F.struct("region", "part_no").alias("part"),
        "ring_no",
        (F.col("to_west") - F.when(has_edges, F.col("rise")).otherwise(0))
        .cast("int")
        .alias("beyond"),
        F.when(has_edges, F.col("edges")).otherwise(F.array()).alias("edges"),
    )
    cell = _cell_key(F.col("level"), F.col("row"), F.col("filled_column"))
    return cell.alias("cell"), F.col("region"), piece.alias("piece")


def ring_pieces(outlines: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row of ``cell``, ``region`` and ``piece`` per ring and cell that it intersects or encloses.

    ``outlines`` requires ``region``, ``polygons`` and a grid ``level``. Pieces sort by region, part and ring. A running
    sum of ``rise`` from east to west gives the winding number of the edge-free cells between a row's boundary cells.
    """
    east_to_west = Window.partitionBy(*_RING_ROW_KEY).orderBy(F.desc("column"))
    fill_start = F.when(F.col("to_west") != 0, F.col("next_column") + 1).otherwise(
        F.col("column")
    )
    return (
        _cells_with_edges(outlines, num_partitions)
        .withColumns(
            {
                "to_west": F.sum("rise").over(east_to_west),
                "next_column": F.lead("column").over(east_to_west),
            }
        )
        .withColumn("filled_column", F.explode(F.sequence(fill_start, "column")))
        .select(*_piece_columns())
    )


def winding_number(
    piece: Column, y: Column, is_east_of_point: Callable[[Segment], Column]
) -> Column:
    """Return the winding number of a piece's ring around a point at ordinate ``y`` in the piece's cell."""

    def signed_crossing(edge_struct: Column) -> Column:
        edge = Segment.in_struct(edge_struct)
        crosses_ray = ((edge.y1 <= y) != (edge.y2 <= y)) & is_east_of_point(edge)
        return F.when(
            crosses_ray, F.when(edge.y1 < edge.y2, 1).otherwise(-1)
        ).otherwise(0)

    return piece["beyond"] + sum_by(piece["edges"], signed_crossing, "int")


def containing_regions(
    pieces: Column, ring_contains: Callable[[Column], Column]
) -> Column:
    """Return the regions, in ascending order, where a shell contains the point and none of that shell's holes do."""

    def update_parts(parts: Column, piece: Column) -> Column:
        return (
            F.when(~ring_contains(piece), parts)
            .when(piece["ring_no"] == 0, F.concat(parts, F.array(piece["part"])))
            .otherwise(F.array_remove(parts, piece["part"]))
        )

    empty_parts = F.slice(pieces, 1, 0)["part"]
    return F.aggregate(
        pieces,
        empty_parts,
        update_parts,
        lambda parts: F.array_distinct(parts["region"]),
    )
