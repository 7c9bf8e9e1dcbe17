"""Point-in-polygon joins.

Points have ``latitude`` and ``longitude``; those with invalid coordinates match no region. Outlines have
``polygons`` and a unique ``region`` of any sortable type. When a single region is needed the maximum is used, so
overlaps can be resolved with a struct whose first field is a priority. A region contains a point if the point is
inside one of its shells and outside all of that shell's holes. The methods differ in their point-in-ring test:

``winding``
    The winding number is nonzero. A rectangle includes its west and south edges, so a point on a shared border
    belongs to exactly one region. This is the default.
``crossing``
    A ray cast to the east crosses the ring an odd number of times (even-odd rule).
``angle_sum``
    The signed angles that the edges subtend at the point sum to a full turn or more.
``snapped``
    ``crossing`` after rounding vertices, and truncating points toward zero, to a hundredth of a degree.
``diagonal_ray``
    See ``placegrid.operators.diagonal_ray``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.plane import Segment
from placegrid.functions.polygons import map_ordinates, remove_holes
from placegrid.functions.sphere import COORDINATE_COLUMNS, valid_coordinates
from placegrid.operators.diagonal_ray import diagonal_ray_matches
from placegrid.operators.winding_grid import (
    cell_of,
    grid_level,
    outline_measures,
    containing_regions,
    ring_pieces,
    winding_number,
)
from placegrid.runtime import (
    prepare_lookup_table,
    materialize,
    check_reserved_columns,
    spread,
    task_count,
    with_column_once,
)

MAX_REGIONS_ON_ONE_GRID = 1024

_VERTICES_PER_TASK = 200_000
_WORKING_COLUMNS = ("grid_level", "cell", "pieces", "settled", "region")


def _identity(value: Column) -> Column:
    return value


def _crosses_east(edge: Segment, x: Column, y: Column) -> Column:
    return x < edge.x_at(y)


def _crosses_east_exact(edge: Segment, x: Column, y: Column) -> Column:
    """Division-free variant of ``_crosses_east`` that is exact for a point on an endpoint of the edge."""
    return F.signum(edge.turn_to(x, y)) == F.signum(edge.y2 - edge.y1)


@dataclass(frozen=True)
class _ContainmentMethod:
    """A containment method, defined as a predicate on winding numbers after transforming vertices and points."""

    encloses: Callable[[Column], Column]
    lies_east: Callable[[Segment, Column, Column], Column] = _crosses_east
    move_vertex: Callable[[Column], Column] = _identity
    move_point: Callable[[Column], Column] = _identity

    @cached_property
    def point(self) -> tuple[Column, Column]:
        """The transformed x and y coordinates of a row's point."""
        return self.move_point(F.col("longitude")), self.move_point(F.col("latitude"))

    @cached_property
    def cell(self) -> Column:
        """The grid cell of a row's point at its ``grid_level``, or null if the coordinates are invalid."""
        return F.when(valid_coordinates(), cell_of(*self.point, F.col("grid_level")))

    @cached_property
    def holders(self) -> Column:
        """The regions in a row's ``pieces`` that contain its point."""
        x, y = self.point

        def ring_contains(piece: Column) -> Column:
            return self.encloses(
                winding_number(piece, y, lambda edge: self.lies_east(edge, x, y))
            )

        return containing_regions(F.col("pieces"), ring_contains)

    @cached_property
    def cell_contents(self) -> dict[str, Column]:
        """A cell's ``pieces`` if any edge intersects it, otherwise its precomputed containing regions (``settled``)."""
        pieces = F.col("pieces")
        has_edges = F.exists(pieces, lambda piece: F.size(piece["edges"]) > 0)
        covering_regions = containing_regions(
            pieces, lambda piece: self.encloses(piece["beyond"])
        )
        return {
            "pieces": F.when(has_edges, pieces),
            "settled": F.when(~has_edges, covering_regions),
        }


_GRID_METHODS = {
    "winding": _ContainmentMethod(lambda winding: winding != 0),
    "crossing": _ContainmentMethod(lambda winding: winding % 2 != 0),
    # Angle differences cancel around a closed ring, except for a full turn at each edge that passes due west of
    # the point. Negating both coordinates makes those eastward crossings, so no angles need to be computed.
    "angle_sum": _ContainmentMethod(
        lambda winding: winding != 0, _crosses_east_exact, F.negative, F.negative
    ),
    # Dividing by a power of two is exact in floating point and scales the integers back into the valid degree range.
    "snapped": _ContainmentMethod(
        lambda winding: winding % 2 != 0,
        move_vertex=lambda degrees: F.floor(degrees * 100 + 0.5) / 128,
        move_point=lambda degrees: (degrees * 100).try_cast("long") / 128,
    ),
}
INDEXED_METHODS = tuple(_GRID_METHODS)
METHODS = (*INDEXED_METHODS, "diagonal_ray")


class RegionIndex:
    """A reusable grid index over region outlines for point-in-polygon lookups.

    Small region sets, such as countries, share one grid with one row per cell, so a lookup takes a single join.
    Large sets, such as towns, get one row per region and cell, at a grid level suited to each region's size. Either
    table is broadcast if its measured size is small enough, which avoids shuffling the points.
    """

    def __init__(self, outlines: DataFrame, method: str = "winding") -> None:
        if method not in _GRID_METHODS:
            raise ValueError(
                f"Unknown containment method {method!r}; use one of {', '.join(_GRID_METHODS)}."
            )
        self._method = _GRID_METHODS[method]
        if self._method.move_vertex is not _identity:
            outlines = outlines.withColumn(
                "polygons", map_ordinates(F.col("polygons"), self._method.move_vertex)
            )

        outlines_with_stats = materialize(
            outlines.select("region", "polygons", *outline_measures())
        )
        # Use only even levels, because each level costs one lookup per point.
        region_level = grid_level(F.col).bitwiseAND(-2)
        summary = outlines_with_stats.agg(
            F.count("*").alias("regions"),
            F.coalesce(F.sum("vertices"), F.lit(0)).alias("vertices"),
            grid_level(F.sum).alias("shared_level"),
            F.collect_set(region_level).alias("own_levels"),
        ).first()
        self._shared = summary.regions <= MAX_REGIONS_ON_ONE_GRID
        self._levels = (
            [summary.shared_level] if self._shared else sorted(summary.own_levels)
        )

        num_partitions = task_count(
            outlines.sparkSession, summary.vertices, _VERTICES_PER_TASK
        )
        level, group_keys = (
            (F.lit(summary.shared_level), ["cell"])
            if self._shared
            else (region_level, ["cell", "region"])
        )
        pieces = ring_pieces(
            outlines_with_stats.withColumn("level", level), num_partitions
        ).repartition(num_partitions, *group_keys)
        grid = pieces.groupBy(group_keys).agg(
            F.sort_array(F.collect_list("piece")).alias("pieces")
        )
        self._grid = prepare_lookup_table(
            grid.withColumns(self._method.cell_contents) if self._shared else grid
        )

    def matches(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing ``region``."""
        joined, matching_regions = self._on_grid(
            points.where(valid_coordinates()), "inner"
        )
        return joined.select(
            *points.columns, F.explode(matching_regions).alias("region")
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the maximum ``region`` that contains each point, or null if there is none."""
        return self._with_answer(points, "region", F.array_max, F.max("region"))

    def with_regions(self, points: DataFrame) -> DataFrame:
        """Add all ``regions`` that contain each point, sorted ascending; empty or null if there are none.

        Intended for layers with few overlapping regions. Use ``matches`` otherwise.
        """
        return self._with_answer(
            points, "regions", _identity, F.sort_array(F.collect_list("region"))
        )

    def _on_grid(self, points: DataFrame, how: str) -> tuple[DataFrame, Column]:
        """Return the points joined to their grid cells and an expression for the regions that contain each point."""
        check_reserved_columns(points, *_WORKING_COLUMNS)
        if self._shared:
            level = F.lit(self._levels[0])
            matching_regions = F.coalesce("settled", self._method.holders)
        else:
            level = F.explode(F.lit(self._levels).cast("array<int>"))
            matching_regions = self._method.holders
        points_with_cells = points.withColumn("grid_level", level).withColumn(
            "cell", self._method.cell
        )
        return points_with_cells.join(self._grid, "cell", how), matching_regions

    def _with_answer(
        self,
        points: DataFrame,
        output_column: str,
        array_fn: Callable[[Column], Column],
        agg_expr: Column,
    ) -> DataFrame:
        check_reserved_columns(points, output_column)
        if self._shared:
            joined, matching_regions = self._on_grid(points, "left")
            return with_column_once(
                joined, output_column, array_fn(matching_regions)
            ).select(*points.columns, output_column)
        region_lookup = (
            self.matches(distinct_spots(points))
            .groupBy(COORDINATE_COLUMNS)
            .agg(agg_expr.alias(output_column))
        )
        return points.join(
            prepare_lookup_table(region_lookup), COORDINATE_COLUMNS, "left"
        ).select(*points.columns, output_column)


def distinct_spots(points: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates, so that co-located points are tested only once."""
    return spread(
        points.where(valid_coordinates()).select(COORDINATE_COLUMNS).distinct(),
        *COORDINATE_COLUMNS,
    )


def with_hole_rule(outlines: DataFrame, holes: str) -> DataFrame:
    """Exclude polygon holes from their regions (``subtract``) or treat them as interior (``fill``)."""
    if holes not in ("subtract", "fill"):
        raise ValueError(f"Unknown rule for holes {holes!r}; use subtract or fill.")
    return (
        outlines
        if holes == "subtract"
        else outlines.withColumn("polygons", remove_holes(F.col("polygons")))
    )


def containment_join(
    points: DataFrame,
    outlines: DataFrame,
    method: str = "winding",
    holes: str = "subtract",
    how: str = "inner",
) -> DataFrame:
    """Join points to the regions that contain them. Duplicate points are preserved.

    ``inner`` and ``left`` add ``region``; ``semi`` keeps the points inside any region and ``anti`` keeps the rest.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unknown join type {how!r}; use inner, left, semi or anti.")
    outlines = with_hole_rule(outlines, holes)
    if method == "diagonal_ray":
        matches = diagonal_ray_matches(distinct_spots(points), outlines)
    elif how == "inner":
        return RegionIndex(outlines, method).matches(points)
    else:
        matches = RegionIndex(outlines, method).matches(distinct_spots(points))
    extra_columns = ["region"] if how in ("inner", "left") else []
    return points.join(prepare_lookup_table(matches), COORDINATE_COLUMNS, how).select(
        *points.columns, *extra_columns
    )
