"""Weighted range counting over rectangles of any size, without enumerating the matching points.

Points have ``latitude``, ``longitude`` and a ``weight``, one row per location. Rectangles are distinct rows with
inclusive ``south``, ``west``, ``north`` and ``east`` bounds. Only points with matching ``keys`` are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.kernels import weight_to_southwest
from placegrid.operators.box_tree import box_overlaps, box_range, build_box_tree
from placegrid.operators.ordering import sorted_slices
from placegrid.runtime import prepare_lookup_table, materialize, spread

MAX_POINTS_FOR_TREE = 2_000_000
ROWS_PER_SLAB = 500_000

_SLICE_SPAN = 2**33


def _sums_by_tree(
    rectangles: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    x, y = F.col("longitude"), F.col("latitude")
    south, west, north, east = map(F.col, ("south", "west", "north", "east"))
    (min_x, max_x), (min_y, max_y) = box_range("x"), box_range("y")
    return build_box_tree(
        points, {"x": (x, x), "y": (y, y)}, keys=keys, measures=["weight"]
    ).totals(
        spread(rectangles, *rectangles.columns),
        may_match=box_overlaps((west, east), (south, north)),
        all_match=(west <= min_x)
        & (max_x <= east)
        & (south <= min_y)
        & (max_y <= north),
        matches=x.between(west, east) & y.between(south, north),
    )


def _with_ranks_and_slabs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``x`` and ``y`` with unique ranks, and partition each axis into slabs of bounded size.

    Ties are broken by the other axis descending, so a row never dominates another that it ties with on one axis.
    """
    for axis, other_axis in ("xy", "yx"):
        slice_start = F.col("slice") * _SLICE_SPAN
        df = sorted_slices(df, [*keys, axis, F.desc(other_axis), "row_id"]).select(
            *df.columns,
            (slice_start + F.col("offset")).alias(f"{axis}_rank"),
            (slice_start + F.expr(f"offset div {ROWS_PER_SLAB}")).alias(f"{axis}_slab"),
        )
    return df.drop("x", "y")


def _dominance_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial sums (``total``) per ``row_id`` of the ``weight`` of all rows with smaller ``x`` and ``y``.

    Each dominated row is in the same x slab, otherwise the same y slab, otherwise a fully dominated cell of the
    slab grid. Each slab fits in one task, and the cells are aggregated with a 2D prefix sum.
    """
    ranked = _with_ranks_and_slabs(df, keys)

    def sum_within_slab(slab_col: str, x_col: str) -> DataFrame:
        slab_rows = ranked.select(
            *keys,
            slab_col,
            "row_id",
            F.col(x_col).alias("x"),
            F.col("y_rank").alias("y"),
            "weight",
        )
        return slab_rows.groupBy(*keys, slab_col).applyInArrow(
            weight_to_southwest, "row_id long, total long"
        )

    def prefix_sum(column: str, order_by: str, partition_by: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*keys, partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum(column).over(preceding_rows)

    cell_key = [*keys, "x_slab", "y_slab"]
    cell_weights = materialize(
        ranked.groupBy(cell_key).agg(F.sum("weight").alias("weight"))
    )
    grid = (
        cell_weights.groupBy(*keys)
        .agg(
            *(
                F.collect_set(slab_col).alias(slab_col)
                for slab_col in ("x_slab", "y_slab")
            )
        )
        .withColumn("x_slab", F.explode("x_slab"))
        .transform(spread, *keys, "x_slab")
        .withColumn("y_slab", F.explode("y_slab"))
        .join(cell_weights, cell_key, "left")
        .withColumn(
            "to_south", prefix_sum("weight", order_by="y_slab", partition_by="x_slab")
        )
        .select(
            *cell_key,
            prefix_sum("to_south", order_by="x_slab", partition_by="y_slab").alias(
                "total"
            ),
        )
    )
    full_cell_sums = ranked.join(
        prepare_lookup_table(grid.where(F.col("total") > 0)), cell_key
    ).select("row_id", "total")
    return (
        sum_within_slab("x_slab", "x_rank")
        .union(sum_within_slab("y_slab", "x_slab"))
        .union(full_cell_sums)
    )


def _sums_by_corners(
    rectangles: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each rectangle's weight by inclusion-exclusion over the dominance sums at its four corners."""

    def make_sort_key(coordinate_col: str, tie_breaker: int) -> Column:
        return F.struct(
            F.col(coordinate_col).alias("at"), F.lit(tie_breaker).alias("nudge")
        )

    west = make_sort_key("west", -1)
    east = make_sort_key("east", 1)
    south = make_sort_key("south", -1)
    north = make_sort_key("north", 1)
    corner_coords = [(west, south), (east, south), (east, north), (west, north)]
    corners = F.array(*(F.struct(x.alias("x"), y.alias("y")) for x, y in corner_coords))
    with_ids = materialize(
        rectangles.withColumn("rectangle", F.monotonically_increasing_id())
    )
    with_matching_keys = with_ids.join(
        prepare_lookup_table(points.select(*keys).distinct()), list(keys), "semi"
    )
    query_rows = with_matching_keys.select(
        *keys, "rectangle", F.posexplode(corners)
    ).select(
        *keys,
        (F.col("rectangle") * 4 + F.col("pos")).alias("row_id"),
        "col.*",
        F.lit(0).alias("weight"),
    )
    point_rows = points.select(
        *keys,
        F.lit(-1),
        make_sort_key("longitude", 0),
        make_sort_key("latitude", 0),
        "weight",
    )
    sums = (
        _dominance_sums(query_rows.union(point_rows), keys)
        .where(F.col("row_id") >= 0)
        .groupBy(F.expr("row_id div 4").alias("rectangle"))
        .agg(F.sum(F.expr("if(row_id % 2 = 0, total, -total)")).alias("weight"))
    )
    return (
        with_ids.join(sums, "rectangle", "left").fillna(0, ["weight"]).drop("rectangle")
    )


def sum_weights_in_rectangles(
    rectangles: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the total ``weight`` of the contained points to each rectangle.

    A tree search visits the points along a rectangle's boundary, about sqrt(n) of n points. If any key exceeds
    ``MAX_POINTS_FOR_TREE``, corners and points are sorted together instead, at a constant cost per rectangle.
    """
    points = materialize(points)
    max_points_per_key = (
        points.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    )
    return (
        _sums_by_tree if max_points_per_key <= MAX_POINTS_FOR_TREE else _sums_by_corners
    )(rectangles, points, keys)
