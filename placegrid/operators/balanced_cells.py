"""Spatial partitioning into quadtree cells with a bounded point count.

Cell capacity is a fixed fraction of all points, so fewer than ``capacity_divisor`` cells can exceed it at any
depth. The list of cells to split is therefore bounded regardless of data size and can be inlined in the query plan.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.grids import quad_cell
from placegrid.functions.sphere import valid_coordinates
from placegrid.runtime import materialize

CELL_COLUMNS = ("depth", "cell_x", "cell_y")
MAX_DEPTH = 24

_DEPTHS_PER_PASS = 8


def _cell_code_sql(depth: int) -> str:
    """Return a SQL expression that encodes a point's cell at ``depth`` as a single integer."""
    shift = MAX_DEPTH - depth
    return f"shiftleft(shiftright(finest_x, {shift}), {depth}) + shiftright(finest_y, {shift})"


def _in_cells(depth: int, codes: Collection[int]) -> Column:
    return F.expr(
        f"{_cell_code_sql(depth)} in ({', '.join(f'{code}L' for code in codes)})"
    )


def _find_over_capacity_cells(
    points: DataFrame, capacity: float
) -> dict[int, list[int]]:
    """Return over-capacity cell codes by depth. Each pass checks several depths within cells still over capacity."""
    over_capacity: dict[int, list[int]] = {}
    for start_depth in range(0, MAX_DEPTH, _DEPTHS_PER_PASS):
        depths = range(start_depth, start_depth + _DEPTHS_PER_PASS)
        cells_to_split = (
            points.groupBy(
                *(
                    F.expr(_cell_code_sql(depth)).alias(f"code_{depth}")
                    for depth in depths
                )
            )
            .count()
            .select(
                F.posexplode(F.array(*(f"code_{depth}" for depth in depths))).alias(
                    "step", "code"
                ),
                "count",
            )
            .groupBy("step", "code")
            .agg(F.sum("count").alias("load"))
            .where(F.col("load") > capacity)
        )
        for cell in cells_to_split.collect():
            over_capacity.setdefault(start_depth + cell.step, []).append(cell.code)
        if depths[-1] not in over_capacity:
            break
        points = points.where(_in_cells(depths[-1], over_capacity[depths[-1]]))
    return over_capacity


def _with_finest_cell(points: DataFrame) -> DataFrame:
    finest_x, finest_y = quad_cell(F.col("longitude"), F.col("latitude"), MAX_DEPTH)
    return points.where(valid_coordinates()).withColumns(
        {"finest_x": finest_x, "finest_y": finest_y}
    )


class BalancedCells:
    """The coarsest quadtree cells with at most ``max(min_capacity, node_count / capacity_divisor)`` nodes each.

    Each ``id`` is counted once. Cells at ``MAX_DEPTH`` are never split, even if they exceed the capacity.
    """

    def __init__(
        self, nodes: DataFrame, capacity_divisor: int = 500, min_capacity: int = 100
    ) -> None:
        self._finest = materialize(
            _with_finest_cell(nodes)
            .select("id", "finest_x", "finest_y")
            .distinct()
            .drop("id")
        )
        self.node_count = self._finest.count()
        over_capacity = _find_over_capacity_cells(
            self._finest, max(min_capacity, self.node_count / capacity_divisor)
        )
        self._depth = sum(
            (
                _in_cells(depth, codes).cast("int")
                for depth, codes in over_capacity.items()
            ),
            F.lit(0),
        )

    def place(self, points: DataFrame) -> DataFrame:
        """Add each point's cell as ``depth``, ``cell_x`` and ``cell_y``, dropping points with invalid coordinates."""
        return self._coarsen(_with_finest_cell(points))

    def loads(self) -> DataFrame:
        """Return the ``node_count`` of each non-empty cell."""
        return (
            self._coarsen(self._finest)
            .groupBy(*CELL_COLUMNS)
            .agg(F.count("*").alias("node_count"))
        )

    def _coarsen(self, points: DataFrame) -> DataFrame:
        cell_columns = {
            f"cell_{axis}": F.expr(
                f"int(shiftright(finest_{axis}, {MAX_DEPTH} - depth))"
            )
            for axis in "xy"
        }
        return (
            points.withColumn("depth", self._depth)
            .withColumns(cell_columns)
            .drop("finest_x", "finest_y")
        )
