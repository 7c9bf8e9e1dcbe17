"""Spatial search over a packed Hilbert R-tree, using joins with bounded fan-out.

Items are sorted along a Hilbert curve and packed into equal-sized leaves, which are grouped recursively to form the
upper levels (Kamel and Faloutsos, "On packing R-trees", 1993). Each level is a DataFrame of bounding boxes. A search
joins the probes to each level in turn and keeps the boxes that may contain a match.

Leaves are sized by item count rather than area, so dense areas and duplicate points just produce more leaves. Join
cost is therefore proportional to input size, and adaptive query execution can split skewed partitions. Each level
is broadcast if its measured size is small enough and shuffled otherwise; only the lowest levels are ever large.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.plane import ranges_overlap
from placegrid.operators.hilbert import with_hilbert_index
from placegrid.operators.ordering import sorted_slices
from placegrid.runtime import (
    with_join_hint,
    materialize,
    check_reserved_columns,
    row_bytes,
    with_column_once,
)

MAX_CHILDREN = 64

_TREE_COLUMNS_BYTES = 128

Range = tuple[Column, Column]


def box_range(axis: str) -> Range:
    """Return the min and max columns of the current bounding box along ``axis``."""
    return F.col(f"box_min_{axis}"), F.col(f"box_max_{axis}")


def box_overlaps(x: Range, y: Range) -> Column:
    """Return whether the current bounding box intersects the given rectangle."""
    return ranges_overlap(box_range("x"), x) & ranges_overlap(box_range("y"), y)


@dataclass(frozen=True)
class BoxTree:
    """An R-tree over a table of items, with levels ordered top-down. Probes only join items with equal ``keys``.

    Apart from the join keys, probes and items must not share column names.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    levels: tuple[DataFrame, ...]
    items: DataFrame

    def at_root(self, probes: DataFrame) -> DataFrame:
        """Return the initial search frontier, with every probe at the root."""
        check_reserved_columns(
            probes,
            *{*self.items.columns, *self.levels[0].columns}.difference(self.keys),
        )
        return with_column_once(probes, "parent", F.lit(0).cast("long"))

    def children(self, frontier: DataFrame, level: DataFrame) -> DataFrame:
        """Join each probe to the children of its current box."""
        return frontier.join(level, [*self.keys, "parent"]).drop("parent", "item_no")

    @staticmethod
    def enter(boxes: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Advance the probes to the boxes they were joined to, keeping ``columns``.

        The ``explode`` makes whole-stage codegen start a new method. A single method for all levels would be too
        large for the JVM to JIT-compile and would run many times slower.
        """
        return boxes.select(*columns, F.explode(F.array("box")).alias("parent"))

    def candidates(self, probes: DataFrame, may_match: Column) -> DataFrame:
        """Join each probe to the items in boxes that satisfy ``may_match``.

        Callers should filter the result by the exact predicate; Catalyst pushes it into the last join.
        """
        return self.children(self._descend(probes, may_match), self.items)

    def curve_neighbours(self, probes: DataFrame) -> DataFrame:
        """Join each probe to the items of the leaf that covers its Hilbert index, numbered by ``item_no``."""
        indexed_probes = with_hilbert_index(
            probes, F.col("longitude"), F.col("latitude")
        )
        in_curve_range = (F.col("curve_from") <= F.col("curve")) & (
            F.col("curve") < F.col("curve_until")
        )
        return (
            self._descend(indexed_probes, in_curve_range)
            .join(self.items, [*self.keys, "parent"])
            .drop("parent", "curve")
        )

    def _descend(self, probes: DataFrame, may_match: Column) -> DataFrame:
        frontier = self.at_root(probes)
        for level in self.levels:
            frontier = self.enter(
                self.children(frontier, level).where(may_match), probes.columns
            )
        return frontier

    def totals(
        self, probes: DataFrame, may_match: Column, all_match: Column, matches: Column
    ) -> DataFrame:
        """For each distinct probe, sum the measures over the items that satisfy ``matches``.

        Boxes that satisfy ``all_match`` use pre-aggregated sums, so only items near the search boundary are visited.
        """
        columns = [*probes.columns, *self.measures]
        partial_sums = [
            probes.withColumns({name: F.lit(0).cast("long") for name in self.measures})
        ]
        frontier = self.at_root(probes)
        for level in self.levels:
            boxes = self.children(frontier, level)
            partial_sums.append(boxes.where(all_match).select(columns))
            frontier = self.enter(boxes.where(may_match & ~all_match), probes.columns)
        partial_sums.append(
            self.children(frontier, self.items).where(matches).select(columns)
        )
        by_probe = functools.reduce(DataFrame.unionByName, partial_sums).groupBy(
            probes.columns
        )
        return by_probe.agg(*(F.sum(name).alias(name) for name in self.measures))


def _build_box_levels(
    items: DataFrame,
    keys: Sequence[str],
    axes: Mapping[str, Range],
    measures: Sequence[str],
    fanout: int,
    depth: int,
) -> DataFrame:
    """Build the bounding boxes for all levels; ``height`` 0 is the leaf level."""
    aggregations = {"box_items": (F.sum, F.lit(1)), "curve": (F.min, F.col("curve"))}
    aggregations |= {name: (F.sum, F.col(name)) for name in measures}
    for axis, (low, high) in axes.items():
        aggregations |= {
            f"box_min_{axis}": (F.min, low),
            f"box_max_{axis}": (F.max, high),
        }

    leaves = items.groupBy(*keys, "parent").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    ancestors = F.array(
        *(F.expr(f"parent div {fanout**height}") for height in range(depth))
    )
    boxes = (
        leaves.select("*", F.posexplode(ancestors).alias("height", "box"))
        .groupBy(*keys, "height", "box")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()))
        .withColumn(
            "parent",
            F.when(F.col("height") < depth - 1, F.expr(f"box div {fanout}")).otherwise(
                0
            ),
        )
    )
    sibling_window = Window.partitionBy(*keys, "height", "parent").orderBy("box")
    return boxes.withColumns(
        {
            "curve_from": F.when(
                F.row_number().over(sibling_window) > 1, F.col("curve")
            ).otherwise(0),
            "curve_until": F.lead("curve", default=2**62).over(sibling_window),
        }
    ).drop("curve")


def build_box_tree(
    items: DataFrame,
    axes: Mapping[str, Range],
    *,
    keys: Sequence[str] = (),
    measures: Sequence[str] = (),
    centre: tuple[Column, Column] | None = None,
    derived: Mapping[str, Column] | None = None,
) -> BoxTree:
    """Build an R-tree over ``items``, whose extent along each axis is given by ``axes``.

    ``measures`` are count columns for ``BoxTree.totals``. ``centre`` is the longitude and latitude to sort by;
    it defaults to the midpoint of axes ``x`` and ``y``. ``derived`` columns are added to the items after the sort
    to avoid shuffling them; they still count toward the broadcast threshold.
    """
    derived = dict(derived or {})
    centre = centre or tuple((axes[axis][0] + axes[axis][1]) / 2 for axis in "xy")
    # The hash breaks ties, so the sort can spread items with identical coordinates across partitions.
    sorted_items = sorted_slices(
        with_hilbert_index(items, *centre),
        [*keys, "curve", *centre, F.xxhash64(*items.columns)],
    )
    sorted_items = sorted_items.withColumns(derived)
    key_stats = sorted_items.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.sum(row_bytes(sorted_items)).alias("bytes"),
        F.max(row_bytes(items.select(*keys, *measures))).alias("key_bytes"),
        F.max("offset").alias("offset"),
        F.max("slice").alias("slice"),
    )
    stats = (
        key_stats.agg(
            F.count("*").alias("keys"),
            F.greatest(F.max("rows"), F.lit(1)).alias("largest_key"),
            F.sum("bytes").alias("bytes"),
            F.max("key_bytes").alias("key_bytes"),
            (F.max("offset") + 1).alias("stride"),
            (F.max("slice") + 1).alias("slices"),
        )
        .fillna(1)
        .first()
    )

    depth = max(1, math.ceil(math.log(stats.largest_key, MAX_CHILDREN)) - 1)
    fanout = max(MAX_CHILDREN // 4, math.ceil(stats.largest_key ** (1 / (depth + 1))))
    item_no = f"slice * {stats.stride} + offset"
    numbered_items = sorted_items.withColumns(
        {"item_no": F.expr(item_no), "parent": F.expr(f"({item_no}) div {fanout}")}
    )
    boxes = materialize(
        _build_box_levels(numbered_items, keys, axes, measures, fanout, depth)
    )

    def get_level(height: int) -> DataFrame:
        max_boxes = stats.slices * stats.stride / fanout ** (height + 1) + stats["keys"]
        level_boxes = boxes.where(F.col("height") == height).drop("height")
        return with_join_hint(
            level_boxes, max_boxes * (stats.key_bytes + _TREE_COLUMNS_BYTES)
        )

    return BoxTree(
        keys=tuple(keys),
        measures=tuple(measures),
        levels=tuple(get_level(height) for height in reversed(range(depth))),
        items=with_join_hint(
            numbered_items.select(*items.columns, *derived, "item_no", "parent"),
            stats.bytes,
        ),
    )
