"""Great-circle distance joins: radius search, radius aggregation and k-nearest neighbours.

Places and probes must both have valid ``latitude`` and ``longitude``. In results, a place's coordinates are renamed
to ``place_lat`` and ``place_lon``. A probe only matches places with equal ``keys``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.sphere import (
    CARTESIAN_AXES,
    chord_to_arc,
    chord_distance,
    arc_to_chord,
    great_circle_m,
    position_in_space,
)
from placegrid.operators.box_tree import (
    MAX_CHILDREN,
    BoxTree,
    box_range,
    build_box_tree,
)
from placegrid.operators.ordering import top_n_per_key
from placegrid.runtime import (
    prepare_lookup_table,
    materialize,
    check_reserved_columns,
    spread,
    unique_column_name,
    materialize_as_parquet,
)

MAX_VISITS_PAIRED_DIRECTLY = 1000

_ROUNDING_MARGIN_M = 1e-6
_SPACE_COLUMNS = (*CARTESIAN_AXES, *(f"place_{axis}" for axis in CARTESIAN_AXES))


def _vector_norm(along: Callable[[str], Column]) -> Column:
    x, y, z = (along(axis) for axis in CARTESIAN_AXES)
    return F.sqrt(x * x + y * y + z * z)


@cache
def _chord_to_place(from_degrees: bool = False) -> Column:
    """Return the chord distance. ``from_degrees`` adds a few sines per pair but keeps Cartesian columns out of the join."""
    if from_degrees:
        return chord_distance("latitude", "longitude", "place_lat", "place_lon")
    return _vector_norm(lambda axis: F.col(axis) - F.col(f"place_{axis}"))


@cache
def _min_chord_to_box() -> Column:
    def min_axis_distance(axis: str) -> Column:
        low, high = box_range(axis)
        return F.greatest(low - F.col(axis), F.col(axis) - high, F.lit(0.0))

    return _vector_norm(min_axis_distance)


@cache
def _max_chord_to_box() -> Column:
    def max_axis_distance(axis: str) -> Column:
        low, high = box_range(axis)
        return F.greatest(F.col(axis) - low, high - F.col(axis))

    return _vector_norm(max_axis_distance)


@cache
def _knn_chord_bound(count: int) -> Column:
    """Aggregate consecutive places into an upper bound on the chord to the ``count``-th nearest, or infinity.

    Places are assigned round-robin to ``count`` buckets, and the bound is the largest per-bucket minimum. This is
    nearly as tight as the exact value and avoids a sort.
    """
    bucket = F.col("item_no") % count
    chord = _chord_to_place(from_degrees=True)
    bucket_minima = (
        F.min(F.when(bucket == i, chord).otherwise(math.inf)) for i in range(count)
    )
    return (
        F.array_max(F.array(*bucket_minima))
        if count <= MAX_CHILDREN
        else F.lit(math.inf)
    )


def _distance_to_place() -> Column:
    return great_circle_m("latitude", "longitude", "place_lat", "place_lon")


def _with_cartesian_coordinates(probes: DataFrame) -> DataFrame:
    check_reserved_columns(probes, *CARTESIAN_AXES, "curve", "reach", "distance_m")
    return probes.withColumns(position_in_space())


def _filter_within_chord(candidates: DataFrame, reach: float) -> DataFrame:
    matches = candidates.where(_chord_to_place() <= reach)
    return matches.withColumn("distance_m", chord_to_arc(_chord_to_place())).drop(
        *_SPACE_COLUMNS
    )


def _take_until_covered(
    boxes: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    """Keep each group's rows, ordered by ``sort_key``, up to and including the first that ``covers`` its box."""
    boxes = materialize_as_parquet(boxes)
    cutoffs = (
        boxes.where("covers")
        .groupBy(*group_cols)
        .agg(F.min(sort_key).alias("covered_at"))
    )
    return boxes.join(prepare_lookup_table(cutoffs), list(group_cols), "left").where(
        sort_key <= F.coalesce("covered_at", sort_key)
    )


def _build_place_tree(
    places: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> BoxTree:
    return build_box_tree(
        places.withColumnsRenamed({"latitude": "place_lat", "longitude": "place_lon"}),
        {axis: (F.col(f"place_{axis}"),) * 2 for axis in CARTESIAN_AXES},
        keys=keys,
        measures=measures,
        centre=(F.col("place_lon"), F.col("place_lat")),
        derived=position_in_space("place_", "place_lat", "place_lon"),
    )


class RadiusIndex:
    """Spatial index of places for radius queries."""

    def __init__(
        self, places: DataFrame, keys: Sequence[str] = (), measures: Sequence[str] = ()
    ) -> None:
        self._tree = _build_place_tree(places, keys, measures)

    def pairs(self, probes: DataFrame, radius_m: float) -> DataFrame:
        """Return one row per probe and place within ``radius_m``, with ``distance_m``."""
        chord_radius = arc_to_chord(radius_m)
        return _filter_within_chord(
            self._tree.candidates(
                _with_cartesian_coordinates(probes), _min_chord_to_box() <= chord_radius
            ),
            chord_radius,
        )

    def first_visits(
        self,
        visits: DataFrame,
        visitor_cols: Sequence[str],
        order_by: Sequence[str],
        radius_m: float,
    ) -> DataFrame:
        """Return the first visit within ``radius_m`` per visitor and ``place_id``, with ``distance_m``.

        Visits are ordered by ``order_by``. Once a visit's radius covers a whole box, the visitor's later visits
        can be pruned for that box. Pruning costs a join per tree level, so it runs only if some visitor exceeds
        ``MAX_VISITS_PAIRED_DIRECTLY``.
        """
        group_cols = [*visitor_cols, *self._tree.keys]
        chord_radius = arc_to_chord(radius_m)
        visits = materialize(
            top_n_per_key(visits, [*group_cols, "latitude", "longitude"], order_by)
        )
        max_visit_count = (
            visits.groupBy(group_cols).count().agg(F.max("count")).first()[0] or 0
        )
        probes = _with_cartesian_coordinates(spread(visits, *order_by))
        frontier = self._tree.at_root(probes)
        for level in self._tree.levels:
            boxes = self._tree.children(frontier, level).where(
                _min_chord_to_box() <= chord_radius
            )
            if max_visit_count > MAX_VISITS_PAIRED_DIRECTLY:
                coverage = boxes.select(
                    *probes.columns,
                    "box",
                    (_max_chord_to_box() <= chord_radius).alias("covers"),
                )
                boxes = _take_until_covered(
                    coverage, [*group_cols, "box"], F.struct(*order_by)
                )
            frontier = self._tree.enter(boxes, probes.columns)
        matches = _filter_within_chord(
            self._tree.children(frontier, self._tree.items), chord_radius
        )
        return top_n_per_key(matches, [*visitor_cols, "place_id"], order_by)

    def totals(self, probes: DataFrame, radius_m: float) -> DataFrame:
        """Add the sum of each measure within ``radius_m`` to each distinct probe, without enumerating the places."""
        chord_radius = arc_to_chord(radius_m)
        return self._tree.totals(
            _with_cartesian_coordinates(probes),
            may_match=_min_chord_to_box() <= chord_radius,
            all_match=_max_chord_to_box() <= chord_radius,
            matches=_chord_to_place() <= chord_radius,
        ).drop(*CARTESIAN_AXES)


class NearestIndex:
    """Spatial index for finding the ``count`` nearest places at any distance. ``place_id`` must be unique.

    A search first uses the probe's neighbours along the Hilbert curve to bound the search radius. It then visits
    only the boxes within that radius, shrinking the radius whenever a box gives a tighter bound.

    Probes and places are shuffled as degrees. Cartesian coordinates do not compress, so they are computed on demand.
    """

    def __init__(
        self, places: DataFrame, count: int = 1, keys: Sequence[str] = ()
    ) -> None:
        self._count = count
        # Ties are broken by smallest id, so only the first `count` places at each location can appear in a result.
        self._tree = _build_place_tree(
            top_n_per_key(
                places, [*keys, "latitude", "longitude"], ["place_id"], count
            ),
            keys,
        )

    def nearest(
        self, probes: DataFrame, id_cols: Sequence[str], within_m: float = math.inf
    ) -> DataFrame:
        """Return each probe's nearest places, with ``distance_m`` and a 1-based ``nearness`` rank.

        ``id_cols`` uniquely identify a probe. Probes with no matching place are omitted.
        """
        neighbours, _ = self._curve_neighbours(probes, id_cols)
        chord_radius = F.least(
            _knn_chord_bound(self._count), F.lit(arc_to_chord(within_m))
        )
        # Repartition before each probe fans out to one row per box. Spark skips this if the places were broadcast.
        bounded_probes = spread(
            neighbours.groupBy(probes.columns).agg(chord_radius.alias("reach")),
            *id_cols,
        )
        candidates = self._within_reach(
            bounded_probes.withColumns(position_in_space()), id_cols
        )
        with_distance = candidates.withColumn("distance_m", _distance_to_place())
        return self._closest(with_distance, id_cols).where(
            F.col("distance_m") <= within_m
        )

    def nearly_nearest(
        self,
        probes: DataFrame,
        id_cols: Sequence[str],
        factor: float,
        tolerance_m: float,
    ) -> DataFrame:
        """Return each probe's approximate nearest place, within ``factor`` times the minimum distance plus ``tolerance_m``.

        The closest Hilbert curve neighbour is used unless another place is closer by more than this error bound.
        """
        neighbours, probe_cols = self._curve_neighbours(probes, id_cols)
        initial_matches = materialize(
            neighbours.groupBy(probe_cols).agg(
                F.min_by("place_id", _chord_to_place()).alias("place_id"),
                chord_to_arc(F.min(_chord_to_place())).alias("distance_m"),
            )
        )
        search_radius = ((F.col("distance_m") - tolerance_m) / factor).alias("reach")
        closer_matches = self._within_reach(
            initial_matches.select(*probe_cols, search_radius).where(
                F.col("reach") > 0
            ),
            id_cols,
        )
        candidates = initial_matches.unionByName(
            closer_matches.withColumn("distance_m", _distance_to_place()).select(
                initial_matches.columns
            )
        )
        return top_n_per_key(candidates, id_cols, ["distance_m", "place_id"]).drop(
            *CARTESIAN_AXES
        )

    def _curve_neighbours(
        self, probes: DataFrame, id_cols: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        cartesian_probes = _with_cartesian_coordinates(spread(probes, *id_cols))
        return self._tree.curve_neighbours(cartesian_probes), cartesian_probes.columns

    def _within_reach(self, probes: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        chord_radius = F.col("reach") + _ROUNDING_MARGIN_M
        min_chord_col = unique_column_name(probes, "gap")
        box_in_radius = F.col(min_chord_col) <= chord_radius
        upper_bound = F.min(
            F.when(F.col("box_items") >= self._count, _max_chord_to_box())
        )
        tightened_radius = F.least(
            "reach", upper_bound.over(Window.partitionBy(*id_cols))
        )
        frontier = self._tree.at_root(probes)
        for level in self._tree.levels:
            boxes = self._tree.children(frontier, level).withColumn(
                min_chord_col, _min_chord_to_box()
            )
            boxes = boxes.where(box_in_radius).withColumn("reach", tightened_radius)
            # Unlike a generator, a projection preserves the probe ordering, so the next window avoids another sort.
            frontier = boxes.where(box_in_radius).select(
                *probes.columns, F.col("box").alias("parent")
            )
        return self._tree.children(frontier, self._tree.items).where(
            _chord_to_place(from_degrees=True) <= chord_radius
        )

    def _closest(self, candidates: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        projected = candidates.drop("reach", *_SPACE_COLUMNS)
        return top_n_per_key(
            projected, id_cols, ["distance_m", "place_id"], self._count, "nearness"
        )
