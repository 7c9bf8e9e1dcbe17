"""Spatial clustering without enumerating all pairs of nearby points.

Points must have a unique ``id`` and a valid ``latitude`` and ``longitude``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.sphere import CARTESIAN_AXES, arc_to_chord, position_in_space
from placegrid.operators.components import connected_components
from placegrid.operators.ordering import top_n_per_key
from placegrid.operators.proximity import NearestIndex
from placegrid.runtime import prepare_lookup_table, materialize, with_column_once

INITIAL_MEMBER_LIMIT = 24

_CUBE_COLUMNS = [f"cube_{axis}" for axis in CARTESIAN_AXES]
_BLOCK_COLUMNS = [f"block_{axis}" for axis in CARTESIAN_AXES]
_SEARCH_RADIUS_CUBES = 2


def _block_index(cube: Column) -> Column:
    """Return a cube's block index. Blocks are four cubes wide, so a five-cube search range spans two per axis."""
    return F.shiftright(cube, 2)


def _neighbouring_cubes(
    cubes: DataFrame, keys: Sequence[str], reach: float
) -> DataFrame:
    """Return cube pairs (``a``, ``b``) that are ``linked`` by their initial members or may be linked by the rest."""
    other_cubes = cubes.select(
        *keys,
        *(
            _block_index(F.col(cube)).alias(block)
            for cube, block in zip(_CUBE_COLUMNS, _BLOCK_COLUMNS)
        ),
        F.struct(*_CUBE_COLUMNS, "leader", "members").alias("other"),
    )
    is_candidate = F.col("leader") < F.col("other.leader")
    for cube, block in zip(_CUBE_COLUMNS, _BLOCK_COLUMNS):
        block_bounds = (
            _block_index(F.col(cube) + offset)
            for offset in (-_SEARCH_RADIUS_CUBES, _SEARCH_RADIUS_CUBES)
        )
        cubes = cubes.withColumn(block, F.explode(F.array(*block_bounds)))
        is_candidate &= (
            F.abs(F.col(cube) - F.col(f"other.{cube}")) <= _SEARCH_RADIUS_CUBES
        )

    def is_within_radius(a: Column, b: Column) -> Column:
        dx, dy, dz = (a[axis] - b[axis] for axis in CARTESIAN_AXES)
        return F.sqrt(dx * dx + dy * dy + dz * dz) <= reach

    is_linked = F.exists(
        "members", lambda a: F.exists("other.members", lambda b: is_within_radius(a, b))
    )
    may_be_truncated = (
        F.greatest(F.size("members"), F.size("other.members")) == INITIAL_MEMBER_LIMIT
    )
    pairs = with_column_once(
        cubes.join(other_cubes, [*keys, *_BLOCK_COLUMNS]).where(is_candidate),
        "linked",
        is_linked,
    )
    return pairs.where(F.col("linked") | may_be_truncated).select(
        F.col("leader").alias("a"), F.col("other.leader").alias("b"), "linked"
    )


def _linked_by_any_member(
    pairs: DataFrame, members: DataFrame, radius_m: float
) -> DataFrame:
    """Return the cube pairs where any member of ``a`` is within ``radius_m`` of a member of ``b``."""
    places = members.select(
        F.col("leader").alias("b"),
        F.col("id").alias("place_id"),
        "latitude",
        "longitude",
    )
    index = NearestIndex(
        places.join(prepare_lookup_table(pairs.select("b").distinct()), "b", "semi"),
        keys=["b"],
    )
    distinct_locations = members.select(
        F.col("leader").alias("a"), "latitude", "longitude"
    ).distinct()
    probes = distinct_locations.join(prepare_lookup_table(pairs), "a")
    return index.nearest(probes, probes.columns, radius_m).select("a", "b").distinct()


def _with_component(
    df: DataFrame, node_column: str, components: DataFrame, output_column: str
) -> DataFrame:
    labelled = df.join(
        components.withColumnsRenamed(
            {"node": node_column, "component": output_column}
        ),
        node_column,
        "left",
    )
    return labelled.withColumn(output_column, F.coalesce(output_column, node_column))


def cluster_by_distance(
    points: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Run single-linkage clustering at ``radius_m``, giving each ``id`` its cluster's smallest id as ``group_id``.

    Only points with equal, non-null ``keys`` are linked. Space is partitioned into cubes whose diagonal is the
    radius, so all members of a cube share a cluster and only cubes need to be linked. Most cube pairs are resolved
    from their first few members; the rest fall back to a nearest-neighbour search over all members.
    """
    chord_radius = arc_to_chord(radius_m)
    cube_size = chord_radius / math.sqrt(3) * (1 - 1e-6)
    cube_key = [*keys, *_CUBE_COLUMNS]
    binned_points = materialize(
        points.select("id", "latitude", "longitude", *keys)
        .withColumns(position_in_space())
        .withColumns(
            {
                cube: F.floor(F.col(axis) / cube_size)
                for cube, axis in zip(_CUBE_COLUMNS, CARTESIAN_AXES)
            }
        )
    )
    cubes = materialize(
        top_n_per_key(binned_points, cube_key, ["id"], INITIAL_MEMBER_LIMIT)
        .groupBy(cube_key)
        .agg(
            F.min("id").alias("leader"),
            F.collect_list(F.struct(*CARTESIAN_AXES)).alias("members"),
        )
    )

    pairs = materialize(_neighbouring_cubes(cubes, keys, chord_radius))
    links = pairs.where("linked").select("a", "b")
    components = connected_components(links)
    unresolved_pairs = pairs.where(~F.col("linked"))
    for endpoint in "ab":
        unresolved_pairs = _with_component(
            unresolved_pairs, endpoint, components, f"group_{endpoint}"
        )
    unresolved_pairs = materialize(
        unresolved_pairs.where(F.col("group_a") != F.col("group_b")).select("a", "b")
    )
    if not unresolved_pairs.isEmpty():
        members = binned_points.join(
            prepare_lookup_table(cubes.drop("members")), cube_key
        )
        components = connected_components(
            links.union(_linked_by_any_member(unresolved_pairs, members, radius_m))
        )

    cube_clusters = _with_component(
        cubes.drop("members"), "leader", components, "group_id"
    )
    return binned_points.join(prepare_lookup_table(cube_clusters), cube_key).select(
        "id", "group_id"
    )


def cluster_by_density(
    points: DataFrame, radius_m: float, neighbours: int
) -> DataFrame:
    """Run DBSCAN clustering and return each ``id`` with its ``kind`` and ``district_id``.

    A ``core`` point has at least ``neighbours`` other points within the radius. Connected core points form a
    district, identified by its smallest core id. An ``edge`` point gets the smallest district id among its core
    neighbours, and ``noise`` gets none. A k-nearest-neighbour search is sufficient: a point with enough results is
    core, and otherwise the results include all its neighbours.
    """
    points = materialize(points.select("id", "latitude", "longitude"))
    index = NearestIndex(points.withColumnRenamed("id", "place_id"), neighbours + 1)
    nearest_neighbours = materialize(
        index.nearest(points, ["id"], radius_m).select(
            *points.columns, "place_id", "nearness"
        )
    )
    core = materialize(
        cluster_by_distance(
            nearest_neighbours.where(F.col("nearness") == neighbours + 1), radius_m
        )
    )
    non_core = (
        nearest_neighbours.join(core, "id", "anti")
        .join(core.withColumnRenamed("id", "place_id"), "place_id", "left")
        .groupBy("id")
        .agg(F.min("group_id").alias("district_id"))
        .select(
            "id",
            F.nvl2("district_id", F.lit("edge"), F.lit("noise")).alias("kind"),
            "district_id",
        )
    )
    return core.select(
        "id", F.lit("core").alias("kind"), F.col("group_id").alias("district_id")
    ).union(non_core)
