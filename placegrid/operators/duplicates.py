"""Detect duplicate POIs. Input POIs have a unique ``id``, coordinates, a ``condition`` and a ``name``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.names import (
    MAX_EDITS,
    clean_name,
    name_signatures,
    similar_names,
)
from placegrid.functions.sphere import CARTESIAN_AXES, position_in_space
from placegrid.operators.clustering import cluster_by_distance
from placegrid.operators.ordering import with_hash_blocks
from placegrid.operators.proximity import RadiusIndex
from placegrid.runtime import prepare_lookup_table, materialize, spread

NAMES_COMPARED_DIRECTLY = 64

_CELL_SIDE_IN_RADII = 4


def _with_clean_names(pois: DataFrame) -> DataFrame:
    return materialize(pois.withColumn("name", clean_name(F.col("name"))))


def find_duplicate_groups(pois: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Transitively cluster nearby POIs of equal name and category; return ``id``, ``group_id`` and ``group_size``."""
    pois = _with_clean_names(pois)
    has_name = F.col("name").isNotNull()
    groups = materialize(
        cluster_by_distance(pois.where(has_name), radius_m, ["condition", "name"])
    )
    sizes = (
        groups.groupBy("group_id")
        .agg(F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return (
        groups.union(pois.where(~has_name).select("id", "id"))
        .join(prepare_lookup_table(sizes), "group_id", "left")
        .select(
            "id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
        )
    )


def _explode_to_nearby_cells(pois: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each POI to every ``cell`` within half the radius, so nearby POIs share their midpoint's cell."""
    cell_size = _CELL_SIDE_IN_RADII * radius_m
    margin = radius_m / 2 + 1e-6
    poi_cells = pois.withColumns(position_in_space())
    for axis in CARTESIAN_AXES:
        bounds = (
            F.floor((F.col(axis) + offset) / cell_size) for offset in (-margin, margin)
        )
        poi_cells = poi_cells.withColumn(axis, F.explode(F.sequence(*bounds)))
    return poi_cells.select(*pois.columns, F.xxhash64(*CARTESIAN_AXES).alias("cell"))


def _similar_names_by_cell(poi_cells: DataFrame) -> DataFrame:
    """Return the pairs of similar names in each ``cell``, with ``name`` < ``other_name``.

    Cells with few names are compared pairwise. Dense cells use name signatures as blocking keys, which misses no
    similar pair, and skewed signatures are split across tasks.
    """
    name = F.col("name")
    other_name = F.col("other_name")
    join_keys = ["cell", "signature", "block"]
    names = with_hash_blocks(
        poi_cells.select("cell", "name").distinct(),
        ["cell"],
        ["name"],
        NAMES_COMPARED_DIRECTLY,
    )
    signatures = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        name_signatures(name)
    )
    signature_rows = spread(names, "cell", "name").select(
        "cell", "name", F.explode(signatures).alias("signature")
    )
    blocked = with_hash_blocks(
        signature_rows, ["cell", "signature"], ["name"], NAMES_COMPARED_DIRECTLY
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = blocked.select(
        "cell", "signature", all_blocks.alias("block"), name.alias("other_name")
    )
    return (
        spread(blocked, *join_keys)
        .join(spread(replicated, *join_keys).hint("merge"), join_keys)
        .where((name < other_name) & similar_names(name, other_name))
        .select("cell", "name", "other_name")
        .distinct()
    )


def find_similar_pairs(pois: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Find pairs of nearby POIs whose names differ by a typo or by word order.

    Returns ``id_a``, ``id_b``, ``edit_distance`` and ``distance_m``. Distinct names are matched per cell first, and
    the radius search then covers only POIs with a similar name. Dense clusters of unrelated or identically named
    POIs therefore produce no candidates.
    """
    named_pois = _with_clean_names(
        pois.select("id", "latitude", "longitude", "name")
    ).where(F.col("name").isNotNull())
    poi_cells = _explode_to_nearby_cells(named_pois, radius_m)
    bounded_edit_distance = F.nullif(
        F.levenshtein("name", "other_name", MAX_EDITS), F.lit(-1)
    )
    edit_distance = F.coalesce(
        bounded_edit_distance, F.levenshtein("name", "other_name")
    )
    name_pairs = prepare_lookup_table(
        _similar_names_by_cell(poi_cells).withColumn("edit_distance", edit_distance)
    )
    probes = materialize(
        poi_cells.join(name_pairs, ["cell", "name"]).drop("cell", "name").distinct()
    )
    candidates = named_pois.withColumnsRenamed(
        {"id": "other_id", "name": "other_name"}
    ).join(
        prepare_lookup_table(probes.select("other_name").distinct()),
        "other_name",
        "semi",
    )
    return (
        RadiusIndex(candidates, ["other_name"])
        .pairs(spread(probes, "id"), radius_m)
        .select(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
            "edit_distance",
            "distance_m",
        )
    )
