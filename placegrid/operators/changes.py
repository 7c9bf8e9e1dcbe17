"""Apply published edits to a node snapshot.

Conflicts are resolved by version alone: the highest version per id is kept, and the snapshot takes precedence on
ties. An edit replaces the whole node, or deletes it if ``visible`` is false. Duplicate edits, late arrivals and
release order therefore do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.sphere import COORDINATE_COLUMNS, great_circle_m
from placegrid.functions.tags import category
from placegrid.operators.containment import RegionIndex
from placegrid.operators.countries import locate_pois, with_country
from placegrid.operators.ordering import top_n_per_key, with_last_before
from placegrid.runtime import prepare_lookup_table, materialize
from placegrid.vocabulary import SELECTION

VERSIONED_POI_COLUMNS = ("id", "version", *COORDINATE_COLUMNS, *SELECTION)


def latest_versions(edits: DataFrame) -> DataFrame:
    """Return the row with the highest ``version`` for each ``id``."""
    return top_n_per_key(edits, ["id"], [F.desc("version")])


def edited_ids(edits: DataFrame) -> DataFrame:
    """Return the distinct ids as a lookup table, broadcast if small enough to filter a large table without a shuffle."""
    return prepare_lookup_table(edits.select("id").distinct())


def filter_newer_edits(edits: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the edits whose version is higher than any version of the same id in ``existing``."""
    max_versions = (
        existing.join(edited_ids(edits), "id", "semi")
        .groupBy("id")
        .agg(F.max("version").alias("known_version"))
    )
    is_newer = F.col("known_version").isNull() | (
        F.col("version") > F.col("known_version")
    )
    return (
        edits.join(prepare_lookup_table(max_versions), "id", "left")
        .where(is_newer)
        .drop("known_version")
    )


def latest_applicable_edits(edits: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest edit per id that supersedes ``existing``, including deletes."""
    return materialize(latest_versions(filter_newer_edits(edits, existing)))


def versioned_pois(nodes: DataFrame, countries: RegionIndex) -> DataFrame:
    """Return the deduplicated store rows with their ``id`` and ``version``."""
    return locate_pois(nodes, countries).select(*VERSIONED_POI_COLUMNS).distinct()


def release_diff(
    nodes: DataFrame, changes: DataFrame, countries: RegionIndex
) -> DataFrame:
    """Return the POIs added, removed, reassigned or moved by ``changes``. Only edited nodes are compared."""
    latest_edits = latest_applicable_edits(changes, nodes)

    def select_prefixed_pois(df: DataFrame, prefix: str) -> DataFrame:
        pois = versioned_pois(df, countries)
        return pois.select(
            "id",
            *(
                F.col(name).alias(f"{prefix}_{name}")
                for name in (*SELECTION, *COORDINATE_COLUMNS)
            ),
        )

    def has_changed(name: str) -> Column:
        return F.col(f"old_{name}") != F.col(f"new_{name}")

    change_type = (
        F.when(F.col("old_country").isNull(), "added")
        .when(F.col("new_country").isNull(), "removed")
        .when(has_changed("country") | has_changed("condition"), "reassigned")
        .when(has_changed("latitude") | has_changed("longitude"), "moved")
    )
    before = select_prefixed_pois(
        nodes.join(edited_ids(latest_edits), "id", "semi"), "old"
    )
    after = select_prefixed_pois(latest_edits.where("visible"), "new")
    changed = before.join(after, "id", "full").where(change_type.isNotNull())
    return changed.select(
        "id",
        change_type.alias("change"),
        "old_country",
        "old_condition",
        "new_country",
        "new_condition",
        great_circle_m(
            "old_latitude", "old_longitude", "new_latitude", "new_longitude"
        ).alias("moved_m"),
    )


def _as_periods(df: DataFrame, valid_to_ms: Column) -> DataFrame:
    return df.select(
        "id",
        F.col("version").alias("from_version"),
        *SELECTION,
        F.col("timestamp").alias("valid_from_ms"),
        valid_to_ms.cast("long").alias("valid_to_ms"),
    )


def selection_periods(
    nodes: DataFrame, changes: DataFrame, countries: RegionIndex
) -> DataFrame:
    """Build an SCD Type 2 history, merging a node's consecutive versions in one selection into a validity period.

    An unedited node has at most one period, so only edited nodes are sorted.
    """
    changed_ids = edited_ids(changes)
    columns = ["id", "version", "timestamp", *COORDINATE_COLUMNS]
    snapshot_versions = nodes.join(changed_ids, "id", "semi").select(
        *columns, category().alias("condition")
    )
    newer_versions = filter_newer_edits(changes, nodes).select(
        *columns, F.when(F.col("visible"), category())
    )
    selection = F.when(
        F.col("country").isNotNull() & F.col("condition").isNotNull(),
        F.struct(*SELECTION),
    )
    versions = with_country(
        snapshot_versions.union(newer_versions).distinct(), countries
    ).select(
        "id",
        "version",
        "timestamp",
        F.struct(selection.alias("selection")).alias("state"),
    )
    with_previous_state = with_last_before(
        versions, ["id"], ["version"], "state", "state_before"
    )
    transitions = with_previous_state.where(
        ~F.col("state").eqNullSafe(F.col("state_before"))
    )
    periods = with_last_before(
        transitions, ["id"], [F.desc("version")], "timestamp", "valid_to_ms"
    )
    in_selection = periods.where(F.col("state.selection").isNotNull()).select(
        "*", "state.selection.*"
    )
    unedited_pois = locate_pois(nodes, countries).join(changed_ids, "id", "anti")
    return _as_periods(in_selection, F.col("valid_to_ms")).union(
        _as_periods(unedited_pois, F.lit(None)).distinct()
    )
