"""The node table and POI store, updated incrementally from new releases without a full rebuild.

Every function that writes takes the ``VersionedTables`` of an ``updating`` block, so changes to all of its tables
are committed atomically.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.operators.changes import (
    VERSIONED_POI_COLUMNS,
    edited_ids,
    latest_versions,
    versioned_pois,
    latest_applicable_edits,
)
from placegrid.operators.containment import RegionIndex
from placegrid.runtime import materialize
from placegrid.sources.poi_store import check_lookup_params
from placegrid.sources.stores import cluster_rows
from placegrid.sources.tables import NODE_SCHEMA
from placegrid.sources.versioned import Partition, Table, VersionedTables
from placegrid.vocabulary import SELECTION

MERGES_PER_COMPACTION = 16
MAX_TOMBSTONE_SHARE = 0.25

SNAPSHOT = Table("snapshot", f"{NODE_SCHEMA}, visible boolean")
EDITS = Table("edits", SNAPSHOT.schema)

# A row with ``removed`` set is a tombstone: it marks the row with the same id and version as deleted.
POIS = Table(
    "pois",
    "id long, version int, latitude double, longitude double, removed boolean, country string, condition string",
    SELECTION,
)
VERSIONS = Table("versions", "id long, version int")
# Sums use decimals to avoid floating-point drift, so removing a POI exactly reverses adding it.
VIEWPORTS = Table(
    "viewports",
    "country string, condition string, poi_count long, center_lat double, center_lon double, "
    "min_lat double, max_lat double, min_lon double, max_lon double, "
    "sum_lat decimal(38,15), sum_lon decimal(38,15), tombstones long",
)

_AXES = {"lat": "latitude", "lon": "longitude"}
_SUMS = ("poi_count", "sum_lat", "sum_lon", "tombstones")
_BOUNDS = {"min_lat": F.min, "max_lat": F.max, "min_lon": F.min, "max_lon": F.max}


def load_nodes(tables: VersionedTables, nodes: DataFrame) -> None:
    """Initialize the node table from a snapshot. No-op if it is already initialized."""
    if not tables.folders(SNAPSHOT):
        tables.replace(
            SNAPSHOT, latest_versions(nodes).withColumn("visible", F.lit(True))
        )


def merge_changes(tables: VersionedTables, changes: DataFrame) -> None:
    """Merge edits into the node table using merge-on-read.

    Edits span the whole id range, so merging them in place would rewrite every snapshot file. Instead, the latest
    applicable edits are appended to a separate table and compacted every ``MERGES_PER_COMPACTION`` merges.
    Deletes are retained so that a late-arriving older edit cannot restore a deleted node.
    """
    tables.append(
        EDITS,
        latest_applicable_edits(
            changes, tables.read(SNAPSHOT).union(tables.read(EDITS))
        ),
    )
    if len(tables.folders(EDITS)) >= MERGES_PER_COMPACTION:
        compact_nodes(tables)


def _read_latest_nodes(tables: VersionedTables) -> DataFrame:
    edits = tables.read(EDITS)
    return (
        tables.read(SNAPSHOT)
        .join(edited_ids(edits), "id", "anti")
        .unionByName(latest_versions(edits))
    )


def compact_nodes(tables: VersionedTables) -> None:
    """Compact accumulated edits into the snapshot to speed up reads. Query results are unchanged."""
    tables.replace(SNAPSHOT, _read_latest_nodes(tables))
    tables.replace(EDITS, tables.read(EDITS).limit(0))


def current_nodes(tables: VersionedTables) -> DataFrame:
    """Return the latest version of each non-deleted node, with all node columns."""
    return _read_latest_nodes(tables).where("visible").drop("visible")


def current_pois(
    tables: VersionedTables, selections: Collection[Partition] | None = None
) -> DataFrame:
    """Return the store's current POIs, optionally limited to the given selections."""
    pois = tables.read(POIS, selections)
    return (
        pois.where(~F.col("removed"))
        .join(pois.where("removed"), ["id", "version"], "anti")
        .drop("removed")
    )


def _with_removed_flag(pois: DataFrame, removed: bool = False) -> DataFrame:
    return pois.withColumn("removed", F.lit(removed))


def _contributions(pois: DataFrame) -> DataFrame:
    """Return each ``POIS`` row's contribution to the sums and bounds of its selection."""
    removed = F.col("removed")
    sign = F.when(removed, -1).otherwise(1)
    return pois.select(
        *SELECTION,
        sign.alias("poi_count"),
        *(
            (sign * F.col(column)).cast("decimal(18,15)").alias(f"sum_{axis}")
            for axis, column in _AXES.items()
        ),
        removed.cast("long").alias("tombstones"),
        *(F.when(~removed, _coordinate(bound)).alias(bound) for bound in _BOUNDS),
    )


def _coordinate(bound: str) -> Column:
    return F.col(_AXES[bound.partition("_")[2]])


def _aggregate_viewports(contributions: DataFrame) -> DataFrame:
    agg_fns = {**dict.fromkeys(_SUMS, F.sum), **_BOUNDS}
    totals = contributions.groupBy(*SELECTION).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    centroid = {
        f"center_{axis}": F.try_divide(F.col(f"sum_{axis}").cast("double"), "poi_count")
        for axis in _AXES
    }
    return totals.withColumns(centroid)


def _max_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("id").agg(F.max("version").alias("version"))


def load_store(
    tables: VersionedTables, nodes: DataFrame, countries: RegionIndex
) -> None:
    """Initialize the POI store from a snapshot. No-op if it is already initialized.

    Versions are tracked for all nodes, not only POIs: a stale edit must be rejected even if the node has no
    category or has been deleted.
    """
    if not tables.folders(VERSIONS):
        pois = materialize(_with_removed_flag(versioned_pois(nodes, countries)))
        tables.replace(POIS, cluster_rows(pois, SELECTION))
        tables.replace(VIEWPORTS, _aggregate_viewports(_contributions(pois)))
        tables.replace(VERSIONS, nodes.select("id", "version"))


def _update_viewports_and_compact(tables: VersionedTables, appended: DataFrame) -> None:
    """Update viewports incrementally from the ``appended`` rows and compact selections as needed.

    A selection is read only if a POI on its bounding box was removed, or for compaction once its tombstones exceed
    ``MAX_TOMBSTONE_SHARE`` of its POI count. Compaction drops selections that have become empty.
    """
    previous = tables.read(VIEWPORTS)
    deltas = _contributions(appended)
    viewports = materialize(
        _aggregate_viewports(previous.select(deltas.columns).union(deltas))
    )
    on_boundary = F.greatest(*(_coordinate(bound) == F.col(bound) for bound in _BOUNDS))
    stale_partitions = POIS.partitions_of(
        appended.where("removed")
        .join(F.broadcast(previous), list(SELECTION))
        .where(on_boundary)
    )
    needs_compaction = F.col("tombstones") > MAX_TOMBSTONE_SHARE * F.col("poi_count")
    if to_compact := POIS.partitions_of(viewports.where(needs_compaction)):
        tables.replace(
            POIS,
            cluster_rows(
                _with_removed_flag(current_pois(tables, to_compact)), SELECTION
            ),
            to_compact,
        )
    grouped_pois = current_pois(tables, stale_partitions).groupBy(*SELECTION)
    bounds = grouped_pois.agg(
        *(
            agg_fn(_coordinate(bound)).alias(f"new_{bound}")
            for bound, agg_fn in _BOUNDS.items()
        )
    )
    updated = viewports.join(F.broadcast(bounds), list(SELECTION), "left").withColumns(
        {
            **{bound: F.coalesce(f"new_{bound}", bound) for bound in _BOUNDS},
            "tombstones": F.when(needs_compaction, 0).otherwise(F.col("tombstones")),
        }
    )
    tables.replace(VIEWPORTS, updated.where(F.col("poi_count") > 0))


def refresh_store(
    tables: VersionedTables, changes: DataFrame, countries: RegionIndex
) -> None:
    """Apply edits to the POI store by appending new POI versions and tombstones for replaced or deleted ones."""
    latest_edits = latest_applicable_edits(changes, tables.read(VERSIONS))
    edited_pois = tables.read(POIS).join(edited_ids(latest_edits), "id", "semi")
    superseded = (
        edited_pois.groupBy(*VERSIONED_POI_COLUMNS)
        .count()
        .where(F.col("count") == 1)
        .drop("count")
    )
    new_pois = versioned_pois(latest_edits.where("visible"), countries)
    appended = materialize(
        _with_removed_flag(superseded, removed=True).union(_with_removed_flag(new_pois))
    )
    if not appended.isEmpty():
        tables.append(POIS, cluster_rows(appended, SELECTION))
        _update_viewports_and_compact(tables, appended)
    tables.append(VERSIONS, latest_edits.select("id", "version"), merge=_max_versions)


def apply_releases(
    tables: VersionedTables, changes: DataFrame, countries: RegionIndex
) -> None:
    """Apply releases not yet recorded in the ``releases`` metadata. ``changes`` must hold complete releases."""
    applied = set(tables.notes.get("releases", []))
    pending = {
        row.release_no for row in changes.select("release_no").distinct().collect()
    } - applied
    if pending:
        refresh_store(
            tables, changes.where(F.col("release_no").isin(*pending)), countries
        )
        tables.notes["releases"] = sorted(applied | pending)


def current_selection(
    tables: VersionedTables, country: str | None, category: str | None
) -> DataFrame:
    """Return the current POIs for one country and category, reading only that partition."""
    check_lookup_params(country, category)
    return current_pois(tables, [(country, category)])
