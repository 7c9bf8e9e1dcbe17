"""Batch jobs that process releases of node changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.sphere import coordinates_if_valid
from placegrid.functions.tags import tag_count
from placegrid.operators.changes import release_diff, selection_periods
from placegrid.plans import inputs
from placegrid.runtime import new_job_dir
from placegrid.sources import live_tables
from placegrid.sources.tables import read_table
from placegrid.sources.versioned import VersionedTables, updating


def _read_changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "node_changes")


def _split_releases(changes: DataFrame) -> list[DataFrame]:
    """Split the releases into two batches. Each is committed separately, so an interruption loses at most one."""
    midpoint = (
        changes.agg(F.min("release_no") / 2 + F.max("release_no") / 2).first()[0] or 0
    )
    return [
        changes.where(F.col("release_no") <= midpoint),
        changes.where(F.col("release_no") > midpoint),
    ]


def apply_node_changes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the releases into a versioned node table, and return a summary of each current node."""
    root = output or new_job_dir(spark, "node-table")
    with updating(spark, root) as versioned_tables:
        live_tables.load_nodes(versioned_tables, inputs.nodes(spark, tables))
    for batch in _split_releases(_read_changes(spark, tables)):
        with updating(spark, root) as versioned_tables:
            live_tables.merge_changes(versioned_tables, batch)
    return live_tables.current_nodes(VersionedTables(spark, root)).select(
        "id",
        "version",
        F.col("timestamp").alias("edited_ms"),
        tag_count().alias("tag_count"),
        *coordinates_if_valid(),
    )


def refresh_poi_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the POI store with any unapplied releases, and return its rows."""
    root = output or new_job_dir(spark, "live-store")
    country_index = inputs.countries(spark, tables)
    with updating(spark, root) as versioned_tables:
        live_tables.load_store(
            versioned_tables, inputs.nodes(spark, tables), country_index
        )
    for batch in _split_releases(_read_changes(spark, tables)):
        with updating(spark, root) as versioned_tables:
            live_tables.apply_releases(versioned_tables, batch, country_index)
    return live_tables.current_pois(VersionedTables(spark, root))


def poi_release_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the POIs that the releases added, removed, moved or reassigned."""
    return release_diff(
        inputs.nodes(spark, tables),
        _read_changes(spark, tables),
        inputs.countries(spark, tables),
    )


def poi_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods during which each node belonged to a selection, for point-in-time lookups."""
    return selection_periods(
        inputs.nodes(spark, tables),
        _read_changes(spark, tables),
        inputs.countries(spark, tables),
    )
