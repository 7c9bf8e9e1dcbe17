"""Data quality jobs for the input nodes, country assignment and POI classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placegrid.operators import assignment_checks, tag_reports
from placegrid.plans import inputs
from placegrid.runtime import new_job_dir
from placegrid.sources.stores import write_folders
from placegrid.sources.tables import read_table


def node_drop_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report on all rows dropped by the main job, and quarantine rows with invalid coordinates."""
    nodes = inputs.nodes(spark, tables)
    quarantined = assignment_checks.find_invalid_nodes(nodes).hint(
        "rebalance", "reason"
    )
    write_folders(quarantined, output or new_job_dir(spark, "quarantine"), ["reason"])
    return assignment_checks.build_drop_report(nodes, inputs.countries(spark, tables))


def filled_hole_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return nodes whose country changes when polygon holes are filled, merging enclaves into their neighbours."""
    return assignment_checks.changes_with_filled_holes(
        inputs.nodes(spark, tables), inputs.borders(spark, tables)
    )


def contested_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return nodes that match multiple overlapping countries, along with the assigned country."""
    return assignment_checks.find_multi_country_nodes(
        inputs.nodes(spark, tables), inputs.countries(spark, tables)
    )


def recover_coastal_pois(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the nearest country within 2 km to POIs that fall offshore of a low-resolution coastline."""
    return assignment_checks.find_coastal_pois(
        inputs.nodes(spark, tables), inputs.borders(spark, tables)
    )


def border_zone_pois(spark: SparkSession, tables: str) -> DataFrame:
    """Count the POIs close to another country's border, where assignments are least certain."""
    return assignment_checks.count_pois_near_borders(
        inputs.nodes(spark, tables), inputs.borders(spark, tables)
    )


def address_country_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare assigned countries with the country codes in the nodes' addresses."""
    country_info = read_table(spark, tables, "country_info")
    return assignment_checks.address_agreement(
        inputs.nodes(spark, tables), inputs.countries(spark, tables), country_info
    )


def category_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tag keys that produce each category to expose false positives such as ``name=bar``."""
    return tag_reports.count_classifying_keys(inputs.nodes(spark, tables))


def missed_category_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return tag values that refer to a category but are missed by exact matching."""
    return tag_reports.find_near_miss_values(inputs.nodes(spark, tables))
