"""Statistics by country, town, editor and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placegrid.operators import mapping_reports, tag_reports
from placegrid.operators.countries import index_countries, locate_pois
from placegrid.plans import inputs
from placegrid.runtime import materialize
from placegrid.vocabulary import CATEGORIES


def town_poi_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count POIs by category for each town."""
    return inputs.town_counts(spark, tables).select(
        "town_id", "name", *CATEGORIES, "pois", "pois_per_1000"
    )


def country_poi_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute POI density per unit area and per capita, by country and category."""
    borders = materialize(inputs.borders(spark, tables))
    return mapping_reports.poi_density(
        locate_pois(inputs.nodes(spark, tables), index_countries(borders)), borders
    )


def poi_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Report POI tag completeness and age by country and category, with totals."""
    return mapping_reports.completeness(
        inputs.nodes(spark, tables), inputs.countries(spark, tables)
    )


def editor_footprints(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise how many nodes each editor last modified, and where, to help detect bulk imports."""
    return mapping_reports.summarise_editors(
        inputs.nodes(spark, tables), inputs.countries(spark, tables)
    )


def approx_mapping_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct editors, changesets and map cells per country."""
    return mapping_reports.mapping_coverage(
        inputs.nodes(spark, tables), inputs.countries(spark, tables)
    )


def tag_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent values per tag key, to help choose new categories."""
    return tag_reports.top_values_per_key(inputs.nodes(spark, tables))


def approx_frequent_names(spark: SparkSession, tables: str) -> DataFrame:
    """Find chain brands: names used by at least 0.5% of a category's named POIs."""
    return tag_reports.frequent_names(inputs.nodes(spark, tables))
