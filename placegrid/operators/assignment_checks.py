"""Data quality checks for country assignment: dropped rows, ambiguous matches and agreement with address tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.plane import SEGMENT_COLUMNS
from placegrid.functions.sphere import COORDINATE_COLUMNS, valid_coordinates
from placegrid.functions.tags import (
    category,
    has_category,
    tag_count,
    tag_keys,
    tag_value,
)
from placegrid.operators.containment import RegionIndex
from placegrid.operators.countries import (
    in_countries,
    index_countries,
    locate_pois,
    with_country,
)
from placegrid.operators.nodes import find_pois
from placegrid.operators.outlines import outline_rings, ring_edges
from placegrid.operators.plane_joins import edges_near
from placegrid.runtime import prepare_lookup_table, materialize, with_column_once

_DISTANCE_TOLERANCE_M = 0.001


def _coordinate_error() -> Column:
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    return F.when(missing, "no_coordinates").when(
        ~valid_coordinates(), "bad_coordinates"
    )


def find_invalid_nodes(nodes: DataFrame) -> DataFrame:
    """Return the rows with missing or invalid coordinates, with all input columns plus a ``reason``."""
    # Prevent predicate pushdown: Parquet statistics ignore NaN, so the scan would skip those rows.
    return with_column_once(nodes, "reason", _coordinate_error()).where(
        F.col("reason").isNotNull()
    )


def build_drop_report(nodes: DataFrame, countries: RegionIndex) -> DataFrame:
    """Report the row count, distinct id count and share of all rows for each ``outcome`` of the store build."""
    outcome = (
        _coordinate_error()
        .when(tag_count() == 0, "no_tags")
        .when(F.col("country").isNull(), "no_country")
        .when(has_category(), "stored")
        .otherwise("no_category")
    )
    by_id = (
        with_country(nodes, countries).groupBy(outcome.alias("outcome"), "id").count()
    )
    by_outcome = by_id.groupBy("outcome").agg(
        F.sum("count").alias("node_rows"), F.count("*").alias("distinct_ids")
    )
    # There are at most six outcomes, so it is safe to collect them into one row with the grand total.
    summary = by_outcome.agg(
        F.collect_list(F.struct("*")).alias("outcomes"),
        F.sum("node_rows").alias("all_rows"),
    )
    report = summary.select(F.inline("outcomes"), "all_rows")
    return report.withColumn("share", F.col("node_rows") / F.col("all_rows")).drop(
        "all_rows"
    )


def changes_with_filled_holes(nodes: DataFrame, borders: DataFrame) -> DataFrame:
    """Return the nodes whose ``country`` differs from the ``filled_country`` assigned with polygon holes filled."""
    borders = materialize(borders)
    filled = in_countries(
        nodes, index_countries(borders, holes="fill")
    ).withColumnRenamed("country", "filled_country")
    assignments = with_country(filled.drop("geonameid"), index_countries(borders))
    changed = assignments.where(~F.col("country").eqNullSafe(F.col("filled_country")))
    return changed.select(
        "id", "country", "filled_country", category().alias("condition")
    ).distinct()


def find_multi_country_nodes(nodes: DataFrame, countries: RegionIndex) -> DataFrame:
    """Return the nodes inside multiple countries, with all matches (``claimants``) and the assigned ``country``."""
    return (
        countries.with_regions(nodes)
        .where(F.size("regions") > 1)
        .select(
            "id",
            F.size("regions").alias("claims"),
            F.array_join("regions.country", "|").alias("claimants"),
            F.array_max("regions")["country"].alias("country"),
            category().alias("condition"),
        )
        .distinct()
    )


def _border_edges(borders: DataFrame, *columns: str | Column) -> DataFrame:
    return ring_edges(outline_rings(borders)).select(*columns, *SEGMENT_COLUMNS)


def find_coastal_pois(
    nodes: DataFrame, borders: DataFrame, radius_m: float = 2000.0
) -> DataFrame:
    """Return unassigned POIs within ``radius_m`` of a border, with the nearest ``country`` and its ``distance_m``."""
    borders = materialize(borders)
    unassigned = with_country(find_pois(nodes), index_countries(borders)).where(
        F.col("country").isNull()
    )
    pois = unassigned.select("id", "condition", *COORDINATE_COLUMNS).distinct()
    min_distance = F.min("distance_m")
    return (
        edges_near(
            pois,
            _border_edges(borders, "geonameid", "country"),
            radius_m + _DISTANCE_TOLERANCE_M,
        )
        .groupBy("id", "condition", "geonameid", "country")
        .agg(min_distance.alias("distance_m"))
        .withColumn("least_m", min_distance.over(Window.partitionBy("id")))
        .where(
            (F.col("least_m") <= radius_m)
            & (F.col("distance_m") <= F.col("least_m") + _DISTANCE_TOLERANCE_M)
        )
        .groupBy("id", "condition")
        .agg(
            F.max_by("country", "geonameid").alias("country"),
            F.when(min_distance < _DISTANCE_TOLERANCE_M, 0.0)
            .otherwise(min_distance)
            .alias("distance_m"),
        )
    )


def count_pois_near_borders(
    nodes: DataFrame,
    borders: DataFrame,
    radius_m: float = 5000.0,
    inner_radius_m: int = 500,
) -> DataFrame:
    """Count POIs per country and category within ``radius_m`` and ``inner_radius_m`` of each other country."""
    borders = materialize(borders)
    pois = (
        locate_pois(nodes, index_countries(borders))
        .select("id", "country", "condition", *COORDINATE_COLUMNS)
        .distinct()
    )
    group_keys = ["country", "other_country", "condition"]
    return (
        edges_near(
            pois,
            _border_edges(borders, F.col("country").alias("other_country")),
            radius_m,
        )
        .where(F.col("country") != F.col("other_country"))
        .groupBy("id", *group_keys)
        .agg(F.min("distance_m").alias("distance_m"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("pois"),
            F.count_if(F.col("distance_m") <= inner_radius_m).alias(
                f"pois_within_{inner_radius_m}m"
            ),
        )
    )


def address_agreement(
    nodes: DataFrame, countries: RegionIndex, country_info: DataFrame
) -> DataFrame:
    """Per country, how many of its nodes' ``addr:country`` codes are its own, another country's, or unknown."""
    tagged_nodes = nodes.where(F.array_contains(tag_keys(), "addr:country")).select(
        "id",
        *COORDINATE_COLUMNS,
        F.upper(F.trim(tag_value("addr:country"))).alias("iso"),
    )
    by_country_and_iso = in_countries(
        tagged_nodes.where(F.col("iso").isNotNull()), countries
    ).groupBy("country", "geonameid", "iso")
    iso_lookup = prepare_lookup_table(
        country_info.groupBy("iso").agg(F.collect_set("geonameid").alias("owners"))
    )
    iso_matches = F.array_contains("owners", F.col("geonameid"))

    def count_nodes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("nodes")).otherwise(0))

    return (
        by_country_and_iso.agg(F.count_distinct("id").alias("nodes"))
        .join(iso_lookup, "iso", "left")
        .groupBy("country")
        .agg(
            F.sum("nodes").alias("checked"),
            count_nodes_if(iso_matches).alias("agreeing"),
            count_nodes_if(~iso_matches).alias("conflicting"),
            count_nodes_if(iso_matches.isNull()).alias("unknown_code"),
        )
        .withColumn("agree_share", F.col("agreeing") / F.col("checked"))
    )
