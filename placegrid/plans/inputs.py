"""Views of the input tables shared across jobs."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.sphere import COORDINATE_COLUMNS
from placegrid.operators.containment import RegionIndex
from placegrid.operators.countries import index_countries, locate_pois
from placegrid.operators.nodes import find_pois
from placegrid.operators.outlines import country_borders, outline_rings, valid_outlines
from placegrid.operators.regions import count_pois_in_towns
from placegrid.runtime import repartition_small_scan
from placegrid.sources.tables import read_table

LAYERS = {"country": "geonameid", "province": "province_id", "town": "town_id"}


def nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Read the node snapshot, including duplicate rows."""
    return read_table(spark, tables, "nodes")


def borders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the border table for the listed countries."""
    return country_borders(
        read_table(spark, tables, "country_shapes"),
        read_table(spark, tables, "country_info"),
    )


def countries(spark: SparkSession, tables: str) -> RegionIndex:
    """Build a spatial index of the country borders for point lookups."""
    return index_countries(borders(spark, tables))


def shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Union the ``geojson`` strings of all three layers, keyed by ``layer`` and ``shape_id``."""
    layer_dfs = (
        read_table(spark, tables, f"{layer}_shapes").select(
            F.lit(layer).alias("layer"), F.col(id_column).alias("shape_id"), "geojson"
        )
        for layer, id_column in LAYERS.items()
    )
    return repartition_small_scan(
        functools.reduce(DataFrame.union, layer_dfs), "layer", "shape_id"
    )


def rings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rings of all valid shapes."""
    return outline_rings(
        valid_outlines(shapes(spark, tables)).select("layer", "shape_id", "polygons")
    )


def pois(spark: SparkSession, tables: str, *more: Column) -> DataFrame:
    """Return deduplicated POIs regardless of country, with any extra columns given in ``more``."""
    return (
        find_pois(nodes(spark, tables))
        .select("id", "condition", *COORDINATE_COLUMNS, *more)
        .distinct()
    )


def store_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the POIs in the listed countries, including duplicate rows."""
    located = locate_pois(nodes(spark, tables), countries(spark, tables))
    return located.select(
        "id", "geonameid", "country", "condition", *COORDINATE_COLUMNS
    )


def store_pois(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated POIs in the listed countries."""
    return store_rows(spark, tables).distinct()


def town_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the population, area and POI counts by category for each valid town."""
    return count_pois_in_towns(
        find_pois(nodes(spark, tables)), read_table(spark, tables, "town_shapes")
    )
