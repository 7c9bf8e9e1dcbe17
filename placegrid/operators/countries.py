"""Assign countries to nodes and build the rows of the POI store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.polygons import (
    concat_rings,
    restore_open_rings,
    rings_as_parts,
)
from placegrid.operators.containment import RegionIndex, with_hole_rule
from placegrid.operators.nodes import filter_coordinates, filter_tagged, find_pois
from placegrid.vocabulary import CATEGORIES


def country_regions(borders: DataFrame) -> DataFrame:
    """Convert the border table to outlines for a containment join. Overlaps resolve to the highest ``geonameid``."""
    return borders.select(F.struct("geonameid", "country").alias("region"), "polygons")


def index_countries(
    borders: DataFrame, method: str = "winding", holes: str = "subtract"
) -> RegionIndex:
    """Build a spatial index over the border table for country lookups.

    Besides ``subtract`` and ``fill``, ``holes`` accepts ``join`` for compatibility with stores built with that rule:
    the rings of a Polygon are concatenated as they appear in the source, and a MultiPolygon contains a point if any
    of its rings does.
    """
    if holes == "join":
        polygons = F.col("polygons")
        merged = F.when(
            F.col("border_type") == "Polygon",
            concat_rings(restore_open_rings(polygons, F.col("open_rings"))),
        )
        borders = borders.withColumn(
            "polygons", merged.otherwise(rings_as_parts(polygons))
        )
        holes = "fill"
    return RegionIndex(with_hole_rule(country_regions(borders), holes), method)


def with_country(points: DataFrame, countries: RegionIndex) -> DataFrame:
    """Add ``geonameid`` and ``country`` to every point; both are null for points outside all borders."""
    return countries.assign(points).select(
        *points.columns, "region.geonameid", "region.country"
    )


def drop_unassigned(points: DataFrame) -> DataFrame:
    """Drop the points that ``with_country`` did not match to a country."""
    return points.where(F.col("country").isNotNull())


def in_countries(points: DataFrame, countries: RegionIndex) -> DataFrame:
    """Return the points that fall inside a country, with its ``geonameid`` and ``country``."""
    return drop_unassigned(with_country(points, countries))


def locate_tagged_nodes(nodes: DataFrame, countries: RegionIndex) -> DataFrame:
    """Return tagged nodes with their country and unchanged tags, rebalancing partitions by country."""
    return in_countries(filter_tagged(filter_coordinates(nodes)), countries).hint(
        "rebalance", "country"
    )


def locate_pois(
    nodes: DataFrame, countries: RegionIndex, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return nodes with a ``condition`` and a ``country``. The tag filter runs first as it is cheap and selective."""
    return in_countries(find_pois(nodes, categories), countries)


def project_store_columns(pois: DataFrame) -> DataFrame:
    """Select the four columns of the plain store, without deduplicating."""
    return pois.select("latitude", "longitude", "country", "condition")
