"""Geometry jobs for country, province and town outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.geojson import to_geojson
from placegrid.functions.plane import envelope
from placegrid.functions.polygons import area_km2, element_counts
from placegrid.operators.countries import country_regions
from placegrid.operators.coverage import clean_coverage
from placegrid.operators.neighbours import region_neighbours
from placegrid.operators.outline_checks import (
    RING_KEY,
    find_intersecting_edges,
    outline_overlaps,
    ring_faults,
)
from placegrid.operators.outlines import attach_geometry, ring_edges, valid_outlines
from placegrid.operators.simplify import simplified_vertices
from placegrid.plans import inputs
from placegrid.runtime import spread, repartition_small_scan
from placegrid.sources.tables import read_table

TOWN_TOLERANCE_DEGREES = 0.0005
BORDER_TOLERANCE_DEGREES = 0.02
TOWN_SLIVER_DEGREES = 0.00005
BORDER_SLIVER_DEGREES = 0.001


def parse_geojson(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each shape's GeoJSON and report its validation status, geometry type and element counts."""
    parsed = attach_geometry(inputs.shapes(spark, tables))
    return parsed.select(
        "layer", "shape_id", "status", "border_type", *element_counts(F.col("polygons"))
    )


def border_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the closed rings of all shapes into one row per vertex."""
    vertices = inputs.rings(spark, tables).select(
        *RING_KEY, F.posexplode("ring").alias("vertex_no", "vertex")
    )
    return vertices.select(
        *RING_KEY,
        "vertex_no",
        F.col("vertex.x").alias("longitude"),
        F.col("vertex.y").alias("latitude"),
    )


def ring_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the vertex count and bounding box of each ring."""
    return inputs.rings(spark, tables).select(
        *RING_KEY,
        (F.col("ring_no") > 0).alias("is_hole"),
        F.size("ring").alias("vertices"),
        *envelope(F.col("ring")),
    )


def border_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges between consecutive vertices of all rings."""
    return ring_edges(inputs.rings(spark, tables))


def segment_intersection_join(spark: SparkSession, tables: str) -> DataFrame:
    """Find shared and conflicting borders: edges of two shapes in the same layer that cross, touch or overlap."""
    aliases = {
        "shape_id": "shape",
        "part_no": "part",
        "ring_no": "ring",
        "edge_no": "edge",
    }
    key_columns = (
        F.col(f"{name}_{side}").alias(f"{alias}_{side}")
        for side in "ab"
        for name, alias in aliases.items()
    )
    return find_intersecting_edges(border_edges(spark, tables)).select(
        "layer", *key_columns, "identical"
    )


def validate_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Check each ring for geometry errors that cause containment methods to disagree."""
    return ring_faults(valid_outlines(inputs.shapes(spark, tables)))


def simplify_borders(spark: SparkSession, tables: str) -> DataFrame:
    """Simplify each ring within its layer's tolerance and return the remaining vertices."""
    tolerance = F.when(F.col("layer") == "town", TOWN_TOLERANCE_DEGREES).otherwise(
        BORDER_TOLERANCE_DEGREES
    )
    return simplified_vertices(inputs.rings(spark, tables), tolerance)


def town_country_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the countries that each town intersects, and whether they fully contain it."""
    towns = repartition_small_scan(
        read_table(spark, tables, "town_shapes"), "town_id"
    ).withColumnRenamed("town_id", "region")
    overlaps = outline_overlaps(
        valid_outlines(towns), country_regions(inputs.borders(spark, tables))
    )
    return overlaps.select(
        F.col("inner").alias("town_id"),
        "outer.geonameid",
        "outer.country",
        "wholly_inside",
    )


def country_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Return each country's neighbours and shared border lengths, for suggestions in the viewer."""
    return region_neighbours(country_regions(inputs.borders(spark, tables))).select(
        "region.geonameid",
        F.col("neighbour.geonameid").alias("neighbour_id"),
        "region.country",
        F.col("neighbour.country").alias("neighbour"),
        "shared_km",
    )


def repair_border_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Remove self-intersections, overlaps and slivers from each layer, assigning overlaps to the highest shape ID."""
    deduplicated = (
        inputs.shapes(spark, tables)
        .groupBy("layer", "geojson")
        .agg(F.max("shape_id").alias("shape_id"))
    )
    sliver_width = F.when(F.col("layer") == "town", TOWN_SLIVER_DEGREES).otherwise(
        BORDER_SLIVER_DEGREES
    )
    polygons = F.col("polygons")
    return clean_coverage(
        valid_outlines(spread(deduplicated, "layer", "shape_id")), sliver_width
    ).select(
        "layer",
        "shape_id",
        *element_counts(polygons),
        area_km2(polygons).alias("area_km2"),
        to_geojson(polygons).alias("geojson"),
    )
