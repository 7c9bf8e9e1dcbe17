"""Jobs that run point-in-polygon joins and compare containment methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.sphere import (
    COORDINATE_COLUMNS,
    coordinates_if_valid,
    valid_coordinates,
)
from placegrid.operators import extracts, plane_joins
from placegrid.operators.containment import containment_join
from placegrid.operators.countries import country_regions, with_country
from placegrid.operators.outline_checks import RING_KEY
from placegrid.operators.diagonal_ray import diagonal_ray_matches
from placegrid.operators.outlines import valid_outlines, with_envelopes
from placegrid.operators.regions import index_shapes
from placegrid.operators.scanlines import assign_by_scanline
from placegrid.plans import inputs
from placegrid.runtime import side_by_side
from placegrid.sources.tables import read_table


def _points(spark: SparkSession, tables: str) -> DataFrame:
    return (
        inputs.nodes(spark, tables)
        .where(valid_coordinates())
        .select("id", *COORDINATE_COLUMNS)
        .distinct()
    )


def _country_shapes(spark: SparkSession, tables: str) -> DataFrame:
    return valid_outlines(
        read_table(spark, tables, "country_shapes")
    ).withColumnRenamed("geonameid", "region")


def _join_country_shapes(spark: SparkSession, tables: str, method: str) -> DataFrame:
    matches = containment_join(
        _points(spark, tables), _country_shapes(spark, tables), method
    )
    return matches.select("id", F.col("region").alias("geonameid"))


def _containment_results(spark: SparkSession, tables: str) -> DataFrame:
    return extracts.containment_by_method(
        read_table(spark, tables, "extract_nodes"), inputs.borders(spark, tables)
    )


def assign_country(spark: SparkSession, tables: str) -> DataFrame:
    """Assign at most one country to each node row, keeping every row. The nodes are not shuffled."""
    assigned = with_country(
        inputs.nodes(spark, tables), inputs.countries(spark, tables)
    )
    return assigned.select("id", "geonameid", "country")


def approx_assign_country(spark: SparkSession, tables: str) -> DataFrame:
    """Assign countries by scanline, without edge tests. Errors occur only within 0.01 degrees of a border."""
    assigned = assign_by_scanline(
        _points(spark, tables), country_regions(inputs.borders(spark, tables))
    )
    return assigned.select("id", "region.country")


def contains_angle_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Join nodes to all containing country shapes using signed angle summation."""
    return _join_country_shapes(spark, tables, "angle_sum")


def contains_crossing(spark: SparkSession, tables: str) -> DataFrame:
    """Join nodes to all containing country shapes using horizontal ray casting (even-odd rule)."""
    return _join_country_shapes(spark, tables, "crossing")


def contains_diagonal_ray(spark: SparkSession, tables: str) -> DataFrame:
    """Join nodes to all containing country shapes using bounding box and vertex checks and diagonal ray casting."""
    matches = diagonal_ray_matches(
        _points(spark, tables), _country_shapes(spark, tables)
    )
    return matches.select("id", F.col("region").alias("geonameid"))


def contains_snapped(spark: SparkSession, tables: str) -> DataFrame:
    """Join nodes to all containing country shapes after snapping to a 0.01-degree grid."""
    return _join_country_shapes(spark, tables, "snapped")


def bbox_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join nodes to every ring, in any layer, whose bounding box contains them."""
    envelopes = with_envelopes(inputs.rings(spark, tables)).drop("ring")
    return plane_joins.bbox_join(_points(spark, tables), envelopes).select(
        "id", *RING_KEY
    )


def points_inside(spark: SparkSession, tables: str) -> DataFrame:
    """Clip each country extract to its own border, islands included."""
    extract_nodes = read_table(spark, tables, "extract_nodes").select(
        "extract_name", "id", *COORDINATE_COLUMNS
    )
    return extracts.inside_own_border(extract_nodes, inputs.countries(spark, tables))


def points_outside(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows outside their extract's border, along with the country that contains them."""
    outside = extracts.outside_own_border(
        read_table(spark, tables, "extract_nodes"), inputs.countries(spark, tables)
    )
    return outside.select("extract_name", "id", *coordinates_if_valid(), "lies_in")


def inside_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each extract's points inside its own border, per containment method."""
    return extracts.containment_rates(_containment_results(spark, tables))


def method_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Return the extract points on which the four containment methods disagree."""
    return extracts.find_method_disagreements(_containment_results(spark, tables))


def locate_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Reverse geocode each user position to a country, province and town, resolving each level independently."""
    positions = (
        read_table(spark, tables, "user_positions")
        .select("position_id", *COORDINATE_COLUMNS)
        .distinct()
    )
    town_index, province_index, country_index = side_by_side(
        spark,
        lambda: index_shapes(read_table(spark, tables, "town_shapes"), "town_id"),
        lambda: index_shapes(
            read_table(spark, tables, "province_shapes"), "province_id"
        ),
        lambda: inputs.countries(spark, tables),
    )
    with_town = town_index.assign(positions).withColumnRenamed("region", "town_id")
    located = with_country(
        province_index.assign(with_town).withColumnRenamed("region", "province_id"),
        country_index,
    )
    return located.select("position_id", "country", "province_id", "town_id")
