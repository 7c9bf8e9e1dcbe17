"""Proximity search jobs: around users, hotels and addresses, and between POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.tags import tag_value
from placegrid.operators import clustering, duplicates, nearby, stays
from placegrid.plans import inputs
from placegrid.sources.tables import read_table
from placegrid.vocabulary import CATEGORY_GROUPS


def _named_pois(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.pois(spark, tables, tag_value("name").alias("name"))


def pois_near_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the requested POIs within 1 km of each user position."""
    return nearby.summarise_within(
        read_table(spark, tables, "user_positions"), inputs.pois(spark, tables)
    )


def nearest_pois(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest POIs of the requested category for each user position."""
    return nearby.find_nearest_pois(
        read_table(spark, tables, "user_positions"), inputs.pois(spark, tables)
    )


def poi_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Count user stays of at least five minutes at each POI, for ranking by popularity."""
    return stays.count_visits(
        stays.find_stays(read_table(spark, tables, "user_positions")),
        inputs.pois(spark, tables),
    )


def hotel_hospital_access(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest hospital to each hotel and hostel, both overall and within the same country."""
    return nearby.hospital_access(inputs.store_pois(spark, tables))


def hotel_surroundings(spark: SparkSession, tables: str) -> DataFrame:
    """Count the POIs within 500 m of each hotel and hostel."""
    return nearby.count_pois_near_lodgings(inputs.pois(spark, tables))


def approx_pharmacy_access(spark: SparkSession, tables: str) -> DataFrame:
    """Find each address's approximate nearest pharmacy, at most 10% plus 25 m farther than the true nearest."""
    return nearby.pharmacy_access(
        inputs.nodes(spark, tables), inputs.pois(spark, tables)
    )


def similar_poi_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely duplicates: POI pairs within 100 m whose names differ only by a typo or word order."""
    return duplicates.find_similar_pairs(_named_pois(spark, tables))


def duplicate_poi_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group duplicate nodes that represent the same place, so that the viewer can draw one marker."""
    return duplicates.find_duplicate_groups(_named_pois(spark, tables))


def dining_districts(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster food and nightlife POIs by density (at least three neighbours within 200 m) into districts."""
    is_dining = F.col("condition").isin(
        *CATEGORY_GROUPS["food"], *CATEGORY_GROUPS["nightlife"]
    )
    return clustering.cluster_by_density(
        inputs.pois(spark, tables).where(is_dining), radius_m=200.0, neighbours=3
    )
