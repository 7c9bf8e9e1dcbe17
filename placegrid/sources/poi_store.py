"""Lookups in the POI store, a Parquet dataset partitioned as ``country=NAME/condition=CATEGORY``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.sources.stores import read_folder, read_store
from placegrid.vocabulary import NO_CATEGORY_PICKED

STORE_SCHEMA = "latitude double, longitude double, country string, condition string"
PROVINCE_STORE_SCHEMA = "id long, country string, province_id long, province string, condition string, latitude double, longitude double"


def read_pois(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of the base POI store."""
    return read_store(spark, path, STORE_SCHEMA)


def check_lookup_params(country: str | None, category: str | None) -> None:
    """Raise ``ValueError`` if the country or category is missing."""
    if country is None or category in (None, NO_CATEGORY_PICKED):
        raise ValueError("A lookup needs both a country and a category.")


def read_selection(
    spark: SparkSession,
    path: str,
    country: str | None,
    category: str | None,
    schema: str = STORE_SCHEMA,
) -> DataFrame:
    """Read the stored POIs for one country and category. Unknown values return no rows."""
    check_lookup_params(country, category)
    return read_folder(spark, path, schema, {"country": country, "condition": category})


def read_province_selection(
    spark: SparkSession, path: str, country: str, province_id: int, category: str
) -> DataFrame:
    """Read a province's POIs from one province store partition, skipping row groups via predicate pushdown."""
    selection = read_selection(spark, path, country, category, PROVINCE_STORE_SCHEMA)
    return selection.where(F.col("province_id") == province_id)
