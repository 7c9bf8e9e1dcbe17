"""Readers and writers for the country shapes and country info files, both TSV with a header row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from placegrid.functions.geojson import geometry_type

_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SHAPE_OPTIONS = {**_TSV_OPTIONS, "quote": ""}
_COUNTRY_OPTIONS = {**_TSV_OPTIONS, "escape": '"', "multiLine": "true"}


def _read_by_header(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str],
    column_types: Mapping[str, DataType],
) -> DataFrame:
    """Read the columns in ``column_types`` with their declared types, ignoring header order and case."""
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    missing = [name for name in column_types if name not in header]
    if missing:
        raise ValueError(
            f"{path} lacks {', '.join(missing)}; its header has {', '.join(header)}."
        )
    schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    return spark.read.options(**options).schema(schema).csv(path).select(*column_types)


def read_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``geonameid`` and ``geojson`` from a shapes file, in which the JSON is unquoted."""
    return _read_by_header(
        spark, path, _SHAPE_OPTIONS, {"geonameid": LongType(), "geojson": StringType()}
    )


def read_country_info(spark: SparkSession, path: str) -> DataFrame:
    """Read ``geonameid`` and ``country`` from a country info file, ignoring its other columns."""
    return _read_by_header(
        spark,
        path,
        _COUNTRY_OPTIONS,
        {"geonameid": LongType(), "country": StringType()},
    )


def write_shapes(shapes: DataFrame, path: str) -> None:
    """Write a shapes file with one line per shape.

    Tabs and line breaks are insignificant whitespace in valid JSON, so they are replaced with spaces. Malformed
    values that contain them cannot be written on one line and are left blank.
    """
    geojson = F.col("geojson")
    delimiter_pattern = r"[\t\r\n]"
    single_line = F.when(~geojson.rlike(delimiter_pattern), geojson).when(
        geometry_type(geojson).isNotNull(),
        F.regexp_replace(geojson, delimiter_pattern, " "),
    )
    shapes.select("geonameid", single_line.alias("geojson")).write.options(
        **_SHAPE_OPTIONS
    ).csv(path)


def write_country_info(country_info: DataFrame, path: str) -> None:
    """Write a country info file with all columns of ``country_info``."""
    country_info.write.options(**_COUNTRY_OPTIONS).csv(path)
