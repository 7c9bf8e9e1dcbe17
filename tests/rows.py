"""Builders for small test DataFrames. All places, names and devices in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placegrid.operators.outlines import country_borders, valid_outlines
from placegrid.sources.tables import NODE_SCHEMA, SCHEMAS

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
IN_ITALY = (5.0, 5.0)
IN_GREECE = (5.0, 15.0)
AT_SEA = (50.0, 50.0)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_input_table(
    spark: SparkSession, name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from row tuples using the named input table's schema."""
    return make_df(spark, NODE_SCHEMA if name == "nodes" else SCHEMAS[name], rows)


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return a rectangle as a closed, counter-clockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def polygon(*rings: Sequence) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*parts: Sequence) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": parts})


def regions(spark: SparkSession, shapes: Mapping[int, Sequence]) -> DataFrame:
    """Create outlines keyed by ``region`` from lists of multipolygon parts."""
    rows = [(region, multipolygon(*parts)) for region, parts in shapes.items()]
    return valid_outlines(make_df(spark, "region long, geojson string", rows))


def layer(
    spark: SparkSession, shapes: Mapping[int, Sequence], name: str = "town"
) -> DataFrame:
    """Create outlines keyed by ``layer`` and ``shape_id`` from lists of multipolygon parts."""
    rows = [
        (name, shape_id, multipolygon(*parts)) for shape_id, parts in shapes.items()
    ]
    return valid_outlines(
        make_df(spark, "layer string, shape_id long, geojson string", rows)
    )


def make_points(
    spark: SparkSession, points: Sequence[tuple[float | None, float | None]]
) -> DataFrame:
    """Create a DataFrame of points from (x, y) pairs, using the list index as ``id``."""
    return make_df(
        spark,
        "id long, longitude double, latitude double",
        [(i, *point) for i, point in enumerate(points)],
    )


def make_borders(
    spark: SparkSession, shapes: Sequence[tuple[int, str, str | None]]
) -> DataFrame:
    """Create the country border table from (id, name, GeoJSON string) tuples."""
    df = make_df(spark, "geonameid long, country string, geojson string", shapes)
    return country_borders(df.drop("country"), df.drop("geojson"))


def two_countries(spark: SparkSession) -> DataFrame:
    """Create borders for two ten-degree squares that share an edge at longitude 10."""
    return make_borders(
        spark,
        [
            (1, "Italy", polygon(box(0, 0, 10, 10))),
            (2, "Greece", polygon(box(10, 0, 20, 10))),
        ],
    )


def tags(*tag_pairs: str) -> list[tuple[str, ...]]:
    """Parse ``key=value`` strings into a tag list."""
    return [tuple(pair.split("=", 1)) for pair in tag_pairs]


def node(node_id: int, point: tuple, *tag_pairs: str, version: int = 1) -> tuple:
    """Build a ``nodes`` row at (latitude, longitude), last edited ``version`` seconds after the epoch."""
    return (node_id, version, version * 1000, 1, 1, "mapper", tags(*tag_pairs), *point)


def make_node_change(
    node_id: int, version: int, point: tuple | None, *tag_pairs: str, release: int = 1
) -> tuple:
    """Build a ``node_changes`` row, which is a delete if ``point`` is None."""
    row = node(node_id, point or (None, None), *tag_pairs, version=version)
    return (*row, point is not None, release, START + timedelta(days=release))


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def position(
    position_id: int,
    event_minute: float,
    received_minute: float,
    point: tuple,
    device: int = 1,
    category: str = "bar",
) -> tuple:
    """Build a ``user_positions`` row, with times given in minutes after ``START``."""
    return (
        position_id,
        device,
        at_minute(event_minute),
        at_minute(received_minute),
        *point,
        None,
        category,
    )


def request(
    request_id: int,
    event_minute: float,
    received_minute: float,
    device: int | None = 1,
    country: str = "italy",
    param: str = "bar",
) -> tuple:
    """Build a ``selection_requests`` row with no viewport, with times given in minutes after ``START``."""
    return (
        request_id,
        device,
        at_minute(event_minute),
        at_minute(received_minute),
        country,
        param,
        None,
        None,
        None,
        None,
    )
