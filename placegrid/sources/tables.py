"""The Parquet input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

NODE_SCHEMA = (
    "id long, version int, timestamp long, changeset long, uid int, user_sid string, "
    "tags array<struct<key:string,value:string>>, latitude double, longitude double"
)
SCHEMAS = {
    "country_shapes": "geonameid long, geojson string",
    "country_info": (
        "geonameid long, country string, iso string, capital string, population long, currencycode string, "
        "phone string"
    ),
    "province_shapes": "province_id long, geonameid long, name string, geojson string",
    "town_shapes": "town_id long, name string, population long, geojson string",
    "node_changes": f"{NODE_SCHEMA}, visible boolean, release_no int, published_at timestamp",
    "user_positions": (
        "position_id long, device_id long, recorded_at timestamp, received_at timestamp, latitude double, "
        "longitude double, accuracy_m double, wanted string"
    ),
    "selection_requests": (
        "request_id long, device_id long, requested_at timestamp, received_at timestamp, country string, "
        "param string, south double, west double, north double, east double"
    ),
}
NODE_TABLES = ("nodes", "extract_nodes")


def check_node_columns(nodes: DataFrame) -> DataFrame:
    """Return ``nodes`` unchanged, or raise ``ValueError`` if it lacks coordinates or a key/value tag array."""
    types = {field.name.lower(): field.dataType for field in nodes.schema}
    missing = [name for name in ("latitude", "longitude", "tags") if name not in types]
    if missing:
        raise ValueError(
            f"The node input lacks {', '.join(missing)}; its columns are {', '.join(types)}."
        )
    tags_type = types["tags"]
    element_type = tags_type.elementType if isinstance(tags_type, ArrayType) else None
    if not (
        isinstance(element_type, StructType)
        and {"key", "value"} <= set(element_type.names)
    ):
        raise ValueError(
            f"The node input's tags must be a list of keys and values, not {tags_type.simpleString()}."
        )
    return nodes


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read node files. The schema is inferred because tags may be string or binary."""
    return check_node_columns(spark.read.parquet(path))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a single file or a directory."""
    path = f"{tables_dir}/{name}.parquet"
    return (
        read_nodes(spark, path)
        if name in NODE_TABLES
        else spark.read.schema(SCHEMAS[name]).parquet(path)
    )
