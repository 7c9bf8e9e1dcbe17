"""Individual stages of the main job, exposed as standalone jobs for inspecting what goes into the store."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions import tags
from placegrid.functions.geojson import to_geojson
from placegrid.functions.polygons import element_counts
from placegrid.functions.sphere import COORDINATE_COLUMNS
from placegrid.operators import countries, nodes, outlines
from placegrid.plans import inputs
from placegrid.runtime import new_job_dir
from placegrid.sources import border_files
from placegrid.sources.poi_store import read_pois
from placegrid.sources.stores import cluster_rows, write_store
from placegrid.sources.tables import read_table
from placegrid.vocabulary import SELECTION


def _node_summary(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.select(
        "id", *COORDINATE_COLUMNS, tags.tag_count().alias("tag_count")
    )


def scan_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return every node row with its coordinates and tag count."""
    return _node_summary(inputs.nodes(spark, tables))


def scan_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip each layer through a TSV file, and report each shape's validation status and element counts."""
    output_dir = new_job_dir(spark, "shape-files")
    layer_dfs = []
    for layer, id_column in inputs.LAYERS.items():
        shapes = read_table(spark, tables, f"{layer}_shapes").withColumn(
            "geonameid", F.col(id_column)
        )
        border_files.write_shapes(shapes, f"{output_dir}/{layer}")
        layer_dfs.append(
            border_files.read_shapes(spark, f"{output_dir}/{layer}").withColumn(
                "layer", F.lit(layer)
            )
        )
    parsed = outlines.attach_geometry(functools.reduce(DataFrame.union, layer_dfs))
    return parsed.select(
        "layer",
        F.col("geonameid").alias("shape_id"),
        "status",
        *element_counts(F.col("polygons")),
    )


def scan_country_info(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the country info through a TSV file, and add each country's request count, listed or not."""
    path = new_job_dir(spark, "country-file")
    border_files.write_country_info(read_table(spark, tables, "country_info"), path)
    by_country = read_table(spark, tables, "selection_requests").groupBy(
        F.col("country").alias("asked_for")
    )
    counts = by_country.agg(F.count_distinct("request_id").alias("requests"))
    joined = border_files.read_country_info(spark, path).join(
        counts, F.lower("country") == F.col("asked_for"), "left"
    )
    return joined.drop("asked_for").fillna(0, ["requests"])


def _named_shapes(spark: SparkSession, tables: str) -> DataFrame:
    return outlines.join_country_names(
        *(read_table(spark, tables, f"country_{part}") for part in ("shapes", "info"))
    )


def _nodes_per_shape(shapes_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    matches = countries.index_countries(outlines.valid_outlines(shapes_df)).matches(
        nodes_df
    )
    counts = matches.groupBy("region.geonameid").agg(F.count("*").alias("node_rows"))
    return (
        shapes_df.select("geonameid", "country")
        .join(counts, "geonameid", "left")
        .fillna(0, ["node_rows"])
    )


def join_country_names(spark: SparkSession, tables: str) -> DataFrame:
    """Count the node rows inside each named country shape, including unlisted countries."""
    return _nodes_per_shape(_named_shapes(spark, tables), inputs.nodes(spark, tables))


def filter_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the shapes to the listed countries, and count the node rows inside each."""
    return _nodes_per_shape(
        outlines.filter_countries(_named_shapes(spark, tables)),
        inputs.nodes(spark, tables),
    )


def filter_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the node rows that have both coordinates, including out-of-range values."""
    return _node_summary(nodes.filter_coordinates(inputs.nodes(spark, tables)))


def filter_tagged(spark: SparkSession, tables: str) -> DataFrame:
    """Return the node rows that have at least one tag."""
    return _node_summary(nodes.filter_tagged(inputs.nodes(spark, tables)))


def tag_values(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each node row's tag values as strings, along with their array positions."""
    return inputs.nodes(spark, tables).select(
        "id", F.posexplode(tags.tag_values()).alias("tag_no", "tag_value")
    )


def classify_pois(spark: SparkSession, tables: str) -> DataFrame:
    """Return every node row with its category, which is null if unclassified."""
    return nodes.classify(inputs.nodes(spark, tables)).select("id", "condition")


def drop_unclassified(spark: SparkSession, tables: str) -> DataFrame:
    """Return the node rows that have a category, regardless of their coordinates."""
    return nodes.classify(nodes.drop_unclassified(inputs.nodes(spark, tables))).select(
        "id", "condition"
    )


def drop_unassigned(spark: SparkSession, tables: str) -> DataFrame:
    """Return the node rows located in a listed country, including untagged nodes."""
    assigned = countries.with_country(
        inputs.nodes(spark, tables), inputs.countries(spark, tables)
    )
    return countries.drop_unassigned(assigned).select("id", "country")


def project_pois(spark: SparkSession, tables: str) -> DataFrame:
    """Project the POIs to the store schema without writing them."""
    return countries.project_store_columns(inputs.store_rows(spark, tables))


def cluster_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the store rows by country and category, as is done before writing."""
    return cluster_rows(project_pois(spark, tables), SELECTION)


def write_poi_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the store directly from the input tables, and return the rows read back from it."""
    path = output or new_job_dir(spark, "poi-store")
    write_store(project_pois(spark, tables), path)
    return read_pois(spark, path)


def attach_geometry(spark: SparkSession, tables: str) -> DataFrame:
    """Return each valid shape with its geometry normalised to a 2D MultiPolygon with closed rings."""
    parsed = outlines.valid_outlines(inputs.shapes(spark, tables))
    return parsed.select(
        "layer",
        "shape_id",
        "border_type",
        to_geojson(F.col("polygons")).alias("geojson"),
    )
