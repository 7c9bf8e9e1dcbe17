"""Batch jobs that build the POI store and its variants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.plane import envelope
from placegrid.functions.polygons import all_vertices, element_counts
from placegrid.functions.sphere import COORDINATE_COLUMNS
from placegrid.functions.tags import tag_count, tag_value
from placegrid.operators.changes import VERSIONED_POI_COLUMNS
from placegrid.operators.countries import (
    in_countries,
    index_countries,
    locate_pois,
    locate_tagged_nodes,
    project_store_columns,
)
from placegrid.operators.nodes import (
    classify,
    find_keyed_pois,
    find_pois,
    merge_extracts,
)
from placegrid.operators.outlines import country_borders
from placegrid.operators.reconciliation import (
    diff_row_counts,
    summarise_diff_by_selection,
    unmatched_rows,
)
from placegrid.operators.regions import with_own_province
from placegrid.plans import inputs
from placegrid.runtime import new_job_dir, materialize, side_by_side
from placegrid.sources.border_files import (
    read_country_info,
    read_shapes,
    write_country_info,
    write_shapes,
)
from placegrid.sources.poi_store import read_pois
from placegrid.sources.stores import read_store, write_store
from placegrid.sources.tables import read_nodes, read_table
from placegrid.vocabulary import CATEGORIES, COUNTRIES, KEYED_CATEGORIES


def read_borders(
    spark: SparkSession,
    shapes_path: str,
    country_info_path: str,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Read the shapes and country info TSV files into a border table with numeric polygon rings."""
    return country_borders(
        read_shapes(spark, shapes_path),
        read_country_info(spark, country_info_path),
        countries,
    )


def build_store(
    spark: SparkSession,
    nodes_path: str,
    shapes_path: str,
    country_info_path: str,
    store_path: str,
    *,
    countries: Sequence[str] = COUNTRIES,
    categories: Sequence[str] = CATEGORIES,
    method: str = "winding",
    holes: str = "subtract",
) -> None:
    """Run the main job: build the store from node Parquet and the two border files, overwriting ``store_path``.

    Nodes are scanned once, and only POIs are shuffled. An existing store is not modified until all POIs have
    been computed.
    """
    index = index_countries(
        read_borders(spark, shapes_path, country_info_path, countries), method, holes
    )
    write_store(
        project_store_columns(
            locate_pois(read_nodes(spark, nodes_path), index, categories)
        ),
        store_path,
    )


def export_border_files(spark: SparkSession, tables: str) -> tuple[str, str]:
    """Export the two country tables as TSV inputs for the main job and return their paths."""
    export_dir = new_job_dir(spark, "border-files")
    shapes_path = f"{export_dir}/shapes"
    country_info_path = f"{export_dir}/country_info"
    write_shapes(read_table(spark, tables, "country_shapes"), shapes_path)
    write_country_info(read_table(spark, tables, "country_info"), country_info_path)
    return shapes_path, country_info_path


def _write_and_read_store(
    df: DataFrame, job: str, output: str | None, sort_by: Sequence[str] = ()
) -> DataFrame:
    path = output or new_job_dir(df.sparkSession, job)
    write_store(df, path, sort_by=sort_by)
    return read_store(df.sparkSession, path, df.schema)


def build_poi_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the main job end to end and return the rows read back from the partitioned store."""
    path = output or new_job_dir(spark, "poi-store")
    build_store(
        spark, f"{tables}/nodes.parquet", *export_border_files(spark, tables), path
    )
    return read_pois(spark, path)


def build_angle_sum_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the main job with the angle-sum method and polygon holes filled, to match stores built that way."""
    path = output or new_job_dir(spark, "poi-store")
    border_paths = export_border_files(spark, tables)
    build_store(
        spark,
        f"{tables}/nodes.parquet",
        *border_paths,
        path,
        method="angle_sum",
        holes="fill",
    )
    return read_pois(spark, path)


def reconcile_stores(
    spark: SparkSession, old_path: str, new_path: str, unmatched_path: str
) -> DataFrame:
    """Compare two stores and summarise the rows lost and gained per selection. Neither store is modified.

    Unmatched rows are flagged as lost or gained and written to ``unmatched_path``, which must not exist yet.
    """
    count_diffs = materialize(
        diff_row_counts(read_pois(spark, old_path), read_pois(spark, new_path))
    )
    unmatched_rows(count_diffs).write.parquet(unmatched_path)
    return summarise_diff_by_selection(count_diffs)


def reconcile_poi_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare a store built with angle sums over joined rings against a default rebuild, per selection."""
    output_dir = output or new_job_dir(spark, "reconciliation")
    input_paths = (f"{tables}/nodes.parquet", *export_border_files(spark, tables))
    side_by_side(
        spark,
        lambda: build_store(
            spark, *input_paths, f"{output_dir}/old", method="angle_sum", holes="join"
        ),
        lambda: build_store(spark, *input_paths, f"{output_dir}/new"),
    )
    return reconcile_stores(
        spark, f"{output_dir}/old", f"{output_dir}/new", f"{output_dir}/unmatched"
    )


def prepare_borders(
    spark: SparkSession, tables: str, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return the type, element counts and bounding box of each border parsed from the two TSV files."""
    polygons = F.col("polygons")
    return read_borders(spark, *export_border_files(spark, tables), countries).select(
        "geonameid",
        "country",
        "border_type",
        *element_counts(polygons),
        *envelope(all_vertices(polygons)),
    )


def locate_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a country to each tagged node and drop all other nodes."""
    located = locate_tagged_nodes(
        inputs.nodes(spark, tables), inputs.countries(spark, tables)
    )
    return located.select(
        "id", *COORDINATE_COLUMNS, tag_count().alias("tag_count"), "country"
    )


def extract_pois(
    spark: SparkSession, tables: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Label nodes with their category and name, and drop those without a category."""
    pois = find_pois(inputs.nodes(spark, tables), categories)
    return pois.select(
        "id", *COORDINATE_COLUMNS, "condition", tag_value("name").alias("name")
    )


def build_store_from_extracts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build one store from overlapping country extracts, keeping the latest version of each node."""
    classified = classify(read_table(spark, tables, "extract_nodes"))
    latest = merge_extracts(
        classified.select(
            "id", "version", "extract_name", "condition", *COORDINATE_COLUMNS
        )
    )
    pois = in_countries(
        latest.where(F.col("condition").isNotNull()), inputs.countries(spark, tables)
    )
    return _write_and_read_store(
        pois.select(*VERSIONED_POI_COLUMNS), "extract-store", output
    )


def build_province_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build a store that also supports lookups by province.

    Files are sorted by province within each country and category partition. Lookups can then skip the row groups
    and pages of other provinces, without the store having more small files than the base store.
    """
    pois = with_own_province(
        inputs.store_pois(spark, tables), read_table(spark, tables, "province_shapes")
    )
    store_rows = pois.select(
        "id", "country", "province_id", "province", "condition", *COORDINATE_COLUMNS
    )
    return _write_and_read_store(
        store_rows, "province-store", output, sort_by=["province_id"]
    )


def build_extended_store(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    rules: Mapping[str, Sequence[str]] = KEYED_CATEGORIES,
) -> DataFrame:
    """Build a store that matches categories on tag key and value, listing each POI under every matching category."""
    pois = in_countries(
        find_keyed_pois(inputs.nodes(spark, tables), rules),
        inputs.countries(spark, tables),
    )
    return _write_and_read_store(
        pois.select("id", "condition", "country", *COORDINATE_COLUMNS).distinct(),
        "extended-store",
        output,
    )
