"""Jobs that serve the viewer: POI store lookups, their JSON payloads and map viewports."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placegrid.operators import selections
from placegrid.plans import inputs
from placegrid.plans.stages import project_pois, write_poi_store
from placegrid.runtime import new_job_dir
from placegrid.sources import payloads
from placegrid.sources.poi_store import read_selection
from placegrid.sources.stores import write_store
from placegrid.sources.tables import read_table
from placegrid.vocabulary import SELECTION

# Four popular lookups, and two that must return no rows.
DEFAULT_LOOKUPS = (
    ("italy", "hotel"),
    ("greece", "restaurant"),
    ("united kingdom", "pub"),
    ("switzerland", "pharmacy"),
    ("atlantis", "hotel"),
    ("*", "bar"),
)


def select_pois(
    spark: SparkSession,
    tables: str,
    lookups: Sequence[tuple[str, str]] = DEFAULT_LOOKUPS,
) -> DataFrame:
    """Write the store and answer lookups of a country and a category, each from its own folder alone."""
    path = new_job_dir(spark, "poi-store")
    write_store(project_pois(spark, tables), path)
    results = (
        read_selection(spark, path, country, category) for country, category in lookups
    )
    return functools.reduce(DataFrame.union, results).select(
        *SELECTION, "latitude", "longitude"
    )


def export_selection_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each selection's JSON payload as size-limited pages, and return the pages."""
    path = output or new_job_dir(spark, "payloads")
    payloads.write_pages(payloads.render_pages(write_poi_store(spark, tables)), path)
    return payloads.read_pages(spark, path)


def export_selection_json(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each selection's JSON payload, and return each payload as a single string."""
    return payloads.merge_page_payloads(export_selection_pages(spark, tables, output))


def selection_viewports(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the map viewport (centre and bounding box) of each selection."""
    return selections.viewports(inputs.store_rows(spark, tables))


def selection_center(spark: SparkSession, tables: str) -> DataFrame:
    """Return the POI count and mean position of each selection."""
    return selection_viewports(spark, tables).select(
        *SELECTION, "poi_count", "center_lat", "center_lon"
    )


def selection_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bounding box of each selection."""
    return selection_viewports(spark, tables).select(
        *SELECTION, "min_lat", "max_lat", "min_lon", "max_lon"
    )


def approx_trimmed_viewports(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a viewport for each selection, excluding remote islands and other outliers."""
    return selections.trimmed_viewports(inputs.store_rows(spark, tables))


def sample_selections(spark: SparkSession, tables: str) -> DataFrame:
    """Take a uniform, deterministic sample of up to 50 POIs per selection, to show while the full result loads."""
    sampled = selections.sample_per_selection(inputs.store_pois(spark, tables))
    return sampled.select("id", *SELECTION, "latitude", "longitude", "selection_size")


def answer_selection_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the request log against the written store, returning each request's status and viewport."""
    return selections.answer_requests(
        read_table(spark, tables, "selection_requests"), write_poi_store(spark, tables)
    )


def pois_in_map_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Count the POIs of each requested selection that were visible in the user's viewport."""
    requests = read_table(spark, tables, "selection_requests")
    return selections.count_in_windows(requests, inputs.store_pois(spark, tables))
