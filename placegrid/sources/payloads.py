"""Precomputed JSON payloads, ``[[latitude, longitude], ...]``, for every selection.

A selection can be far too large for one row or one task, so its payload is stored as numbered pages of bounded
size. Each page is a valid JSON array, and ``fetch_payload`` streams the pages as a single array.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.arrays import collect_in_order
from placegrid.runtime import materialize
from placegrid.sources.poi_store import check_lookup_params
from placegrid.sources.stores import read_folder, read_store, write_folders
from placegrid.vocabulary import SELECTION

PAGE_SCHEMA = (
    "country string, condition string, page_no long, poi_count long, payload string"
)
POIS_PER_PAGE = 10_000


def render_pages(pois: DataFrame, pois_per_page: int = POIS_PER_PAGE) -> DataFrame:
    """Split each selection into pages of about ``pois_per_page`` POIs, numbered from 0, and serialize each as JSON.

    Pages are assigned by hashing each row's position in a checkpoint, which avoids a sort and spreads duplicate rows.
    """
    points = materialize(pois.select(*SELECTION, "latitude", "longitude"))
    page_counts = points.groupBy(*SELECTION).agg(
        F.ceil(F.count("*") / pois_per_page).alias("pages")
    )
    coordinates = F.sort_array(F.collect_list(F.array("latitude", "longitude")))
    return (
        points.withColumn("row_no", F.monotonically_increasing_id())
        .join(F.broadcast(page_counts), list(SELECTION))
        .withColumn("page_no", F.pmod(F.xxhash64("row_no"), "pages"))
        .repartition(*SELECTION, "page_no")
        .groupBy(*SELECTION, "page_no")
        .agg(F.count("*").alias("poi_count"), F.to_json(coordinates).alias("payload"))
    )


def write_pages(pages: DataFrame, path: str) -> None:
    """Write rendered pages partitioned by country and sorted by category, overwriting any existing pages."""
    write_folders(
        pages.hint("rebalance", "country").sortWithinPartitions(*SELECTION, "page_no"),
        path,
        ["country"],
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored pages."""
    return read_store(spark, path, PAGE_SCHEMA)


def _stream_json_array(items: DataFrame) -> Iterator[str]:
    """Yield a single-column DataFrame's strings as JSON array chunks, holding one partition in memory at a time."""
    yield "["
    for index, (item,) in enumerate(items.toLocalIterator()):
        yield f",{item}" if index else item
    yield "]"


def _strip_payload_brackets() -> Column:
    return F.substr("payload", F.lit(2), F.length("payload") - 2)


def stream_selection(selection: DataFrame) -> Iterator[str]:
    """Stream the JSON payload for one selection's POIs in chunks, without shuffling or writing any data."""
    return _stream_json_array(
        selection.select(F.to_json(F.array("latitude", "longitude")))
    )


def fetch_payload(
    spark: SparkSession, path: str, country: str, category: str
) -> Iterator[str]:
    """Stream the stored payload for one country and category in chunks, or ``[]`` if there is none."""
    check_lookup_params(country, category)
    pages = read_folder(spark, path, PAGE_SCHEMA, {"country": country}).where(
        F.col("condition") == category
    )
    return _stream_json_array(pages.select(_strip_payload_brackets()))


def merge_page_payloads(pages: DataFrame) -> DataFrame:
    """Merge pages into one row per selection with the full payload, for callers that do not support pagination.

    Spark limits a single value to 2 GB, or about 80 million POIs. Larger selections must remain paginated.
    """
    ordered_payloads = collect_in_order(_strip_payload_brackets(), "page_no")
    return pages.groupBy(*SELECTION).agg(
        F.sum("poi_count").alias("poi_count"),
        F.concat(F.lit("["), F.array_join(ordered_payloads, ","), F.lit("]")).alias(
            "payload"
        ),
    )
