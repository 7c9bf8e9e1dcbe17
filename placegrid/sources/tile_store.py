"""Parquet storage for encoded vector tiles, partitioned by zoom and sorted by tile.

There are too many tiles to write one file each. Sorting lets readers locate a tile from Parquet statistics instead.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.functions.tile_format import PAGE_SCHEMA, merge_pages
from placegrid.sources.stores import read_folder, read_store, write_folders


def write_tiles(pages: DataFrame, path: str) -> None:
    """Overwrite the store with encoded pages that are already range-partitioned by tile."""
    write_folders(
        pages.sortWithinPartitions("zoom", "tile_x", "tile_y"), path, ["zoom"]
    )


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored pages."""
    return read_store(spark, path, PAGE_SCHEMA)


def fetch_tile(
    spark: SparkSession, path: str, zoom: int, tile_x: int, tile_y: int
) -> bytes:
    """Return a complete tile for the viewer with pages merged by layer, or empty bytes if it has no features."""
    zoom_df = read_folder(spark, path, PAGE_SCHEMA, {"zoom": zoom})
    pages = (
        zoom_df.where((F.col("tile_x") == tile_x) & (F.col("tile_y") == tile_y))
        .select("layer", "tile")
        .collect()
    )
    layers = itertools.groupby(sorted(pages), lambda page: page.layer)
    return b"".join(
        merge_pages([bytes(page.tile) for page in layer_pages])
        for _, layer_pages in layers
    )
