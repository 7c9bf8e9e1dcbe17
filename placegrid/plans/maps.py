"""Jobs that build tiles, markers and spatial partitions for rendering and reading the map by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.operators import overviews, vector_tiles
from placegrid.operators.balanced_cells import BalancedCells
from placegrid.plans import inputs
from placegrid.runtime import new_job_dir
from placegrid.sources.cell_store import write_cells
from placegrid.sources.stores import read_store, write_store
from placegrid.sources.tile_store import read_tiles, write_tiles


def poi_tile_pyramid(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count POIs per web map tile for zoom levels 4 to 18, and write the counts partitioned by zoom."""
    path = output or new_job_dir(spark, "tile-pyramid")
    pyramid = overviews.tile_pyramid(inputs.store_pois(spark, tables))
    write_store(pyramid, path, ["zoom"], sort_by=["tile_x", "tile_y"])
    return read_store(spark, path, pyramid.schema)


def export_vector_tiles(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_zoom: int = vector_tiles.MAX_ZOOM,
) -> DataFrame:
    """Write vector tiles of the outlines and the POIs for every zoom level, and return totals by zoom and layer."""
    path = output or new_job_dir(spark, "vector-tiles")
    outlines = vector_tiles.outline_strokes(inputs.rings(spark, tables), max_zoom)
    markers = vector_tiles.marker_strokes(inputs.store_pois(spark, tables), max_zoom)
    write_tiles(vector_tiles.encoded_tiles(outlines.unionByName(markers)), path)
    metrics = {
        "pages": F.lit(1),
        "features": F.col("features"),
        "pois": F.col("pois"),
        "bytes": F.length("tile"),
    }
    return (
        read_tiles(spark, path)
        .groupBy("zoom", "layer")
        .agg(*(F.sum(c).alias(name) for name, c in metrics.items()))
    )


def poi_hot_spots(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five densest hot spots of each selection, for use as map navigation targets."""
    return overviews.find_hot_spots(inputs.store_pois(spark, tables))


def selection_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Compute up to eight k-means centroids per selection, for use as overview markers."""
    return overviews.kmeans_centres(inputs.store_pois(spark, tables))


def balanced_spatial_cells(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the nodes partitioned into quadtree cells of bounded row count, and return the count per cell."""
    nodes = inputs.nodes(spark, tables)
    cells = BalancedCells(nodes)
    write_cells(nodes, cells, output or new_job_dir(spark, "node-cells"))
    return cells.loads()
