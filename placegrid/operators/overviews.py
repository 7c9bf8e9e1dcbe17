"""Aggregate large point sets for map display: tile pyramids, hot spots and k-means clusters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.arrays import collect_in_order
from placegrid.functions.grids import web_tile
from placegrid.operators.ordering import top_n_per_key, with_row_index
from placegrid.runtime import materialize
from placegrid.vocabulary import SELECTION

_CENTRE_TOLERANCE_DEGREES = 1e-10


def tile_pyramid(pois: DataFrame, min_zoom: int = 4, max_zoom: int = 18) -> DataFrame:
    """Compute the POI count and mean position per ``zoom``, web map tile and ``condition``.

    POIs are pre-aggregated at ``max_zoom``, and only those partial sums are rolled up to lower zoom levels.
    """
    tile_x, tile_y = web_tile(F.col("longitude"), F.col("latitude"), max_zoom)
    max_zoom_tiles = pois.groupBy(
        tile_x.alias("tile_x"), tile_y.alias("tile_y"), "condition"
    ).agg(
        F.count("*").alias("pois"),
        F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"),
    )
    return (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .withColumns(
            {
                axis: F.expr(f"shiftright({axis}, {max_zoom} - zoom)")
                for axis in ("tile_x", "tile_y")
            }
        )
        .groupBy("zoom", "tile_x", "tile_y", "condition")
        .agg(
            F.sum("pois").alias("pois"),
            (F.sum("latitudes") / F.sum("pois")).alias("center_lat"),
            (F.sum("longitudes") / F.sum("pois")).alias("center_lon"),
        )
    )


def _aggregate_neighbourhoods(
    cells: DataFrame, cell_value: Column, neighbourhood_agg: Column
) -> DataFrame:
    """Return each non-empty cell's value as ``own`` and the aggregate over its 3x3 neighbourhood as ``block``."""
    offsets = F.sequence(F.lit(-1), F.lit(1))
    return (
        cells.withColumn("east", F.explode(offsets))
        .withColumn("north", F.explode(offsets))
        .groupBy(
            *SELECTION,
            F.expr("cell_x + east").alias("x"),
            F.expr("cell_y + north").alias("y"),
        )
        .agg(
            F.max(F.when(F.expr("east = 0 and north = 0"), cell_value)).alias("own"),
            neighbourhood_agg.alias("block"),
        )
        .where(F.col("own").isNotNull())
        .withColumnsRenamed({"x": "cell_x", "y": "cell_y"})
    )


def find_hot_spots(
    pois: DataFrame, top_n: int = 5, cells_per_degree: int = 64
) -> DataFrame:
    """Return the ``top_n`` densest cells per selection among the local maxima of the 3x3 neighbourhood POI count."""
    cell_cols = [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(name)
        for axis, name in (("longitude", "cell_x"), ("latitude", "cell_y"))
    ]
    neighbourhoods = _aggregate_neighbourhoods(
        pois.groupBy(*SELECTION, *cell_cols).count(), F.col("count"), F.sum("count")
    )
    sort_key = F.struct(
        F.col("block").alias("block_pois"),
        F.col("own").alias("cell_pois"),
        -F.col("cell_y"),
        -F.col("cell_x"),
    )
    local_maxima = _aggregate_neighbourhoods(
        neighbourhoods, sort_key, F.max(sort_key)
    ).where(F.col("own") == F.col("block"))
    return top_n_per_key(
        local_maxima, SELECTION, [F.desc("own")], top_n, "spot_rank"
    ).select(
        *SELECTION, "spot_rank", "cell_x", "cell_y", "own.cell_pois", "own.block_pois"
    )


def _initial_centres(locations: DataFrame, k: int) -> DataFrame:
    """Pick up to ``k`` locations per selection as initial ``centres``, evenly spaced in west-to-east order."""
    location_counts = locations.groupBy(*SELECTION).agg(F.count("*").alias("spots"))
    num_centres_sql = f"least(spots, {k})"
    return (
        with_row_index(locations, SELECTION, ["x", "y"], "position")
        .join(F.broadcast(location_counts), list(SELECTION))
        .where(
            F.expr(
                f"exists(sequence(0, {num_centres_sql} - 1), centre -> position = centre * spots div {num_centres_sql})"
            )
        )
        .groupBy(*SELECTION)
        .agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("centres"))
    )


def _nearest_centre(k: int) -> Column:
    def distance_to_centre(index: int) -> Column:
        centre = F.get("centres", index)
        dx = F.col("x") - centre["x"]
        dy = F.col("y") - centre["y"]
        return F.sqrt(dx * dx + dy * dy)

    distances = [distance_to_centre(index) for index in range(k)]
    tie_threshold = F.least(*distances, F.lit(math.inf)) + _CENTRE_TOLERANCE_DEGREES
    return F.coalesce(
        *(
            F.when(distance <= tie_threshold, index)
            for index, distance in enumerate(distances)
        )
    )


def _update_centres(
    locations: DataFrame, centres: DataFrame, nearest_centre: Column
) -> DataFrame:
    """Run one k-means iteration: move each centre to the mean of its POIs. Empty clusters keep their centre."""
    cluster_key = [*SELECTION, "center_no"]
    means = (
        locations.join(F.broadcast(centres), list(SELECTION))
        .groupBy(*SELECTION, nearest_centre.alias("center_no"))
        .agg(
            *(
                (F.sum(F.col(axis) * F.col("pois")) / F.sum("pois")).alias(axis)
                for axis in "xy"
            ),
            F.sum("pois").alias("pois"),
        )
    )
    previous_centres = centres.select(
        *SELECTION, F.posexplode("centres").alias("center_no", "old")
    )
    return (
        means.union(previous_centres.select(*cluster_key, "old.x", "old.y", F.lit(0)))
        .repartition(*SELECTION)
        .groupBy(cluster_key)
        .agg(F.max_by(F.struct("x", "y", "pois"), "pois").alias("centre"))
        .groupBy(*SELECTION)
        .agg(collect_in_order(F.col("centre"), "center_no").alias("centres"))
    )


def kmeans_centres(pois: DataFrame, k: int = 8, passes: int = 10) -> DataFrame:
    """Compute up to ``k`` k-means centres per selection, updating all selections in each iteration.

    The centres table has one row per selection and is bounded by the country and category lists, so it is
    broadcast. Each iteration scans the locations once and shuffles only partial sums.
    """
    by_location = pois.groupBy(
        *SELECTION, F.col("longitude").alias("x"), F.col("latitude").alias("y")
    )
    locations = materialize(by_location.agg(F.count("*").alias("pois")))
    nearest_centre = _nearest_centre(k)
    centres = materialize(_initial_centres(locations, k))
    for _ in range(passes):
        centres = materialize(_update_centres(locations, centres, nearest_centre))
    return centres.select(
        *SELECTION, F.posexplode("centres").alias("center_no", "centre")
    ).select(
        *SELECTION,
        "center_no",
        F.col("centre.y").alias("center_lat"),
        F.col("centre.x").alias("center_lon"),
        "centre.pois",
    )
