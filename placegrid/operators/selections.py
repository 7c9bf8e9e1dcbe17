"""Per-selection viewports, samples and counts for the viewer. POIs have coordinates, ``country`` and ``condition``.

Tables with one row per selection are bounded by the number of countries and categories, not by data volume, so
they are broadcast here without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.sphere import valid_coordinates
from placegrid.operators.ordering import top_n_per_key
from placegrid.operators.range_counts import sum_weights_in_rectangles
from placegrid.runtime import materialize
from placegrid.vocabulary import NO_CATEGORY_PICKED, SELECTION

VIEW_COLUMNS = ("center_lat", "center_lon", "min_lat", "max_lat", "min_lon", "max_lon")

_QUANTILE_ACCURACY = 2000


def viewports(pois: DataFrame) -> DataFrame:
    """Return each selection's ``poi_count``, mean position and bounding box."""
    return pois.groupBy(*SELECTION).agg(
        F.count("*").alias("poi_count"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
    )


def trimmed_viewports(pois: DataFrame, trim: float = 0.05) -> DataFrame:
    """Return each selection's approximate median position and bounding box, excluding a ``trim`` fraction per side."""
    quantiles = [trim, 0.5, 1 - trim]
    selection_stats = pois.groupBy(*SELECTION).agg(
        F.count("*").alias("poi_count"),
        *(
            F.percentile_approx(axis, quantiles, _QUANTILE_ACCURACY).alias(axis)
            for axis in ("latitude", "longitude")
        ),
    )
    return selection_stats.select(
        *SELECTION,
        "poi_count",
        *(
            F.col("latitude")[i].alias(name)
            for i, name in enumerate(("south", "median_lat", "north"))
        ),
        *(
            F.col("longitude")[i].alias(name)
            for i, name in enumerate(("west", "median_lon", "east"))
        ),
    )


def _with_selection_size(
    df: DataFrame, pois: DataFrame, output_column: str
) -> DataFrame:
    sizes = pois.groupBy(*SELECTION).agg(F.count("*").alias(output_column))
    return df.join(F.broadcast(sizes), list(SELECTION), "left").fillna(
        0, [output_column]
    )


def sample_per_selection(pois: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` POIs per selection by a hash of their unique ``id``, and add ``selection_size``."""
    pois = materialize(pois)
    sampled = top_n_per_key(
        pois, SELECTION, [F.xxhash64("id", F.lit(seed)), "id"], size
    )
    return _with_selection_size(sampled, pois, "selection_size")


def answer_requests(requests: DataFrame, pois: DataFrame) -> DataFrame:
    """Return each ``request_id`` with its ``status`` (``refused``, ``empty`` or ``ok``) and selection viewport."""
    unique_requests = requests.select(
        "request_id", "country", F.col("param").alias("condition")
    ).distinct()
    is_refused = (
        F.col("country").isNull()
        | F.col("condition").isNull()
        | (F.col("condition") == NO_CATEGORY_PICKED)
    )
    status = (
        F.when(is_refused, "refused")
        .when(F.col("poi_count").isNull(), "empty")
        .otherwise("ok")
    )
    return unique_requests.join(
        F.broadcast(viewports(pois)), list(SELECTION), "left"
    ).select(
        "request_id",
        status.alias("status"),
        F.coalesce("poi_count", F.lit(0)).alias("poi_count"),
        *VIEW_COLUMNS,
    )


def count_in_windows(requests: DataFrame, pois: DataFrame) -> DataFrame:
    """For each request with a valid map window, count the ``selected`` POIs and how many are ``in_window``."""
    pois = materialize(pois.select(*SELECTION, "latitude", "longitude"))
    south, west, north, east = (
        F.col(name) for name in ("south", "west", "north", "east")
    )
    longitude_spans = F.when(west <= east, F.array(F.array(west, east))).otherwise(
        F.array(F.array(west, F.lit(180.0)), F.array(F.lit(-180.0), east))
    )
    windows = (
        requests.where(
            valid_coordinates("south", "west")
            & valid_coordinates("north", "east")
            & (south <= north)
        )
        .select(
            "request_id",
            "country",
            F.col("param").alias("condition"),
            south,
            west,
            north,
            east,
        )
        .distinct()
        .withColumn("span", F.explode(longitude_spans))
        .withColumns({"west": F.col("span")[0], "east": F.col("span")[1]})
        .drop("span")
    )
    weighted_points = pois.groupBy(pois.columns).agg(F.count("*").alias("weight"))
    by_request = sum_weights_in_rectangles(windows, weighted_points, SELECTION).groupBy(
        "request_id", *SELECTION
    )
    window_counts = by_request.agg(F.sum("weight").alias("in_window"))
    return _with_selection_size(window_counts, pois, "selected").select(
        "request_id", "selected", "in_window"
    )
