"""Validate country extracts against their own borders and compare containment methods on them.

An extract's own borders are those whose ``country`` equals its ``extract_name``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.sphere import COORDINATE_COLUMNS, valid_coordinates
from placegrid.operators.containment import INDEXED_METHODS, RegionIndex
from placegrid.operators.countries import country_regions
from placegrid.operators.diagonal_ray import diagonal_ray_matches
from placegrid.runtime import materialize, side_by_side

COMPARED_METHODS = ("angle_sum", "crossing", "diagonal_ray", "snapped")


def _in_own_border() -> Column:
    return F.coalesce(
        F.array_contains("regions.country", F.col("extract_name")), F.lit(False)
    )


def inside_own_border(extract_nodes: DataFrame, countries: RegionIndex) -> DataFrame:
    """Return the rows inside their extract's own borders, even if another country also contains them."""
    return countries.with_regions(extract_nodes).where(_in_own_border()).drop("regions")


def outside_own_border(extract_nodes: DataFrame, countries: RegionIndex) -> DataFrame:
    """Return the rows outside their extract's own borders, with the containing country, if any, as ``lies_in``."""
    outside = countries.with_regions(extract_nodes).where(~_in_own_border())
    return outside.withColumn("lies_in", F.array_max("regions")["country"]).drop(
        "regions"
    )


def containment_by_method(extract_nodes: DataFrame, borders: DataFrame) -> DataFrame:
    """Return each extract's distinct points, with one flag per method for containment in the extract's borders."""
    key = ["extract_name", "id"]
    points = materialize(extract_nodes.select(*key, *COORDINATE_COLUMNS).distinct())
    extract_countries = points.select(F.col("extract_name").alias("country")).distinct()
    outlines = materialize(
        country_regions(borders.join(extract_countries, "country", "semi"))
    )

    indexed_methods = [
        method for method in COMPARED_METHODS if method in INDEXED_METHODS
    ]
    ray_matches, *indexes = side_by_side(
        points.sparkSession,
        partial(diagonal_ray_matches, points, outlines),
        *(partial(RegionIndex, outlines, method) for method in indexed_methods),
    )
    own_ray_matches = (
        ray_matches.where(F.col("region.country") == F.col("extract_name"))
        .select(key)
        .distinct()
    )
    flagged = points.join(
        own_ray_matches.withColumn("diagonal_ray", F.lit(True)), key, "left"
    )
    for method, index in zip(indexed_methods, indexes):
        flagged = (
            index.with_regions(flagged)
            .withColumn(method, _in_own_border())
            .drop("regions")
        )
    return flagged.fillna(False, ["diagonal_ray"]).select(
        *points.columns, *COMPARED_METHODS
    )


def containment_rates(containment_flags: DataFrame) -> DataFrame:
    """Compute the share of points with valid coordinates classified as inside, per extract and ``method``."""
    return (
        containment_flags.groupBy("extract_name")
        .agg(
            F.count_if(valid_coordinates()).alias("points"),
            *(F.count_if(method).alias(method) for method in COMPARED_METHODS),
        )
        .unpivot(
            ["extract_name", "points"],
            list(COMPARED_METHODS),
            "method",
            "inside_points",
        )
        .select("extract_name", "method", "points", "inside_points")
        .withColumn("inside_share", F.try_divide("inside_points", "points"))
    )


def find_method_disagreements(containment_flags: DataFrame) -> DataFrame:
    """Return the points on which the containment methods disagree."""
    return containment_flags.where(
        F.least(*COMPARED_METHODS) != F.greatest(*COMPARED_METHODS)
    )
