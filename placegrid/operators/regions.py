"""Spatial joins of points to provinces and towns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.numbers import safe_ratio
from placegrid.functions.polygons import area_km2
from placegrid.functions.sphere import COORDINATE_COLUMNS
from placegrid.operators.containment import RegionIndex
from placegrid.operators.outlines import valid_outlines
from placegrid.runtime import (
    prepare_lookup_table,
    materialize,
    spread,
    repartition_small_scan,
)
from placegrid.vocabulary import CATEGORIES


def index_shapes(shapes: DataFrame, id_column: str) -> RegionIndex:
    """Build a region index for ``assign``. Duplicate outlines keep only the highest id, the one ``assign`` picks."""
    deduplicated = shapes.groupBy("geojson").agg(F.max(id_column).alias("region"))
    return RegionIndex(valid_outlines(spread(deduplicated, "region")))


def with_own_province(pois: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_id`` and ``province`` from the highest-id containing province with the POI's ``geonameid``."""
    region = F.struct("province_id", "geonameid", F.col("name").alias("province"))
    index = RegionIndex(
        valid_outlines(repartition_small_scan(provinces, "province_id")).withColumn(
            "region", region
        )
    )
    best_match = F.array_max(
        F.filter(
            "regions", lambda province: province["geonameid"] == F.col("geonameid")
        )
    )
    return (
        index.with_regions(pois)
        .withColumn("own", best_match)
        .select(*pois.columns, "own.province_id", "own.province")
    )


def count_pois_in_towns(
    pois: DataFrame, towns: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return each valid town with ``area_km2``, a count per category, their total ``pois`` and ``pois_per_1000``.

    Outlines are deduplicated and co-located POIs are pre-aggregated, so duplicates do not fan out the spatial join.
    """
    towns = towns.withColumn("region", F.unhex(F.sha2("geojson", 256)))
    outlines = materialize(
        valid_outlines(spread(towns.select("region", "geojson").distinct(), "region"))
    )
    weighted_points = pois.groupBy(*COORDINATE_COLUMNS, "condition").agg(
        F.count_distinct("id").alias("weight")
    )
    counts = (
        RegionIndex(outlines)
        .matches(weighted_points)
        .groupBy("region")
        .agg(
            *(
                F.sum(F.when(F.col("condition") == name, F.col("weight"))).alias(name)
                for name in categories
            ),
            F.sum("weight").alias("pois"),
        )
    )
    areas = outlines.select("region", area_km2(F.col("polygons")).alias("area_km2"))
    outline_stats = areas.join(counts, "region", "left").fillna(
        0, [*categories, "pois"]
    )
    return (
        towns.drop("geojson")
        .join(prepare_lookup_table(outline_stats), "region")
        .drop("region")
        .withColumn("pois_per_1000", safe_ratio(1000, "pois", "population"))
    )
