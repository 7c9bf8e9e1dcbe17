"""Reports on mapping quality and editor activity by country."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.numbers import safe_ratio
from placegrid.functions.polygons import area_km2
from placegrid.functions.tags import non_blank_keys, has_category
from placegrid.operators.containment import RegionIndex
from placegrid.operators.countries import in_countries, locate_pois, with_country
from placegrid.runtime import materialize
from placegrid.vocabulary import CATEGORIES, SELECTION

CONTACT_KEYS = ("phone", "contact:phone", "website", "contact:website")
TOTAL_LABEL = "all"
STALE_AFTER = timedelta(days=1825)

_SKETCH_BITS = 15


def poi_density(
    pois: DataFrame, borders: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute POI counts and density by area and population for each border and category, including zero counts."""
    counts = pois.groupBy("geonameid", "condition").agg(
        F.count_distinct("id").alias("pois")
    )
    return (
        borders.select(
            "geonameid",
            "country",
            "population",
            area_km2(F.col("polygons")).alias("area_km2"),
        )
        .withColumn("condition", F.explode(F.lit(list(categories))))
        .join(counts, ["geonameid", "condition"], "left")
        .fillna(0, ["pois"])
        .select(
            "geonameid",
            "condition",
            "country",
            "pois",
            "area_km2",
            safe_ratio(1000, "pois", "area_km2").alias("per_1000_km2"),
            safe_ratio(100_000, "pois", "population").alias("per_100k_people"),
        )
    )


def completeness(
    nodes: DataFrame, countries: RegionIndex, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Count stale POIs and POIs with a name, hours, contact or address, per country and category, with totals."""
    keys = F.col("keys")
    latest_edit = nodes.agg(F.max("timestamp")).scalar()
    flags = {
        "with_name": F.array_contains(keys, "name"),
        "with_hours": F.array_contains(keys, "opening_hours"),
        "with_contact": F.arrays_overlap(keys, F.lit(list(CONTACT_KEYS))),
        "with_address": F.array_contains(keys, "addr:street")
        & F.array_contains(keys, "addr:housenumber"),
        "stale": F.col("timestamp")
        < latest_edit - stale_after // timedelta(milliseconds=1),
    }
    flagged_pois = (
        locate_pois(nodes, countries)
        .withColumn("keys", non_blank_keys())
        .withColumns(flags)
    )
    return (
        flagged_pois.select("id", *SELECTION, *flags)
        .distinct()
        .cube(*SELECTION)
        .agg(
            F.count("*").alias("pois"),
            *(F.count_if(name).alias(name) for name in flags),
        )
        .fillna(TOTAL_LABEL, list(SELECTION))
    )


def summarise_editors(nodes: DataFrame, countries: RegionIndex) -> DataFrame:
    """Aggregate nodes by last editor: node, changeset, POI and country counts, main country and edit time range."""
    is_stored_poi = has_category() & F.col("country").isNotNull()
    edits = with_country(nodes.where(F.col("uid").isNotNull()), countries)
    changeset_stats = materialize(
        edits.select(
            "id",
            "uid",
            "changeset",
            "timestamp",
            "country",
            is_stored_poi.alias("stored"),
        )
        .distinct()
        .groupBy("uid", "changeset", "country")
        .agg(
            F.count("*").alias("node_count"),
            F.count_if("stored").alias("pois"),
            F.min("timestamp").alias("first_edit_ms"),
            F.max("timestamp").alias("last_edit_ms"),
        )
    )
    totals = changeset_stats.groupBy("uid").agg(
        F.sum("node_count").alias("node_count"),
        F.count_distinct("changeset").alias("changesets"),
        F.sum("pois").alias("pois"),
        F.min("first_edit_ms").alias("first_edit_ms"),
        F.max("last_edit_ms").alias("last_edit_ms"),
    )
    country_stats = (
        changeset_stats.where(F.col("country").isNotNull())
        .groupBy("uid", "country")
        .agg(F.sum("node_count").alias("nodes"))
        .groupBy("uid")
        .agg(
            F.count("*").cast("int").alias("countries"),
            F.min_by("country", F.struct(-F.col("nodes"), "country")).alias(
                "main_country"
            ),
        )
    )
    editors = totals.join(country_stats, "uid", "left").fillna(0, ["countries"])
    return editors.select(
        "uid",
        "node_count",
        "changesets",
        "pois",
        "countries",
        "main_country",
        "first_edit_ms",
        "last_edit_ms",
    )


def mapping_coverage(
    nodes: DataFrame, countries: RegionIndex, cells_per_degree: int = 128
) -> DataFrame:
    """Count rows and estimate distinct editors, changesets and grid cells, per country and overall.

    Only HyperLogLog sketches are shuffled, and the overall row is computed from their union.
    """
    cell = F.xxhash64(
        *(F.floor(F.col(axis) * cells_per_degree) for axis in ("longitude", "latitude"))
    )
    sketch_inputs = {
        "editors": F.col("uid"),
        "changesets": F.col("changeset"),
        "cells": cell,
    }
    return (
        in_countries(nodes, countries)
        .groupBy("country")
        .agg(
            F.count("*").alias("node_rows"),
            *(
                F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .rollup("country")
        .agg(
            F.sum("node_rows").alias("node_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .fillna(TOTAL_LABEL, ["country"])
    )
