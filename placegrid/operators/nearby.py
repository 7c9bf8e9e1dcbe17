"""Find POIs near users, hotels and addresses. POIs have a unique ``id``, valid coordinates and a ``condition``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.sphere import COORDINATE_COLUMNS, valid_coordinates
from placegrid.functions.tags import tag_keys, tag_value
from placegrid.operators.proximity import NearestIndex, RadiusIndex
from placegrid.runtime import prepare_lookup_table, materialize, spread
from placegrid.vocabulary import CATEGORIES, CATEGORY_GROUPS


def as_places(pois: DataFrame, *columns: str) -> DataFrame:
    """Project POIs to the schema expected by the proximity indexes, keeping ``columns``."""
    return pois.select(F.col("id").alias("place_id"), *COORDINATE_COLUMNS, *columns)


def valid_search_positions(positions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct positions with valid coordinates and a known category, renaming ``wanted`` to ``condition``."""
    valid = positions.where(valid_coordinates() & F.col("wanted").isin(*CATEGORIES))
    return valid.select(
        "position_id", F.col("wanted").alias("condition"), *COORDINATE_COLUMNS, *columns
    ).distinct()


def summarise_within(
    positions: DataFrame, pois: DataFrame, radius_m: float = 1000.0
) -> DataFrame:
    """Compute the count, mean distance and bounding box of the requested POIs within ``radius_m`` of each position.

    The mean requires every distance, so both sides are deduplicated by location and pairs are aggregated on the fly.
    """
    search_key = ["condition", *COORDINATE_COLUMNS]
    positions = materialize(valid_search_positions(positions))
    index = RadiusIndex(
        pois.groupBy(search_key).agg(F.count("*").alias("weight")), ["condition"]
    )
    probes = materialize(
        positions.select(search_key)
        .distinct()
        .withColumn("spot_no", F.monotonically_increasing_id())
    )
    summaries = (
        index.pairs(spread(probes, "spot_no"), radius_m)
        .groupBy("spot_no")
        .agg(
            F.sum("weight").alias("poi_count"),
            (F.sum(F.col("weight") * F.col("distance_m")) / F.sum("weight")).alias(
                "mean_distance_m"
            ),
            F.min("place_lat").alias("min_lat"),
            F.max("place_lat").alias("max_lat"),
            F.min("place_lon").alias("min_lon"),
            F.max("place_lon").alias("max_lon"),
        )
    )
    result = positions.join(
        prepare_lookup_table(probes.join(summaries, "spot_no")), search_key, "left"
    ).fillna(0, ["poi_count"])
    return result.select("position_id", "condition", *summaries.drop("spot_no").columns)


def find_nearest_pois(
    positions: DataFrame, pois: DataFrame, count: int = 5
) -> DataFrame:
    """Find the ``count`` nearest POIs of the requested category for each position, with no distance limit."""
    index = NearestIndex(as_places(pois, "condition"), count, ["condition"])
    matches = index.nearest(valid_search_positions(positions), ["position_id"])
    return matches.select(
        "position_id", "nearness", F.col("place_id").alias("poi_id"), "distance_m"
    )


def _filter_lodgings(pois: DataFrame) -> DataFrame:
    return pois.where(F.col("condition").isin(*CATEGORY_GROUPS["lodging"]))


def hospital_access(pois: DataFrame) -> DataFrame:
    """Find the nearest hospital to each hotel and hostel, both globally and within the same ``country``.

    Both searches run in one query: each row is exploded into a country scope and a global scope (the empty string).
    """
    pois = materialize(
        pois.where(F.col("condition").isin("hospital", *CATEGORY_GROUPS["lodging"]))
    )
    scoped = pois.withColumn("scope", F.explode(F.array(F.lit(""), "country")))
    hospitals = scoped.where(F.col("condition") == "hospital").withColumnRenamed(
        "country", "hospital_country"
    )
    index = NearestIndex(
        as_places(hospitals, "scope", "hospital_country"), keys=["scope"]
    )
    matches = index.nearest(
        _filter_lodgings(scoped).select("id", "scope", *COORDINATE_COLUMNS),
        ["id", "scope"],
    )
    is_global = F.col("scope") == ""
    nearest_hospitals = matches.groupBy("id").agg(
        F.max(F.when(is_global, F.col("place_id"))).alias("hospital_id"),
        F.max(F.when(is_global, F.col("hospital_country"))).alias("hospital_country"),
        F.max(F.when(is_global, F.col("distance_m"))).alias("distance_m"),
        F.max(F.when(~is_global, F.col("place_id"))).alias("home_hospital_id"),
        F.max(F.when(~is_global, F.col("distance_m"))).alias("home_distance_m"),
    )
    return (
        _filter_lodgings(pois)
        .select("id", "country")
        .join(nearest_hospitals, "id", "left")
    )


def count_pois_near_lodgings(pois: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Count other POIs within ``radius_m`` of each hotel and hostel by group, and their distinct ``categories``."""
    pois = materialize(pois.select("id", "condition", *COORDINATE_COLUMNS))
    condition = F.col("condition")
    location_counts = pois.groupBy(COORDINATE_COLUMNS).agg(
        *(F.count_if(condition == name).alias(name) for name in CATEGORIES)
    )
    nearby_totals = RadiusIndex(location_counts, measures=CATEGORIES).totals(
        spread(_filter_lodgings(pois), "id"), radius_m
    )
    counts_excluding_self = {
        name: F.col(name) - (condition == name).cast("long") for name in CATEGORIES
    }
    return nearby_totals.select(
        "id",
        "condition",
        *(
            sum(counts_excluding_self[name] for name in names).alias(group)
            for group, names in CATEGORY_GROUPS.items()
        ),
        sum((count > 0).cast("int") for count in counts_excluding_self.values()).alias(
            "categories"
        ),
    )


def pharmacy_access(
    nodes: DataFrame, pois: DataFrame, factor: float = 1.1, slack_m: float = 25.0
) -> DataFrame:
    """Find an approximate nearest pharmacy for each node with a house number.

    The match is at most ``factor`` times as far as the true nearest pharmacy, plus ``slack_m``.
    """
    has_house_number = (
        F.array_contains(tag_keys(), "addr:housenumber")
        & tag_value("addr:housenumber").isNotNull()
    )
    addresses = (
        nodes.where(valid_coordinates() & has_house_number)
        .select("id", *COORDINATE_COLUMNS)
        .distinct()
    )
    pharmacies = materialize(as_places(pois.where(F.col("condition") == "pharmacy")))
    if pharmacies.isEmpty():
        matches = addresses.withColumns(
            {
                "place_id": F.lit(None).cast("long"),
                "distance_m": F.lit(None).cast("double"),
            }
        )
    else:
        matches = NearestIndex(pharmacies).nearly_nearest(
            addresses, ["id"], factor, slack_m
        )
    return matches.select("id", F.col("place_id").alias("pharmacy_id"), "distance_m")
