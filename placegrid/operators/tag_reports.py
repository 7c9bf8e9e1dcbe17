"""Reports on node tag usage, for tuning the categories. Duplicate rows of a node are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.names import clean_name
from placegrid.functions.tags import (
    has_category,
    tag_keys,
    tag_value,
    tag_values,
    decode_tags,
)
from placegrid.operators.nodes import filter_tagged, find_pois
from placegrid.operators.ordering import top_n_per_key
from placegrid.runtime import materialize
from placegrid.vocabulary import CATEGORIES


def _with_category_total(counts: DataFrame, output_column: str) -> DataFrame:
    """Add the per-category sum of ``pois``. The totals have one row per category, so they are broadcast."""
    counts = materialize(counts)
    return counts.join(
        F.broadcast(
            counts.groupBy("condition").agg(F.sum("pois").alias(output_column))
        ),
        "condition",
    )


def count_classifying_keys(
    nodes: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count POIs by category and the tag key that matched it, including how many match multiple categories."""
    tag_position = F.array_position(tag_values(), F.col("condition")).cast("int")
    pois = find_pois(nodes, categories).select(
        "id",
        "condition",
        F.coalesce(F.get(tag_keys(), tag_position - 1), F.lit("")).alias("tag_key"),
        (F.size(F.array_intersect(tag_values(), F.lit(list(categories)))) > 1).alias(
            "ambiguous"
        ),
    )
    by_key = pois.distinct().groupBy("condition", "tag_key")
    counts = by_key.agg(
        F.count("*").alias("pois"), F.count_if("ambiguous").alias("ambiguous_pois")
    )
    shares = _with_category_total(counts, "all_pois").withColumn(
        "share", F.col("pois") / F.col("all_pois")
    )
    return shares.drop("all_pois")


def find_near_miss_values(
    nodes: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Find tag values of uncategorized nodes that match a category once split on ``;``, trimmed and lowercased."""
    return (
        nodes.where(~F.coalesce(has_category(categories), F.lit(False)))
        .select("id", F.explode(tag_values()).alias("tag_value"))
        .withColumn("piece", F.explode(F.split("tag_value", ";")))
        .withColumn("condition", F.lower(F.trim("piece")))
        .where(F.col("condition").isin(*categories))
        .groupBy("tag_value", "condition")
        .agg(F.count_distinct("id").alias("missed_nodes"))
    )


def top_values_per_key(nodes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent values per tag key, with the key's node and distinct value counts."""
    non_null_tags = F.filter(
        decode_tags(), lambda tag: tag["key"].isNotNull() & tag["value"].isNotNull()
    )
    tagged = filter_tagged(nodes).select("id", non_null_tags.alias("tags")).distinct()

    def to_subtotal_entry(key: Column) -> Column:
        return F.struct(key.alias("key"), F.lit(None).cast("string").alias("value"))

    # Count each node once per tag, and once per key with a null value to get the key's subtotal.
    entries = F.array_distinct(
        F.concat("tags", F.transform("tags.key", to_subtotal_entry))
    )
    counts = materialize(
        tagged.select(F.inline(entries).alias("tag_key", "tag_value"))
        .groupBy("tag_key", "tag_value")
        .agg(F.count("*").alias("value_nodes"))
    )
    key_counts = counts.groupBy("tag_key").agg(
        F.max("value_nodes").alias("key_nodes"),
        F.count("tag_value").alias("key_values"),
    )
    value_counts = counts.where(F.col("tag_value").isNotNull())
    ranked = top_n_per_key(
        value_counts,
        ["tag_key"],
        [F.desc("value_nodes"), "tag_value"],
        top_n,
        "value_rank",
    )
    return ranked.join(key_counts, "tag_key").select(
        "tag_key", "tag_value", "value_rank", "value_nodes", "key_nodes", "key_values"
    )


def frequent_names(nodes: DataFrame, support_divisor: int = 200) -> DataFrame:
    """Find chains: cleaned names used by at least two, and at least ``1 / support_divisor``, of a category's named POIs.

    Deduplicating nodes already requires a shuffle, after which exact counts cost little more than a sketch.
    """
    names = (
        find_pois(nodes)
        .select("id", "condition", tag_value("name").alias("name"))
        .distinct()
    )
    counts = (
        names.groupBy("condition", clean_name(F.col("name")).alias("name"))
        .agg(F.count("*").alias("pois"))
        .where(F.col("name").isNotNull())
    )
    is_frequent = (F.col("pois") >= 2) & (
        F.col("pois") * support_divisor >= F.col("named_pois")
    )
    return _with_category_total(counts, "named_pois").where(is_frequent)
