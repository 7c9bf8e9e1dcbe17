"""Filter map nodes and label them with a category. All input columns are preserved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.sphere import valid_coordinates
from placegrid.functions.tags import (
    category,
    has_category,
    matching_categories,
    tag_count,
)
from placegrid.operators.ordering import top_n_per_key
from placegrid.vocabulary import CATEGORIES, KEYED_CATEGORIES


def filter_coordinates(nodes: DataFrame) -> DataFrame:
    """Drop nodes with a null latitude or longitude. Coordinate ranges are not validated."""
    return nodes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def filter_tagged(nodes: DataFrame) -> DataFrame:
    """Drop nodes whose tag list is null or empty."""
    return nodes.where(tag_count() > 0)


def classify(nodes: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Add ``condition``, the node's category, which is null for most nodes."""
    return nodes.withColumn("condition", category(categories))


def drop_unclassified(
    nodes: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Drop nodes without a category. This is cheaper than ``classify``, so apply it first."""
    return nodes.where(has_category(categories))


def find_pois(nodes: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Return points of interest: nodes with valid coordinates and a category, which is added as ``condition``."""
    return classify(
        drop_unclassified(nodes.where(valid_coordinates()), categories), categories
    )


def find_keyed_pois(
    nodes: DataFrame, rules: Mapping[str, Sequence[str]] = KEYED_CATEGORIES
) -> DataFrame:
    """Return one row per node and matching ``condition``, where ``rules`` maps tag keys to accepted values."""
    accepted_values = [value for values in rules.values() for value in values]
    candidates = drop_unclassified(nodes.where(valid_coordinates()), accepted_values)
    return candidates.withColumn("condition", F.explode(matching_categories(rules)))


def merge_extracts(extract_nodes: DataFrame) -> DataFrame:
    """Deduplicate overlapping extracts by id, keeping the highest version and breaking ties by extract name."""
    return top_n_per_key(extract_nodes, ["id"], [F.desc("version"), "extract_name"])
