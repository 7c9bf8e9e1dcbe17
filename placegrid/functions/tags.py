"""Expressions over the ``tags`` column: an ordered list of keys and values, as text or as bytes.

Expressions that need only the values go through ``tags.value``, so that Parquet scans skip the keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from placegrid.functions.arrays import find_first, size_or_zero
from placegrid.vocabulary import CATEGORIES


def decode_tags() -> Column:
    """Return the tags with keys and values cast to strings."""
    pairs = F.arrays_zip(F.col("tags.key"), F.col("tags.value"))
    return pairs.cast("array<struct<key:string,value:string>>")


def tag_keys() -> Column:
    """Return the tag keys as strings, preserving order."""
    return F.col("tags.key").cast("array<string>")


def tag_values() -> Column:
    """Return the tag values as strings, preserving order."""
    return F.col("tags.value").cast("array<string>")


def tag_count() -> Column:
    """Return the number of tags, including null entries, or 0 if the array is null."""
    return size_or_zero(F.col("tags.value"))


def has_category(categories: Sequence[str] = CATEGORIES) -> Column:
    """Return true if any tag value is a category, else false or null. Supports codegen, so prefer it in filters."""
    return F.arrays_overlap(tag_values(), F.lit(list(categories)).cast("array<string>"))


def category(categories: Sequence[str] = CATEGORIES) -> Column:
    """Return the first tag value, under any key, that exactly matches one of ``categories``, or null if none does."""
    return find_first(tag_values(), lambda value: value.isin(*categories))


def matching_categories(rules: Mapping[str, Sequence[str]]) -> Column:
    """Return the distinct values of tags that match ``rules``, a mapping of tag key to allowed values."""

    def matches_rules(tag: Column) -> Column:
        matches = F.lit(False)
        for key, values in rules.items():
            matches |= (tag["key"] == key) & tag["value"].isin(*values)
        return matches

    return F.array_distinct(F.filter(decode_tags(), matches_rules)["value"])


def tag_value(key: str) -> Column:
    """Return the first non-null tag value whose key exactly matches ``key``."""
    return find_first(
        decode_tags(), lambda tag: (tag["key"] == key) & tag["value"].isNotNull()
    )["value"]


def non_blank_keys() -> Column:
    """Return the non-null keys of tags whose value is non-empty after trimming spaces."""
    return F.filter(
        decode_tags(), lambda tag: tag["key"].isNotNull() & (F.trim(tag["value"]) != "")
    )["key"]
