"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it multiple times."""
    return F.transform(F.array(value), func)[0]


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching ``predicate``, or null if none does."""
    return F.get(F.filter(items, predicate), 0)


def sum_by(
    items: Column, func: Callable[[Column], Column], data_type: str = "double"
) -> Column:
    """Apply ``func`` to each element and sum the results as ``data_type``."""
    return F.aggregate(items, F.lit(0).cast(data_type), lambda acc, x: acc + func(x))


def size_or_zero(items: Column) -> Column:
    """Return the array size, or 0 for a null array, regardless of ANSI mode."""
    return F.coalesce(F.array_size(items), F.lit(0))


def collect_in_order(value: Column, *order_by: Column | str) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by``. Use only for groups of bounded size."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("collected"))))[
        "collected"
    ]
