import random
from collections import Counter

from placegrid.operators.ordering import (
    sorted_slices,
    with_hash_blocks,
    with_last_before,
    with_row_index,
)
from tests.rows import make_df
from tests.support import row_multiset


def events(spark):
    """Return skewed rows and their DataFrame. The hot key's values are so sparse that some slices are all null."""
    rows = [("hot", step, step if step % 400 == 7 else None) for step in range(900)]
    rows += [(key, step, step) for key in ("a", "z") for step in range(50)]
    return rows, make_df(
        spark,
        "key string, step long, value long",
        random.Random(1).sample(rows, len(rows)),
    )


def test_hot_key_is_distributed_evenly_across_slices(spark, as_if_huge):
    sizes = row_multiset(sorted_slices(events(spark)[1], ["key", "step"]), "slice")
    assert len(sizes) == 8
    assert max(sizes.values()) < 200


def test_previous_non_null_value_propagates_across_slices(spark, as_if_huge):
    rows, df = events(spark)
    expected, last_non_null = [], {}
    for key, step, value in rows:
        expected.append((key, step, last_non_null.get(key)))
        last_non_null[key] = last_non_null.get(key) if value is None else value
    actual = with_last_before(df, ["key"], ["step"], "value", "before")
    assert row_multiset(actual, "key", "step", "before") == Counter(expected)


def test_row_index_is_contiguous_across_slices(spark, as_if_huge):
    rows, df = events(spark)
    actual = with_row_index(df, ["key"], ["step"], "position")
    assert row_multiset(actual, "key", "step", "position") == Counter(
        (key, step, step) for key, step, _ in rows
    )


def test_only_large_groups_are_split_into_hash_blocks(spark, either_plan):
    sizes = row_multiset(
        with_hash_blocks(events(spark)[1], ["key"], ["step"], 100), "key", "block"
    )
    assert sorted(sizes) == [
        ("a", 0),
        *(("hot", block) for block in range(9)),
        ("z", 0),
    ]
    assert max(sizes.values()) < 150
