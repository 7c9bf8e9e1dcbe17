"""Reconcile two POI stores. Rows have no ids, so the stores are compared as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.sphere import COORDINATE_COLUMNS
from placegrid.runtime import spread
from placegrid.vocabulary import SELECTION

COPIES_PER_BLOCK = 100_000

_ROW_KEY = [*SELECTION, *COORDINATE_COLUMNS]


def diff_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``old_rows``, ``new_rows``, ``lost`` and ``gained`` counts for each distinct row."""
    combined = old.select(*_ROW_KEY, F.lit(False).alias("is_new")).union(
        new.select(*_ROW_KEY, F.lit(True))
    )
    is_new = F.col("is_new")
    delta = F.col("new_rows") - F.col("old_rows")
    return (
        combined.groupBy(_ROW_KEY)
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
        .withColumns(
            {
                "lost": F.greatest(-delta, F.lit(0)),
                "gained": F.greatest(delta, F.lit(0)),
            }
        )
    )


def summarise_diff_by_selection(row_diff: DataFrame) -> DataFrame:
    """Sum the four counts from ``diff_row_counts`` per selection."""
    count_cols = ("old_rows", "new_rows", "lost", "gained")
    return row_diff.groupBy(*SELECTION).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def unmatched_rows(
    row_diff: DataFrame, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Return every unmatched row, including duplicates, with ``change`` set to ``lost`` or ``gained``.

    Heavily duplicated rows are exploded in blocks to distribute the work across tasks.
    """
    copies = F.col("lost") + F.col("gained")
    remaining = F.explode(F.sequence(copies, F.lit(1), F.lit(-copies_per_block))).alias(
        "remaining"
    )
    change = F.when(F.col("lost") > 0, "lost").otherwise("gained").alias("change")
    blocks = spread(
        row_diff.where(copies > 0).select(*_ROW_KEY, change, remaining),
        *_ROW_KEY,
        "remaining",
    )
    block_size = F.least("remaining", F.lit(copies_per_block)).cast("int")
    return blocks.select(
        *_ROW_KEY, F.explode(F.array_repeat("change", block_size)).alias("change")
    )
