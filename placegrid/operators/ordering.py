"""Order-dependent operations for skewed keys that are too large for one task.

A window partitioned by key sends all rows of a hot key to one task. These operators instead range-partition the
table into evenly sized slices, process each slice independently, and propagate results across partition boundaries
with one summary row per slice. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.runtime import prepare_lookup_table, materialize, check_reserved_columns

_ROWS_PER_PARTITION_ID = 2**33


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``rank_col`` if given.

    Spark applies the limit in every task before the shuffle, so few rows are shuffled even for a hot key.
    """
    row_number_col = rank_col or "row_rank"
    ranked = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    top_rows = ranked.where(F.col(row_number_col) <= count)
    return top_rows if rank_col else top_rows.drop(row_number_col)


def with_hash_blocks(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Salt each key into ``blocks`` buckets of about ``rows_per_block`` rows, and add each row's ``block`` number.

    The block number is a hash of ``id_cols``, so it is deterministic across task retries.
    """
    df = materialize(df)
    block_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_block).cast("int").alias("blocks")
    )
    joined = df.join(
        prepare_lookup_table(block_counts.where(F.col("blocks") > 1)),
        list(keys),
        "left",
    ).fillna(1, ["blocks"])
    return joined.withColumn("block", F.pmod(F.hash(*id_cols), "blocks"))


def sorted_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort a table and materialize each row's partition id as ``slice`` and its index within it as ``offset``.

    The first checkpoint stops range-partition sampling from computing the input twice; the second keeps row
    positions stable across task retries.
    """
    check_reserved_columns(df, "slice", "offset")
    return materialize(
        materialize(df)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "slice": F.spark_partition_id().cast("long"),
                "offset": F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID,
            }
        )
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_prefix_aggregate(
    sliced: DataFrame, keys: Sequence[str], slice_agg: Column, prefix_agg: Column
) -> DataFrame:
    """Add ``carried``: ``prefix_agg`` applied to the ``slice_agg`` results of the key's preceding slices.

    Only the first key of a slice can have preceding slices, so the broadcast has at most one row per slice.
    """
    prefixes = (
        sliced.groupBy(*keys, "slice")
        .agg(slice_agg.alias("summary"))
        .select(
            *keys,
            "slice",
            prefix_agg.over(_preceding_rows_window(keys, "slice")).alias("carried"),
        )
        .where(F.col("carried").isNotNull())
    )
    return sliced.join(F.broadcast(prefixes), [*keys, "slice"], "left")


def with_last_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value_col`` among the key's preceding rows."""
    last_in_slice = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col("offset"))
    )
    sliced = _with_prefix_aggregate(
        sorted_slices(df, [*keys, *order_by]),
        keys,
        last_in_slice,
        F.last("summary", True),
    )
    within_slice = F.last(value_col, True).over(
        _preceding_rows_window([*keys, "slice"], "offset")
    )
    return sliced.select(
        *df.columns, F.coalesce(within_slice, "carried").alias(output_col)
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the 0-based row index within each key."""
    sliced = _with_prefix_aggregate(
        sorted_slices(df, [*keys, *order_by]), keys, F.count("*"), F.sum("summary")
    )
    within_slice = F.count("*").over(_preceding_rows_window([*keys, "slice"], "offset"))
    return sliced.select(
        *df.columns, (within_slice + F.coalesce("carried", F.lit(0))).alias(output_col)
    )
