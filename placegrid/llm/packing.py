"""Pack tokenized documents into training sequences with minimal padding and no unnecessary splits.

Only a length histogram is collected to the driver, where it is turned into a plan of indexed slots. Each piece is
joined to its slot by index, so even with skewed lengths no single task has to hold all pieces of one length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.arrays import collect_in_order
from placegrid.llm.batches import (
    RaggedArray,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    text_chunk_slices,
    sanitize_text,
)
from placegrid.llm.packing_plan import Slots, plan_sequences
from placegrid.llm.tokens import TOKEN_TYPE, Encoder, broadcast_vocabulary
from placegrid.runtime import (
    with_join_hint,
    prepare_lookup_table,
    materialize,
    unique_column_name,
    materialize_as_parquet,
)

SEQUENCE_TOKENS = 2048

_ROW_GROUP_BYTES = 4 * 2**20
_RUN_BYTES = 64


def _build_piece_batch(
    doc_ids: pa.Array, tokens: RaggedArray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-tokens.sizes // max_tokens)
    doc_index = np.repeat(np.arange(len(tokens)), counts)
    piece_index = concat_ranges(np.zeros_like(counts), counts)
    end = tokens.sizes[doc_index] - (counts[doc_index] - 1 - piece_index) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": RaggedArray(
                tokens.values, sizes_to_offsets(end - start)
            ).to_binary(),
        }
    )


def tokenize_and_split(
    documents: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only documents longer than ``max_tokens``.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, ``length``, and ``ids`` as
    little-endian 32-bit integers. Only a document's first piece can be shorter than ``max_tokens``. Null or empty text
    yields just the EOS token. Every input row is treated as a document, including duplicates and rows with a null id;
    other columns are ignored.
    """
    vocab_broadcast = broadcast_vocabulary(documents.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab_broadcast.value)
        eos = np.array([eos_id], TOKEN_TYPE)
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                ids = [
                    np.concatenate([encoder.encode(text), eos])
                    for text in batch["text"][chunk].to_pylist()
                ]
                tokens = RaggedArray(
                    np.concatenate(ids),
                    sizes_to_offsets(np.fromiter(map(len, ids), np.int64)),
                )
                yield _build_piece_batch(batch["doc_id"][chunk], tokens, max_tokens)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _length_histogram(runs: DataFrame, max_tokens: int) -> np.ndarray:
    histogram = np.zeros(max_tokens + 1, np.int64)
    length_bin = F.when(
        F.col("length").between(1, max_tokens), F.col("length")
    ).otherwise(0)
    for length, row_count in runs.groupBy(length_bin).sum("rows").collect():
        histogram[length] = row_count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length from 1 to {max_tokens}."
        )
    return histogram


def _index_by_length(
    pieces: DataFrame, index_col: str, max_tokens: int
) -> tuple[DataFrame, np.ndarray]:
    """Add a zero-based ``index_col`` ordered by length, without a global sort. Also return the length histogram."""
    partition_col, shift_col = (
        unique_column_name(pieces, prefix) for prefix in ("block", "shift")
    )
    id_columns = {
        partition_col: F.spark_partition_id(),
        index_col: F.monotonically_increasing_id(),
    }
    # Materialize the nondeterministic ids, which could otherwise change on a task retry.
    stored = materialize_as_parquet(
        pieces.sortWithinPartitions("length").withColumns(id_columns), _ROW_GROUP_BYTES
    )
    runs = materialize(
        stored.groupBy(partition_col, "length").agg(
            F.count("*").alias("rows"), F.min(index_col).alias("first")
        )
    )
    histogram = _length_histogram(runs, max_tokens)
    length_offset = F.from_json(
        F.lit(json.dumps(sizes_to_offsets(histogram).tolist())), "array<long>"
    )[F.col("length")]
    partition_offset = F.sum("rows").over(
        Window.partitionBy("length").orderBy(partition_col)
    ) - F.col("rows")
    shifts = runs.select(
        partition_col,
        "length",
        (length_offset + partition_offset - F.col("first")).alias(shift_col),
    )
    joined = stored.join(prepare_lookup_table(shifts), [partition_col, "length"])
    return joined.withColumn(index_col, F.col(index_col) + F.col(shift_col)), histogram


def _with_slots(indexed: DataFrame, index_col: str, slots: Slots) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` with a binned range join to the plan on ``index_col``.

    The index range is split into as many bins as the plan has runs, and each run is replicated to every bin it
    overlaps. This at most doubles the plan, avoids hot keys, and compares a piece with at most two runs on average.
    """
    slot_col = unique_column_name(indexed, "slot")
    bin_size = int(slots.pieces.sum()) // max(len(slots.pieces), 1) + 1

    def to_bin(piece_index: Column) -> Column:
        return F.call_function("div", piece_index, F.lit(bin_size))

    first = F.col("first_piece")
    runs = indexed.sparkSession.createDataFrame(pa.table(vars(slots)))
    binned_runs = runs.withColumn(
        "stretch",
        F.explode(F.sequence(to_bin(first), to_bin(first + F.col("pieces") - 1))),
    )
    run = F.col(slot_col)
    position = F.col(index_col) - run["first_piece"]
    join_condition = (to_bin(F.col(index_col)) == run["stretch"]) & position.between(
        0, run["pieces"] - 1
    )
    plan = with_join_hint(
        binned_runs.select(F.struct("*").alias(slot_col)),
        2 * len(slots.pieces) * _RUN_BYTES,
    )
    joined = indexed.join(plan, join_condition)
    return joined.withColumns(
        {"sequence_id": run["first_sequence"] + position, "offset": run["offset"]}
    )


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and have no gaps. Existing ``sequence_id`` and ``offset`` columns are replaced; all
    others are preserved. The plan has at most about ``max_tokens**2 / 4`` runs, regardless of corpus size.
    """
    pieces = pieces.drop("sequence_id", "offset")
    index_col = unique_column_name(pieces, "number")
    indexed, histogram = _index_by_length(pieces, index_col, max_tokens)
    packed = _with_slots(indexed, index_col, Slots.of(plan_sequences(histogram)))
    return packed.select(
        *(f"`{name}`" for name in pieces.columns), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``doc_ids``, and ``offsets`` where attention must reset."""
    pieces = collect_in_order(F.struct("doc_id", "offset", "ids"), "offset").alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
