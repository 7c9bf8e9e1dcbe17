"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Jaccard similarity is uninformative when an item is a tiny part of a long document. Items are therefore partitioned
by shingle set size, as in LSH Ensemble (Zhu et al., 2016), and for each partition a document is split into windows
as large as the partition's largest items. An item is a candidate if it shares a MinHash value with a window. The
partition's size bounds turn the containment threshold into a minimum collision probability, which determines the
number of hashes needed regardless of where the shared shingles occur. Candidates are verified on the full sets.

The items are indexed and broadcast; the documents are read once and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
    sanitize_text,
)
from placegrid.llm.words import min_hashes, normalized_word_hashes, shingles
from placegrid.runtime import (
    delete_intermediates,
    unique_column_name,
    materialize_as_parquet,
)

MATCHES_SCHEMA = "array<struct<item_id:long,shared:long,item_shingles:long>>"

_CHUNK_BYTES = 2**20
_FILTER_SLOTS_PER_KEY = 32
_MAX_FILTER_SLOTS = 2**24
_INDEX_BYTES_PER_ITEM = 1000


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``percent`` percent of the item's shingles.

    A shingle is ``shingle_words`` consecutive words, and words are case-insensitive alphanumeric sequences. The
    defaults still detect an item that was edited or cut in half. ``miss_probability`` bounds the false negative rate
    for items exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 50
    miss_probability: float = 1e-6

    def hashes_needed(self, sizes: np.ndarray, window_size: int) -> int:
        """Return the number of hashes needed to meet ``miss_probability`` for items of the given sizes.

        A collision occurs when a shared shingle has the minimum hash over the union of the item and its window.
        """
        collision_prob = np.min(
            np.ceil(sizes * self.percent / 100) / (sizes + window_size - 1)
        )
        return (
            math.ceil(math.log(self.miss_probability, 1 - collision_prob))
            if collision_prob < 1
            else 1
        )


def _split_into_windows(
    rows: RaggedArray, window_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Split rows into windows of up to ``window_size`` values. Return the windows and their source row indices."""
    counts = -(-rows.sizes // window_size)
    row_idx = np.repeat(np.arange(len(rows)), counts)
    starts = rows.offsets[row_idx] + window_size * concat_ranges(
        np.zeros_like(counts), counts
    )
    return RaggedArray(rows.values, np.append(starts, len(rows.values))), row_idx


@dataclass(frozen=True)
class _IndexPartition:
    """An inverted index from sorted MinHash ``keys`` to ``items``, for one shingle width and size bucket."""

    width: int
    window: int
    hashes: int
    keys: np.ndarray
    items: RaggedArray
    maybe_key: np.ndarray

    @staticmethod
    def of(
        shingle_sets: RaggedArray,
        item_idx: np.ndarray,
        width: int,
        window_size: int,
        rule: ContainmentRule,
    ) -> _IndexPartition:
        num_hashes = rule.hashes_needed(shingle_sets.sizes[item_idx], window_size)
        signatures = min_hashes(shingle_sets.take(item_idx), num_hashes).ravel()
        keys, counts = np.unique(signatures, return_counts=True)
        prefilter = np.zeros(
            min(
                2 ** (_FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), _MAX_FILTER_SLOTS
            ),
            bool,
        )
        prefilter[keys.view(np.int64) & (len(prefilter) - 1)] = True
        postings = RaggedArray(
            item_idx[np.argsort(signatures) // num_hashes].astype(np.int32),
            sizes_to_offsets(counts),
        )
        return _IndexPartition(
            width, window_size, num_hashes, keys, postings, prefilter
        )

    def probe(self, doc_shingles: RaggedArray) -> RaggedArray:
        """Return the indices of the keys matched by each document's windows. Shingles must be in text order."""
        windows, doc_idx = _split_into_windows(doc_shingles, self.window)
        signatures = min_hashes(windows, self.hashes).ravel()
        candidates = np.flatnonzero(
            self.maybe_key[signatures.view(np.int64) & (len(self.maybe_key) - 1)]
        )
        key_idx = np.minimum(
            np.searchsorted(self.keys, signatures[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_idx] == signatures[candidates]
        sizes = np.bincount(
            doc_idx[candidates[is_match] // self.hashes], minlength=len(doc_shingles)
        )
        return RaggedArray(key_idx[is_match], sizes_to_offsets(sizes))


class ItemIndex:
    """A size-partitioned MinHash index over the shingle sets of benchmark items."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, rule: ContainmentRule
    ) -> None:
        words = normalized_word_hashes(texts)
        self._item_ids = item_ids.to_pylist()
        self._percent = rule.percent
        self._sets = shingles(words, rule.shingle_words).distinct()
        widths = np.minimum(words.sizes, rule.shingle_words)
        window_sizes = 2 ** np.ceil(np.log2(np.maximum(self._sets.sizes, 1))).astype(
            np.int64
        )
        self._partitions = [
            _IndexPartition.of(
                self._sets,
                np.flatnonzero((widths == width) & (window_sizes == size)),
                width,
                size,
                rule,
            )
            for width, size in sorted(set(zip(widths.tolist(), window_sizes.tolist())))
            if width
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items contained in each text."""
        words = normalized_word_hashes(texts)
        shingles_by_width = {
            width: shingles(words, width)
            for width in {partition.width for partition in self._partitions}
        }
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for partition in self._partitions:
            doc_shingles = shingles_by_width[partition.width]
            hits = partition.probe(doc_shingles)
            for row in np.flatnonzero(hits.sizes):
                candidates = np.unique(
                    partition.items.take(np.unique(hits[row])).values
                )
                matches[row] += self._verified(candidates, doc_shingles[row])
        fields = [(name, pa.int64()) for name in ("item_id", "shared", "item_shingles")]
        return pa.array(matches, pa.list_(pa.struct(fields)))

    def _verified(
        self, candidates: np.ndarray, doc_shingles: np.ndarray
    ) -> list[tuple]:
        item_sets = self._sets.take(candidates)
        overlap = item_sets.totals(np.isin(item_sets.values, doc_shingles))
        matches = np.column_stack([candidates, overlap, item_sets.sizes])[
            100 * overlap >= self._percent * item_sets.sizes
        ]
        return [
            (self._item_ids[item_idx], count, size)
            for item_idx, count, size in matches.tolist()
        ]


def _find_item_matches(items_df: DataFrame, rule: ContainmentRule) -> Column:
    table = items_df.toArrow()
    index = ItemIndex(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), rule
    )
    return apply_text_kernel(index.search, MATCHES_SCHEMA, limit=_CHUNK_BYTES)


def with_benchmark_matches(
    documents_df: DataFrame,
    items_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    output_col: str = "matches",
    index_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add or replace ``output_col`` with the ``item_id``, ``shared`` and ``item_shingles`` of each item in ``text``.

    An item shorter than one shingle must appear in full. Items and documents that are null or have no words never
    match, items are deduplicated, and a null ``item_id`` is reported as null. Each document row is evaluated
    independently. If the index would exceed about ``index_bytes``, items are searched in blocks, one pass per block.
    """
    items_df = items_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    estimated_bytes = (
        items_df.agg(F.sum(2 * F.octet_length("text") + _INDEX_BYTES_PER_ITEM)).first()[
            0
        ]
        or 1
    )
    num_blocks = math.ceil(estimated_bytes / index_bytes)
    item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    result_df = documents_df.withColumn(output_col, F.array().cast(MATCHES_SCHEMA))
    intermediates = []
    for block in range(num_blocks):
        if block:
            result_df = materialize_as_parquet(result_df)
            delete_intermediates(*intermediates)
            intermediates = [result_df]
        block_matches = _find_item_matches(items_df.where(item_block == block), rule)
        result_df = result_df.withColumn(
            output_col, F.sort_array(F.concat(output_col, block_matches))
        )
    return result_df


def drop_contaminated(
    documents_df: DataFrame,
    items_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving all input columns."""
    matches_col = unique_column_name(documents_df, "matches")
    return (
        with_benchmark_matches(documents_df, items_df, rule, matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )
