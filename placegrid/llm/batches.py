"""Utilities for processing Arrow batches inside Spark tasks in bounded-size chunks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_arrow(list_array: pa.ListArray) -> RaggedArray:
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        return RaggedArray(
            list_array.flatten().to_numpy(),
            sizes_to_offsets(list_array.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in that order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Deduplicate the values in each row and sort them in ascending order."""
        values = self.values.copy()
        for start, end in itertools.pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first[:-1])

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one scalar or vector per value."""
        non_empty = self.sizes > 0
        sums = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        totals = np.zeros((len(self), *weights.shape[1:]), sums.dtype)
        totals[non_empty] = sums
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice rows of the given sizes into chunks that exceed ``limit`` by at most their last row."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice ``texts`` into chunks of about ``limit`` bytes without splitting any text."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures it.

    By default a text batch can reach 64 MB, and both the JVM and the worker hold several buffers of that size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(CHUNK_BYTES))


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield ``results``, then release unused memory, which the worker would otherwise retain even while idle.

    The system pool is included because NumPy and the tokenizers allocate from it.
    """
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel`` to each partition, using small Arrow batches to suit wide rows."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: _release_memory_after(kernel(batches)), schema)


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    column: str = "text",
    beside: Sequence[Column] = (),
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, in chunks of about ``limit`` bytes.

    Individual texts are never split. Columns in ``beside`` are passed to the kernel as extra arguments.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = text_chunk_slices(columns[0], limit)
        return pa.concat_arrays(
            [kernel(*(values[chunk] for values in columns)) for chunk in chunks]
        )

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        columns = (batch if isinstance(batch, tuple) else (batch,) for batch in batches)
        return _release_memory_after(itertools.starmap(apply_in_chunks, columns))

    _limit_batch_size(SparkSession.active())
    return F.arrow_udf(process_partition, result_type)(sanitize_text(column), *beside)


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about ``CHUNK_BYTES``, as measured by ``size_fn``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += size_fn(row)
        if buffer_size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group slices."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changes = pc.indices_nonzero(
            pc.not_equal(rows[key][1:], rows[key][:-1])
        ).to_pylist()
        group_starts = [0, *(index + 1 for index in key_changes)]
        if key_changes:
            yield rows[: group_starts[-1]], list(
                itertools.starmap(slice, itertools.pairwise(group_starts))
            )
        pending = rows[group_starts[-1] :]
    if pending is not None:
        yield pending, [slice(0, len(pending))]
