"""The few steps that run as NumPy inside tasks, because they are loops that SQL cannot express.

The module imports nothing from this package and is pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCE_TOLERANCE = 1e-12


def label_connected_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the lowest node that the links ``a``-``b`` connect it to."""
    root = np.arange(count)
    while (apart := root[a] != root[b]).any():
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, shortcut := root[root]):
            root = shortcut
    return root


def local_leaders(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    """From links (``a``, ``b`` and their ``rank_a``, ``rank_b``) to each node's connected node of lowest rank.

    Only about ``links_at_once`` links are held and connected at a time, so a node may be reported repeatedly.
    """

    def leaders(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        ends = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
        nodes, first, inverse = np.unique(ends, return_index=True, return_inverse=True)
        ranks = np.concatenate(
            [links["rank_a"].to_numpy(), links["rank_b"].to_numpy()]
        )[first]
        by_rank = np.argsort(ranks, kind="stable")
        nodes, ranks = nodes[by_rank], ranks[by_rank]
        root = label_connected_components(
            len(nodes), *np.split(np.argsort(by_rank)[inverse], 2)
        )
        return pa.record_batch(
            {"node": nodes, "rank": ranks[root], "leader": nodes[root]}
        )

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= links_at_once:
            yield leaders(held)
            held, rows = [], 0
    if rows:
        yield leaders(held)


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Distances in the plane, with positions given as complex numbers."""
    offset, direction = point - start, end - start
    length_squared = direction.real**2 + direction.imag**2
    along = (offset * direction.conj()).real / np.where(
        length_squared > 0, length_squared, 1
    )
    return np.abs(offset - np.clip(along, 0, 1) * direction)


def vertex_importance(xs: pa.Array, ys: pa.Array, tolerances: pa.Array) -> pa.Array:
    """Douglas-Peucker on a batch of rings, all of them split side by side.

    A vertex's importance is the greatest tolerance at which it is kept: infinite for a ring's two ends, and 0 if
    it is dropped at the ring's own tolerance.
    """
    points = xs.flatten().to_numpy() + 1j * ys.flatten().to_numpy()
    sizes = xs.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    tolerance = np.repeat(tolerances.to_numpy(), sizes)
    importance = np.zeros(len(points))
    importance[offsets[:-1]] = importance[offsets[1:] - 1] = np.inf

    undecided = np.flatnonzero(importance == 0)
    start = np.repeat(offsets[:-1], sizes)[undecided]
    end = np.repeat(offsets[1:] - 1, sizes)[undecided]
    while len(undecided):
        distance = _distance_to_segment(points[undecided], points[start], points[end])
        opens_stretch = np.diff(start, prepend=-1) != 0
        firsts = np.flatnonzero(opens_stretch)
        stretch = np.cumsum(opens_stretch) - 1
        ties = (
            distance
            >= np.maximum.reduceat(distance, firsts)[stretch] - _DISTANCE_TOLERANCE
        )
        farthest = np.minimum.reduceat(
            np.where(ties, np.arange(len(undecided)), len(undecided)), firsts
        )
        splits = (
            distance[farthest] > tolerance[undecided[farthest]] + _DISTANCE_TOLERANCE
        )
        kept = farthest[splits]
        outer = np.minimum(importance[start[kept]], importance[end[kept]])
        importance[undecided[kept]] = np.minimum(distance[kept], outer)

        pivot = undecided[farthest][stretch]
        start = np.where(undecided > pivot, pivot, start)
        end = np.where(undecided < pivot, pivot, end)
        remaining = splits[stretch] & (undecided != pivot)
        undecided = undecided[remaining]
        start = start[remaining]
        end = end[remaining]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), importance)


def weight_to_southwest(rows: pa.Table) -> pa.Table:
    """For each ``row_id``, the ``total`` weight of the rows with a smaller ``x`` and a smaller ``y``.

    With the rows in order of x, a smaller y first differs from a row's own in a bit that is 0 instead of 1. One
    running sum per bit, among the rows that agree in the higher bits, therefore counts each of them once.
    """
    levels, y = np.unique(rows["y"].to_numpy(), return_inverse=True)
    weight = rows["weight"].to_numpy()
    total = np.zeros(len(y), np.int64)
    order = np.lexsort((-y, rows["x"].to_numpy()))
    for bit in reversed(range(len(levels).bit_length())):
        prefix = y[order] >> bit
        lower = np.where(prefix & 1, 0, weight[order])
        before = np.cumsum(lower) - lower
        before_group = np.maximum.accumulate(
            np.where(np.diff(prefix >> 1, prepend=-1), before, 0)
        )
        total[order] += (prefix & 1) * (before - before_group)
        order = order[np.argsort(prefix, kind="stable")]
    return pa.table({"row_id": rows["row_id"], "total": total})
