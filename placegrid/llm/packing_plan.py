"""Build a packing plan from a length histogram: which lengths share a sequence, and how often each pattern repeats.

Uses non-negative least-squares histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The cost depends only on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from dataclasses import dataclass

import numpy as np

from placegrid.llm.batches import sizes_to_offsets, concat_ranges

Pattern = tuple[int, ...]

_FITTING_STEPS = 100
_FITTED_FRACTIONS = (1, 0.9, 0.5)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate all combinations of up to three observed lengths that fill a sequence exactly.

    ``histogram[n]`` counts the pieces of ``n`` tokens, up to the sequence length. The result has shape
    ``(3, num_patterns)``, with each column sorted in descending order and zero-padded.
    """
    capacity = len(histogram) - 1
    usable = np.concatenate([[True], histogram[1:] > 0])
    longest = np.flatnonzero(usable)[::-1]
    min_second = (capacity - longest + 1) // 2
    num_choices = np.maximum(
        np.minimum(longest, capacity - longest) - min_second + 1, 0
    )
    first = np.repeat(longest, num_choices)
    second = concat_ranges(min_second, num_choices)
    patterns = np.stack([first, second, capacity - first - second])
    return np.ascontiguousarray(patterns[:, usable[patterns].all(axis=0)])


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _FITTING_STEPS
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram by weighted least squares.

    Residuals are weighted by token length, so leftover pieces are short and easy to pack. The solver is the
    multiplicative update of Daube-Witherspoon and Muehllehner (1986), which only needs sparse products.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    target = (weights * histogram)[patterns].sum(axis=0)
    frequencies = np.concatenate([[1.0], histogram[1:] / max(histogram.sum(), 1)])
    repeats = frequencies[patterns].prod(axis=0)
    for _ in range(steps):
        predicted = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats *= target / np.maximum(
            (weights * predicted)[patterns].sum(axis=0), np.finfo(float).tiny
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> Counter[Pattern]:
    """Round repeat counts to integers, capped by the ``remaining`` histogram, which is decremented in place.

    Rounding the cumulative sum instead of each count keeps the many small fractions from all rounding to zero.
    """
    rounded = np.diff(np.round(np.cumsum(repeats)), prepend=0).astype(np.int64)
    plan: Counter[Pattern] = Counter()
    for lengths, target_count in zip(
        patterns.T[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(filter(None, lengths))
        if count := min(
            target_count,
            *(remaining[length] // pattern.count(length) for length in pattern),
        ):
            plan[pattern] = count
            for length in pattern:
                remaining[length] -= count
    return plan


def best_fit_decreasing(histogram: list[int]) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing on a histogram, batching sequences that share a pattern."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, pattern, count = bins.pop(bisect.bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            bisect.insort(
                bins,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                bisect.insort(bins, (free_space, pattern, count - num_filled))
            remaining -= num_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in bins:
        plan[pattern] += count
    del plan[()]
    return plan


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the sequence count per pattern, using fitted exact patterns first and best-fit decreasing for the rest.

    Exact patterns can exhaust the lengths that complement a very common length, which then packs poorly on its own.
    The repeat counts are therefore scaled down when that yields fewer sequences.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)

    def build_plan(fraction: float) -> Counter[Pattern]:
        remaining = histogram.tolist()
        fitted = round_repeats(patterns, fraction * repeats, remaining)
        return fitted + best_fit_decreasing(remaining)

    return min(map(build_plan, _FITTED_FRACTIONS), key=Counter.total)


@dataclass(frozen=True)
class Slots:
    """A run-length encoded plan. Each run maps consecutive pieces, in ascending length order, to consecutive sequences."""

    first_piece: np.ndarray
    pieces: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(plan: Counter[Pattern]) -> Slots:
        """Build one run for each position in each pattern."""
        pattern_sizes = np.fromiter(map(len, plan), np.int64)
        lengths = np.fromiter(itertools.chain.from_iterable(plan), np.int64)
        counts = np.fromiter(plan.values(), np.int64)
        token_offsets = sizes_to_offsets(lengths)[:-1]
        by_length = np.argsort(lengths, kind="stable")
        run_sizes = np.repeat(counts, pattern_sizes)[by_length]
        return Slots(
            sizes_to_offsets(run_sizes)[:-1],
            run_sizes,
            np.repeat(sizes_to_offsets(counts)[:-1], pattern_sizes)[by_length],
            (
                token_offsets
                - np.repeat(
                    token_offsets[sizes_to_offsets(pattern_sizes)[:-1]], pattern_sizes
                )
            )[by_length],
        )
