"""Vectorized word splitting, shingling and MinHash signatures for batches of texts.

Each shingle is represented by a 64-bit hash. Even for two texts of a million words, the collision probability is
under one in ten million, so set operations on the hashes are treated as exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placegrid.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_CACHE_SIZE = 2**15


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def odd_multipliers(count: int) -> np.ndarray:
    """Return a fixed sequence of pseudorandom odd numbers. Multiplying by any of them permutes the 64-bit integers."""
    return mix_hash64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. ``codes`` holds one row of ``vocabulary`` indices per text."""

    vocabulary: pa.Array
    codes: RaggedArray

    @staticmethod
    def from_lists(word_lists: pa.ListArray) -> Words:
        """Dictionary-encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        empty_code = pc.index(encoded.dictionary, "").as_py()
        return Words(
            encoded.dictionary,
            codes if empty_code < 0 else codes.where(codes.values != empty_code),
        )

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text."""
        return RaggedArray(
            hash_strings(self.vocabulary)[self.codes.values], self.codes.offsets
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return Words.from_lists(pc.ascii_split_whitespace(texts))


def normalized_word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the alphanumeric runs of each text after NFKD normalization and lowercasing, splitting on punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    hashes = (
        split_words(pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " "))
        .hashes()
        .take(words.codes.values)
    )
    return RaggedArray(hashes.values, hashes.offsets[words.codes.offsets])


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every window of ``width`` word hashes, in text order. A shorter non-empty text yields a single shingle."""
    sizes = words.sizes
    weights = odd_multipliers(width)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    sums = sum(
        padded[offset : offset + len(words.values)] * weight
        for offset, weight in enumerate(weights)
    )
    for row in np.flatnonzero((sizes > 0) & (sizes < width)):
        sums[words.offsets[row]] = (words[row] * weights[: sizes[row]]).sum()
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return RaggedArray(
        mix_hash64(sums[concat_ranges(words.offsets[:-1], counts)]),
        sizes_to_offsets(counts),
    )


def min_hashes(sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Compute a MinHash signature of length ``num_permutations`` for each row. Empty rows get all zeros."""
    non_empty_rows = np.flatnonzero(sets.sizes)
    signatures = np.zeros((len(sets), num_permutations), np.uint64)
    multipliers = odd_multipliers(num_permutations)
    for chunk in chunk_slices(sets.sizes[non_empty_rows], _CACHE_SIZE):
        rows = non_empty_rows[chunk]
        starts = sets.offsets[rows] - sets.offsets[rows[0]]
        values = sets.values[sets.offsets[rows[0]] : sets.offsets[rows[-1] + 1]]
        signatures[rows] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    return signatures
