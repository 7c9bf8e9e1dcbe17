"""Exact set membership as one Spark SQL expression, using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first level encodes the member keys. The second encodes its false positives over the universe of keys that can be
queried, the third encodes the second's false positives among the members, and so on until a level has none.
"""

from __future__ import annotations

import functools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.runtime import can_broadcast, materialize

DEEP_LEVEL_NUM_HASHES = 5

_WORD_BITS = 64


def _optimal_num_words(num_keys: int, num_hashes: int) -> int:
    """Return the filter size in words that sets half the bits, for a false positive rate of ``2**-num_hashes``."""
    return math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)


def _bit_positions(
    key: Column, level: int, num_hashes: int, num_words: int
) -> list[tuple[Column, Column]]:
    """Return the word index and bit offset of ``key`` for each hash function."""
    positions = (
        F.pmod(
            F.xxhash64(F.lit(level), F.lit(seed), key), F.lit(num_words * _WORD_BITS)
        )
        for seed in range(num_hashes)
    )
    return [
        (F.shiftright(pos, 6).cast("int"), (pos % _WORD_BITS).cast("int"))
        for pos in positions
    ]


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level, with its bit array serialized as ``words`` comma-separated 64-bit integers."""

    level: int
    hashes: int
    words: int
    bits: str

    @staticmethod
    def of(
        keys_df: DataFrame, num_keys: int, level: int, num_hashes: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column. Only the filter's bits are collected to the driver."""
        num_words = _optimal_num_words(num_keys, num_hashes)
        positions = _bit_positions(F.col("key"), level, num_hashes, num_words)
        structs = (
            F.struct(word.alias("word"), bit.alias("bit")) for word, bit in positions
        )
        masks_df = keys_df.select(F.inline(F.array(*structs))).select(
            "word", F.expr("shiftleft(1L, bit)").alias("mask")
        )
        bits = ["0"] * num_words
        for word, mask in masks_df.groupBy("word").agg(F.bit_or("mask")).collect():
            bits[word] = str(mask)
        return BloomFilter(level, num_hashes, num_words, ",".join(bits))

    def holds(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``. False positives are possible; false negatives are not."""
        # The optimizer constant-folds this into a single array literal.
        bits = F.split(F.lit(self.bits), ",").cast("array<long>")
        checks = (
            F.bit_get(bits[word], bit) == 1
            for word, bit in _bit_positions(key, self.level, self.hashes, self.words)
        )
        return functools.reduce(operator.and_, checks)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately encode member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def lists(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Exact for members and for the universe the cascade was built over."""
        is_member = F.when(key.isNull(), False)
        for bloom_filter in self.levels:
            is_member = is_member.when(
                ~bloom_filter.holds(key), bloom_filter.level % 2 == 1
            )
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> BloomCascade | None:
    """Build a cascade for the ``key`` column of ``members_df`` that is exact over the keys of ``universe_df``.

    Returns None if the cascade would be too large to broadcast. The first level is sized to produce fewer false
    positives than there are members, so the cascade grows with the member count and only logarithmically with the
    universe, which is scanned but never shuffled.
    """
    encoded_df = materialize(members_df.select("key").dropna().distinct())
    num_keys = encoded_df.count()
    if not num_keys:
        return BloomCascade(())
    universe_df = universe_df.select("key").dropna()
    universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]
    num_hashes = max(
        DEEP_LEVEL_NUM_HASHES,
        math.ceil(math.log2(2 * max(universe_size, 1) / num_keys)),
    )
    # Each word takes up to 21 characters in the query plan, and the deeper levels combined are smaller than the first.
    if not can_broadcast(
        members_df.sparkSession, 2 * 21 * _optimal_num_words(num_keys, num_hashes)
    ):
        return None
    levels = [BloomFilter.of(encoded_df, num_keys, 0, num_hashes)]
    false_positives_df = materialize(
        universe_df.where(levels[0].holds(F.col("key")))
        .distinct()
        .join(encoded_df, "key", "anti")
    )
    while num_keys := false_positives_df.count():
        levels.append(
            BloomFilter.of(
                false_positives_df, num_keys, len(levels), DEEP_LEVEL_NUM_HASHES
            )
        )
        encoded_df, false_positives_df = false_positives_df, materialize(
            encoded_df.where(levels[-1].holds(F.col("key")))
        )
    return BloomCascade(tuple(levels))
