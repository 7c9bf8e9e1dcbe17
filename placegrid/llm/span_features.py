"""Tokenization and feature extraction for the span model."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from placegrid.llm.batches import sizes_to_offsets
from placegrid.llm.words import mix_hash64, odd_multipliers

CONTEXT_TOKENS = 3
MAX_SPAN_TOKENS = 8

_LOWER, _UPPER, _DIGIT, _SYMBOL = 1, 2, 4, 8
_ALPHANUMERIC_MASK = _LOWER | _UPPER | _DIGIT
# Punctuation kept inside a token when surrounded by alphanumerics, mapped to the bit it sets in the token's shape.
_INNER_PUNCTUATION_BITS = {
    "@": 16,
    ".": 32,
    "-": 64,
    ":": 128,
    "/": 256,
    "_": 512,
    "+": 1024,
}
_INNER_PUNCTUATION_MASK = sum(_INNER_PUNCTUATION_BITS.values())
_MAX_CODE_POINT = 0xFFFF
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 10, 12, 19, 31], np.arange(33)
).astype(np.uint64)


def _character_class(character: str) -> int:
    if "0" <= character <= "9":
        return _DIGIT
    if unicodedata.category(character)[0] in "LMN":
        return _UPPER if character.isupper() else _LOWER
    return (
        0
        if character.isspace() and character != "\n"
        else _INNER_PUNCTUATION_BITS.get(character, _SYMBOL)
    )


_CHARACTER_CLASSES = np.array(
    [_character_class(chr(code)) for code in range(_MAX_CODE_POINT + 1)], np.uint16
)
_CASELESS_HASHES = odd_multipliers(_MAX_CODE_POINT + 1)[
    [ord(chr(code).lower()[0]) for code in range(_MAX_CODE_POINT + 1)]
]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums with a leading zero, wrapping on uint64 overflow."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


class _RollingHash:
    """Computes an order-dependent hash of any slice of an array in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._once = _prefix_sums(values)
        self._twice = _prefix_sums(self._once[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            self._twice[ends]
            - self._twice[starts]
            - self._once[starts] * (ends - starts).astype(np.uint64)
        )


def _token_bounds(
    code_points: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each token.

    A token is an alphanumeric run with up to two consecutive inner punctuation marks, a single symbol, or a newline.
    """
    is_alnum = (classes & _ALPHANUMERIC_MASK) > 0
    is_punct = (classes & _INNER_PUNCTUATION_MASK) > 0
    alnum_before, alnum_after = (
        np.roll(is_alnum | (is_punct & np.roll(is_alnum, shift)), shift)
        for shift in (1, -1)
    )
    in_run = (
        is_alnum
        | (is_punct & alnum_before & alnum_after)
        | ((code_points == ord("+")) & np.roll(classes == _DIGIT, -1))
    )
    continues_run = in_run & np.roll(in_run, 1)
    return (
        np.flatnonzero((classes > 0) & ~continues_run),
        np.flatnonzero((classes > 0) & ~np.roll(continues_run, -1)) + 1,
    )


class Tokens:
    """A batch of texts as one flat token sequence, padded with newlines so that context never crosses texts.

    A token's shape combines the class of its first character with the set of all its character classes. A symbol's
    shape is the hash of the symbol itself.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        padding = "\n" * CONTEXT_TOKENS
        joined = padding + padding.join(texts) + "\n" * (MAX_SPAN_TOKENS + 1)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        classes = _CHARACTER_CLASSES.take(code_points, mode="clip")
        self.text_starts = sizes_to_offsets(
            np.array([len(text) + len(padding) for text in texts])
        ) + len(padding)
        self.starts, self.ends = _token_bounds(code_points, classes)

        self._words = _RollingHash(_CASELESS_HASHES.take(code_points, mode="clip")).of(
            self.starts, self.ends
        )
        class_masks = np.bitwise_or.reduceat(classes, self.starts).astype(np.uint64)
        self._shapes = np.where(
            class_masks & _ALPHANUMERIC_MASK,
            mix_hash64(class_masks << 16 | classes[self.starts]),
            self._words,
        )
        self._sized_shapes = mix_hash64(
            self._shapes + _LENGTH_CLASSES.take(self.ends - self.starts, mode="clip")
        )
        self._shape_runs, self._sized_runs = _RollingHash(self._shapes), _RollingHash(
            self._sized_shapes
        )

        digit_positions = np.flatnonzero(classes == _DIGIT)
        token_idx = np.searchsorted(self.starts, digit_positions, side="right") - 1
        self._digits_before = sizes_to_offsets(
            np.bincount(token_idx, minlength=len(self.starts))
        )
        digits = code_points[digit_positions] - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        parity = np.arange(len(digits)) % 2
        self._luhn_sums = np.stack(
            [
                sizes_to_offsets(np.where(parity == doubled_parity, doubled, digits))
                for doubled_parity in (0, 1)
            ]
        )

    def outlines(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span's sequence of token shapes, such as "number, capitalised word, capitalised word"."""
        return self._shape_runs.of(starts, ends)

    def _checked_digits(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode each span's digit count and whether it is long enough for a card number and passes the Luhn check."""
        start = self._digits_before[starts]
        end = self._digits_before[ends]
        passes_luhn = (
            self._luhn_sums[end % 2, end] - self._luhn_sums[end % 2, start]
        ) % 10 == 0
        return (
            2 * np.minimum(end - start, 32) + (passes_luhn & (end - start > 12))
        ).astype(np.uint64)

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return span features as 64-bit keys, with one row per feature template and one column per span."""
        words = self._words
        outline = mix_hash64(self.outlines(starts, ends))
        prev_words = [words[starts - offset] for offset in range(1, CONTEXT_TOKENS + 1)]
        prev_bigram = mix_hash64(prev_words[1]) + prev_words[0]
        span_features = [
            outline,
            self._sized_runs.of(starts, ends),
            self._checked_digits(starts, ends),
        ]
        token_features = [
            words[starts],
            words[np.minimum(starts + 1, ends - 1)],
            words[ends - 1],
            self._sized_shapes[starts],
        ]
        context_features = [
            *prev_words,
            prev_bigram,
            words[ends],
            self._shapes[starts - 1],
            outline + self._shapes[ends],
        ]
        keys = np.stack(
            [
                *span_features,
                *token_features,
                *context_features,
                outline + words[starts],
                np.zeros_like(outline),
            ]
        )
        return keys + odd_multipliers(len(keys))[:, None] ** 2
