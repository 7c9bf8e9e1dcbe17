"""Place name normalization and blocking keys for fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDITS = 2
MIN_LENGTH_FOR_EDITS = 6

_LONG_NAME_THRESHOLD = 32


def clean_name(name: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(name)), " {2,}", " "), F.lit(""))


def word_set(name: Column) -> Column:
    """Return the sorted distinct words of a normalized name."""
    return F.sort_array(F.array_distinct(F.split(name, " ")))


def similar_names(a: Column, b: Column) -> Column:
    """Check whether two normalized names have the same word set, or are long enough and within ``MAX_EDITS`` edits."""
    meets_min_length = F.least(F.length(a), F.length(b)) >= MIN_LENGTH_FOR_EDITS
    return (meets_min_length & (F.levenshtein(a, b, MAX_EDITS) >= 0)) | (
        word_set(a) == word_set(b)
    )


def _deletion_signatures(name: Column) -> Column:
    """Hash every variant of the name with up to two characters deleted. Names within two edits share a hash."""
    past_end = F.length(name) + 1

    def delete_char(text: Column, position: Column) -> Column:
        return F.overlay(text, F.lit(""), position, 1)

    def hash_deletions(j: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), j - 1),
            lambda i: F.xxhash64(delete_char(delete_char(name, j), i)),
        )

    return F.flatten(F.transform(F.sequence(F.lit(2), past_end + 1), hash_deletions))


def _segment_signatures(name: Column) -> Column:
    """Hash each third of the name at every width and offset that two edits allow. Two edits leave one third intact."""
    num_segments = MAX_EDITS + 1

    def hash_segments(width: Column) -> Column:
        def hash_segment(index: Column) -> Column:
            starts = F.sequence(
                F.greatest(index * width - MAX_EDITS, F.lit(0)),
                index * width + MAX_EDITS,
            )
            return F.transform(
                starts,
                lambda start: F.xxhash64(index, F.substr(name, start + 1, width)),
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), hash_segment)
        )

    widths = (
        F.floor((F.length(name) - deletions) / num_segments).cast("int")
        for deletions in (MAX_EDITS, 0)
    )
    return F.flatten(F.transform(F.sequence(*widths), hash_segments))


def name_signatures(name: Column) -> Column:
    """Return hashed blocking keys. Any pair matching ``similar_names`` shares at least one; other pairs rarely do.

    Deletion signatures are the most selective for short names but too numerous for long ones, where segment
    signatures are selective enough. Names near the length threshold get both.
    """
    length = F.length(name)
    empty_array = F.array().cast("array<long>")
    is_short = length.between(MIN_LENGTH_FOR_EDITS, _LONG_NAME_THRESHOLD + MAX_EDITS)
    return F.array_distinct(
        F.concat(
            F.array(F.xxhash64(word_set(name))),
            F.when(is_short, _deletion_signatures(name)).otherwise(empty_array),
            F.when(length > _LONG_NAME_THRESHOLD, _segment_signatures(name)).otherwise(
                empty_array
            ),
        )
    )
