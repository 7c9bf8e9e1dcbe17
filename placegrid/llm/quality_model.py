"""Score document quality with a factorisation machine over word, structure and metadata features.

The model is fitted on a bounded sample and is under a megabyte. Scoring takes a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.llm.batches import RaggedArray, apply_text_kernel
from placegrid.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
    sigmoid,
)
from placegrid.llm.tables import sample_labelled_documents
from placegrid.llm.words import Words, hash_strings, shingles, split_words

WORD_BUCKETS = 2**14
METADATA_BUCKETS = 2**10
MIN_QUALITY_SCORE = 0.3

# The fraction of words matching each pattern is a feature: no letters, consecutive capitals, symbols, digits and
# sentence-ending punctuation.
_WORD_PATTERNS = (
    r"^\PL*$",
    r"\p{Lu}{2}",
    r"[#*$%&|<>{}=^~]|[!?]{2}",
    r"[0-9]",
    r"[^.!?][.!?]$",
)
_NUM_STATISTICS = len(_WORD_PATTERNS) + 6
_RAW_FEATURES_SCHEMA = "words array<int>, statistics array<float>, metadata array<int>"
_MAX_Z_SCORE = 4


def _structure_statistics(
    texts: pa.Array, words: Words, hashes: RaggedArray
) -> np.ndarray:
    word_counts = np.maximum(hashes.sizes, 1)

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        return (
            hashes.totals(
                vocab_values.to_numpy(zero_copy_only=False)[words.codes.values]
            )
            / word_counts
        )

    def duplicate_fraction(rows: RaggedArray) -> np.ndarray:
        return (rows.sizes - rows.distinct().sizes) / np.maximum(rows.sizes, 1)

    lines = Words.from_lists(pc.split_pattern(texts, "\n")).codes
    return np.column_stack(
        [
            *(
                mean_over_words(pc.match_substring_regex(words.vocabulary, pattern))
                for pattern in _WORD_PATTERNS
            ),
            np.log(word_counts),
            np.log1p(mean_over_words(pc.utf8_length(words.vocabulary))),
            np.log(word_counts / np.maximum(lines.sizes, 1)),
            duplicate_fraction(words.codes),
            duplicate_fraction(shingles(hashes, 2)),
            duplicate_fraction(lines),
        ]
    )


def _extract_raw_features(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    hashes = RaggedArray(
        hash_strings(pc.utf8_lower(words.vocabulary))[words.codes.values],
        words.codes.offsets,
    )
    buckets = RaggedArray(
        (hashes.values % WORD_BUCKETS).astype(np.int32), hashes.offsets
    ).distinct()
    statistics = _structure_statistics(texts, words, hashes).astype(np.float32)
    statistics_rows = RaggedArray(
        statistics.ravel(), np.arange(len(texts) + 1) * _NUM_STATISTICS
    )
    columns = [
        buckets.to_arrow(),
        statistics_rows.to_arrow(),
        RaggedArray.from_arrow(metadata).to_arrow(),
    ]
    return pa.StructArray.from_arrays(columns, ["words", "statistics", "metadata"])


def _statistics_matrix(raw_features: pa.StructArray) -> np.ndarray:
    return (
        raw_features.field("statistics")
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_STATISTICS)
    )


def _build_feature_matrix(
    raw_features: pa.StructArray, mean: np.ndarray, std: np.ndarray
) -> SparseRows:
    """Concatenate L2-normalised word features, one-hot hashed metadata and clipped z-scores of the statistics."""
    words, metadata = (
        RaggedArray.from_arrow(raw_features.field(name))
        for name in ("words", "metadata")
    )
    z_scores = np.clip(
        (_statistics_matrix(raw_features) - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    statistic_indices = (
        WORD_BUCKETS
        + METADATA_BUCKETS
        + np.tile(np.arange(_NUM_STATISTICS), len(raw_features))
    )
    return SparseRows.side_by_side(
        [
            SparseRows(
                words, np.repeat(np.maximum(words.sizes, 1) ** -0.5, words.sizes)
            ),
            SparseRows(
                RaggedArray(WORD_BUCKETS + metadata.values, metadata.offsets),
                np.ones(len(metadata.values)),
            ),
            SparseRows(
                RaggedArray(
                    statistic_indices,
                    np.arange(len(raw_features) + 1) * _NUM_STATISTICS,
                ),
                z_scores.ravel(),
            ),
        ]
    )


def _metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    hashes = (F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    return F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its feature scaling parameters and input metadata columns."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: Sequence[Column | str]

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is high quality, or 0 if it is null or has no words.

        The score depends only on the row's text and metadata. A null metadata value is treated as its own category.
        """
        machine = self.machine
        mean = self.centre
        std = self.spread

        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            raw_features = _extract_raw_features(texts, metadata)
            has_words = raw_features.field("words").value_lengths().to_numpy() > 0
            return pa.array(
                sigmoid(
                    machine.log_odds(_build_feature_matrix(raw_features, mean, std))
                )
                * has_words
            )

        return apply_text_kernel(
            predict_proba, "double", beside=[_metadata_buckets(self.metadata)]
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_rows: int = 10_000,
) -> QualityModel:
    """Fit a model that predicts ``label`` (1 is high quality) from ``text`` and categorical ``metadata``.

    Trains on at most ``max_rows`` documents. With no usable labels, every text containing words scores 0.5; with a
    single class, it scores the smoothed positive rate.
    """
    features_col = apply_text_kernel(
        _extract_raw_features,
        _RAW_FEATURES_SCHEMA,
        beside=[_metadata_buckets(metadata)],
    ).alias("described")
    labelled = sample_labelled_documents(documents, labels, max_rows, features_col)
    sample = labelled.toArrow()
    raw_features = sample["described"].combine_chunks()
    statistics = (
        _statistics_matrix(raw_features)
        if len(raw_features)
        else np.zeros((1, _NUM_STATISTICS))
    )
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.05)
    num_features = WORD_BUCKETS + METADATA_BUCKETS + _NUM_STATISTICS
    machine = fit_factorisation_machine(
        _build_feature_matrix(raw_features, mean, std),
        sample["label"].to_numpy(),
        num_features,
    )
    return QualityModel(machine, mean, std, metadata)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving duplicates and all columns."""
    return documents.where(model.score() >= min_score)
