"""Rule-based document quality filtering on text statistics, using only Spark SQL expressions.

Every statistic is computed per row, in near-linear time in the text length, so no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.arrays import bind, sum_by
from placegrid.llm.batches import sanitize_text
from placegrid.llm.decision_list import DecisionList, learn_decision_list
from placegrid.llm.tables import sample_labelled_documents
from placegrid.runtime import unique_column_name, with_column_once

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"


def _repeated_window_starts(words: Column) -> Column:
    """Return the start indices of repeated word n-grams. Sorting by hash makes duplicates adjacent."""
    num_ngrams = F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))

    def hash_ngram(first_word: Column, index: Column) -> Column:
        key = F.xxhash64(
            first_word, *(words[index + offset] for offset in range(1, WINDOW_WORDS))
        )
        return F.struct(key.alias("key"), index.alias("at"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["key"] == F.get(ngrams, i - 1)["key"]) | (
                ngram["key"] == F.get(ngrams, i + 1)["key"]
            )

        return F.filter(ngrams, is_duplicate)["at"]

    return F.sort_array(
        bind(
            F.sort_array(F.transform(F.slice(words, 1, num_ngrams), hash_ngram)),
            find_duplicate_starts,
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, which must be sorted in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return sum_by(increments, lambda increment: increment, "long")


def _build_counts_struct(words: Column, lines: Column, word_chars: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(word_chars),
        "n_symbols": F.regexp_count(word_chars, F.lit(_SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind(_repeated_window_starts(words), _count_covered_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(word_chars, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(word_chars, F.lit(r"\P{L}")),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def text_counts() -> Column:
    """Return a struct of counts over the full ``text``, all 0 if it is null. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those among ``#*$%&|<>``. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur
    more than once, including the first occurrence.
    """
    text = sanitize_text()
    tokenized = F.struct(
        F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )

    def compute_counts(parts: Column) -> Column:
        return bind(
            F.concat_ws("", parts["words"]),
            lambda word_chars: _build_counts_struct(
                parts["words"], parts["lines"], word_chars
            ),
        )

    return bind(tokenized, compute_counts)


def _fails_base_rules(counts: Column) -> Column:
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
    )


def _compute_statistics(counts: Column) -> Column:
    """Compute the word count and ratios that learned rules use as features."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
        "non_letter_share": ("n_non_letters", "word_chars"),
    }
    ratio_cols = (
        (counts[num] / F.greatest(counts[denom], F.lit(1))).alias(name)
        for name, (num, denom) in ratios.items()
    )
    return F.struct(counts["n_words"].cast("double").alias("n_words"), *ratio_cols)


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = 10_000
) -> DecisionList:
    """Learn a decision list for ``label`` (1 is good) from a sample of at most ``max_rows`` documents.

    Sampled documents that fail the base rules are excluded. Without usable labels, the list is empty and accepts
    every document.
    """
    features = bind(
        text_counts(),
        lambda counts: F.when(~_fails_base_rules(counts), _compute_statistics(counts)),
    )
    sample = sample_labelled_documents(
        documents, labels, max_rows, features.alias("statistics")
    )
    rows = [row for row in sample.collect() if row.statistics]
    feature_names = sample.schema["statistics"].dataType.names
    statistics = {
        name: np.array([row.statistics[name] for row in rows]) for name in feature_names
    }
    return learn_decision_list(
        statistics, np.array([row.label == 1 for row in rows], bool)
    )


def with_rule_verdicts(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``BASE_COUNTS``, ``base_failed``, ``kept`` and the matching learned ``rule``, if any.

    The base rules reject texts with fewer than 50 words (including null or empty texts) or with more than half of
    their words in repeated n-grams. Every row is evaluated independently, including duplicates. Existing columns
    with the same names are overwritten.
    """
    counts_col = unique_column_name(documents, "counts")
    counts = F.col(counts_col)
    failed = _fails_base_rules(counts)
    decision = rules.decide(_compute_statistics(counts))
    verdicts = {
        "base_failed": failed,
        "kept": ~failed & decision["verdict"],
        "rule": F.when(~failed, decision["rule"]),
    }
    output_cols = {**{name: counts[name] for name in BASE_COUNTS}, **verdicts}
    return (
        with_column_once(documents, counts_col, text_counts())
        .withColumns(output_cols)
        .drop(counts_col)
    )
