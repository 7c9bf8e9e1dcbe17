import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from placegrid.llm.decision_list import DecisionList, learn_decision_list
from placegrid.llm.jobs import apply_quality_rules
from placegrid.llm.quality_rules import (
    BASE_COUNTS,
    learn_quality_rules,
    with_rule_verdicts,
)
from placegrid.llm.tables import is_held_out
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, ascii_words, make_documents, words
from tests.support import row_multiset, explain_plan


def reference_counts(text):
    tokens = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
        not failed,
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "ab", "A", "#<", "🙂", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    repeated_words = words(25, 1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(200)),
        (300, " ".join(words(49, 2))),
        (301, " ".join(repeated_words + words(50, 2) + repeated_words)),
        (302, " ".join(repeated_words + words(49, 2) + repeated_words)),
        (303, "spam " * 50_000),
    ]
    verdicts_df = with_rule_verdicts(
        make_documents(spark, rows, "counts", "kept", "N_WORDS"), DecisionList((), True)
    )
    expected = Counter(
        (doc_id, "mine", *reference_counts(text)) for doc_id, text in rows
    )
    assert (
        row_multiset(
            verdicts_df, "doc_id", "counts", *BASE_COUNTS, "base_failed", "kept"
        )
        == expected
    )


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    x, y, z, noise = np.random.default_rng(0).random((4, 4000))
    labels = ~(((x > 0.7) & (y <= 0.4)) | (z > 0.9))
    rules = learn_decision_list(
        {"x": x[:3000], "y": y[:3000], "z": z[:3000]}, (labels ^ (noise < 0.03))[:3000]
    )
    assert len(rules.rules) <= 6 and rules.default
    held_out_df = spark.createDataFrame(
        zip(*(values[3000:].tolist() for values in (x, y, z, labels))), list("xyzg")
    )
    assert (
        held_out_df.where(
            rules.decide(F.struct("x", "y", "z"))["verdict"] != F.col("g")
        ).count()
        <= 20
    )


def test_empty_corpus_returns_no_rules_and_no_rows(spark):
    rules = learn_quality_rules(
        make_documents(spark, []), spark.createDataFrame([], "doc_id long, label int")
    )
    assert rules == DecisionList((), True)
    assert with_rule_verdicts(make_documents(spark, []), rules).collect() == []


def test_classifies_held_out_documents_accurately_without_python_udfs_or_shuffle(
    spark, tables
):
    verdicts_df = apply_quality_rules(spark, tables)
    assert not any(
        operator in explain_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    held_out_df = verdicts_df.where(is_held_out() & (F.col("n_words") >= 50)).join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id"
    )
    assert np.mean([row.kept == row.quality for row in held_out_df.collect()]) >= 0.97
