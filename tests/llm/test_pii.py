"""All names, numbers, addresses and keys in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placegrid.llm.jobs import find_personal_data
from placegrid.llm.pii import (
    fit_pii_model,
    mask_personal_data,
    find_pattern_entities,
    personal_data_spans,
)
from placegrid.llm.pii_examples import generate_examples
from placegrid.llm.semi_markov import best_segmentation, span_marginals
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, prose
from tests.support import row_multiset


def reference_matches(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def is_card(candidate):
        digits = extract_digits(candidate)[::-1]
        return (
            13 <= len(digits) <= 19
            and sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in patterns.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def segmentations(scores, transitions, start=0, prev_kind=None):
    """Yield every segmentation from token ``start`` onward, with its score."""
    if start == len(scores):
        yield (), 0.0
        return
    yield from segmentations(scores, transitions, start + 1)
    for (size, kind), score in np.ndenumerate(scores[start, : len(scores) - start]):
        transition_score = 0 if prev_kind is None else transitions[prev_kind, kind]
        for suffix, suffix_score in segmentations(
            scores, transitions, start + size + 1, kind
        ):
            yield (
                (start, start + size + 1, kind),
                *suffix,
            ), score + transition_score + suffix_score


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        make_documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, *((n, prose(60, n)) for n in range(500))],
            "draw",
        )
    )


@given(
    st.lists(
        st.sampled_from(
            [*"a_@.- +()109", "256", "a@b.c", "1.2.3.4", "4111111111111111", "555-0100"]
        )
    )
)
def test_pattern_entities_match_reference_implementation(fragments):
    assert find_pattern_entities("".join(fragments)) == reference_matches(
        "".join(fragments)
    )


def test_long_digit_runs_are_scanned_in_linear_time():
    assert find_pattern_entities("7" * 300_000 + " @ " + "0" * 9000 + ".1.1.1") == [
        ("ip", 300_003, 309_009)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 2))
    transitions = rng.normal(size=(2, 2))
    scores[np.add.outer(range(6), range(3)) >= 6] = -np.inf
    path_scores = dict(segmentations(scores, transitions))
    spans = [
        (start, start + size + 1, kind, score)
        for (start, size, kind), score in np.ndenumerate(scores)
        if start + size < 6
    ]
    assert tuple(best_segmentation(spans, transitions)) == max(
        path_scores, key=path_scores.get
    )

    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros((2, 2))
    normalizer = np.exp(list(path_scores.values())).sum()
    for path, score in path_scores.items():
        for start, end, kind in path:
            expected_marginals[start, end - start - 1, kind] += (
                np.exp(score) / normalizer
            )
        for (_, end, kind), (start, _, next_kind) in zip(path, path[1:]):
            expected_counts[kind, next_kind] += (
                (end == start) * np.exp(score) / normalizer
            )
    marginals, transition_counts = span_marginals(scores[None], transitions)
    assert marginals[0] == pytest.approx(
        expected_marginals
    ) and transition_counts == pytest.approx(expected_counts)


def test_detects_held_out_spans_with_exact_boundaries(model):
    examples = generate_examples(
        [prose(60, seed) for seed in range(1000, 1300)], 1000, seed=7
    )
    expected = {
        (n, entity) for n, (_, entities) in enumerate(examples) for entity in entities
    }
    predictions = model.find([text for text, _ in examples])
    actual = {
        (n, entity) for n, entities in enumerate(predictions) for entity in entities
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_batch_predictions_match_individual_predictions(model):
    texts = [
        "her name is Mrs.",
        "Okafor came",
        "password:",
        "Secret42",
        "",
        "12",
        "Baker Street",
    ] * 3
    random.Random(1).shuffle(texts)
    assert model.find(texts) == [model.find([text])[0] for text in texts]


def test_masks_pii_and_preserves_other_text_and_columns(spark, model):
    cases = {
        "🙂 Write to jo@mail.example.com, or call 555-010-4477.": "🙂 Write to [EMAIL], or call [PHONE].",
        "Then Sarah Okafor moved to 21 Baker Street.": "Then [NAME] moved to [ADDRESS].",
        "He was born on 1984-05-12, it opened on 1984-05-12.": "He was born on [BIRTH_DATE], it opened on 1984-05-12.",
        'set token = "00c0ffee00c0ffee00c0ffee00c0ffee" now': 'set token = "[SECRET]" now',
        "pay 4111111111111111 5500005555555559 or 4111111111111112": "pay [CARD] [CARD] or 4111111111111112",
        "root@10.0.0.1 is down": "[EMAIL] is down",
        "The Harbour Board released version 2.4.": "The Harbour Board released version 2.4.",
    }
    docs_df = make_documents(spark, [*enumerate(cases), *EDGE_CASE_DOCUMENTS], "spans")
    masked_df = mask_personal_data(docs_df, model)
    assert masked_df.columns == docs_df.columns
    assert row_multiset(masked_df, "doc_id", "text") == Counter(
        [*enumerate(cases.values()), *EDGE_CASE_DOCUMENTS]
    )


def test_empty_corpus_fits_model_and_returns_no_spans(spark):
    empty_df = make_documents(spark, [])
    assert (
        empty_df.select(
            personal_data_spans(fit_pii_model(empty_df, invented=99))
        ).collect()
        == []
    )


def test_finds_all_pattern_spans_in_sample_data_with_few_false_positives(spark, tables):
    texts = dict(
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    false_positives = 0
    for row in find_personal_data(spark, tables).collect():
        pattern_spans = reference_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in pattern_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") >= texts[row.doc_id].count('token = "')
        false_positives += bool(row.spans) and not re.search("[0-9]", texts[row.doc_id])
    assert false_positives <= 2
