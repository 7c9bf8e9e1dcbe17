import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from placegrid.llm.jobs import NEAR_DUPLICATE_SCHEME, group_near_duplicates
from placegrid.llm.minhash import MinHashScheme
from placegrid.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from placegrid.llm.plain_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    make_documents,
    prose,
    words,
)
from tests.support import assert_same_rows, row_multiset, run_duckdb_query


def brute_force_groups(rows):
    def shingle_set(text):
        tokens = ascii_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
        }

    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, x), (b, y) in combinations(doc_shingles, 2):
        overlap = len(x & y)
        if (
            overlap
            and None not in (a, b)
            and 100 * overlap >= 85 * (len(x) + len(y) - overlap)
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def apply_random_edits(base_words, num_edits, seed):
    edited_words = list(base_words)
    for i, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_edits),
        words(num_edits, seed),
    ):
        edited_words[i] = word
    return " ".join(edited_words)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimates_are_unbiased(bits):
    scheme = MinHashScheme(shingle_words=1, bits=bits)
    texts = [
        " ".join(words(300, seed)[offset : offset + 200])
        for seed in range(40)
        for offset in (0, 100)
    ]
    signatures = (
        scheme.sketch(pa.array(texts))
        .field("signature")
        .flatten()
        .to_numpy()
        .reshape(80, -1)
    )
    estimates = scheme.estimates(signatures)
    assert np.diagonal(estimates) == pytest.approx(1)
    assert np.diagonal(estimates, 1)[::2].mean() == pytest.approx(1 / 3, abs=0.03)
    assert np.diagonal(estimates, 2).mean() == pytest.approx(0, abs=0.03)


def test_groups_match_brute_force_when_buckets_span_many_blocks(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("placegrid.llm.near_duplicates.BLOCK_LOAD", 6)
    chain_words = words(400, 1)
    threshold_words = words(102, 2)
    texts = [
        *(apply_random_edits(words(200, 3), 1, seed) for seed in range(100, 160)),
        *(apply_random_edits(words(70, 4), 1, seed) for seed in range(200, 240)),
        *(apply_random_edits(words(110, 5), 2, seed) for seed in range(300, 360)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *(" ".join(threshold_words[:count]) for count in (102, 87, 74)),
        *["An exact   COPY", "an\nexact copy"] * 30,
        *["É two", "é two", "two é", "ONE"],
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (-5, "one"),
        (-5, "two é"),
        (None, "one"),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, rows, "member", "sketch", "kept"), NEAR_DUPLICATE_SCHEME
    )
    assert row_multiset(groups_df) == brute_force_groups(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, apply_random_edits(words(300, 1), 1, 7)),
        (2, apply_random_edits(words(300, 1), 1, 8)),
        (4, prose(50, 4)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = make_documents(spark, rows, "kept", "count").select(
        "kept", "`a.b`", "count", "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(set(rows[1:]))


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_sample_data_groups_match_reference_sql(spark, tables):
    assert_same_rows(
        group_near_duplicates(spark, tables).toArrow(),
        run_duckdb_query(tables, NEAR_DUPLICATE_GROUPS_SQL),
    )
