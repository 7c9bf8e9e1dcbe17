import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placegrid.llm.batches import concat_ranges
from placegrid.llm.jobs import pack_documents
from placegrid.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from placegrid.llm.packing_plan import (
    Slots,
    enumerate_exact_patterns,
    fit_repeats,
    plan_sequences,
)
from placegrid.llm.tokens import DEFAULT_VOCABULARY, TOKEN_TYPE, Encoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, prose


def vocabulary(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(vocabulary())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths))) and all(
        size <= capacity for size in sequence_lengths.values()
    )
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(vocabulary(name))
    encoder = Encoder(vocabulary(name))
    fragments = st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "\u00a0",
            "'s",
            "'LL",
            "<|endoftext|>",
            "12",
            "é",
            "the",
            "!!",
        ]
    )

    @settings(deadline=None)
    @given(st.lists(fragments | st.text(max_size=4), max_size=12).map("".join))
    def assert_token_ids_match(text):
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()


def test_encoder_round_trips_long_whitespace_run():
    encoder = Encoder(vocabulary())
    assert (
        encoder.decode(encoder.encode(" " * 1_100_000 + "a")) == " " * 1_100_000 + "a"
    )


def test_enumerates_each_exact_pattern_of_observed_lengths_once():
    histogram = np.array([0, 3, 0, 1, 5, 2, 0, 1, 0, 4, 1, 0, 2])
    lengths = sorted([0, *np.flatnonzero(histogram)], reverse=True)
    expected = [
        pattern
        for pattern in combinations_with_replacement(lengths, 3)
        if sum(pattern) == 12
    ]
    assert sorted(map(tuple, enumerate_exact_patterns(histogram).T)) == sorted(expected)


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 600, 1200
    assert fit_repeats(enumerate_exact_patterns(histogram), histogram) == pytest.approx(
        [600]
    )
    assert plan_sequences(histogram) == {(40, 30, 30): 600}


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=200))
def test_packing_plan_assigns_each_piece_exactly_once(lengths):
    slots = Slots.of(plan_sequences(np.bincount(np.array(lengths, int), minlength=25)))
    assert concat_ranges(slots.first_piece, slots.pieces).tolist() == list(
        range(len(lengths))
    )
    sequence_ids = concat_ranges(slots.first_sequence, slots.pieces)
    offsets = np.repeat(slots.offset, slots.pieces)
    assert_gapless(zip(sequence_ids, offsets, sorted(lengths), strict=True), 24)


def test_packs_skewed_lengths_without_python_udfs(spark, either_plan):
    pieces_df = spark.range(9000, numPartitions=5).selectExpr(
        "id AS number",
        "'mine' AS slot",
        "'mine' AS shift",
        "IF(id % 3 = 0, 7, pmod(hash(id), 64) + 1) AS length",
    )
    packed_df = pack_pieces(pieces_df, 64)
    packed_rows = packed_df.collect()
    assert sorted(row[:4] for row in packed_rows) == sorted(
        map(tuple, pieces_df.collect())
    )
    num_sequences = assert_gapless(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    )
    assert num_sequences <= 1.01 * sum(row.length for row in packed_rows) / 64
    assert "Python" not in packed_df._jdf.queryExecution().executedPlan().toString()


def test_packed_sequences_preserve_tokens_of_edge_case_documents(
    spark, ids_of, either_plan
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, prose(i, i)) for i in range(60)),
        *[(70, "same length")] * 40,
    ]
    pieces_df = tokenize_and_split(make_documents(spark, rows, "length", "ids"), 64)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS block", "'mine' AS offset"), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert_gapless(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    )
    assert {row.block for row in packed_rows} == {"mine"}

    expected = Counter()
    for doc_id, text in rows:
        token_ids = ids_of(text)
        bounds = [0, *range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)]
        expected.update(
            (doc_id, i, start, tuple(token_ids[start:end]))
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        )
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in packed_rows
    )


def test_empty_corpus_returns_no_pieces(spark):
    assert pack_pieces(tokenize_and_split(make_documents(spark, []))).collect() == []


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(9,), (None,), (8,)], "length long"), 8)


def test_packs_sample_data_within_one_percent_of_lower_bound(spark, tables, ids_of):
    token_ids = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{tables}/documents.parquet").collect()
    }
    pieces = pack_documents(spark, tables).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start :][: row.length], TOKEN_TYPE)
        )
    assert (
        assert_gapless(
            [(row.sequence_id, row.offset, row.length) for row in pieces], 2048
        )
        <= 1.01 * total_tokens / 2048
    )
