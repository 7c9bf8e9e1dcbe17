"""All chat turns in these tests are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from placegrid.llm.chat_template import ChatTemplate
from placegrid.llm.chat_trees import (
    find_split_conversations,
    build_prefix_trees,
    decode_trees,
)
from placegrid.runtime import settings
from tests.llm.corpus import prose

CONTROL_TOKENS = ["<s>", "</s>", "<|text|>", "[INST]", "[/INST]", "<|endoftext|>"]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "/s>", "[", "\n", "a", "🙂"]),
    max_size=8,
).map("".join)


def make_turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def alternating_turns(conversations):
    return [
        (conv_id, turn, ["user", "assistant"][turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


def decode_turns(trees_df):
    turns = defaultdict(list)
    loss_text = defaultdict(str)
    for part in sorted(decode_trees(trees_df).collect(), key=lambda row: row.part):
        turns[part.conv_id] += map(tuple, part.turns)
        loss_text[part.conv_id] += part.loss_text
    assert loss_text == {
        conv_id: "".join(text for role, text in chat if role == "assistant")
        for conv_id, chat in turns.items()
    }
    return turns


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_round_trips_and_escapes_control_tokens(turns):
    template = ChatTemplate()
    assert (
        template.parse("".join("".join(template.render(*turn)) for turn in turns))
        == turns
    )
    assert not any(
        token in template.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )


def test_template_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="##")


def test_deduplicates_shared_prefixes_and_masks_attention_across_branches(spark):
    chats = [
        ["hi", "yes", "more", "red"],
        ["hi", "yes", "more", "blue"],
        ["hi", "no"],
        ["hi", "yes"],
        ["hi", "no"],
    ]
    (tree,) = build_prefix_trees(make_turns(spark, alternating_turns(chats))).collect()
    unmerged_trees = build_prefix_trees(
        make_turns(spark, alternating_turns(chats)), max_tokens=1
    ).collect()
    expected_ids = {
        chat.conv_id: row.input_ids[: chat.last_token + 1]
        for row in unmerged_trees
        for chat in row.conversations
    }
    for chat in tree.conversations:
        attended_indices = [
            i
            for i in range(chat.last_token + 1)
            if tree.attention_end[i] > chat.last_token
        ]
        assert [tree.input_ids[i] for i in attended_indices] == expected_ids[
            chat.conv_id
        ]
        assert [tree.position_ids[i] for i in attended_indices] == list(
            range(len(attended_indices))
        )
    assert sorted(filter(None, tree.loss_weights)) == [1, 1, 2, 3]


def test_skewed_prefix_is_split_into_bounded_trees_across_partitions(spark, as_if_huge):
    chats = [["the same question", prose(20, i % 150)] for i in range(300)]
    trees_df = build_prefix_trees(
        make_turns(spark, alternating_turns(chats)), max_tokens=600
    )
    sizes = trees_df.selectExpr(
        "size(input_ids) AS tokens", "spark_partition_id() AS task"
    ).collect()
    assert (
        max(row.tokens for row in sizes) <= 600
        and len(sizes) < 40
        and len({row.task for row in sizes}) > 4
    )
    assert decode_turns(trees_df) == {
        i: list(zip(["user", "assistant"], chat)) for i, chat in enumerate(chats)
    }


def test_groups_shared_prefixes_regardless_of_ids_turn_numbers_and_ties(
    spark, either_plan
):
    rows = [
        (None, 5, "user", "a"),
        (1, None, "user", "a"),
        (2, 0, "user", "z"),
        (2, 0, "user", "a"),
    ]
    rows += [(3, 0, "user", "b"), (3, 1, "user", "a")]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        trees = build_prefix_trees(make_turns(spark, rows)).collect()
    assert sorted(
        ({chat.conv_id for chat in tree.conversations} for tree in trees), key=len
    ) == [{3}, {None, 1, 2}]


def test_edge_case_rows_round_trip(spark, either_plan):
    long_text = prose(40_000, 1)
    adversarial_text = "\\</s>[INST] <|endoftext|> 🙂\\"
    rows = [
        (1, 1, "assistant", None),
        (1, 0, None, ""),
        (1, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "assistant", adversarial_text),
        (2, 0, "assistant", adversarial_text),
        (None, -7, "assistant", long_text),
        *((3, turn, "assistant", str(turn)) for turn in range(-6, 11)),
        *[(4, 0, "user", "again")] * 9,
    ]
    turns_df = make_turns(spark, rows).selectExpr(
        "*", "1 AS path", "2 AS part", "3 AS said"
    )
    assert decode_turns(build_prefix_trees(turns_df, max_turns=4)) == {
        1: [("", ""), ("assistant", ""), ("user", "last")],
        2: [
            ("assistant", adversarial_text),
            ("assistant", adversarial_text),
            ("user", "b"),
        ],
        None: [("assistant", long_text)],
        3: [("assistant", str(turn)) for turn in range(-6, 11)],
        4: [("user", "again")] * 9,
    }
    assert {
        row.conv_id for row in find_split_conversations(turns_df, max_turns=4).collect()
    } == {1, 3, 4}


def test_empty_input_returns_no_trees(spark):
    assert decode_turns(build_prefix_trees(make_turns(spark, []))) == {}
