"""Pack conversations into prefix trees so that shared leading turns are computed only once during training.

Sorting conversations by their turn hashes gives the depth-first order of one global tree. Range partitioning on that
order avoids skew even if all conversations share a first turn, and each task splits its partition into bounded-size
trees. A conversation with a unique first turn forms its own tree and skips the sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from placegrid.functions.arrays import collect_in_order
from placegrid.llm.batches import (
    RaggedArray,
    rows_to_batches,
    map_batches,
    concat_ranges,
    sanitize_text,
)
from placegrid.llm.chat_template import ChatTemplate
from placegrid.llm.tokens import Encoder, broadcast_vocabulary, kept_encoder
from placegrid.runtime import prepare_lookup_table, materialize

TRAINED_ROLE = "assistant"
MAX_CONVERSATIONS_PER_TREE = 4096
MAX_TURNS = 1024

_LAST_SEGMENT = 2**63 - 1
_PER_TOKEN_COLUMNS = ("input_ids", "position_ids", "attention_end", "loss_weights")
_CONVERSATION_FIELDS = {"conv_id": pa.int64(), "part": pa.list_(pa.int64())}
_TREE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_PER_TOKEN_COLUMNS, pa.list_(pa.int32())),
        "conversations": pa.list_(
            pa.struct({**_CONVERSATION_FIELDS, "last_token": pa.int32()})
        ),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        **_CONVERSATION_FIELDS,
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class _Turn:
    """A tokenized turn: its message, token IDs and loss mask."""

    said: dict[str, str]
    ids: np.ndarray
    trained: np.ndarray


@dataclass
class _Node:
    turn: _Turn
    position: int
    conversations: int = 0
    subtree_end: int = 0


class _Tree:
    """A prefix tree built in depth-first order. ``branch`` is the path of the most recently added conversation."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self.branch: list[_Node] = []
        self.conversations: list[dict[str, Any]] = []
        self.tokens = 0

    def shared_turns(self, messages: list[dict[str, str]]) -> list[_Turn]:
        """Return the longest common prefix of ``messages`` and the most recently added conversation."""
        mismatches = (
            depth
            for depth, (node, message) in enumerate(zip(self.branch, messages))
            if node.turn.said != message
        )
        return [node.turn for node in self.branch[: next(mismatches, len(messages))]]

    def add(
        self, conversation: dict[str, Any], turns: list[_Turn], prefix_len: int
    ) -> None:
        """Add a conversation, reusing the existing nodes for its first ``prefix_len`` turns."""
        del self.branch[prefix_len:]
        for turn in turns[prefix_len:]:
            position = (
                self.branch[-1].position + len(self.branch[-1].turn.ids)
                if self.branch
                else 0
            )
            self.branch.append(_Node(turn, position))
            self.nodes.append(self.branch[-1])
            self.tokens += len(turn.ids)
        for node in self.branch:
            node.conversations += 1
            node.subtree_end = self.tokens
        self.conversations.append({**conversation, "last_token": self.tokens - 1})

    def as_row(self) -> dict[str, Any]:
        """Flatten the tree into a training example."""
        sizes = np.array([len(node.turn.ids) for node in self.nodes])
        per_token = (
            np.concatenate([node.turn.ids for node in self.nodes]),
            concat_ranges(np.array([node.position for node in self.nodes]), sizes),
            np.repeat([node.subtree_end for node in self.nodes], sizes),
            np.concatenate(
                [node.turn.trained * node.conversations for node in self.nodes]
            ),
        )
        arrays = {
            name: values.astype(np.int32)
            for name, values in zip(_PER_TOKEN_COLUMNS, per_token)
        }
        return {**arrays, "conversations": self.conversations}


def _tokenize_turn(
    message: dict[str, str], template: ChatTemplate, encoder: Encoder
) -> _Turn:
    parts = [
        encoder.encode(part)
        for part in template.render(message["role"], message["text"])
    ]
    loss_mask = np.repeat(
        [False, message["role"] == TRAINED_ROLE, False], [len(part) for part in parts]
    )
    return _Turn(message, np.concatenate(parts), loss_mask)


def _build_trees(
    conversations: Iterable[dict[str, Any]],
    template: ChatTemplate,
    encoder: Encoder,
    max_tokens: int,
) -> Iterator[_Tree]:
    tree = _Tree()
    for conversation in conversations:
        messages = conversation.pop("turns")
        prefix = tree.shared_turns(messages)
        suffix = [
            _tokenize_turn(message, template, encoder)
            for message in messages[len(prefix) :]
        ]
        fits = (
            tree.tokens + sum(len(turn.ids) for turn in suffix) <= max_tokens
            if suffix
            else len(messages) == len(tree.branch)
        )
        if prefix and fits and len(tree.conversations) < MAX_CONVERSATIONS_PER_TREE:
            tree.add(conversation, prefix + suffix, len(prefix))
            continue
        if tree.nodes:
            yield tree
        tree = _Tree()
        tree.add(conversation, prefix + suffix, 0)
    if tree.nodes:
        yield tree


def _assign_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Return each ``turn`` with its message (``said``) and segment key (``stretch``: conversation and turn range)."""
    segment_number = F.coalesce(
        F.call_function("div", F.col("turn"), F.lit(max_turns)), F.lit(_LAST_SEGMENT)
    )
    segment_key = F.struct(
        F.col("conv_id").cast("long").alias("conv_id"), segment_number.alias("number")
    )
    message = F.struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    return df.select(segment_key.alias("stretch"), "turn", message.alias("said"))


def _find_shared_prefix_segments(turns_df: DataFrame) -> DataFrame:
    """Return the keys of segments that share their first turn with another segment. Messages are shuffled as hashes."""
    rank = F.rank().over(Window.partitionBy("stretch").orderBy("turn"))
    ranked_df = turns_df.withColumn("said", F.xxhash64("said")).withColumn("rank", rank)
    first_turns_df = materialize(
        ranked_df.where(F.col("rank") == 1).select("stretch", "said").distinct()
    )
    shared_hashes_df = (
        first_turns_df.groupBy("said").count().where(F.col("count") > 1).select("said")
    )
    return first_turns_df.join(
        prepare_lookup_table(shared_hashes_df), "said", "semi"
    ).select("stretch")


def _group_into_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Aggregate to one row per conversation ``part``, with its ``turns`` in order."""
    turn_index = (
        F.row_number().over(Window.partitionBy("stretch").orderBy("turn", "said")) - 1
    )
    return (
        turns_df.withColumn("place", turn_index)
        .groupBy("stretch", F.floor(F.col("place") / max_turns).alias("cut"))
        .agg(collect_in_order(F.col("said"), "place").alias("turns"))
        .select(
            "stretch.conv_id", F.array("stretch.number", "cut").alias("part"), "turns"
        )
    )


def _sort_depth_first(df: DataFrame, max_turns: int) -> DataFrame:
    """Return all conversation parts, ordered so that those with a common prefix are adjacent."""
    turns_df = _assign_segments(df, max_turns)
    shared_keys_df = prepare_lookup_table(_find_shared_prefix_segments(turns_df))
    unique_df, shared_df = (
        _group_into_parts(turns_df.join(shared_keys_df, "stretch", how), max_turns)
        for how in ("anti", "semi")
    )
    shared_df = shared_df.withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64(turn))
    )
    sort_keys = ("path", "conv_id", "part")
    return unique_df.union(
        shared_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
    )


def find_split_conversations(df: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Return each ``conv_id`` that ``build_prefix_trees`` splits into multiple parts, without reading any text."""
    by_conversation = _assign_segments(df, max_turns).groupBy("stretch.conv_id")
    is_split = (F.count("*") > max_turns) | (
        F.min("stretch.number") < F.max("stretch.number")
    )
    return (
        by_conversation.agg(is_split.alias("divided"))
        .where("divided")
        .select("conv_id")
    )


def build_prefix_trees(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
    max_tokens: int = 16_384,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Convert rows (``conv_id``, ``turn``, ``role``, ``text``) into training examples, one per prefix tree.

    Turns are stored in depth-first order. The per-token columns are ``input_ids``; ``position_ids``, the token's
    position within its conversations; ``attention_end``, such that token ``i`` may attend to ``j`` if
    ``j <= i < attention_end[j]``; and ``loss_weights``, the number of conversations in which the token is assistant
    text. ``conversations`` lists the ``conv_id``, ``part`` and ``last_token`` of each conversation in the tree.

    Nothing is truncated: a tree exceeds ``max_tokens`` only if a single conversation does. Conversations are split
    into independent parts every ``max_turns`` turn numbers or rows. Null roles and texts become empty strings. Every
    row is a turn, including duplicates. Ties on turn number are broken by role and text, and null turn numbers form a
    final part. Rows with a null ``conv_id`` are treated as one conversation. Other columns are ignored.
    """
    vocab_broadcast = broadcast_vocabulary(df.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        trees = _build_trees(
            conversations, template, kept_encoder(vocab_broadcast.value), max_tokens
        )
        return rows_to_batches(
            (tree.as_row() for tree in trees),
            _TREE_SCHEMA,
            lambda row: row["input_ids"].nbytes,
        )

    return map_batches(
        _sort_depth_first(df, max_turns),
        encode_partition,
        from_arrow_schema(_TREE_SCHEMA),
    )


def decode_trees(
    trees_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Reconstruct the model input for each conversation part by decoding the tokens its last token attends to.

    Returns ``conv_id``, ``part``, ``turns``, the unescaped ``loss_text`` and ``formatted_chars``.
    """
    vocab_broadcast = broadcast_vocabulary(trees_df.sparkSession, vocabulary)

    def decode_batch(
        batch: pa.RecordBatch, encoder: Encoder
    ) -> Iterator[dict[str, Any]]:
        ids, ends, weights = (
            RaggedArray.from_arrow(batch[name])
            for name in ("input_ids", "attention_end", "loss_weights")
        )
        for tree_idx, conversations in enumerate(batch["conversations"]):
            for conversation in conversations.as_py():
                last_token = conversation["last_token"]
                attended = np.flatnonzero(ends[tree_idx][: last_token + 1] > last_token)
                formatted = encoder.decode(ids[tree_idx][attended])
                loss_text = template.unescape(
                    encoder.decode(
                        ids[tree_idx][attended[weights[tree_idx][attended] > 0]]
                    )
                )
                turns = template.parse(formatted)
                yield {
                    **conversation,
                    "turns": turns,
                    "loss_text": loss_text,
                    "formatted_chars": len(formatted),
                }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(vocab_broadcast.value)
        rows = (row for batch in batches for row in decode_batch(batch, encoder))
        return rows_to_batches(
            rows, _DECODED_SCHEMA, lambda row: row["formatted_chars"]
        )

    return map_batches(
        trees_df.drop("position_ids"),
        decode_partition,
        from_arrow_schema(_DECODED_SCHEMA),
    )
