"""Encoding of texts as token ids, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import json
import os
import re
from pathlib import Path
from typing import Any

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

# The standard byte-level BPE split pattern. The group lets the regex engine match words without backtracking.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_LONG_TEXT_THRESHOLD = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(r"\s{1000}")


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a vocabulary file (a few megabytes) to the executors. The default is read from ``$TOKENIZER_DIR``."""
    vocabulary_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocabulary_path.read_text(encoding="utf-8"))


def _is_plain_byte_bpe(config: dict[str, Any]) -> bool:
    """Return whether the config is byte-level BPE with the standard pre-tokenizer and ids ascending in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if "merges" not in model or config.get("normalizer") or any(options):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)


def _to_tiktoken_encoding(
    config: dict[str, Any], added_tokens: list[str]
) -> tiktoken.Encoding:
    # Byte-level vocabularies map non-printable and whitespace Latin-1 bytes to code points starting at U+0100.
    remapped_bytes = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in tokens
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "vocabulary", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level BPE uses ``tiktoken``, which applies the same merges five times as fast. Texts containing an
    added token, or a whitespace run that could overflow its regex engine, fall back to ``tokenizers``.
    """

    def __init__(self, vocabulary: str) -> None:
        config = json.loads(vocabulary)
        self._vocabulary, self._loaded = vocabulary, None
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _to_tiktoken_encoding(config, self._added)
            if _is_plain_byte_bpe(config)
            else None
        )

    def _tokenizer(self) -> Tokenizer:
        """Load the fallback tokenizer lazily, because it is large and most tasks never need it."""
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._vocabulary)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids, without truncation."""
        needs_fallback = any(token in text for token in self._added) or (
            len(text) > _LONG_TEXT_THRESHOLD and _LONG_WHITESPACE_PATTERN.search(text)
        )
        if needs_fallback or not self._ranks:
            return np.array(
                self._tokenizer().encode(text, add_special_tokens=False).ids, TOKEN_TYPE
            )
        return self._ranks.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. The ids must not include added tokens."""
        return (self._ranks or self._tokenizer()).decode(ids.tolist())


@functools.lru_cache(maxsize=1)
def kept_encoder(vocabulary: str) -> Encoder:
    """Return an encoder cached per worker, so that short tasks avoid the cost of building their own."""
    return Encoder(vocabulary)
