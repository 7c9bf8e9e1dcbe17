"""Detect and mask PII using regex patterns first, and a semi-Markov CRF for entities that regexes cannot express.

The model has a small, fixed size, and documents are processed in a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.llm.batches import apply_text_kernel, sanitize_text
from placegrid.llm.pii_examples import KINDS, generate_examples, passes_luhn
from placegrid.llm.semi_markov import Entity, SpanModel, fit_span_model
from placegrid.llm.tables import downsample_by_hash

SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
EXCERPT_CHARS = 300

# The suffix is optional in the first two patterns, so a long prefix is scanned once instead of being retried from
# every character. Matches without the suffix are rejected by _is_valid_match.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(_PATTERNS)
_IPV4_OCTET_PATTERN = re.compile(r"0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])")
_CHUNK_BYTES = 2**18
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def _is_valid_match(kind: str, candidate: str) -> bool:
    if kind == "email":
        return "@" in candidate
    if kind == "ip":
        return "." in candidate and all(
            map(_IPV4_OCTET_PATTERN.fullmatch, candidate.split("."))
        )
    digits = re.sub("[^0-9]", "", candidate)
    return (
        13 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 9 <= len(digits) <= 15
    )


def find_pattern_entities(text: str) -> list[Entity]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers by regex.

    Each pattern yields its leftmost non-overlapping matches. Matches that fail validation are dropped, not rescanned.
    """
    return [
        Entity(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def _merge_spans(
    text: str, pattern_spans: list[Entity], model_spans: list[Entity]
) -> list[tuple[str, int, int, bool]]:
    """Return all pattern spans, plus model spans that overlap none of them and pass any checksum or range check."""
    covered = bytearray(len(text) if pattern_spans and model_spans else 0)
    for _, start, end in pattern_spans if model_spans else ():
        covered[start:end] = b"\1" * (end - start)

    def should_keep(kind: str, start: int, end: int) -> bool:
        needs_validation = kind == "card" or (
            kind == "ip" and ":" not in text[start:end]
        )
        return not any(covered[start:end]) and (
            not needs_validation or _is_valid_match(kind, text[start:end])
        )

    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in model_spans if should_keep(*span)
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _find(
    texts: pa.Array, model: SpanModel
) -> list[tuple[str, list[tuple[str, int, int, bool]]]]:
    strings = texts.to_pylist()
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        (
            text,
            _merge_spans(
                text, find_pattern_entities(text) if may_match else [], model_spans
            ),
        )
        for text, may_match, model_spans in zip(
            strings, candidate_mask, model.find(strings)
        )
    ]


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def fit_pii_model(
    documents: DataFrame,
    annotated: Sequence[tuple[str, Sequence[Entity]]] = (),
    max_excerpts: int = 2000,
    invented: int = 6000,
) -> SpanModel:
    """Fit the span model on synthetic examples and any manually ``annotated`` sentences.

    ``invented`` is the number of synthetic examples. They are embedded in excerpts from at most ``max_excerpts``
    documents, so the model learns what non-PII text looks like in this corpus. An empty corpus still gives a working
    model.
    """
    text = sanitize_text()
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = documents.select(
        text_hash.alias("draw"),
        F.substring(text, start, EXCERPT_CHARS).alias("excerpt"),
    )
    sampled = (
        downsample_by_hash(excerpts, F.col("draw"), max_excerpts)
        .distinct()
        .orderBy("draw")
        .limit(max_excerpts)
    )
    excerpt_texts = [row.excerpt for row in sampled.collect()]
    return fit_span_model(
        [*generate_examples(excerpt_texts, invented), *annotated], KINDS
    )


def personal_data_spans(model: SpanModel) -> Column:
    """Return the PII spans in each row's full ``text`` as ``(kind, start, end, by_pattern)`` structs.

    Offsets are in code points. Spans are sorted by kind in ``KINDS`` order, then by start, and pattern spans of
    different kinds may overlap. Null or empty text has no spans, and the result depends only on the text.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _find(texts, model)], pa.list_(_SPAN_TYPE)
        )

    return apply_text_kernel(detect_spans, SPANS_SCHEMA, limit=_CHUNK_BYTES)


def mask_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. All rows and other columns are preserved, and null text stays null.
    """

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, spans) if spans else None
                for text, spans in _find(texts, model)
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text",
        F.coalesce(apply_text_kernel(mask_texts, "string", limit=_CHUNK_BYTES), "text"),
    )
