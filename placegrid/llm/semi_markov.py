"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that segments texts into typed spans.

A segmentation's score is the sum of its span scores and the transition scores between adjacent spans. Each span has
up to ``MAX_SPAN_TOKENS`` tokens and is scored on span-level and context features. Tokens outside all spans score 0.
A span is a candidate only if its outline (sequence of token shapes) matches that of a training entity, which prunes
most spans up front.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placegrid.llm.batches import concat_ranges
from placegrid.llm.span_features import CONTEXT_TOKENS, MAX_SPAN_TOKENS, Tokens

_SPANS_PER_BATCH = 2**16
_TEXTS_PER_STEP = 64


class Entity(NamedTuple):
    """A typed text span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


class _Path(NamedTuple):
    """A partial segmentation, stored as its last span and a backpointer."""

    score: float
    first: int = 0
    end: int = 0
    kind: int = 0
    earlier: _Path | None = None


def best_segmentation(
    spans: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Select the highest-scoring non-overlapping subset of (start, end, kind, score) spans by Viterbi decoding.

    ``transitions[a, b]`` is added where a span of kind ``b`` starts at the end of a span of kind ``a``.
    """
    paths_by_end: dict[int, list[_Path]] = defaultdict(list)
    best_paths = [_Path(0.0, end=-1)]
    for start, end, kind, score in sorted(spans, key=lambda span: span[1]):
        non_adjacent = best_paths[
            bisect.bisect_left(best_paths, start, key=lambda path: path.end) - 1
        ]
        candidates = [
            (non_adjacent.score, non_adjacent),
            *(
                (path.score + transitions[path.kind, kind], path)
                for path in paths_by_end[start]
            ),
        ]
        prev_score, prev_path = max(candidates, key=lambda candidate: candidate[0])
        paths_by_end[end].append(_Path(prev_score + score, start, end, kind, prev_path))
        if prev_score + score > best_paths[-1].score:
            best_paths.append(paths_by_end[end][-1])
    segments, path = [], best_paths[-1]
    while path.earlier is not None:
        segments.append((path.first, path.end, path.kind))
        path = path.earlier
    return segments[::-1]


def span_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute span marginals and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by text, start token, span size and kind. Spans past the end of a text must score ``-inf``.
    """
    num_texts, length, num_sizes, num_kinds = scores.shape
    potentials = np.exp(scores.astype(np.float64))
    exp_transitions = np.exp(np.pad(transitions, (1, 0)))
    forward, backward = np.zeros((2, num_texts, length + num_sizes + 1, num_kinds + 1))
    incoming, outgoing = np.zeros((2, num_texts, length, num_kinds + 1))
    forward[:, 0, 0] = backward[:, length] = 1
    for pos in range(length):
        incoming[:, pos] = forward[:, pos] @ exp_transitions
        forward[:, pos + 1, 0] = incoming[:, pos, 0]
        forward[:, pos + 1 : pos + 1 + num_sizes, 1:] += (
            incoming[:, pos, None, 1:] * potentials[:, pos]
        )
    for pos in reversed(range(length)):
        potentials[:, pos] *= backward[:, pos + 1 : pos + 1 + num_sizes, 1:]
        outgoing[:, pos, 0], outgoing[:, pos, 1:] = backward[:, pos + 1, 0], potentials[
            :, pos
        ].sum(axis=1)
        backward[:, pos] = outgoing[:, pos] @ exp_transitions.T
    normalizer = backward[:, :1, :1]
    transition_counts = (
        np.tensordot(forward[:, :length] / normalizer, outgoing, axes=([0, 1], [0, 1]))
        * exp_transitions
    )
    return (
        potentials * (incoming / normalizer)[:, :, None, 1:],
        transition_counts[1:, 1:],
    )


@dataclass(frozen=True)
class _Outlines:
    """Outline hashes of the training entities (``whole``) and of their prefixes (``begun``)."""

    whole: pa.Array
    begun: pa.Array

    def candidates(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end token indices of every span with a known outline."""
        starts = np.arange(CONTEXT_TOKENS, len(tokens.starts) - MAX_SPAN_TOKENS)
        spans = []
        for size in range(1, MAX_SPAN_TOKENS + 1):
            starts = starts[
                np.asarray(pc.is_in(tokens.outlines(starts, starts + size), self.begun))
            ]
            matched_starts = starts[
                np.asarray(pc.is_in(tokens.outlines(starts, starts + size), self.whole))
            ]
            spans.append((matched_starts, matched_starts + size))
        return tuple(np.concatenate(spans, axis=1))


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF for entity extraction.

    Row ``i`` of ``weights`` holds the per-kind weights of feature ``keys[i]``. Unknown features map to a final row
    of zeros. ``touching`` holds the transition scores.
    """

    kinds: tuple[str, ...]
    outlines: _Outlines
    keys: pa.Array
    weights: np.ndarray
    touching: np.ndarray

    def rows_of(
        self, tokens: Tokens, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Look up the row index in ``weights`` for each feature of the given spans."""
        features = tokens.features(starts, ends)
        return (
            pc.index_in(features.ravel(), self.keys)
            .fill_null(len(self.keys))
            .to_numpy()
            .reshape(features.shape)
        )

    def scores(self, weight_rows: np.ndarray) -> np.ndarray:
        """Score each span for each entity kind."""
        return sum(self.weights.take(indices, axis=0) for indices in weight_rows)

    def _promising(self, tokens: Tokens) -> list[tuple[int, int, int, float]]:
        """Return the scored candidate spans, pruning those that cannot improve any segmentation's score."""
        gain = np.maximum(self.touching, 0)
        candidates = np.stack(self.outlines.candidates(tokens))
        spans = []
        for offset in range(0, candidates.shape[1], _SPANS_PER_BATCH):
            starts, ends = candidates[:, offset : offset + _SPANS_PER_BATCH]
            scores = self.scores(self.rows_of(tokens, starts, ends))
            span_idx, kind_idx = np.nonzero(
                scores + gain.max(axis=0) + gain.max(axis=1) > 0
            )
            spans += zip(
                *(
                    values.tolist()
                    for values in (
                        starts[span_idx],
                        ends[span_idx],
                        kind_idx,
                        scores[span_idx, kind_idx],
                    )
                )
            )
        return spans

    def find(self, texts: Sequence[str]) -> list[list[Entity]]:
        """Return the entities in the highest-scoring segmentation of each text."""
        tokens = Tokens(texts)
        entities: list[list[Entity]] = [[] for _ in texts]
        for start, end, kind in best_segmentation(
            self._promising(tokens), self.touching
        ):
            text_idx = (
                np.searchsorted(tokens.text_starts, tokens.starts[start], side="right")
                - 1
            )
            bounds = (
                int(pos - tokens.text_starts[text_idx])
                for pos in (tokens.starts[start], tokens.ends[end - 1])
            )
            entities[text_idx].append(Entity(self.kinds[kind], *bounds))
        return entities


class _TrainingBatch:
    """A mini-batch of short labelled texts, with the token range and kind of each entity up to ``MAX_SPAN_TOKENS``."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Entity]]], kinds: Sequence[str]
    ) -> None:
        self.tokens = tokens = Tokens([text for text, _ in examples])
        annotations = [
            (offset + entity.start, offset + entity.end, kinds.index(entity.kind))
            for offset, (_, entities) in zip(tokens.text_starts, examples)
            for entity in entities
        ]
        char_starts, char_ends, kind_idx = (
            np.array(sorted(annotations), np.int64).reshape(-1, 3).T
        )
        starts = np.searchsorted(tokens.ends, char_starts, side="right")
        ends = np.searchsorted(tokens.starts, char_ends)
        is_valid = (starts < ends) & (ends - starts <= MAX_SPAN_TOKENS)
        self.first = starts[is_valid]
        self.end = ends[is_valid]
        self.kind = kind_idx[is_valid]

    def beginnings(self) -> np.ndarray:
        """Return the outline hash of every token prefix of each entity."""
        sizes = self.end - self.first
        return self.tokens.outlines(
            np.repeat(self.first, sizes), concat_ranges(self.first + 1, sizes)
        )

    def gradients(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradients: expected minus observed feature and transition counts."""
        tokens, num_kinds = self.tokens, len(model.kinds)
        starts, ends = model.outlines.candidates(tokens)
        weight_rows, bounds = model.rows_of(tokens, starts, ends), np.searchsorted(
            tokens.starts, tokens.text_starts
        )
        text_idx = np.searchsorted(bounds, starts, side="right") - 1
        span_idx = (text_idx, starts - bounds[text_idx], ends - starts - 1)
        scores = np.full(
            (len(bounds) - 1, np.diff(bounds).max(), MAX_SPAN_TOKENS, num_kinds),
            -np.inf,
        )
        scores[span_idx] = model.scores(weight_rows)
        marginals, transition_grads = span_marginals(scores, model.touching)

        adjacent = np.flatnonzero(self.first[1:] == self.end[:-1])
        np.subtract.at(
            transition_grads, (self.kind[adjacent], self.kind[adjacent + 1]), 1
        )
        weight_rows = np.concatenate(
            [weight_rows, model.rows_of(tokens, self.first, self.end)], axis=1
        )
        errors = np.concatenate([marginals[span_idx], -np.eye(num_kinds)[self.kind]])
        grads_by_kind = [
            np.bincount(
                weight_rows.ravel(),
                np.tile(error, len(weight_rows)),
                len(model.weights),
            )
            for error in errors.T
        ]
        weight_grads = np.transpose(grads_by_kind)
        weight_grads[-1] = 0
        return weight_grads, transition_grads


def fit_span_model(
    examples: Sequence[tuple[str, Sequence[Entity]]],
    kinds: Sequence[str],
    epochs: int = 2,
    learning_rate: float = 0.8,
) -> SpanModel:
    """Fit a span model on sentence-length texts by maximum likelihood, using AdaGrad.

    Only features that occur in at least two entities are used.
    """
    batches = [
        _TrainingBatch(examples[i : i + _TEXTS_PER_STEP], kinds)
        for i in range(0, len(examples), _TEXTS_PER_STEP)
    ]
    entity_outlines = np.concatenate(
        [batch.tokens.outlines(batch.first, batch.end) for batch in batches]
    )
    prefix_outlines = np.concatenate([batch.beginnings() for batch in batches])
    features = np.concatenate(
        [batch.tokens.features(batch.first, batch.end) for batch in batches], axis=None
    )
    keys, counts = np.unique(features, return_counts=True)
    parameters = (
        np.zeros((np.sum(counts > 1) + 1, len(kinds)), np.float32),
        np.zeros((len(kinds), len(kinds))),
    )
    outlines = _Outlines(pc.unique(entity_outlines), pc.unique(prefix_outlines))
    model = SpanModel(tuple(kinds), outlines, pa.array(keys[counts > 1]), *parameters)
    accumulators = [np.full_like(param, 0.5) for param in parameters]
    for batch in batches * epochs:
        for param, accumulator, grad in zip(
            parameters, accumulators, batch.gradients(model)
        ):
            accumulator += grad**2
            param -= learning_rate * grad / np.sqrt(accumulator)
    return model
