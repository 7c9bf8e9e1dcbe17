"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from placegrid.llm.factorisation import sigmoid

_NUM_BINS = 16
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored as per-level split features and thresholds plus the leaf values."""

    splits: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample in a ``(num_features, num_samples)`` matrix."""
        sample_idx = np.arange(features.shape[1])
        node = np.zeros_like(sample_idx)
        for feature, threshold in self.splits:
            node = 2 * node + (
                features.take((feature * len(sample_idx))[node] + sample_idx)
                > threshold[node]
            )
        return self.values[node]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose predictions sum to log-odds."""

    trees: list[Tree]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each sample in a ``(num_features, num_samples)`` matrix."""
        return sum(tree.predict(features) for tree in self.trees)


def _fit_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Fit a tree to one Newton step, given per-sample gradients and Hessians."""
    sample_idx = np.arange(bins.shape[1])
    node, splits = np.zeros_like(sample_idx), []
    for level in range(depth):
        histogram_idx = node * _NUM_BINS + bins
        left_grad, left_hess = (
            np.reshape(
                [
                    np.bincount(row, weights, _NUM_BINS << level)
                    for row in histogram_idx
                ],
                (len(bins), -1, _NUM_BINS),
            ).cumsum(2)
            for weights in (gradients, hessians)
        )
        right_score = (left_grad[..., -1:] - left_grad) ** 2 / (
            left_hess[..., -1:] - left_hess + _L2_PENALTY
        )
        split_score = left_grad**2 / (left_hess + _L2_PENALTY) + right_score
        feature, split_bin = np.divmod(
            split_score.swapaxes(0, 1).reshape(1 << level, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append((feature, edges[feature, split_bin]))
        node = 2 * node + (bins[feature[node], sample_idx] > split_bin[node])
    return Tree(
        splits,
        -np.bincount(node, gradients, 1 << depth)
        / (np.bincount(node, hessians, 1 << depth) + _L2_PENALTY),
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ascending upper bin edges. The minimum gets its own bin because it often accounts for most values."""
    above_min = np.append(values[values > values.min()], values.max())
    quantiles = np.quantile(
        above_min, np.linspace(0, 1, _NUM_BINS - 2, endpoint=False), method="lower"
    )
    return np.array([values.min(), *quantiles, np.inf], np.float32)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
    samples_per_tree: int = 15_000,
) -> BoostedTrees:
    """Fit an ensemble with logistic loss. Each tree trains on a weighted subsample that favours large gradients."""
    edges = np.array([_bin_edges(values) for values in features])
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features)
        ],
        np.uint8,
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    ensemble = []
    for _ in range(trees):
        probs = sigmoid(log_odds)
        gradients = probs - labels
        importance = np.abs(probs - labels) + 0.01
        sampling_probs = np.minimum(importance * samples_per_tree / importance.sum(), 1)
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        grad_and_hess = (gradients / sampling_probs)[sample_idx], (
            probs * (1 - probs) / sampling_probs
        )[sample_idx]
        tree = _fit_tree(bins.take(sample_idx, axis=1), edges, *grad_and_hess, depth)
        ensemble.append(Tree(tree.splits, learning_rate * tree.values))
        log_odds += ensemble[-1].predict(features)
    return BoostedTrees(ensemble)
