"""A factorisation machine for binary classification (Rendle, "Factorization machines", 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from placegrid.llm.batches import RaggedArray


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR layout: ``features`` holds each row's feature indices and ``amounts`` their values."""

    features: RaggedArray
    amounts: np.ndarray

    @staticmethod
    def side_by_side(blocks: Sequence[SparseRows]) -> SparseRows:
        """Merge matrices that hold different features for the same rows."""
        row_order = np.argsort(
            np.concatenate([block.features.owners for block in blocks]), kind="stable"
        )
        features = np.concatenate(
            [block.features.values for block in blocks], dtype=np.int32
        )[row_order]
        values = np.concatenate([block.amounts for block in blocks], dtype=np.float32)[
            row_order
        ]
        return SparseRows(
            RaggedArray(features, sum(block.features.offsets for block in blocks)),
            values,
        )

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        return SparseRows(
            self.features.take(indices),
            RaggedArray(self.amounts, self.features.offsets).take(indices).values,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds.astype(np.float64) / 2)


@dataclass(frozen=True)
class FactorisationMachine:
    """Model weights. Column ``i`` of ``parameters`` holds feature ``i``'s linear weight, then its latent factors."""

    bias: float
    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features.values, axis=1) * rows.amounts
        sums = np.stack([rows.features.totals(term) for term in terms])
        # The sum of all pairwise products equals (square of the sum - sum of the squares) / 2.
        interactions = (
            (sums[1:] ** 2).sum(axis=0)
            - rows.features.totals((terms[1:] ** 2).sum(axis=0))
        ) / 2
        return self.bias + sums[0] + interactions, terms, sums

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Sum the bias, linear terms and pairwise interactions, in time linear in the number of stored entries."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to ``parameters``."""
        log_odds, terms, sums = self._forward(rows)
        row_indices = rows.features.owners
        errors = ((sigmoid(log_odds) - labels) / len(labels))[
            row_indices
        ] * rows.amounts
        derivatives = [
            1.0,
            *(total[row_indices] - term for total, term in zip(sums[1:], terms[1:])),
        ]
        num_features = self.parameters.shape[1]
        return np.stack(
            [
                np.bincount(rows.features.values, errors * derivative, num_features)
                for derivative in derivatives
            ]
        )


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int = 6,
    steps: int = 300,
    batch_size: int = 64,
    learning_rate: float = 0.3,
    l2_penalty: float = 1e-3,
) -> FactorisationMachine:
    """Fit with AdaGrad on random mini-batches. If either class is absent, fit only the smoothed class prior."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FactorisationMachine(bias, np.zeros((1 + rank, num_features), np.float32))
    if len(set(labels)) < 2:
        return model
    rng = np.random.default_rng(0)
    model.parameters[1:] = rng.normal(0, 0.02, (rank, num_features))
    # A large initial accumulator damps the updates of rare features, which would otherwise overfit.
    grad_squared_sum = np.full_like(model.parameters, 0.1)
    for _ in range(steps):
        batch = rng.integers(len(labels), size=batch_size)
        grad = (
            model.gradient(rows.take(batch), labels[batch]).astype(np.float32)
            + l2_penalty * model.parameters
        )
        grad_squared_sum += grad**2
        model.parameters[:] -= learning_rate * grad / np.sqrt(grad_squared_sum)
    return model
