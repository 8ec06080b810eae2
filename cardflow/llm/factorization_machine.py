"""A second-order factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent factor vector. The logit is the linear term plus, for each
feature pair, the product of their values times the dot product of their factors. This captures interactions
between features that are not predictive on their own, at a cost linear in the number of nonzero features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from cardflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
)

_BATCH_ROWS = 64
_MIN_STEPS = 300
# Learning rate multiplier for latent factors, so that interactions fit only what the linear terms cannot.
_FACTOR_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format. Row ``i`` holds the features and values at ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier. Row 0 of ``parameters`` holds the linear weights, and the rest hold the latent factors."""

    bias: float
    parameters: np.ndarray

    @staticmethod
    def fit(
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        factors: int = 4,
        epochs: int = 6,
        learning_rate: float = 0.1,
        l2_penalty: float = 0.01,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Fit with AdaGrad, minimizing log loss plus ``l2_penalty`` times half the squared parameter norm.

        Small datasets train for extra epochs to get enough updates. With no rows, the model always predicts 0.5.
        """
        rng = np.random.default_rng(seed)
        parameters = np.vstack(
            [np.zeros(n_features), rng.normal(0, 0.01, (factors, n_features))]
        )
        bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        bias_grad_sq_sum = 1.0
        grad_sq_sums = np.full_like(parameters, 0.01)
        feature_counts = np.bincount(rows.features, minlength=n_features)
        learning_rates = (
            learning_rate * np.array([1, *[_FACTOR_LEARNING_RATE] * factors])[:, None]
        )
        n_batches = -(-len(rows) // _BATCH_ROWS)
        for _ in range(n_batches and max(epochs, _MIN_STEPS // n_batches)):
            for batch_indices in np.array_split(rng.permutation(len(rows)), n_batches):
                batch = rows.take(batch_indices)
                logits, logit_grads = FactorizationMachine(bias, parameters)._logits(
                    batch
                )
                errors = _sigmoid(logits) - labels[batch_indices]
                codes, feature_ids = pd.factorize(batch.features)
                grad = np.array(
                    [
                        np.bincount(codes, g)
                        for g in logit_grads * errors[offsets_to_run_ids(batch.offsets)]
                    ]
                )
                grad = grad + parameters[:, feature_ids] * (
                    l2_penalty * np.bincount(codes) / feature_counts[feature_ids]
                )
                grad_sq_sums[:, feature_ids] += grad**2
                parameters[:, feature_ids] -= (
                    learning_rates * grad / np.sqrt(grad_sq_sums[:, feature_ids])
                )
                bias_grad_sq_sum += errors.sum() ** 2
                bias -= errors.sum() / np.sqrt(bias_grad_sq_sum)
        return FactorizationMachine(float(bias), parameters)

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self._logits(rows)[0])

    def _logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and, per entry, its gradient with respect to that feature's parameters."""
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        row_sums = np.array([run_sums(term, rows.offsets) for term in terms])
        other_term_sums = (
            row_sums.take(offsets_to_run_ids(rows.offsets), axis=1) - terms
        )
        interactions = (
            run_sums((terms[1:] * other_term_sums[1:]).sum(axis=0), rows.offsets) / 2
        )
        other_term_sums[0] = 1
        return self.bias + row_sums[0] + interactions, other_term_sums * rows.values


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
