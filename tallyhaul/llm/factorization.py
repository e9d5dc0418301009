"""A second-order factorization machine over binary features (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhaul.llm.ragged import lengths_to_offsets, concat_ranges

_TRAINING_STEPS = 800
_BATCH_SIZE = 512
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.02
# All penalties are relative to the loss summed over all rows, so they weaken with more labels.
_WEIGHT_L2_PENALTY = 0.05
_FACTOR_L2_PENALTY = 12.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseRows:
    """Binary CSR matrix of ``width`` columns. Row i is 1 at ``columns[offsets[i]:offsets[i + 1]]``."""

    columns: np.ndarray
    offsets: np.ndarray
    width: int

    def __getitem__(self, rows: np.ndarray) -> SparseRows:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        columns = self.columns[concat_ranges(self.offsets[rows], lengths)].astype(
            np.intp
        )
        return SparseRows(columns, lengths_to_offsets(lengths), self.width)

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        result = np.zeros((len(self.offsets) - 1, *other.shape[1:]))
        for sums, values in zip(np.atleast_2d(result.T), np.atleast_2d(other.T)):
            sums[nonempty_rows] = np.add.reduceat(
                values.take(self.columns), self.offsets[nonempty_rows]
            )
        return result

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by a vector or matrix."""
        lengths = np.diff(self.offsets)
        result = np.zeros((self.width, *row_weights.shape[1:]), np.float32)
        for sums, values in zip(np.atleast_2d(result.T), np.atleast_2d(row_weights.T)):
            sums[:] = np.bincount(self.columns, values.repeat(lengths), self.width)
        return result


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of a bias, linear terms and factorized pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray | SparseRows) -> np.ndarray:
        """Score binary feature rows. Squaring the summed factors covers all pairs at once."""
        return self._logits(features, features @ self.factors)

    def _logits(
        self, features: np.ndarray | SparseRows, factor_sums: np.ndarray
    ) -> np.ndarray:
        self_interactions = 0.5 * np.square(self.factors).sum(axis=1)
        all_interactions = 0.5 * np.square(factor_sums).sum(axis=1)
        return (
            self.bias + features @ (self.weights - self_interactions) + all_interactions
        )

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, l1_penalty: np.ndarray, rank: int
    ) -> FactorizationMachine:
        """Fit the model to sparse features by minimizing logistic loss, using a fixed random seed.

        ``l1_penalty`` is the L1 regularization strength for each feature's weight. It zeroes out
        uninformative weights so that a long, harmless text cannot accumulate a high score.
        """
        rng = np.random.default_rng(0)
        num_features = len(l1_penalty)
        l1_penalty = (l1_penalty / len(labels)).astype(np.float32)
        bias = _Adam(np.log([(labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)]))
        weights = _Adam(np.zeros(num_features))
        factors = _Adam(rng.normal(0, _INIT_SCALE, (num_features, rank)))
        for step in range(_TRAINING_STEPS):
            rows = rng.choice(len(labels), min(_BATCH_SIZE, len(labels)), replace=False)
            x = features[rows]
            model = cls(bias.value[0], weights.value, factors.value)
            factor_sums = x @ factors.value
            errors = (sigmoid(model._logits(x, factor_sums)) - labels[rows]) / len(rows)
            weight_grad = x.column_sums(errors)
            factor_grad = x.column_sums(errors[:, None] * factor_sums)
            factor_grad += (
                _FACTOR_L2_PENALTY / len(labels) - weight_grad[:, None]
            ) * factors.value
            lr = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            bias.descend(errors.sum(), lr)
            weights.descend(
                weight_grad + _WEIGHT_L2_PENALTY / len(labels) * weights.value,
                lr,
                l1_penalty,
            )
            factors.descend(factor_grad, lr / 10)
        return cls(
            float(bias.value[0]),
            weights.value.astype(float),
            factors.value.astype(float),
        )


class _Adam:
    """A parameter and its Adam optimizer state, with a proximal step for L1 regularization."""

    def __init__(self, value: np.ndarray) -> None:
        self.value = value.astype(np.float32)
        self._mean = np.zeros_like(self.value)
        self._square = np.zeros_like(self.value)
        self._steps = 0

    def descend(
        self, gradient: np.ndarray, lr: float, l1_penalty: np.ndarray | float = 0
    ) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = lr / (np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-7)
        updated = self.value - step_size * self._mean / (1 - 0.9**self._steps)
        self.value = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
