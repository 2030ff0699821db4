"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from tripflow.llm.arrays import sizes_to_offsets, concat_ranges

BATCH_SIZE = 32
LEARNING_RATE = 0.2
WEIGHT_DECAY = 0.01
FACTOR_DECAY = 0.1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Rows must be non-empty.

    ``features`` holds the column indices of ``values``, and ``bounds`` holds the row offsets.
    """

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        positions = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[positions], self.values[positions], sizes_to_offsets(sizes)
        )

    def sum_by_row(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.bounds[:-1], axis=-1)


@dataclass
class FactorizationMachine:
    """A model with a bias, linear weights and a low-rank ``factors`` matrix (a column per feature).

    The interaction weight of two features is the dot product of their columns.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sum_by_row(terms)
        # The sum of pairwise products equals (square of the sum - sum of the squares) / 2.
        interactions = (
            (sums**2).sum(axis=0) - rows.sum_by_row((terms**2).sum(axis=0))
        ) / 2
        logits = (
            self.bias
            + rows.sum_by_row(self.weights[rows.features] * rows.values)
            + interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, width: int, rank: int, steps: int, seed: int
) -> FactorizationMachine:
    """Fit a model with ``width`` features by minimizing logistic loss with mini-batch AdaGrad."""
    rng = np.random.default_rng(seed)
    parameters = np.vstack([np.zeros(width), rng.normal(0, 0.01, (rank, width))])
    model = FactorizationMachine(0.0, parameters[0], parameters[1:])
    decay = np.array([WEIGHT_DECAY] + [FACTOR_DECAY] * rank)[:, None]
    # Initialize the accumulators to 1 so a feature seen only once does not take a full step.
    grad_sq_sum = np.ones_like(parameters)
    bias_grad_sq_sum = 1.0
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        batch = rows.take(batch_indices)
        predictions, terms, sums = model._forward(batch)
        errors = predictions - labels[batch_indices]
        sizes = np.diff(batch.bounds)
        weight_grads = np.repeat(errors, sizes) * batch.values
        entry_grads = [
            weight_grads,
            *(weight_grads * (np.repeat(sums, sizes, axis=1) - terms)),
        ]
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        gradient = np.array([np.bincount(inverse, grads) for grads in entry_grads])
        gradient += decay * parameters[:, feature_ids]
        grad_sq_sum[:, feature_ids] += gradient**2
        parameters[:, feature_ids] -= (
            LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[:, feature_ids])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return model
