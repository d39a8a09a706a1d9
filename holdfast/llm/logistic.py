"""Logistic regression on a small, sparse training set."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with `count` rows, one per example."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def dense(cls, matrix: np.ndarray) -> SparseFeatures:
        """Build sparse features from a dense matrix."""
        rows, columns = np.nonzero(matrix)
        return cls(len(matrix), rows, columns, matrix[rows, columns])

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each example."""
        logits = np.bincount(self.rows, self.values * weights[self.columns], self.count)
        return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseFeatures,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    steps: int = 500,
    balanced: bool = False,
) -> np.ndarray:
    """Fit weights minimising log loss plus `penalty` / 2 times the squared L2 distance to `prior`.

    Uses Nesterov accelerated gradient descent, scaled per weight by a curvature bound, so no
    learning rate is needed. Returns `prior` if there are no examples. If `balanced`, both classes
    get equal total weight regardless of their size.
    """
    _, rows, columns, values = features
    class_ids = labels.astype(np.intp)
    sample_weights = (
        len(class_ids) / (2 * np.bincount(class_ids)[class_ids]) if balanced else 1
    )
    row_norms = np.bincount(rows, np.abs(values), features.count) * sample_weights
    curvature = (
        np.bincount(columns, np.abs(values) * row_norms[rows], len(prior)) / 4 + penalty
    )
    weights = lookahead = prior.astype(np.float64)
    for step in range(steps):
        errors = (features.probabilities(lookahead) - labels) * sample_weights
        gradient = np.bincount(columns, values * errors[rows], len(prior)) + penalty * (
            lookahead - prior
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
