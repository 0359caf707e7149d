"""Logistic regression with an elastic-net penalty on a bounded, sparse training sample.

See Friedman, Hastie and Tibshirani, "Regularization paths for generalized linear models via coordinate descent" (2010).
"""

from collections.abc import Sequence

import numpy as np

# A sparse feature column: the row indices and values of its non-zero entries.
Feature = tuple[np.ndarray, np.ndarray]

_L1, _L2 = 0.1, 0.1
_PASSES, _SWEEPS_PER_PASS = 3, 15


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_logits(
    features: Sequence[Feature], coefficients: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute the log odds for each row. The last coefficient is the intercept."""
    logits = np.full(n_rows, coefficients[-1])
    for j in np.flatnonzero(coefficients[:-1]):
        rows, values = features[j]
        logits[rows] += coefficients[j] * values
    return logits


def fit_logistic(
    features: Sequence[Feature], labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the model and return one coefficient per feature, followed by the intercept.

    Rows with zero weight are ignored. With no positive examples, the model never predicts the positive class.
    """
    coefficients = np.zeros(len(features) + 1)
    positive_weight = weights @ labels
    negative_weight = weights @ (1 - labels)
    coefficients[-1] = np.log((positive_weight + 1e-6) / (negative_weight + 1e-3))
    if not positive_weight or not negative_weight:
        return coefficients
    terms = [*features, (slice(None), np.ones(len(labels)))]
    logits = np.full(len(labels), coefficients[-1])
    for sweep in range(_PASSES * _SWEEPS_PER_PASS):
        for j in (
            np.flatnonzero(coefficients)
            if sweep % _SWEEPS_PER_PASS
            else range(len(terms))
        ):
            (rows, values), old_coef = terms[j], coefficients[j]
            l1, l2 = (_L1, _L2) if j < len(features) else (0.0, 1e-6)
            probabilities = sigmoid(logits[rows])
            weighted_values = weights[rows] * values
            curvature = (weighted_values * values) @ (
                probabilities * (1 - probabilities)
            )
            residual_correlation = curvature * old_coef + weighted_values @ (
                labels[rows] - probabilities
            )
            new_coef = (
                np.sign(residual_correlation)
                * max(abs(residual_correlation) - l1, 0)
                / (curvature + l2)
            )
            # Clip the update, because a full Newton step overshoots where the loss is nearly flat.
            coefficients[j] = min(max(new_coef, old_coef - 1.5), old_coef + 1.5)
            logits[rows] += (coefficients[j] - old_coef) * values
    return coefficients
