"""Weak supervision: fit models to labeler votes without ground-truth labels.

Both models take deduplicated input rows with their occurrence counts, so the input size does not
depend on the corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior on labeler accuracy, as pseudo-counts of correct votes and total votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_TOLERANCE = 1e-9
_MAX_STEPS = 200


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and the probability that each row is positive.

    `votes` has one column per labeler, with values 1, -1 or 0 (abstain). Expectation-maximization
    alternates between weighting the votes by reliability and scoring each labeler against the inferred
    labels (Dawid and Skene, 1979). Reliabilities are clipped so that no labeler is worse than chance.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        positive_probs = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        n_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        prev_reliabilities = reliabilities
        reliabilities = (
            (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        ).clip(min=0.5)
        if np.abs(reliabilities - prev_reliabilities).max() < _TOLERANCE:
            break
    return reliabilities, positive_probs


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to soft targets, using Newton's method with bounded steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + penalties * weights
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
