"""Weak supervision: train a classifier from the votes of noisy labelers, without ground-truth labels.

Both fitting functions take a contingency table: each distinct row of votes and features, with its count.
Spark aggregates this table over the whole corpus, and its size is independent of the data volume.
"""

import numpy as np

# Prior pseudo-counts for labeler accuracy: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Estimate each labeler's accuracy on the votes it casts by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one column per labeler: 1 for positive, -1 for negative and 0 to abstain. Labelers are assumed
    to be better than chance, since agreement alone cannot distinguish all correct from all incorrect.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(steps):
        posterior = _logistic(votes @ _logit(reliabilities))[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        reliabilities = np.clip(
            (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.55,
            0.99,
        )
    return reliabilities


def fit_classifier(
    votes: np.ndarray,
    extra_features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
    steps: int = 200,
) -> np.ndarray:
    """Fit a logistic regression on pseudo-labels and return the weights of the votes, then the extra features.

    Each row is labelled by weighted majority vote and weighted by the confidence of that vote. The extra
    features break ties between labelers. Weights are regularised towards the weighted vote, which is
    the fallback where there is no data.
    """
    features = np.hstack([votes, extra_features])
    prior = np.concatenate([_logit(reliabilities), np.zeros(extra_features.shape[1])])
    probs = _logistic(features @ prior)
    labels = probs > 0.5
    sample_weights = counts * np.abs(2 * probs - 1)
    weights = prior.copy()
    hessian_bound = features.T @ (features * sample_weights[:, None]) / 4 + np.eye(
        len(prior)
    )
    for _ in range(steps):
        gradient = features.T @ (
            sample_weights * (labels - _logistic(features @ weights))
        ) - (weights - prior)
        weights += np.linalg.solve(hessian_bound, gradient)
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
