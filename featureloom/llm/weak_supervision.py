"""Weak supervision from vote pattern counts. Votes: -1 (negative), 0 (abstain), 1 (positive)."""

from dataclasses import dataclass

import numpy as np

# Labelers are assumed to be mostly correct when they vote: a prior accuracy, its pseudo-count and
# an accuracy floor. This makes the two classes identifiable and resolves inconclusive votes.
_PRIOR_ACCURACY = 0.9
_PRIOR_VOTES = 5
_MIN_ACCURACY = 0.55
_MAX_STEPS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class LabelModelParams:
    """Positive class prior `share` and likelihoods `vote_chances[labeler, is_true, vote + 1]`."""

    share: float
    vote_chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability per row of votes; 0 if no vote is positive."""
        likelihoods = self.vote_chances[np.arange(votes.shape[1]), :, votes + 1].prod(
            axis=1
        )
        joint = likelihoods * [1 - self.share, self.share]
        return (votes > 0).any(axis=1) * joint[:, 1] / joint.sum(axis=1)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModelParams:
    """Fit a Dawid-Skene (1979) model by expectation-maximisation, assuming independent labelers."""
    one_hot_votes = np.eye(3)[votes + 1]

    def m_step(class_counts: np.ndarray) -> LabelModelParams:
        negative, abstain, positive = np.einsum(
            "nc,nlv->vlc", class_counts, one_hot_votes
        )
        coverage = (negative + positive + 1) / (negative + abstain + positive + 2)
        correct = (
            np.where([False, True], positive, negative) + _PRIOR_ACCURACY * _PRIOR_VOTES
        )
        accuracy = np.maximum(
            correct / (negative + positive + _PRIOR_VOTES), _MIN_ACCURACY
        )
        p_positive = coverage * np.where([False, True], accuracy, 1 - accuracy)
        prior = (class_counts[:, 1].sum() + 1) / (class_counts.sum() + 2)
        return LabelModelParams(
            prior, np.dstack([coverage - p_positive, 1 - coverage, p_positive])
        )

    params = m_step(np.zeros((len(votes), 2)))
    for _ in range(_MAX_STEPS):
        posterior = params.posterior(votes)
        params = m_step(counts[:, None] * np.column_stack([1 - posterior, posterior]))
        if np.allclose(params.posterior(votes), posterior, rtol=0, atol=_TOLERANCE):
            break
    return params


def fit_soft_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic weights to soft `targets` by Newton's method, L2-regularised towards `prior`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + np.sum((weights - prior) ** 2) / 2

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (probs - targets)) + weights - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
