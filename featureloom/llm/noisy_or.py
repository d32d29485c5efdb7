"""Noisy-OR model for training a sentence-level toxicity scorer from document-level labels.

A sentence's probability of being toxic is a logistic function of its terms. A document is toxic if
any of its sentences is, or through a `leak` probability that covers unknown causes and label noise.
"""

from dataclasses import dataclass

import numpy as np

# Log-odds of a sentence before term weights are added.
BIAS = -10.0

# A term is redundant only if another term occurs in more than this fraction of its toxic
# documents. This applies to every rare word in a heavily duplicated toxic text.
_MAX_SHADOW = 0.8
# Pseudocount of clean documents added to each term.
_SMOOTHING = 0.5
# Assumed fraction of toxic documents mislabeled as clean. Bounds the loss from one wrong label.
_MISS_RATE = 0.05
# Variance of the Gaussian prior centered on each initial weight.
_PRIOR_VARIANCE = 4.0
_STEPS, _STEP_SIZE = 300, 0.3


@dataclass(frozen=True)
class Bags:
    """Document labels, plus the document, sentence and term index of each term in a sentence."""

    toxic: np.ndarray
    doc_of: np.ndarray
    sentence_of: np.ndarray
    term_of: np.ndarray


def select_terms(bags: Bags, min_gain: float) -> dict[int, float]:
    """Select informative terms and estimate each one's probability of making a document toxic.

    Terms are selected greedily by log-likelihood gain while it is at least `min_gain`. Ties go to
    the lower term index. Toxic terms tend to co-occur, so a few explain most labels; a term is
    therefore also selected if it reaches `min_gain` alone and no selected term makes it redundant.
    """
    n_terms = bags.term_of.max() + 1
    doc_idx, term_idx = divmod(np.unique(bags.doc_of * n_terms + bags.term_of), n_terms)
    is_toxic = bags.toxic[doc_idx]
    clean_counts = np.bincount(term_idx[~is_toxic], minlength=n_terms)
    doc_idx, term_idx = doc_idx[is_toxic], term_idx[is_toxic]

    def sum_by_term(doc_values: np.ndarray) -> np.ndarray:
        return np.bincount(term_idx, doc_values[doc_idx], n_terms)

    def estimate_probs(toxic_counts: np.ndarray) -> np.ndarray:
        return toxic_counts / (toxic_counts + clean_counts + _SMOOTHING)

    def compute_gains(residual: np.ndarray) -> np.ndarray:
        term_probs = estimate_probs(sum_by_term(residual))
        p_clean = residual[doc_idx] * (1 - residual.mean())
        toxic_gains = np.log1p(term_probs[term_idx] * p_clean / (1 - p_clean))
        return np.bincount(term_idx, toxic_gains, n_terms) + clean_counts * np.log1p(
            -term_probs
        )

    residual, max_overlap, selected = bags.toxic.astype(float), np.zeros(n_terms), {}
    toxic_counts = sum_by_term(residual)
    is_predictive = compute_gains(residual) >= min_gain
    while True:
        gain = compute_gains(residual)
        is_eligible = (gain >= min_gain) | is_predictive & (
            max_overlap <= _MAX_SHADOW * toxic_counts
        )
        is_eligible[list(selected)] = False
        if not is_eligible.any():
            return selected
        best = int(np.where(is_eligible, gain, -np.inf).argmax())
        selected[best] = estimate_probs(
            np.maximum(sum_by_term(residual), toxic_counts - max_overlap)
        ).item(best)
        has_best = np.bincount(doc_idx[term_idx == best], minlength=len(bags.toxic))
        residual *= 1 - selected[best] * has_best
        max_overlap = np.maximum(max_overlap, sum_by_term(has_best))


def fit_weights(
    bags: Bags, initial_probs: dict[int, float]
) -> tuple[dict[int, float], float]:
    """Fit non-negative term weights, regularized toward `initial_probs`, and the leak probability.

    The likelihood is differentiated with respect to each document's hazard, -log P(clean), which
    is additive over sentences. The last parameter is the leak's log-odds. Optimized with Adam.
    """
    is_selected = np.isin(bags.term_of, list(initial_probs))
    terms, term_idx = np.unique_inverse(bags.term_of[is_selected])
    sentences = np.unique_all(bags.sentence_of[is_selected])
    sentence_idx = sentences.inverse_indices
    doc_idx = bags.doc_of[is_selected][sentences.indices]
    term_probs = np.array([initial_probs[term] for term in terms])
    initial_weights = np.log(term_probs / (1 - term_probs)) - BIAS

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        leak_logit = parameters[-1]
        logits = BIAS + np.bincount(sentence_idx, weights[term_idx])
        sentence_hazard_sums = np.bincount(
            doc_idx, np.logaddexp(0, logits), len(bags.toxic)
        )
        hazards = sentence_hazard_sums + np.logaddexp(0, leak_logit)
        p_clean = np.exp(-hazards)
        p_toxic = -np.expm1(-hazards)
        doc_grad = p_clean / np.where(
            bags.toxic, -p_toxic, p_clean + _MISS_RATE / (1 - _MISS_RATE)
        )
        sentence_grad = doc_grad[doc_idx] * _sigmoid(logits)
        term_grad = np.bincount(term_idx, sentence_grad[sentence_idx])
        prior_grad = (weights - initial_weights) / _PRIOR_VARIANCE
        return np.append(term_grad + prior_grad, doc_grad.sum() * _sigmoid(leak_logit))

    parameters = np.append(initial_weights, -4.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(_STEPS):
        grad = compute_gradient(parameters)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        parameters -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return dict(zip(terms.tolist(), parameters.tolist())), float(
        _sigmoid(parameters[-1])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
