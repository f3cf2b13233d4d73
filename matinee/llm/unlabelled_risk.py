"""Non-negative positive-unlabelled (PU) risk for a logistic model, minimised with Newton's method.

The corpus is a mixture of positive (good) text, with proportion ``prior``, and negative (bad) text. The loss
on negatives can thus be estimated as the corpus loss minus ``prior`` times the loss on the trusted documents.
A negative estimate indicates overfitting and is clamped to zero (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017). The risk is then the maximum of two smooth convex *branches*, with
and without the estimate.

An *expansion* is a second-order Taylor expansion: a function's value, gradient and Hessian at given weights,
flattened into one array. Expansions are additive over documents, so each step needs one sum over the corpus.
"""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 40
_BISECTION_STEPS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def loss_sums(
    features: np.ndarray, is_trusted: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return summed log-loss expansions for trusted rows as positive, trusted rows as negative, and all as negative."""

    def expand_loss(rows: np.ndarray, label: int) -> np.ndarray:
        logits = rows @ weights
        probabilities = sigmoid(logits)
        hessian = rows.T @ (rows * (probabilities * (1 - probabilities))[:, None])
        loss = np.sum(np.logaddexp(0, logits) - label * logits)
        return np.concatenate([[loss], (probabilities - label) @ rows, hessian.ravel()])

    return np.array(
        [
            expand_loss(features[is_trusted], 1),
            expand_loss(features[is_trusted], 0),
            expand_loss(features, 0),
        ]
    )


def risk_branches(mean_losses: np.ndarray, prior: float) -> np.ndarray:
    """Return the expansions of both risk branches, given :func:`loss_sums` divided by their document counts."""
    return np.array([[prior, 0, 0], [prior, -prior, 1]]) @ mean_losses


def ranking_branches(mean_losses: np.ndarray) -> np.ndarray:
    """Return the trusted-versus-corpus classification loss as two identical branches. No prior is needed."""
    return np.array([[1, 0, 1], [1, 0, 1]]) @ mean_losses


def minimise(
    branches_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise the larger branch plus a per-weight L2 penalty, until the predicted decrease is below ``tolerance``."""

    def evaluate_objective(w: np.ndarray) -> np.ndarray:
        return branches_fn(w) + np.concatenate(
            [[penalties @ w**2 / 2], penalties * w, np.diag(penalties).ravel()]
        )

    branches = evaluate_objective(weights)
    damping = 1.0
    for _ in range(_MAX_ITERATIONS):
        step, predicted_loss = _newton_step(branches, len(weights))
        if damping * (branches[:, 0].max() - predicted_loss) < tolerance:
            return weights + damping * step
        trial_branches = evaluate_objective(weights + damping * step)
        if trial_branches[:, 0].max() < branches[:, 0].max():
            weights = weights + damping * step
            branches = trial_branches
            damping = 1.0
        else:
            damping /= 2
    return weights


def estimate_prior(n_trusted: np.ndarray, n_documents: np.ndarray) -> float:
    """Estimate the positive class prior from document counts per bin, in descending score order.

    In top bins that contain only positives, the fraction of the corpus is ``prior`` times the fraction of the
    trusted documents (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021). The estimate is
    adjusted down for sampling error: overestimating the prior forces negatives to be classified as positive,
    while underestimating it only lowers all scores slightly.
    """
    trusted_cdf, corpus_cdf = (
        np.cumsum(counts) / counts.sum() for counts in (n_trusted, n_documents)
    )
    trusted_cdf, corpus_cdf = trusted_cdf[trusted_cdf > 0], corpus_cdf[trusted_cdf > 0]
    sampling_error = n_trusted.sum() ** -0.5 + n_documents.sum() ** -0.5
    best_bin = np.argmin((corpus_cdf + 2 * sampling_error) / trusted_cdf)
    return float(
        np.clip(
            (corpus_cdf[best_bin] - sampling_error / 4) / trusted_cdf[best_bin],
            0.01,
            0.99,
        )
    )


def _newton_step(branches: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratics, and the resulting maximum.

    That step minimises a convex combination of the quadratics, whose coefficient is found by bisection.
    """
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        alpha = (low + high) / 2
        combined = np.array([1 - alpha, alpha]) @ branches
        step = -np.linalg.solve(
            combined[1 + size :].reshape(size, size), combined[1 : 1 + size]
        )
        first_loss, second_loss = branches @ np.concatenate(
            [[1], step, np.outer(step, step).ravel() / 2]
        )
        low, high = (alpha, high) if second_loss > first_loss else (low, alpha)
    return step, max(first_loss, second_loss)
