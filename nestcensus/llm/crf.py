"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

UNKNOWN_LABEL = -1

_TOLERANCE = 1e-5
_MAX_STEP_SIZE = 10.0


class ChainCrf(NamedTuple):
    """Binary CRF: label 1 scores ``features @ weights``; adjacent labels score ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
        """Viterbi-decode each run of consecutive rows with the same chain id; ties resolve to 1."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        same_chain = np.append(chain_ids[1:] == chain_ids[:-1], False).tolist()
        # With two labels, only the score margin between the best paths to 1 and to 0 is needed.
        margins = (features @ self.weights).tolist()
        for row, margin in enumerate(margins):
            if same_chain[row]:
                margins[row + 1] += max(t01, margin + t11) - max(t00, margin + t10)
        labels, label = [], False
        for margin, has_next in zip(reversed(margins), reversed(same_chain)):
            label = margin + has_next * (t11 - t01 if label else t10 - t00) >= 0
            labels.append(label)
        return np.array(labels[::-1], bool)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, mask: np.ndarray, prior: ChainCrf
) -> ChainCrf:
    """Fit a CRF to in-memory chains using :func:`maximise_likelihood`."""
    return maximise_likelihood(
        lambda model: compute_log_likelihood(model, features, labels, mask), prior
    )


def maximise_likelihood(
    evaluate: Callable[[ChainCrf], np.ndarray], prior: ChainCrf
) -> ChainCrf:
    """Return the MAP estimate under a unit Gaussian prior centred on ``prior``.

    ``evaluate`` returns the output of :func:`compute_log_likelihood`. Each call is a full pass over
    the chains, so this uses Newton's method, which needs few iterations. Unknown labels can make
    the objective non-concave, so the absolute values of the Hessian's eigenvalues are used, and a
    backtracking line search halves each step until the objective improves.
    """
    prior_mean = np.append(*prior).astype(float)
    n_params = len(prior_mean)

    def to_model(theta: np.ndarray) -> ChainCrf:
        return ChainCrf(theta[:-4], theta[-4:].reshape(2, 2))

    def log_posterior(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        (value,), grad, hess = np.split(evaluate(to_model(theta)), [1, n_params + 1])
        delta = theta - prior_mean
        return (
            value - delta @ delta / 2,
            grad - delta,
            hess.reshape(n_params, n_params) - np.eye(n_params),
        )

    theta, evaluation = prior_mean, log_posterior(prior_mean)
    while True:
        value, gradient, hessian = evaluation
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ (
            gradient @ eigenvectors / np.maximum(np.abs(eigenvalues), 1)
        )
        step /= max(1, np.abs(step).max() / _MAX_STEP_SIZE)
        while (expected_gain := gradient @ step) > _TOLERANCE * (1 + abs(value)):
            if (evaluation := log_posterior(theta + step))[
                0
            ] > value + expected_gain / 100:
                break
            step /= 2
        else:
            return to_model(theta)
        theta = theta + step


def compute_log_likelihood(
    model: ChainCrf, features: np.ndarray, labels: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of the known labels, its gradient and its Hessian as a flat array.

    Inputs are indexed by chain and position, and ``mask`` is false for padding. Positions with
    ``UNKNOWN_LABEL`` are marginalized out. Results are additive across disjoint batches of chains.
    """
    clamped = _compute_moments(
        model, features, mask, np.stack([labels != 1, labels != 0], axis=-1)
    )
    unclamped = _compute_moments(model, features, mask, True)
    return np.concatenate([np.ravel(a - b) for a, b in zip(clamped, unclamped)])


def compute_expected_counts(
    model: ChainCrf, features: np.ndarray, mask: np.ndarray, allowed: np.ndarray | bool
) -> np.ndarray:
    """Return the expected feature sums, then transition counts, over the allowed labellings."""
    return _compute_moments(model, features, mask, allowed)[1]


def _compute_moments(
    model: ChainCrf, features: np.ndarray, mask: np.ndarray, allowed: np.ndarray | bool
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, count mean and covariance over the allowed labellings."""
    longest_first = np.argsort(-mask.sum(axis=1))
    n_params = len(model.weights) + 4
    allowed = np.broadcast_to(allowed, (*mask.shape, 2))
    transition_one_hot = np.eye(n_params)[-4:].reshape(2, 2, 1, n_params)
    # Backward pass: the odds and expected count difference of each chain's suffix for label 1 vs 0.
    odds = np.ones(len(mask))
    count_diff = np.zeros((len(mask), n_params))
    log_partition = 0.0
    mean = np.zeros(n_params)
    conditionals = []
    for t, n_active in reversed(list(enumerate(mask.sum(axis=0)))):
        features_t = features[longest_first[:n_active], t]
        allowed_t = allowed[longest_first[:n_active], t]
        potentials = np.exp(model.transitions * (t > 0))
        one_hot = transition_one_hot * (t > 0)
        emission = np.exp(np.clip(features_t @ model.weights, -200, 200))
        weight_1 = np.outer(
            potentials[:, 1], emission * odds[:n_active] * allowed_t[:, 1]
        )
        totals = weight_1 + np.outer(potentials[:, 0], allowed_t[:, 0])
        count_diff[:n_active, :-4] += features_t
        prob = weight_1 / totals
        delta = count_diff[:n_active] + (one_hot[:, 1] - one_hot[:, 0])
        counts_given_0, counts_given_1 = one_hot[:, 0] + prob[..., None] * delta
        log_partition = log_partition + np.log(totals[0]).sum()
        mean = mean + counts_given_0.sum(axis=0)
        odds[:n_active], count_diff[:n_active] = (
            totals[1] / totals[0],
            counts_given_1 - counts_given_0,
        )
        conditionals.append((prob, delta.reshape(-1, n_params)))

    covariance = np.zeros((n_params, n_params))
    prev_marginal = np.zeros(len(mask))
    for prob, delta in reversed(conditionals):
        joint_prob = (
            np.stack([1 - prev_marginal, prev_marginal])[:, : prob.shape[1]] * prob
        )
        covariance += (delta.T * (joint_prob * (1 - prob)).ravel()) @ delta
        prev_marginal = joint_prob.sum(axis=0)
    return log_partition, mean, covariance
