"""Skip-chain conditional random field (Sutton and McCallum), vectorized over a batch of documents.

Skip edges introduce cycles, so marginals are approximated with loopy belief propagation, and training uses the
likelihood gradient computed from those marginals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

CHAIN, SKIP = 0, 1

_CONVERGENCE_TOLERANCE = 0.01
# Messages can oscillate indefinitely on a cyclic graph. After this many sweeps, increasing damping forces convergence.
_UNDAMPED_SWEEPS = 100

_LEARNING_RATE = 0.6
_PRIOR_VARIANCE = 100.0
# Early stopping: training ends when this many steps have reduced the loss by less than this fraction.
_PATIENCE, _LEAST_PROGRESS = 30, 0.05
_MAX_STEPS = 1000


@dataclass(frozen=True)
class Graph:
    """One row of feature ids per token, and the ``CHAIN`` and ``SKIP`` edges as rows of left and right token indices."""

    features: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class Weights:
    """Log potentials: ``unary[feature, label]`` and ``pairwise[edge type, left label, right label]``."""

    unary: np.ndarray
    pairwise: np.ndarray


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the marginal probability of each label for each token."""
    return _softmax(_propagate_beliefs(graph, weights)[0])


def fit(graph: Graph, labels: np.ndarray, n_features: int, n_labels: int) -> Weights:
    """Fit weights with Adam under a Gaussian prior. Feature 0 is padding and keeps zero weights.

    Three constraints keep a label from depending on token frequency: edges penalize differing labels but never
    reward equal ones, skip edges share one penalty across all labels, and chain transitions from label 0 are free.
    """
    shapes = (n_features, n_labels), (len(graph.edges), n_labels, n_labels)
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    weights = Weights(*parameters)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    losses = []
    for step in range(1, _MAX_STEPS + 1):
        loss, gradients = _compute_loss_and_gradients(graph, labels, weights)
        losses.append(
            loss
            + sum(np.square(param).sum() for param in parameters)
            / (2 * _PRIOR_VARIANCE)
        )
        if step > 2 * _PATIENCE and min(losses) >= (1 - _LEAST_PROGRESS) * min(
            losses[:-_PATIENCE]
        ):
            return weights
        learning_rate = _LEARNING_RATE / (1 + step / 30)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            gradient = gradient + param / _PRIOR_VARIANCE
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.8**step))
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-6)
            )
        weights.pairwise[:] = np.minimum(weights.pairwise, 0) * (1 - np.eye(n_labels))
        weights.pairwise[CHAIN, 0] = 0
    raise ArithmeticError(
        f"The random field has not converged after {_MAX_STEPS} steps"
    )


def _propagate_beliefs(
    graph: Graph, weights: Weights
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the log beliefs and, for each edge type, the forward and backward log messages.

    Only tokens whose belief changed resend messages, so each document converges independently of its batch.
    """
    beliefs = sum(weights.unary.take(column, axis=0) for column in graph.features.T)
    messages = [
        np.zeros((*endpoints.shape, beliefs.shape[1]), np.float32)
        for endpoints in graph.edges
    ]
    potentials = np.exp(weights.pairwise)
    changed = np.ones(len(beliefs), bool)
    sweep = 0
    while changed.any():
        senders = changed
        changed = np.zeros_like(changed)
        sweep = sweep + 1
        for endpoints, edge_messages, potential in zip(
            graph.edges, messages, potentials, strict=True
        ):
            for direction, transition in enumerate((potential, potential.T)):
                active = np.flatnonzero(senders[endpoints[direction]])
                sources = endpoints[direction, active]
                targets = endpoints[1 - direction, active]
                previous = edge_messages[direction].take(active, axis=0)
                reverse = edge_messages[1 - direction].take(active, axis=0)
                message = np.log(
                    _softmax(beliefs.take(sources, axis=0) - reverse) @ transition
                )
                delta = (message - message[:, :1] - previous) * min(
                    1, _UNDAMPED_SWEEPS / sweep
                ) ** 2
                unconverged = np.flatnonzero(
                    reduce(np.maximum, np.abs(delta).T) > _CONVERGENCE_TOLERANCE
                )
                edge_messages[direction][active[unconverged]] += delta[unconverged]
                np.add.at(beliefs, targets[unconverged], delta[unconverged])
                changed[targets[unconverged]] = True
    return beliefs, messages


def _compute_loss_and_gradients(
    graph: Graph, labels: np.ndarray, weights: Weights
) -> tuple[float, list[np.ndarray]]:
    """Return the log loss of the marginals and each weight's gradient (expected count minus observed count)."""
    beliefs, messages = _propagate_beliefs(graph, weights)
    expected = _softmax(beliefs)
    observed = np.eye(beliefs.shape[1], dtype=np.float32)[labels]
    residuals = np.repeat((expected - observed).T, graph.features.shape[1], axis=1)
    unary = np.stack(
        [
            np.bincount(graph.features.ravel(), residual, len(weights.unary))
            for residual in residuals
        ],
        axis=1,
    )
    unary[0] = 0
    pairwise = []
    potentials = np.exp(weights.pairwise)
    for (left, right), (forward, backward), potential in zip(
        graph.edges, messages, potentials, strict=True
    ):
        left_probs = _softmax(beliefs[left] - backward)
        right_probs = _softmax(beliefs[right] - forward)
        left_probs /= ((left_probs @ potential) * right_probs).sum(
            axis=1, keepdims=True
        )
        pairwise.append(
            left_probs.T @ right_probs * potential - observed[left].T @ observed[right]
        )
    pairwise[SKIP][:] = pairwise[SKIP].sum() - pairwise[SKIP].trace()
    return -np.log(expected[np.arange(len(labels)), labels] + 1e-12).sum(), [
        unary,
        np.stack(pairwise),
    ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Compute a row-wise softmax. Folding over a few columns is several times faster than reducing many short rows."""
    exp_scores = np.exp(scores - reduce(np.maximum, scores.T)[:, None])
    return exp_scores / reduce(np.add, exp_scores.T)[:, None]
