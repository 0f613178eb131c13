"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A label sequence's score is the sum of the feature weights of all steps labelled 1, plus a transition weight
for each adjacent pair. A step's incoming edge type selects one of two transition matrices.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """A training sequence with the features, incoming edge type (0 or 1) and label of each step."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class Crf:
    """A CRF model: feature weights, and transition weights indexed by edge type, previous label and next label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[int]:
        """Return the best label sequence using Viterbi. Unknown features have zero weight; ties resolve to 0."""
        if not features:
            return []
        emissions = [sum(map(self.weights.get, step, repeat(0.0))) for step in features]
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission, edge in zip(emissions[1:], edges[1:]):
            (t00, t01), (t10, t11) = self.transitions[edge]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        labels = [int(score_1 > score_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


class NegativeLogLikelihood:
    """Negative log-likelihood of labelled chains, given a vector of feature weights followed by transition weights."""

    def __init__(self, chains: Sequence[Chain]) -> None:
        steps = [step for chain in chains for step in chain.features]
        self.names = sorted({name for step in steps for name in step})
        feature_index = {name: i for i, name in enumerate(self.names)}
        self._features = np.array(
            [feature_index[name] for step in steps for name in step], int
        )
        self._steps = np.repeat(np.arange(len(steps)), [len(step) for step in steps])
        self._labels = np.concatenate([chain.labels for chain in chains])
        self._edges = np.concatenate([chain.edges for chain in chains])
        lengths = np.array([len(chain.labels) for chain in chains])
        self._lengths = lengths
        self._ends = np.cumsum(lengths) - 1
        # Group steps by position, starting at the second, so each layer is vectorized across all chains.
        self._layers = [
            (self._ends - lengths + 1 + depth)[lengths > depth]
            for depth in range(1, lengths.max())
        ]
        self._later = np.concatenate([np.zeros(0, int), *self._layers])

    def __call__(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and its gradient (expected minus observed counts) with the forward-backward algorithm."""
        labels, non_initial = self._labels, self._later
        emissions = np.bincount(self._steps, weights[self._features], len(labels))[
            :, None
        ] * [0, 1]
        log_potentials = (
            weights[-8:].reshape(2, 2, 2)[self._edges] + emissions[:, None, :]
        )
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for layer in self._layers:
            path_scores = forward[layer - 1, :, None] + log_potentials[layer]
            forward[layer] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for layer in reversed(self._layers):
            path_scores = log_potentials[layer] + backward[layer, None, :]
            backward[layer - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        log_partition = np.logaddexp(*forward[self._ends].T)
        backward -= np.repeat(log_partition, self._lengths)[:, None]

        residuals = np.exp(forward + backward)[:, 1] - labels
        pair_marginals = np.exp(
            forward[non_initial - 1, :, None]
            + log_potentials[non_initial]
            + backward[non_initial, None, :]
        )
        observed = np.bincount(
            4 * self._edges[non_initial]
            + 2 * labels[non_initial - 1]
            + labels[non_initial],
            minlength=8,
        )
        expected = np.ravel(
            [
                pair_marginals[self._edges[non_initial] == edge].sum(axis=0)
                for edge in (0, 1)
            ]
        )
        gradient = np.append(
            np.bincount(self._features, residuals[self._steps], len(self.names)),
            expected - observed,
        )
        return (
            log_partition.sum() - emissions[:, 1] @ labels - weights[-8:] @ observed,
            gradient,
        )


def fit_crf(chains: Sequence[Chain], penalty: float = 1.0) -> Crf:
    """Fit a CRF by maximum likelihood with an L2 ``penalty``. Each chain must be non-empty."""
    if not chains:
        return Crf({}, np.zeros((2, 2, 2)).tolist())
    nll = NegativeLogLikelihood(chains)

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = nll(weights)
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    weights = _minimise_lbfgs(compute_loss, np.zeros(len(nll.names) + 8))
    return Crf(
        dict(zip(nll.names, weights.tolist())), weights[-8:].reshape(2, 2, 2).tolist()
    )


def _minimise_lbfgs(
    loss_fn: Callable, weights: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search.

    Stops when the relative improvement in the loss is at most ``tolerance``.
    """
    loss, gradient = loss_fn(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := loss_fn(weights + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= tolerance * loss:
            return weights + direction
        history.append((direction, trial[1] - gradient))
        weights, (loss, gradient) = weights + direction, trial
