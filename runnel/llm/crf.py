"""Linear-chain conditional random fields over many sequences at once.

Items of all sequences stand end to end; ``lengths`` says how many each sequence has. An
item's score for a label is given from outside, so callers choose how features are made.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class _Steps:
    """Item numbers sorted by place in their sequence, longest sequences first: the items of
    step t stand at ``bounds[t]:bounds[t + 1]``, each in the column of its sequence."""

    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> _Steps:
        lengths = lengths[lengths > 0] if lengths.size else lengths
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        longest = int(lengths.max(initial=0))
        active = lengths.size - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
        bounds = np.concatenate([[0], np.cumsum(active)])
        column = np.arange(bounds[-1]) - np.repeat(bounds[:-1], active)
        return cls(starts[column] + np.repeat(np.arange(longest), active), bounds)


def _passes(steps: _Steps, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages by step, each scaled to sum to one, and item potentials."""
    own = scores[steps.items]
    own = np.exp(own - own.max(axis=1, keepdims=True))
    forward, backward = np.empty_like(own), np.ones_like(own)
    b = steps.bounds
    for t in range(len(b) - 1):
        now = own[b[t] : b[t + 1]]
        if t:
            now = now * (forward[b[t - 1] : b[t - 1] + len(now)] @ moves)
        forward[b[t] : b[t + 1]] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(b) - 3, -1, -1):
        later = slice(b[t + 1], b[t + 2])
        now = (own[later] * backward[later]) @ moves.T
        backward[b[t] : b[t] + len(now)] = now / now.sum(axis=1, keepdims=True)
    return forward, backward, own


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The probability of each label for each item, by the forward-backward algorithm."""
    if not len(scores):
        return np.zeros_like(scores)
    steps = _Steps.of(np.asarray(lengths))
    forward, backward, _ = _passes(steps, scores, np.exp(transitions - transitions.max()))
    both = forward * backward
    out = np.empty_like(both)
    out[steps.items] = both / both.sum(axis=1, keepdims=True)
    return out


def slopes(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the log-likelihood of ``labels`` by item scores and by transitions."""
    steps, top = _Steps.of(np.asarray(lengths)), transitions.max()
    moves = np.exp(transitions - top)
    forward, backward, own = _passes(steps, scores, moves)
    both = forward * backward
    by_item = np.empty_like(both)
    by_item[steps.items] = -both / both.sum(axis=1, keepdims=True)
    by_item[np.arange(len(labels)), labels] += 1
    by_move = np.zeros_like(transitions)
    b = steps.bounds
    if len(b) > 2:
        later = np.arange(b[1], b[-1])
        step = np.searchsorted(b, later, side="right") - 1
        earlier = b[step - 1] + later - b[step]
        after = own[later] * backward[later]
        weight = ((forward[earlier] @ moves) * after).sum(axis=1, keepdims=True)
        by_move -= moves * ((forward[earlier] / weight).T @ after)
        np.add.at(by_move, (labels[steps.items[earlier]], labels[steps.items[later]]), 1)
    return by_item, by_move


def fit(
    batches: list[tuple[Callable[[np.ndarray], np.ndarray], Callable[[np.ndarray], np.ndarray], np.ndarray, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int,
    rate: float = 0.3,
    ridge: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights (n_features, n_labels) and transitions that fit the batches.

    A batch is (scores from weights, weight gradient from item gradient, lengths, labels).
    Steps are scaled per weight by the gradients seen so far (AdaGrad).
    """
    weights, moves = np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(epochs):
        for score, gather, lengths, labels in batches:
            by_item, by_move = slopes(score(weights), lengths, moves, labels)
            slope = gather(by_item) / len(labels) - ridge * weights
            slope_moves = by_move / len(labels) - ridge * moves
            seen += slope**2
            seen_moves += slope_moves**2
            weights += rate * slope / np.sqrt(seen)
            moves += rate * slope_moves / np.sqrt(seen_moves)
    return weights, moves
