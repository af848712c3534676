"""Linear-chain conditional random fields over many chains at once.

A chain is a row of positions, each with a score for every label; learned
transition scores join neighbours.  Chains are laid out step by step, so one
numpy operation advances all chains that are still running.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class _Steps:
    """Positions of all chains, ordered by step and then by length of the chain."""

    def __init__(self, sizes: np.ndarray) -> None:
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        self.ends = np.cumsum(running)
        self.running = running
        step = np.repeat(np.arange(len(running)), running)
        self.at = starts[np.arange(len(step)) - np.repeat(self.ends - running, running)] + step


def marginals(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray,
              pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label at each position, by forward-backward.

    ``scores`` holds a row for each position, chain after chain; ``sizes`` the
    length of each chain.  Expected counts of label pairs are added to
    ``pairs`` where it is given.
    """
    steps, joined = _Steps(sizes), np.exp(transitions).astype(scores.dtype)
    own = scores[steps.at]
    own = np.exp(own - own.max(1, keepdims=True))
    forward, spans = np.empty_like(own), list(zip((steps.ends - steps.running).tolist(), steps.ends.tolist()))
    before = None
    for a, b in spans:
        now = own[a:b] if before is None else (before[:b - a] @ joined) * own[a:b]
        now = now / now.sum(1, keepdims=True)
        forward[a:b] = before = now
    backward = np.ones_like(own)
    for (a, b), (c, d) in zip(spans[-2::-1], spans[:0:-1]):
        after = backward[c:d] * own[c:d]
        if pairs is not None:
            both = forward[a:a + d - c, :, None] * joined * after[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        now = after @ joined.T
        backward[a:a + d - c] = now / now.sum(1, keepdims=True)
    found = forward * backward
    out = np.empty_like(found)
    out[steps.at] = found / found.sum(1, keepdims=True)
    return out


def fit(score: Callable[[np.ndarray], np.ndarray], gradient: Callable[[np.ndarray], np.ndarray],
        weights: np.ndarray, labels: np.ndarray, sizes: np.ndarray, rounds: int,
        rate: float = 0.3, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that make ``labels`` likely, by Adagrad over all chains.

    ``score(weights)`` gives the label scores of every position and
    ``gradient(errors)`` takes errors at the positions back to the weights.
    """
    count = int(labels.max()) + 1 if weights.ndim < 2 else weights.shape[1]
    truth = np.eye(count, dtype=weights.dtype)[labels]
    first = np.cumsum(sizes) - sizes
    inner = np.ones(len(labels), bool)
    inner[first[sizes > 0]] = False
    seen = np.zeros((count, count))
    np.add.at(seen, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
    transitions = np.zeros((count, count))
    squares = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)]
    for _ in range(rounds):
        pairs = np.zeros((count, count))
        errors = truth - marginals(score(weights), sizes, transitions, pairs)
        slopes = [gradient(errors) / len(labels) - decay * weights, (seen - pairs) / len(labels) - decay * transitions]
        for value, slope, square in zip((weights, transitions), slopes, squares):
            square += slope**2
            value += rate * slope / np.sqrt(square)
    return weights, transitions
