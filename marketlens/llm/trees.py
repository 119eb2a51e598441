"""Gradient-boosted decision trees for two classes, small and in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete trees of one depth: inner node i has the children 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # tree x inner node
    limit: np.ndarray  # values above it go right
    value: np.ndarray  # tree x leaf

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            at = np.zeros(len(rows), dtype=np.int64)
            while len(at) and at[0] < len(feature):
                at = 2 * at + 1 + (rows[every, feature[at]] > limit[at])
            total += value[at - len(feature)] if len(at) else 0
        return total


def boost(rows: np.ndarray, truth: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, ridge: float = 5.0) -> Trees:
    """Fits trees to `truth` (0 or 1), each one Newton step on the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)])
    n, width = binned.shape
    inner = 2**depth - 1
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(n, start)
    features, limits, values = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = truth - chance, chance * (1 - chance)
        at, feature, limit = np.zeros(n, dtype=np.int64), np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = (((at - first)[:, None] * width + np.arange(width)) * BINS + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2) for x in (slope, curve))
            gain = g**2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            for node in range(count):
                f, b = divmod(int(best[node]), BINS)
                feature[first + node] = f
                limit[first + node] = edges[f][b] if b < len(edges[f]) else np.inf
            at = 2 * at + 1 + (rows[np.arange(n), feature[at]] > limit[at])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total += value[leaf]
        features.append(feature)
        limits.append(limit)
        values.append(value)
    return Trees(start, np.array(features), np.array(limits), np.array(values))
