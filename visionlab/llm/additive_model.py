"""A generalised additive model with pairwise interactions, boosted into lookup tables.

Features are cut into bins. Rounds of boosting visit the features in turn, and
each time add a shallow tree of that feature alone, which is one value per bin;
then the pairs of features that explain most of what is left get tables of two
dimensions in the same way. A score is the sum of one table entry per feature
and pair, so it can be read term by term.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="left") for i, e in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.bias)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        return 1 / (1 + np.exp(-self.margin(self.bins(rows)))) if len(rows) else np.zeros(0)


def _leaf(gradient, weight, ridge: float):
    return gradient / (weight + ridge)


def _gain(gradient, weight, ridge: float):
    return gradient ** 2 / (weight + ridge)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float, leaves: int = 3) -> np.ndarray:
    """Values per bin of a tree with few leaves: each step makes the best cut of one piece."""
    cuts = [0, len(gradient)]
    g, w = np.concatenate(([0], np.cumsum(gradient))), np.concatenate(([0], np.cumsum(weight)))
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                k = np.arange(a + 1, b)
                gains = (_gain(g[k] - g[a], w[k] - w[a], ridge) + _gain(g[b] - g[k], w[b] - w[k], ridge)
                         - _gain(g[b] - g[a], w[b] - w[a], ridge))
                i = int(np.argmax(gains))
                best = max(best, (gains[i], int(k[i])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, _leaf(g[b] - g[a], w[b] - w[a], ridge)) for a, b in zip(cuts, cuts[1:])])


def _quadrants(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree with one cut on each of two features."""
    def corners(x: np.ndarray) -> np.ndarray:
        c = x.cumsum(0).cumsum(1)
        low, right, below, all_ = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return np.stack([low, right - low, below - low, all_ - right - below + low])

    table = np.zeros_like(gradient)
    if min(gradient.shape) < 2:
        return 0.0, table
    g, w = corners(gradient), corners(weight)
    gains = _gain(g, w, ridge).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = _leaf(g[:, i, j], w[:, i, j], ridge)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = values
    return float(gains[i, j]), table


def fit(rows: np.ndarray, label: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.15,
        ridge: float = 5.0) -> AdditiveModel:
    """Fit on a matrix of features and 0/1 labels. With one label only, every score is near that label."""
    n, features = rows.shape
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
             for i in range(features)]
    ones = float(label.sum())
    model = AdditiveModel(edges, float(np.log((ones + 0.5) / (n - ones + 0.5))), [np.zeros(len(e) + 1) for e in edges], [], [])
    if not 0 < ones < n:
        return model
    at = model.bins(rows)
    margin = model.margin(at)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return label - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, w = (np.bincount(at[:, i], x, len(table)) for x in slopes())
            step = rate * _shallow_tree(g, w, ridge)
            table += step
            margin += step[at[:, i]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        g, w = (np.bincount(at[:, i] * shape[1] + at[:, j], x, shape[0] * shape[1]).reshape(shape) for x in slopes())
        return _quadrants(g, w, ridge)

    strongest = sorted(combinations(range(features), 2), key=lambda p: -grid(*p)[0])[:pairs]
    model.pairs, model.pair_tables = strongest, [np.zeros((len(edges[i]) + 1, len(edges[j]) + 1)) for i, j in strongest]
    for _ in range(rounds):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = rate * grid(i, j)[1]
            table += step
            margin += step[at[:, i], at[:, j]]
    return model
