"""Links found inside one task."""

from __future__ import annotations

import numpy as np


class LinkForest:
    """Which of ``n`` neighbours in one task hang together.

    Links are added as index arrays. ``edges`` then names every index that is
    not the smallest of its group, with that smallest index: at most ``n - 1``
    links that connect exactly what all added links connect.
    """

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def _flatten(self) -> None:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return
            self.parent = up

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.parent[a], self.parent[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.parent, np.maximum(x, y), np.minimum(x, y))
            self._flatten()

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        child = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return child, self.parent[child]
