"""Gradient-boosted trees for a yes-or-no label, small enough to be sent to every task."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Full binary trees of one depth over binned features, fitted to the logistic loss."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        self.depth, self.prior = depth, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        binned, score = self._bin(features), np.full(len(labels), self.prior)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            pull, weight = labels - chance, chance * (1 - chance)
            tree = self._grow(binned, pull, weight, rate)
            self.splits.append(tree)
            score += self._apply(binned, tree)

    def _bin(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, features.T)], 1)

    def _grow(self, binned: np.ndarray, pull: np.ndarray, weight: np.ndarray, rate: float):
        feature, cut = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, BINS)
        leaf = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            n = 2**level
            gain, best = np.full(n, 1e-9), [(0, BINS)] * n
            for f in range(binned.shape[1]):
                cells = leaf * BINS + binned[:, f]
                g, h = (np.bincount(cells, x, n * BINS).reshape(n, BINS).cumsum(1) for x in (pull, weight))
                total = g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gains = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - total
                for k in np.flatnonzero(gains.max(1) > gain):
                    gain[k], best[k] = gains[k].max(), (f, int(gains[k].argmax()))
            feature[n - 1 : 2 * n - 1], cut[n - 1 : 2 * n - 1] = np.array(best).T
            leaf = 2 * leaf + (binned[np.arange(len(binned)), feature[n - 1 + leaf]] > cut[n - 1 + leaf])
        g, h = (np.bincount(leaf, x, 2**self.depth) for x in (pull, weight))
        return feature, cut, rate * g / (h + 1)

    def _apply(self, binned: np.ndarray, tree) -> np.ndarray:
        feature, cut, values = tree
        at, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(self.depth):
            at = 2 * at + 1 + (binned[rows, feature[at]] > cut[at])
        return values[at - (2**self.depth - 1)]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The chance of a yes for each row."""
        binned = self._bin(features)
        return 1 / (1 + np.exp(-self.prior - sum(self._apply(binned, tree) for tree in self.splits)))
