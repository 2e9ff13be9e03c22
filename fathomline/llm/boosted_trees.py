"""Gradient-boosted decision trees for yes-or-no questions, in NumPy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Small regression trees on binned features, each fitted to what the earlier ones leave open.

    Scores are calibrated afterwards: a logistic curve maps them to chances on rows that
    the trees have not seen.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 24, least: float = 4.0):
        self.count, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.slope, self.offset = 1.0, 0.0

    def _grow(self, binned: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A complete tree: the feature and bin that each inner node asks for, and the leaves' values."""
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, self.bins, dtype=np.int64)
        place = np.zeros(len(pull), dtype=np.int64)
        for node in range(inner):
            rows = np.flatnonzero(place == node)
            best = 1e-6
            for column in range(binned.shape[1]) if len(rows) else ():
                pulls = np.cumsum(np.bincount(binned[rows, column], weights=pull[rows], minlength=self.bins + 1))
                weights = np.cumsum(np.bincount(binned[rows, column], weights=weight[rows], minlength=self.bins + 1))
                right, heavy = pulls[-1] - pulls, weights[-1] - weights
                gain = pulls**2 / (weights + 1) + right**2 / (heavy + 1) - pulls[-1] ** 2 / (weights[-1] + 1)
                gain[(weights < self.least / 4) | (heavy < self.least / 4)] = 0
                if gain.max() > best:
                    best, feature[node], cut[node] = gain.max(), column, int(gain.argmax())
            place[rows] = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
        leaf = place - inner
        pulls, weights = (np.bincount(leaf, weights=x, minlength=inner + 1) for x in (pull, weight))
        return feature, cut, pulls / (weights + 1)

    def _leaf(self, binned: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        place = np.zeros(len(binned), dtype=np.int64)
        for _ in range(self.depth):
            place = 2 * place + 1 + (binned[np.arange(len(binned)), feature[place]] > cut[place])
        return place - len(feature)

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="left") for edges, column in zip(self.edges, features.T, strict=True)], axis=1)

    def fit(self, features: np.ndarray, truth: np.ndarray) -> BoostedTrees:
        """Fit on three quarters of the rows and calibrate on the others."""
        learn = np.arange(len(truth)) % 4 > 0
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[:-1])) for column in features[learn].T]
        binned, target = self._binned(features[learn]), truth[learn].astype(float)
        score = np.zeros(len(target))
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, target - chance, chance * (1 - chance))
            self.trees.append(tree)
            score += self.rate * tree[2][self._leaf(binned, *tree[:2])]
        raw, held = self._raw(features[~learn]), truth[~learn].astype(float)
        for _ in range(500):
            error = 1 / (1 + np.exp(-(self.slope * raw + self.offset))) - held
            self.slope -= 0.05 * (error * raw).mean()
            self.offset -= 0.05 * error.mean()
        return self

    def _raw(self, features: np.ndarray) -> np.ndarray:
        binned = self._binned(features)
        return sum((self.rate * values[self._leaf(binned, feature, cut)] for feature, cut, values in self.trees), np.zeros(len(features)))

    def chance(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self._raw(features) + self.offset, -30, 30)))
