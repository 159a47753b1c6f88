"""Gradient-boosted trees on binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # go right if the value is greater
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds of every row; all rows descend one level of one tree at a time."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = self.leaf.shape[1].bit_length() - 1
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - len(threshold)]
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
              smoothing: float = 2.0, least_weight: float = 3.0, weights: np.ndarray | None = None, cuts: list[np.ndarray] | None = None) -> BoostedTrees:
    """Fit to labels 0 and 1 by second-order boosting of the log loss over feature histograms.

    A row may stand for many (`weights`). `cuts` are the sorted values, fewer than `bins`, at which each feature may be
    divided; by default its quantiles.
    """
    n, width = x.shape
    weights = np.ones(n) if weights is None else weights
    cuts = cuts or [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], axis=1) + np.arange(width) * bins
    share = np.clip((weights * y).sum() / weights.sum(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(n, base)
    inner, leaves = 2**depth - 1, 2**depth
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = weights * (y - p), weights * p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for v in (slope, weight)]
            left, right = sums, [s[:, :, -1:] - s for s in sums]
            score = sum(s[0] ** 2 / (s[1] + smoothing) for s in (left, right))
            score[(left[1] < least_weight) | (right[1] < least_weight)] = 0
            best = score.reshape(count, -1).argmax(axis=1)
            for k, at in enumerate(best):
                f, b = divmod(int(at), bins)
                total = left[0][k, f, -1] ** 2 / (left[1][k, f, -1] + smoothing)
                if b < len(cuts[f]) and score[k, f, b] > total + 1e-9:
                    model.feature[t, first + k], model.threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t][node]] > model.threshold[t][node])
        at = node - inner
        model.leaf[t] = rate * np.bincount(at, slope, leaves) / (np.bincount(at, weight, leaves) + smoothing)
        margin += model.leaf[t][at]
    return model
