"""Gradient-boosted trees for two classes, small enough to ship inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth: per tree and inner node a feature and threshold, per leaf a value."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 per row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)] if node.size else 0
        return total


def fit_boosted_trees(rows: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.25, bins: int = 32) -> BoostedTrees:
    """Fit by logistic loss; splits are searched over ``bins`` quantiles of each feature."""
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(rows.shape[1])], axis=1)
    n_features, inner = rows.shape[1], 2**depth - 1
    share = np.clip(label.mean(), 1e-6, 1 - 1e-6)
    odds = np.full(len(rows), np.log(share / (1 - share)))
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), odds[0])
    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, curvature = label - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = (node - first)[:, None] * n_features * bins + np.arange(n_features) * bins + binned
            shape = (width, n_features, bins)
            g, h = (
                np.bincount(place.ravel(), np.repeat(w, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2)
                for w in (gradient, curvature)
            )
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            model.features[tree, first : first + width] = feature
            model.thresholds[tree, first : first + width] = cuts[cut, feature]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[own]] > cut[own])
        leaf = node - inner
        sums = [np.bincount(leaf, w, inner + 1) for w in (gradient, curvature)]
        model.values[tree] = rate * sums[0] / (sums[1] + 1)
        odds += model.values[tree][leaf]
    return model
