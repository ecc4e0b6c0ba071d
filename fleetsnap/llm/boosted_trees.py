"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees: one row per tree, nodes in breadth-first order."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1; all rows walk down each tree together."""
        total = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, ridge: float = 5.0) -> Trees:
    """Fit on ``rows`` (samples x features) and 0/1 ``labels``.

    Features are cut into ``bins`` at their quantiles, and each level of a tree
    picks its splits from sums of gradients per node, feature and bin. Without
    rows, every score is one half.
    """
    samples, features = rows.shape
    inner = 2 ** depth - 1
    share = (labels.sum() + 1) / (samples + 2)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees if samples else 0, inner), np.int64),
                  np.full((trees if samples else 0, inner), np.inf), np.zeros((trees if samples else 0, inner + 1)))
    if not samples:
        return model
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(features)], axis=1)
    columns = np.arange(features) * bins
    total = np.full(samples, model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(samples, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * features * bins + columns + binned).ravel()
            shape = (width, features, bins)
            size = width * features * bins
            slopes = np.bincount(cell, np.repeat(slope, features), size).reshape(shape).cumsum(axis=2)
            curves = np.bincount(cell, np.repeat(curve, features), size).reshape(shape).cumsum(axis=2)
            all_slope, all_curve = slopes[:, :, -1:], curves[:, :, -1:]
            gain = slopes ** 2 / (curves + ridge) + (all_slope - slopes) ** 2 / (all_curve - curves + ridge)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            split_feature, split_bin = np.divmod(best, bins - 1)
            model.feature[tree, first:first + width] = split_feature
            model.threshold[tree, first:first + width] = edges[split_feature, split_bin]
            here = node - first
            node = 2 * node + 1 + (binned[np.arange(samples), split_feature[here]] > split_bin[here])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        model.value[tree] = value
        total += value[leaf]
    return model
