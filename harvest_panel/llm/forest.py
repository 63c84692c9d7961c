"""A random forest for two classes over a small numeric table, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 60
DEPTH = 10
LEAF = 3
CUTS = 16


@dataclass
class Forest:
    """All trees' nodes in shared arrays; a leaf has feature -1 and the share of class 1 in ``value``."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The mean over all trees of class 1's share in each row's leaf."""
        at = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            feature = self.feature[at]
            following = np.where(rows[row, feature] <= self.cut[at], self.below[at], self.above[at])
            at = np.where(feature < 0, at, following)
        return self.value[at].mean(axis=1)


def _best_cut(rows: np.ndarray, labels: np.ndarray, features: np.ndarray) -> tuple[float, int, float]:
    """The lowest Gini impurity over a few quantiles of each feature: (impurity, feature, cut)."""
    best = (np.inf, -1, 0.0)
    for f in features:
        cuts = np.unique(np.quantile(rows[:, f], np.linspace(0, 1, CUTS + 2)[1:-1], method="lower"))
        low = rows[:, f, None] <= cuts
        n, ones = low.sum(axis=0), (low & (labels[:, None] == 1)).sum(axis=0)
        rest, rest_ones = len(labels) - n, labels.sum() - ones
        impurity = ones * (n - ones) / np.maximum(n, 1) + rest_ones * (rest - rest_ones) / np.maximum(rest, 1)
        impurity = np.where((n < LEAF) | (rest < LEAF), np.inf, impurity)
        i = int(np.argmin(impurity))
        best = min(best, (float(impurity[i]), int(f), float(cuts[i])))
    return best


def fit_forest(rows: np.ndarray, labels: np.ndarray, seed: int = 3) -> Forest:
    """Each tree sees a bootstrap sample, and each split a random choice of features."""
    random = np.random.default_rng(seed)
    nodes: list[list[float]] = []
    tried = max(1, round(rows.shape[1] ** 0.5))

    def grow(own: np.ndarray, depth: int) -> int:
        at, share = len(nodes), float(labels[own].mean())
        nodes.append([-1, 0.0, at, at, share])
        if depth < DEPTH and 0 < share < 1:
            impurity, feature, cut = _best_cut(rows[own], labels[own], random.choice(rows.shape[1], tried, replace=False))
            if impurity < np.inf:
                low = rows[own, feature] <= cut
                nodes[at][:4] = feature, cut, grow(own[low], depth + 1), grow(own[~low], depth + 1)
        return at

    roots = np.array([grow(random.integers(0, len(rows), len(rows)), 0) for _ in range(TREES)])
    feature, cut, below, above, value = np.array(nodes).T
    return Forest(roots, feature.astype(int), cut, below.astype(int), above.astype(int), value)
