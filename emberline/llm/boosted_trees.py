"""Gradient-boosted trees for two classes, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Full binary trees of one depth: a feature and a threshold per split, a log-odds value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, splits = np.zeros(len(x)), self.features.shape[1]
        every = np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < splits:
                node = 2 * node + 1 + (x[every, features[node]] > thresholds[node])
            total += leaves[node - splits]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3,
              ridge: float = 1.0) -> BoostedTrees:
    """Fit to labels 0 and 1 under the logistic loss, each tree on the gradients that the last ones leave."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])], axis=1)
    splits = 2**depth - 1
    trees: list[tuple] = []
    total = np.zeros(len(x))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        features, thresholds = np.zeros(splits, dtype=np.int64), np.full(splits, np.inf)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            gains = np.empty((x.shape[1], count, BINS))
            for f in range(x.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(cell, w, count * BINS).reshape(count, BINS).cumsum(axis=1) for w in (slope, curve))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gains[f] = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge)
            best = gains.transpose(1, 0, 2).reshape(count, -1).argmax(axis=1)
            chosen, cut = best // BINS, best % BINS
            features[first:first + count] = chosen
            thresholds[first:first + count] = np.where(cut < BINS - 1, edges[np.minimum(cut, BINS - 2), chosen], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > thresholds[node])
        g, h = (np.bincount(node - splits, w, splits + 1) for w in (slope, curve))
        leaves = rate * g / (h + ridge)
        total += leaves[node - splits]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*(np.array(part) for part in zip(*trees)))
