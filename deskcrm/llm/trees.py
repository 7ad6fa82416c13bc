"""Gradient-boosted decision trees for two classes, on a bounded table of features."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, BINS, LEAST_WEIGHT = 4, 40, 0.3, 32, 2.0


class BoostedTrees:
    """Complete trees of DEPTH levels; a row goes right where its feature is above the split."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        edges = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(e, f) for e, f in zip(edges.T, features.T, strict=True)], 1)
        n_rows, n_features = features.shape
        self.split = np.zeros((TREES, 2**DEPTH - 1), int)
        self.above = np.full((TREES, 2**DEPTH - 1), np.inf)
        self.leaves = np.zeros((TREES, 2**DEPTH))
        score = np.zeros(n_rows)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            slope, weight = labels - chance, chance * (1 - chance)
            place = np.zeros(n_rows, int)
            for level in range(DEPTH):
                cells = ((place[:, None] * n_features + np.arange(n_features)) * BINS + binned).ravel()
                shape = (2**level, n_features, BINS)
                sums = [np.bincount(cells, np.repeat(v, n_features), np.prod(shape)).reshape(shape).cumsum(2) for v in (slope, weight)]
                (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
                best = gain.reshape(2**level, -1).argmax(1)
                found = gain.reshape(2**level, -1).max(1) > 1e-6
                split, cut = best // BINS, best % BINS
                nodes = 2**level - 1 + np.arange(2**level)
                self.split[tree, nodes] = split
                self.above[tree, nodes] = np.where(found, edges[np.minimum(cut, BINS - 2), split], np.inf)
                place = 2 * place + (features[np.arange(n_rows), split[place]] > self.above[tree, nodes][place])
            g, h = (np.bincount(place, v, 2**DEPTH) for v in (slope, weight))
            self.leaves[tree] = RATE * g / (h + 1)
            score += self.leaves[tree, place]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for split, above, leaves in zip(self.split, self.above, self.leaves, strict=True):
            node = np.zeros(len(features), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (features[rows, split[node]] > above[node])
            total += leaves[node - (2**DEPTH - 1)]
        return total
