"""Histogram gradient-boosted trees for binary labels.

Feature values are cut into at most ``MAX_BINS`` quantile bins, and each level of
a tree is grown from per-node histograms of gradients.  A fitted forest is three
arrays over perfect binary trees, so scoring walks all rows of a batch down one
level of one tree per numpy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 64


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float  # log-odds before any tree
    depth: int
    feature: np.ndarray  # (trees, inner nodes) column compared at the node
    threshold: np.ndarray  # (trees, inner nodes) rows above it go right
    leaf: np.ndarray  # (trees, leaves) log-odds added

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    penalty: float = 5.0,
) -> Forest:
    """Fit a forest to rows ``x`` with labels ``y`` (0 or 1).

    With no rows every score is 0.5; with one label only, scores lean to that
    label.  ``penalty`` is the L2 weight on leaf values.
    """
    inner, leaves = 2**depth - 1, 2**depth
    positive = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(positive / (1 - positive)))
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if not len(y):
        return Forest(base, depth, feature, threshold, leaf)

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, MAX_BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)])
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            column, cut = _best_splits(binned, node - first, width, gradient, weight, penalty)
            feature[t, first : first + width] = column
            for i in range(width):
                if cut[i] < len(cuts[column[i]]):
                    threshold[t, first + i] = cuts[column[i]][cut[i]]
            node = 2 * node + 1 + (binned[column[node - first], np.arange(len(y))] > cut[node - first])
        place = node - inner
        leaf[t] = rate * np.bincount(place, gradient, leaves) / (np.bincount(place, weight, leaves) + penalty)
        score += leaf[t][place]
    return Forest(base, depth, feature, threshold, leaf)


def _best_splits(binned, node, width, gradient, weight, penalty):
    """Column and last left-hand bin of the best split of each of ``width`` nodes."""
    best = np.full(width, 1e-9)
    column, cut = np.zeros(width, dtype=np.int64), np.full(width, MAX_BINS, dtype=np.int64)
    for c, bins in enumerate(binned):
        key = node * MAX_BINS + bins
        g = np.bincount(key, gradient, width * MAX_BINS).reshape(width, MAX_BINS).cumsum(axis=1)
        h = np.bincount(key, weight, width * MAX_BINS).reshape(width, MAX_BINS).cumsum(axis=1)
        all_g, all_h = g[:, -1:], h[:, -1:]
        gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
        at = gain.argmax(axis=1)
        won = gain[np.arange(width), at] > best
        best[won], column[won], cut[won] = gain[won, at[won]], c, at[won]
    return column, cut
