"""Gradient-boosted trees for a yes/no label, grown on histograms and flattened into arrays.

Values are replaced by the number of their bin, so a split is found from one histogram per tree
level instead of from sorted values. All trees have the same depth and are stored side by side:
node ``i`` has the children ``2i + 1`` and ``2i + 2``, and a node that was not split sends every
row to the left. A batch of rows goes down all trees together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
TREES, DEPTH, LEARNING_RATE = 80, 4, 0.15
# Added to the weight of every leaf; and the least weight of a leaf.
SMOOTHING, LEAST_WEIGHT = 1.0, 2.0


@dataclass
class FlatTrees:
    """Arrays with one row per tree: each node's column and limit, and each leaf's value."""

    start: float
    column: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; values above a node's limit go right."""
        trees, at = np.arange(len(self.leaf)), np.zeros((len(rows), len(self.leaf)), np.int64)
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            values = np.take_along_axis(rows, self.column[trees, at], axis=1)
            at = 2 * at + 1 + (values > self.limit[trees, at])
        total = self.start + self.leaf[trees, at - self.column.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def bin_edges(rows: np.ndarray) -> list[np.ndarray]:
    """Upper limits of each column's bins, at its quantiles; the last bin is open."""
    share = np.linspace(0, 1, BINS + 1)[1:-1]
    found = [np.unique(np.quantile(column, share, method="lower")) for column in rows.T]
    return [edges[edges < column.max()] for edges, column in zip(found, rows.T)]


def best_splits(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For histograms ``(node, column, bin)``: each node's best column, its last left bin, and the gain."""
    left_g, left_w = gradient.cumsum(axis=2), weight.cumsum(axis=2)
    all_g, all_w = left_g[:, :, -1:], left_w[:, :, -1:]
    right_g, right_w = all_g - left_g, all_w - left_w
    value = lambda g, w: g * g / (w + SMOOTHING)
    gain = value(left_g, left_w) + value(right_g, right_w) - value(all_g, all_w)
    gain = np.where((left_w >= LEAST_WEIGHT) & (right_w >= LEAST_WEIGHT), gain, 0).reshape(len(gradient), -1)
    best = gain.argmax(axis=1)
    return *np.divmod(best, gradient.shape[2]), gain[np.arange(len(best)), best]


def fit(rows: np.ndarray, labels: np.ndarray) -> FlatTrees:
    """Trees for ``labels`` (0 or 1). Without rows, or with one label only, they predict its smoothed share."""
    n, columns = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    trees = FlatTrees(
        float(np.log(share / (1 - share))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
    )
    if len(np.unique(labels)) < 2:
        return trees
    edges = bin_edges(rows)
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1)
    cells, total = bins + BINS * np.arange(columns), np.full(n, trees.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, at = labels - p, np.maximum(p * (1 - p), 1e-9), np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            place = (cells + ((at - first) * columns * BINS)[:, None]).ravel()
            histogram = lambda v: np.bincount(place, np.repeat(v, columns), nodes * columns * BINS).reshape(nodes, columns, BINS)
            column, last, gain = best_splits(histogram(gradient), histogram(weight))
            for node in np.flatnonzero(gain > 1e-6):
                trees.column[t, first + node], trees.limit[t, first + node] = column[node], edges[column[node]][last[node]]
            at = 2 * at + 1 + (rows[np.arange(n), trees.column[t, at]] > trees.limit[t, at])
        leaf = at - inner
        g, w = (np.bincount(leaf, v, leaves) for v in (gradient, weight))
        trees.leaf[t] = LEARNING_RATE * g / (w + SMOOTHING)
        total += trees.leaf[t, leaf]
    return trees
