"""Histogram gradient-boosted trees for yes/no labels, flattened into arrays.

Training runs on a bounded sample in one process; scoring is a few array look-ups
a tree, for a whole batch of rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in flat arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        rows, margin = np.arange(len(x)), np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = self.left[node] + (x[rows, self.feature[node]] > self.threshold[node])
            margin += self.value[node]
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    least: float = 5.0,
    penalty: float = 1.0,
) -> Trees:
    """Fit trees to 0/1 labels by logistic loss.

    ``bins``: most histogram bins a feature gets, cut at quantiles.  ``least``: rows
    (as second-derivative weight times four) that a leaf must hold.  Without rows,
    or with one label only, the result is a constant: 0.5, or close to that label.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    nodes: list[list[float]] = []
    roots: list[int] = []
    base = float(np.log(share / (1 - share)))
    if 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
        margin = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            margin += _grow(nodes, roots, binned, cuts, y - p, p * (1 - p), depth, rate, bins, least / 4, penalty)
    table = np.array(nodes).reshape(-1, 4)
    return Trees(
        table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3],
        np.array(roots, np.int64), depth, base,
    )


def _grow(nodes, roots, binned, cuts, slope, weight, depth, rate, bins, least, penalty) -> np.ndarray:
    """Add one tree, level by level, and return what it adds to each row's margin."""
    root = len(nodes)
    roots.append(root)
    nodes.append([0, np.inf, root, 0.0])
    at, open_nodes = np.full(len(slope), root), [root]
    for level in range(depth + 1):
        following: list[int] = []
        for node in open_nodes:
            rows = np.flatnonzero(at == node)
            g, h = slope[rows].sum(), weight[rows].sum()
            nodes[node][3] = rate * g / (h + penalty)
            if level == depth or h < 2 * least:
                continue
            gain, feature, cut = _best_split(binned[rows], cuts, slope[rows], weight[rows], bins, least, penalty)
            if gain <= g * g / (h + penalty) + 1e-6:
                continue
            left = len(nodes)
            nodes[node][:3] = [feature, cuts[feature][cut], left]
            nodes += [[0, np.inf, left, 0.0], [0, np.inf, left + 1, 0.0]]
            at[rows] = left + (binned[rows, feature] > cut)
            following += [left, left + 1]
        open_nodes = following
    return np.array([n[3] for n in nodes[root:]])[at - root]


def _best_split(binned, cuts, slope, weight, bins, least, penalty) -> tuple[float, int, int]:
    best = (-np.inf, 0, 0)
    for feature, points in enumerate(cuts):
        if not len(points):
            continue
        g = np.cumsum(np.bincount(binned[:, feature], slope, bins))
        h = np.cumsum(np.bincount(binned[:, feature], weight, bins))
        left_g, left_h = g[: len(points)], h[: len(points)]
        right_g, right_h = g[-1] - left_g, h[-1] - left_h
        gain = left_g**2 / (left_h + penalty) + right_g**2 / (right_h + penalty)
        gain[(left_h < least) | (right_h < least)] = -np.inf
        cut = int(np.argmax(gain))
        if gain[cut] > best[0]:
            best = (float(gain[cut]), feature, cut)
    return best
