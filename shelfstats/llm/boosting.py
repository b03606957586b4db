"""Gradient-boosted trees for a yes-or-no label, with monotonic constraints, in numpy.

Fitting takes a sample that fits in memory. A fitted model is a handful of flat
node arrays, small enough to travel with every task, and scores rows in bulk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass
class BoostedTrees:
    """All trees' nodes in flat arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth if len(self.roots) else 0):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, monotonic: list[int], trees: int = 80, depth: int = 3, rate: float = 0.15, least_weight: float = 5.0, ridge: float = 1.0
) -> BoostedTrees:
    """Fit to rows ``x`` with labels ``y`` (0 or 1).

    ``monotonic`` has 1, -1 or 0 per feature: the probability may only rise, only
    fall or do either as that feature grows. Without rows, every probability is 1; with
    one label only, there are no trees.
    """
    share = (y.sum() + 1) / (len(y) + 1)  # prior: one row with label 1
    nodes: list[list[float]] = []
    roots: list[int] = []
    base = float(np.log(share / (1 - share))) if share < 1 else 50.0
    columns = x.shape[1]
    if len(y) and 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, _BINS + 1)[1:-1])) for f in range(columns)]
        bins = np.stack([np.searchsorted(edges[f], x[:, f], side="left") + f * _BINS for f in range(columns)], axis=1)
        signs = np.repeat(np.array(monotonic), _BINS).reshape(columns, _BINS)
        score = np.full(len(y), base)

        def grow(rows: np.ndarray, low: float, high: float, level: int) -> int:
            g, h = gradient[rows], weight[rows]
            value = float(np.clip(-g.sum() / (h.sum() + ridge), low, high))
            here = len(nodes)
            nodes.append([0, np.inf, here, here, rate * value])
            if level == depth or len(rows) < 2:
                score[rows] += rate * value
                return here
            flat = bins[rows].ravel()
            gl, hl = (np.bincount(flat, np.repeat(v, columns), columns * _BINS).reshape(columns, _BINS).cumsum(axis=1) for v in (g, h))
            gr, hr = g.sum() - gl, h.sum() - hl
            vl, vr = np.clip(-gl / (hl + ridge), low, high), np.clip(-gr / (hr + ridge), low, high)
            gain = -(gl * vl + (hl + ridge) * vl**2 / 2) - (gr * vr + (hr + ridge) * vr**2 / 2) + g.sum() * value + (h.sum() + ridge) * value**2 / 2
            gain[(hl < least_weight) | (hr < least_weight) | ((vr - vl) * signs < 0)] = 0
            f, k = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, k] <= 1e-6 or k >= len(edges[f]):
                score[rows] += rate * value
                return here
            middle = float(vl[f, k] + vr[f, k]) / 2
            to_left = bins[rows, f] <= f * _BINS + k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(monotonic[f], ((low, high),) * 2)
            left = grow(rows[to_left], *bounds[0], level + 1)
            right = grow(rows[~to_left], *bounds[1], level + 1)
            nodes[here] = [f, edges[f][k], left, right, 0]
            return here

        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = p - y, p * (1 - p)
            roots.append(grow(np.arange(len(y)), -np.inf, np.inf, 0))
    table = np.array(nodes, float).reshape(-1, 5)
    return BoostedTrees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4], np.array(roots, int), base, depth)
