"""Gradient-boosted trees for a yes or no label, kept as flat node arrays.

Trees are grown from histograms of quantile-binned features. A feature may be
constrained to only raise (+1) or only lower (-1) the score: splits that
break the order are not taken, and the middle of an accepted split bounds all
values below it on either side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees' nodes in shared arrays; a leaf has feature -1. ``roots`` starts each tree."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Score every row of ``x``, moving all rows down one level of a tree at a time."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            while (self.feature[node] >= 0).any():
                feature = self.feature[node]
                below = np.where(x[rows, feature] <= self.threshold[node], self.left[node], self.right[node])
                node = np.where(feature >= 0, below, node)
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, constraints: Sequence[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 32, least_rows: int = 10, l2: float = 1.0) -> Trees:
    """Fit boosted trees of log loss to labels 0 and 1; ``constraints`` has -1, 0 or 1 per feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin, roots, nodes = np.full(len(y), base), [], []

    def grow(rows: np.ndarray, low: float, high: float, levels: int) -> int:
        g, h = slope[rows], curve[rows]
        here = float(np.clip(-g.sum() / (h.sum() + l2), low, high))
        at = len(nodes)
        nodes.append([-1, 0.0, at, at, rate * here])
        best = (1e-6, None)
        for j, edge in enumerate(edges if levels else ()):
            size = len(edge) + 1
            gl, hl, nl = (np.cumsum(np.bincount(codes[rows, j], w, size))[:-1] for w in (g, h, None))
            gr, hr = g.sum() - gl, h.sum() - hl
            vl, vr = np.clip(-gl / (hl + l2), low, high), np.clip(-gr / (hr + l2), low, high)
            gain = -sum(gs * v + (hs + l2) * v * v / 2 for gs, hs, v in ((gl, hl, vl), (gr, hr, vr)))
            gain += g.sum() * here + (h.sum() + l2) * here * here / 2
            allowed = (nl >= least_rows) & (len(rows) - nl >= least_rows) & (constraints[j] * (vr - vl) >= 0)
            gain = np.where(allowed, gain, 0)
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (j, k, (vl[k] + vr[k]) / 2))
        if best[1] is None:
            margin[rows] += rate * here
            return at
        j, k, middle = best[1]
        goes_left, sign = codes[rows, j] <= k, constraints[j]
        left = grow(rows[goes_left], middle if sign < 0 else low, middle if sign > 0 else high, levels - 1)
        right = grow(rows[~goes_left], middle if sign > 0 else low, middle if sign < 0 else high, levels - 1)
        nodes[at][:4] = [j, float(edges[j][k]), left, right]
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), -np.inf, np.inf, depth))
    feature, threshold, left, right, value = zip(*nodes)
    return Trees(base, np.array(roots), np.array(feature), np.array(threshold), np.array(left), np.array(right),
                 np.array(value))
