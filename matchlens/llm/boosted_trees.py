"""Gradient-boosted trees with monotonic constraints, held as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All nodes of all trees.  A leaf's children are the leaf itself, so every row takes the same number of steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 of each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots.tolist():
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, smooth: float = 5.0
) -> Trees:
    """Fit trees to labels 0 and 1 by logistic loss on binned features.

    ``signs`` holds -1, 0 or 1 for each feature: where it is not 0, the score only falls or only rises with that
    feature.  A split that breaks this is not taken, and the values below a split stay on their side of its middle.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, nodes, roots = np.full(len(x), base), [], []

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        own, g, h = len(nodes), grad[rows], hess[rows]
        nodes.append([0, 0.0, own, own, float(np.clip(g.sum() / (h.sum() + smooth), low, high))])
        best = (1e-6, None)
        for f in range(x.shape[1] if level < depth else 0):
            sums = [np.cumsum(np.bincount(binned[rows, f], w, minlength=len(edges[f]) + 1)) for w in (g, h)]
            (gl, hl), (gr, hr) = [s[:-1] for s in sums], [s[-1] - s[:-1] for s in sums]
            a, b = gl / (hl + smooth), gr / (hr + smooth)
            gain = gl * a + gr * b - g.sum() ** 2 / (h.sum() + smooth)
            gain[(hl < 1) | (hr < 1) | (signs[f] * (b - a) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, np.clip((a[k] + b[k]) / 2, low, high)))
        if best[1]:
            f, k, middle = best[1]
            below = binned[rows, f] <= k
            limits = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(signs[f])]
            nodes[own][:2] = f, edges[f][k]
            nodes[own][2] = grow(rows[below], level + 1, *limits[0])
            nodes[own][3] = grow(rows[~below], level + 1, *limits[1])
        else:
            total[rows] += rate * nodes[own][4]
        return own

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(x)), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes))
    return Trees(np.array(roots), feature, threshold, left, right, value * rate, depth, base)
