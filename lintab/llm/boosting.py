"""Gradient-boosted trees on a few features, with monotonic constraints.

For training on a bounded sample only. Trees are complete and flat: node i has children
2i + 1 and 2i + 2, so scoring is one array step per level for all rows at once.
"""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, BINS, RIDGE = 3, 60, 0.15, 32, 1.0


class BoostedTrees:
    """Logistic boosting; ``signs`` says per feature whether scores may only rise (1), fall (-1) or both (0)."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray, signs: list[int]):
        self.signs = signs
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)])
        inner = (1 << DEPTH) - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.threshold = np.full((TREES, inner), np.inf)  # rows at or below go left
        self.value = np.zeros((TREES, 1 << DEPTH))
        odds, w = np.zeros(len(x)), weights / weights.mean()
        for t in range(TREES):
            p = 1 / (1 + np.exp(-odds))
            self._grow(t, 0, np.arange(len(x)), binned, w * (y - p), w * p * (1 - p), -np.inf, np.inf)
            odds += self._leaves(t, x)

    def _grow(self, t: int, node: int, rows: np.ndarray, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, low: float, high: float) -> None:
        """Split a node where the loss falls most; both sides keep to the bounds from above."""
        g, h = slope[rows], curve[rows]
        if node >= len(self.feature[t]):
            self.value[t, node - len(self.feature[t])] = RATE * np.clip(g.sum() / (h.sum() + RIDGE), low, high)
            return
        best = (1e-6, None)
        for f, edges in enumerate(self.edges):
            if not len(edges):
                continue
            sums = [np.cumsum(np.bincount(binned[rows, f], v, len(edges) + 1)) for v in (g, h)]
            gl, hl = sums[0][:-1], sums[1][:-1]
            gr, hr = g.sum() - gl, h.sum() - hl
            left, right = (np.clip(a / (b + RIDGE), low, high) for a, b in ((gl, hl), (gr, hr)))
            gain = gl * left - (hl + RIDGE) * left ** 2 / 2 + gr * right - (hr + RIDGE) * right ** 2 / 2
            own = np.clip(g.sum() / (h.sum() + RIDGE), low, high)
            gain -= g.sum() * own - (h.sum() + RIDGE) * own ** 2 / 2
            gain[self.signs[f] * (right - left) < 0] = -np.inf
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (gain[k], (f, k, left[k], right[k]))
        bounds = [(low, high)] * 2
        if best[1] is None:
            left = np.ones(len(rows), bool)  # all rows go left, and the right side stays unused
        else:
            f, k, value_left, value_right = best[1]
            self.feature[t, node], self.threshold[t, node] = f, self.edges[f][k]
            left, middle = binned[rows, f] <= k, (value_left + value_right) / 2
            bounds = {1: [(low, middle), (middle, high)], -1: [(middle, high), (low, middle)], 0: bounds}[self.signs[f]]
        self._grow(t, 2 * node + 1, rows[left], binned, slope, curve, *bounds[0])
        self._grow(t, 2 * node + 2, rows[~left], binned, slope, curve, *bounds[1])

    def _leaves(self, t: int, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[t, node]] > self.threshold[t, node])
        return self.value[t, node - len(self.feature[t])]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row."""
        return sum(self._leaves(t, x) for t in range(len(self.value)))
