"""A small R-tree over points of counts, searched by how much two points can overlap."""

from __future__ import annotations

import numpy as np

LEAF = 16


class RTree:
    """Points packed into leaves and boxes by sorting on their most spread coordinates."""

    def __init__(self, points: np.ndarray):
        self.points, self.totals = points, points.sum(1)
        order = np.arange(len(points))
        if len(points) > LEAF:
            widest = np.argsort(-points.var(0), kind="stable")[:4]
            order = np.lexsort([*(points[:, c] for c in widest), self.totals])
        self.leaves = [order[i:i + LEAF] for i in range(0, len(order), LEAF)]
        self.levels = [np.array([points[leaf].max(0) for leaf in self.leaves]).reshape(len(self.leaves), -1)]
        while len(self.levels[-1]) > LEAF:
            below = self.levels[-1]
            self.levels.append(np.array([below[i:i + LEAF].max(0) for i in range(0, len(below), LEAF)]))

    def overlapping(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Points whose sum of smaller coordinates allows a Jaccard similarity of ``percent``."""
        size = query.sum()
        nodes = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            # A partner shares at least percent / 100 of the query with it.
            room = np.minimum(self.levels[depth][nodes], query).sum(1)
            nodes = nodes[100 * room >= percent * size]
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1])]
        if not len(nodes):
            return np.empty(0, np.int64)
        near = np.concatenate([self.leaves[i] for i in nodes])
        shared = np.minimum(self.points[near], query).sum(1)
        return near[(100 + percent) * shared >= percent * (size + self.totals[near])]
