"""Turning a few per-document signals into a score with a fixed decision point."""

from __future__ import annotations

import numpy as np


class Calibration:
    """A weighted logistic model whose best cut lies at a chosen score.

    The fit minimises weighted log loss with a small ridge penalty. The scores are then
    shifted on the log-odds scale so that the cut with the best weighted F1 of the rarer
    label falls on ``decision``.
    """

    def __init__(self, signals: np.ndarray, labels: np.ndarray, weights: np.ndarray, decision: float):
        self.mean, self.scale = signals.mean(0), signals.std(0) + 1e-9
        x = np.column_stack([np.ones(len(signals)), (signals - self.mean) / self.scale])
        w = weights / weights.sum()
        self.beta = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.beta, -30, 30)))
            slope = x.T @ (w * (p - labels)) + 1e-4 * self.beta
            curve = (x * (w * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
            step = np.linalg.solve(curve, slope)
            self.beta -= step * min(1, 2 / (np.abs(step).max() + 1e-9))
        self.shift = np.log(decision / (1 - decision)) - best_cut(x @ self.beta, labels, weights)

    def score(self, signals: np.ndarray) -> np.ndarray:
        odds = ((signals - self.mean) / self.scale) @ self.beta[1:] + self.beta[0] + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def best_cut(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut between values that gives the rarer label the best weighted F1."""
    rare = int((weights * labels).sum() * 2 <= weights.sum())
    sign = 1 if rare else -1
    order = np.argsort(-sign * values, kind="stable")
    v, hit, w = values[order], labels[order] == rare, weights[order]
    found, taken = np.cumsum(w * hit), np.cumsum(w)
    f1 = 2 * found / (taken + (w * hit).sum())
    ends = np.append(v[1:] != v[:-1], True)  # equal values fall on one side
    k = int(np.argmax(np.where(ends, f1, -1)))
    return float((v[k] + v[min(k + 1, len(v) - 1)]) / 2)
