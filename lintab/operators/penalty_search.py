"""Choosing the penalty of an elastic net by cross-validation, from moments per fold.

A least-squares fit needs only the number of rows, the means and the covariances. One pass
gathers them for every fold; the moments of a training set are those of its folds merged,
so each penalty and fold is solved without reading the rows again. A second pass adds up
the errors of all penalties, every row predicted by the model that has not seen it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintab.operators.linear_models import LinearWeights, elastic_net_of_moments


@dataclass(frozen=True)
class Moments:
    """Number of rows, means and population covariances of some columns."""

    count: int
    mean: np.ndarray
    cov: np.ndarray

    def merged(self, other: Moments) -> Moments:
        """The moments of both sets of rows together."""
        n = self.count + other.count
        apart = other.mean - self.mean
        cov = (self.count * self.cov + other.count * other.cov + self.count * other.count / n * np.outer(apart, apart)) / n
        return Moments(n, self.mean + apart * (other.count / n), cov)

    def elastic_net(self, feature_names: Sequence[str], reg_param: float, elastic_net: float) -> LinearWeights:
        """The exact elastic net of the last column on the others."""
        std = np.sqrt(np.diag(self.cov))
        scale = np.where(std > 0, std, 1.0)
        return elastic_net_of_moments(feature_names, self.mean, std, self.cov / np.outer(scale, scale), reg_param, elastic_net)


@dataclass(frozen=True)
class PenaltySearch:
    """Cross-validated error per penalty, the best penalty, and its model fitted on all rows."""

    errors: dict[float, float]
    best: float
    weights: LinearWeights


def moments_by(df: DataFrame, group: str, features: str, size: int, label: str) -> dict[int, Moments]:
    """Moments of the ``size`` features and the label, per value of ``group``, in one pass."""
    columns = [F.element_at(features, i + 1) for i in range(size)] + [F.col(label)]
    pairs = [(i, j) for i in range(size + 1) for j in range(i + 1)]
    rows = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in columns]).alias("mean"),
                                 F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("cov"))
    out = {}
    for row in rows.collect():
        cov = np.zeros((size + 1, size + 1))
        for (i, j), value in zip(pairs, row["cov"]):
            cov[i, j] = cov[j, i] = value
        out[row[group]] = Moments(row["n"], np.array(row["mean"]), cov)
    return out


def search_penalty(df: DataFrame, feature_names: Sequence[str], penalties: Sequence[float], fold: str = "fold",
                   features: str = "features", label: str = "label", elastic_net: float = 0.99) -> PenaltySearch:
    """Cross-validate each penalty over the values of ``fold`` and fit the best on all rows.

    ``features`` is an array of doubles. ``df`` is read twice, so it should be stored. Ties
    go to the penalty named first. Raises ValueError if the rows are all in one fold.
    """
    folds = moments_by(df, fold, features, len(feature_names), label)
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    penalties = list(penalties)
    models = {(k, p): reduce(Moments.merged, [m for other, m in folds.items() if other != k]).elastic_net(
        feature_names, p, elastic_net) for k in folds for p in penalties}

    def squared_error(penalty: float):
        prediction = F.lit(None).cast("double")
        for k in folds:
            prediction = F.when(F.col(fold) == k, models[k, penalty].margin(F.col(features))).otherwise(prediction)
        return F.avg((F.col(label) - prediction) ** 2)

    errors = df.agg(*[squared_error(p) for p in penalties]).first()
    errors = {p: float(e) ** 0.5 for p, e in zip(penalties, errors)}
    best = min(penalties, key=errors.get)
    return PenaltySearch(errors, best, reduce(Moments.merged, folds.values()).elastic_net(feature_names, best, elastic_net))
