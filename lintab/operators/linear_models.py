"""Linear models: fitting with MLlib, scoring with column expressions.

* Logistic regression (maximum likelihood, intercept): MLlib's
  ``GeneralizedLinearRegression`` (binomial, logit) by IRLS - Newton steps,
  each one pass gathering weighted normal equations - or, with penalties or
  very wide features, ``LogisticRegression`` by L-BFGS.
* Elastic-net least squares: ``pyspark.ml.regression.LinearRegression``
  with the normal-equation solver, which gathers the (features x features)
  moments in one pass and iterates on that small summary.  Its objective
  is ``mean(r^2)/2 + l*a*sum|s_j b_j| + l*(1-a)/(2 s_y)*sum(s_j b_j)^2``.
* Linear SVM by full-batch subgradient steps: ``pyspark.mllib``
  ``SVMWithSGD`` (steps ``w <- (1 - r*eta) w + eta*mean(y x [y w.x < 1])``,
  ``eta = step/sqrt(t)``, stopping once the step is small).  Rows cross
  into Python once, to become labelled points; the steps run in the JVM
  on a cached copy.
* Linear SVM at the minimum of its objective: :mod:`lintab.operators.dual_svm`.

Fitted weights are small (one value per feature), so scoring puts them in
the plan as literals and computes margins with SQL higher-order functions;
no Python runs per row and the same expression serves batch and streaming
jobs, before and after a save and reload.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lintab.functions.columns import dense_dot, sigmoid, sparse_dot

TERMS_SCHEMA = T.StructType([T.StructField("term", T.StringType(), False),
                             T.StructField("value", T.DoubleType(), True)])


@dataclass(frozen=True)
class LinearWeights:
    """Weights, intercept and the feature names they belong to."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float = 0.0

    def margin(self, features: Column) -> Column:
        """``intercept + w . x`` for an ``array<double>`` column."""
        return dense_dot(features, self.weights) + F.lit(float(self.intercept))

    def sparse_margin(self, indices: Column, values: Column) -> Column:
        """``intercept + w . x`` for a sparse point of 0-based indices."""
        return sparse_dot(indices, values, self.weights) + F.lit(float(self.intercept))

    def terms(self, spark: SparkSession, extra: Sequence[tuple[str, float]] = (),
              with_intercept: bool = True) -> DataFrame:
        """``(term, value)`` rows: one per feature, then ``intercept`` and ``extra``."""
        rows = [(n, float(v)) for n, v in zip(self.features, self.weights)]
        if with_intercept:
            rows.append(("intercept", float(self.intercept)))
        rows.extend((n, None if v is None else float(v)) for n, v in extra)
        return spark.createDataFrame(rows, TERMS_SCHEMA)


# Rows per task of cached training data: iterative fits pay a fixed cost per task and
# pass, so small inputs run faster on few partitions; large ones keep their parallelism.
ROWS_PER_TRAINING_TASK = 250_000


@contextmanager
def training_cache(df: DataFrame):
    """Cache training rows for an iterative fit, at least ~250k rows per partition.

    The rows are first computed with the input's full parallelism; when that
    leaves partitions smaller than ~250k rows, the cached copy is coalesced
    (never shuffled) to one partition per ~250k rows.  Large inputs keep
    their partitioning, so partition size stays bounded at any scale.  The
    cache is released when the block ends.
    """
    full = df.persist(StorageLevel.MEMORY_AND_DISK)
    sized = full
    try:
        target = max(1, math.ceil(full.count() / ROWS_PER_TRAINING_TASK))
        if target < full.rdd.getNumPartitions():
            sized = full.coalesce(target).persist(StorageLevel.MEMORY_AND_DISK)
            sized.count()
            full.unpersist()
        yield sized
    finally:
        full.unpersist()
        sized.unpersist()


def _vectors(df: DataFrame, features: str, label: str) -> DataFrame:
    """``(_x vector, _y double)``; an ``array<double>`` feature column becomes a dense vector."""
    x = F.col(features)
    if isinstance(df.schema[features].dataType, T.ArrayType):
        x = array_to_vector(x)
    return df.select(x.alias("_x"), F.col(label).cast("double").alias("_y"))


# ---------------------------------------------------------------- logistic

@dataclass(frozen=True)
class LogisticFit:
    """Fitted logistic weights, passes used, the solver, and the MLlib model if one was used."""

    weights: LinearWeights
    iterations: int
    solver: str
    model: object = None


# Up to this many features the weighted normal equations are gathered in one pass.
IRLS_MAX_FEATURES = 4096


def fit_logistic(df: DataFrame, feature_names: Sequence[str], features: str = "features",
                 label: str = "label", max_iter: int = 100, tol: float = 1e-6,
                 reg_param: float = 0.0, elastic_net: float = 0.0,
                 solver: str = "auto") -> LogisticFit:
    """Fit binomial logistic regression with an intercept.

    ``solver="irls"`` (the ``auto`` choice for an unpenalised fit of named
    features) is MLlib's ``GeneralizedLinearRegression`` with a binomial
    family and logit link: Newton steps by iteratively reweighted least
    squares, each one pass that gathers the weighted normal equations, so
    it converges to the maximum-likelihood weights in a handful of passes.
    ``"lbfgs"`` is MLlib's ``LogisticRegression`` (penalties, very wide or
    sparse features): one pass per L-BFGS iteration.  Weights are in the
    units of the unscaled features.
    """
    if solver == "auto":
        narrow = 0 < len(feature_names) <= IRLS_MAX_FEATURES
        solver = "irls" if narrow and reg_param == 0.0 else "lbfgs"
    if solver not in ("irls", "lbfgs"):
        raise ValueError(f"unknown solver {solver!r}; use 'auto', 'irls' or 'lbfgs'")
    if solver == "irls":
        est = GeneralizedLinearRegression(featuresCol="_x", labelCol="_y", family="binomial",
                                          link="logit", maxIter=max_iter, tol=tol,
                                          regParam=0.0, fitIntercept=True)
    else:
        est = LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=max_iter, tol=tol,
                                 regParam=reg_param, elasticNetParam=elastic_net,
                                 family="binomial", fitIntercept=True, standardization=True)
    with training_cache(_vectors(df, features, label)) as rows:
        model = est.fit(rows)
    names = tuple(feature_names) or tuple(str(i + 1) for i in range(model.numFeatures))
    weights = LinearWeights(names, tuple(model.coefficients.toArray().tolist()),
                            float(model.intercept))
    iterations = (model.summary.numIterations if solver == "irls"
                  else model.summary.totalIterations)
    return LogisticFit(weights, int(iterations), solver, model)


def logistic_scores(df: DataFrame, weights: LinearWeights, features: str = "features",
                    threshold: float = 0.5) -> DataFrame:
    """Append margin, probability of label 1 and prediction (1.0 when probability > threshold)."""
    margin = weights.margin(F.col(features))
    prob = sigmoid(F.col("margin"))
    return (df.withColumn("margin", margin)
              .withColumn("probability", prob)
              .withColumn("prediction",
                          F.when(F.col("probability") > F.lit(threshold), 1.0).otherwise(0.0)))


def standard_errors(df: DataFrame, weights: LinearWeights, features: str = "features") -> list[float | None]:
    """Standard errors of fitted logistic weights, then of the intercept.

    One pass adds up the information matrix: the sum of p(1-p)xx' over the rows, x including
    the constant 1. The errors are the roots of the diagonal of its inverse. A feature
    without variation has none.
    """
    p = sigmoid(weights.margin(F.col(features)))
    x = [F.element_at(features, i + 1) for i in range(len(weights.weights))] + [F.lit(1.0)]
    cells = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = df.select(features, (p * (1 - p)).alias("_w")).agg(*[F.sum(F.col("_w") * x[i] * x[j]) for i, j in cells]).first()
    information = np.zeros((len(x), len(x)))
    for (i, j), value in zip(cells, sums):
        information[i, j] = information[j, i] = value
    diagonal, constant = np.diag(information), information[-1]
    varied = [i for i in range(len(x) - 1) if diagonal[i] * diagonal[-1] - constant[i] ** 2 > 1e-12 * diagonal[i] * diagonal[-1]]
    used = [*varied, len(x) - 1]
    found = np.sqrt(np.diag(np.linalg.inv(information[np.ix_(used, used)])))
    return [float(found[used.index(i)]) if i in used else None for i in range(len(x))]


# ---------------------------------------------------------------- elastic net

@dataclass(frozen=True)
class RegressionFit:
    """Fitted elastic-net model plus its training history."""

    model: object
    weights: LinearWeights
    total_iterations: int
    objective_history: tuple[float, ...]


def fit_elastic_net(df: DataFrame, feature_names: Sequence[str], features: str = "features",
                    label: str = "label", max_iter: int = 200, reg_param: float = 0.05,
                    elastic_net: float = 0.99, tol: float = 1e-6,
                    solver: str = "normal") -> RegressionFit:
    """Fit L1/L2-penalised least squares with an unpenalised intercept."""
    est = LinearRegression(featuresCol="_x", labelCol="_y", maxIter=max_iter, regParam=reg_param,
                           elasticNetParam=elastic_net, tol=tol, solver=solver,
                           fitIntercept=True, standardization=True)
    with training_cache(_vectors(df, features, label)) as rows:
        model = est.fit(rows)
    summary = model.summary
    return RegressionFit(
        model=model,
        weights=LinearWeights(tuple(feature_names), tuple(model.coefficients.toArray().tolist()),
                              float(model.intercept)),
        total_iterations=int(summary.totalIterations),
        objective_history=tuple(float(x) for x in summary.objectiveHistory))


def exact_elastic_net(df: DataFrame, feature_names: Sequence[str], features: str = "features",
                      label: str = "label", reg_param: float = 0.05,
                      elastic_net: float = 0.99) -> LinearWeights:
    """The exact minimum of the objective that :func:`fit_elastic_net` approaches.

    One pass gathers means, deviations and correlations; the rest works on that small
    matrix. Features without variation get weight 0. Raises an error if the result does
    not meet the optimality conditions.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    rows = VectorAssembler(inputCols=["_x", "_y"], outputCol="_all").transform(_vectors(df, features, label))
    with training_cache(rows.select("_all")) as cached:
        stats = cached.select(Summarizer.metrics("mean", "std", "count").summary(F.col("_all")).alias("s")).first()["s"]
        corr = Correlation.corr(cached, "_all").first()[0].toArray()
    n = stats["count"]
    deviations = stats["std"].toArray() * math.sqrt((n - 1) / n)  # of the population, not of a sample
    return elastic_net_of_moments(feature_names, stats["mean"].toArray(), deviations, corr, reg_param, elastic_net)


def elastic_net_of_moments(feature_names: Sequence[str], mean: np.ndarray, std: np.ndarray, corr: np.ndarray,
                           reg_param: float, elastic_net: float) -> LinearWeights:
    """The exact elastic net of rows known by their moments, the label being the last column."""
    varied = np.flatnonzero(std[:-1] > 0)
    weights = np.zeros(len(std) - 1)
    if std[-1] > 0 and len(varied):
        scaled = _lasso(corr[np.ix_(varied, varied)] + (1 - elastic_net) * reg_param / std[-1] * np.eye(len(varied)),
                        corr[varied, -1], elastic_net * reg_param / std[-1])
        weights[varied] = scaled * std[-1] / std[varied]
    return LinearWeights(tuple(feature_names), tuple(weights.tolist()), float(mean[-1] - mean[:-1] @ weights))


def _lasso(gram: np.ndarray, target: np.ndarray, penalty: float, tol: float = 1e-9) -> np.ndarray:
    """Minimise ``w.gram.w / 2 - target.w + penalty * |w|``.

    Coordinate steps find which weights are not 0 and their signs; with those known, a
    linear system gives the values.
    """
    w = np.zeros(len(target))
    for _ in range(1000):
        for _ in range(100):
            for j in range(len(w)):
                pull = target[j] - gram[j] @ w + gram[j, j] * w[j]
                w[j] = np.sign(pull) * max(abs(pull) - penalty, 0.0) / gram[j, j]
        used, exact = np.flatnonzero(w), np.zeros(len(w))
        if len(used):
            exact[used] = np.linalg.solve(gram[np.ix_(used, used)], target[used] - penalty * np.sign(w[used]))
        slope = target - gram @ exact
        if (np.sign(exact) == np.sign(w)).all() and (np.abs(slope) <= penalty + tol).all():
            return exact
    raise ArithmeticError("the elastic net did not reach its minimum")


def regression_weights(model, feature_names: Sequence[str]) -> LinearWeights:
    return LinearWeights(tuple(feature_names), tuple(model.coefficients.toArray().tolist()),
                         float(model.intercept))


def history_table(spark: SparkSession, fit: RegressionFit) -> DataFrame:
    """``(iteration, objective, total_iterations)``: the objective after each iteration.

    Iteration 0 is the starting point, so there are total_iterations + 1 rows.
    """
    rows = [(i, float(v), fit.total_iterations) for i, v in enumerate(fit.objective_history)]
    schema = T.StructType([T.StructField("iteration", T.IntegerType(), False),
                           T.StructField("objective", T.DoubleType(), False),
                           T.StructField("total_iterations", T.IntegerType(), False)])
    return spark.createDataFrame(rows, schema)


def regression_scores(df: DataFrame, weights: LinearWeights, features: str = "features",
                      label: str | None = "label") -> DataFrame:
    """Append prediction and, when a label is given, residual = label - prediction."""
    out = df.withColumn("prediction", weights.margin(F.col(features)))
    if label is not None:
        out = out.withColumn("residual", F.col(label).cast("double") - F.col("prediction"))
    return out


# ---------------------------------------------------------------- SVM

def _labelled_points(df: DataFrame, label: str, features: str | None,
                     indices: str | None, values: str | None, num_features: int | None):
    """RDD of MLlib labelled points: the one place rows enter Python."""
    from pyspark.mllib.linalg import DenseVector, SparseVector
    from pyspark.mllib.regression import LabeledPoint

    if features is not None:
        return (df.select(F.col(label).cast("double").alias("y"), F.col(features).alias("x"))
                .rdd.map(lambda r: LabeledPoint(r.y, DenseVector(r.x))))
    width = int(num_features)
    return (df.select(F.col(label).cast("double").alias("y"), F.col(indices).alias("i"),
                      F.col(values).alias("v"))
            .rdd.map(lambda r: LabeledPoint(r.y, SparseVector(width, r.i, r.v))))


def fit_svm_sgd(df: DataFrame, label: str = "label", features: str | None = "features",
                indices: str | None = None, values: str | None = None,
                num_features: int | None = None, iterations: int = 100, step: float = 1.0,
                reg_param: float = 0.01, convergence_tol: float = 0.001):
    """Train ``SVMWithSGD`` with a full batch, no intercept, labels 0/1.

    Give either a dense ``features`` array column, or sparse ``indices``
    (0-based), ``values`` and ``num_features``.
    """
    from pyspark.mllib.classification import SVMWithSGD

    with training_cache(df) as rows:
        points = _labelled_points(rows, label, features if indices is None else None,
                                  indices, values, num_features)
        model = SVMWithSGD.train(points, iterations=iterations, step=step, regParam=reg_param,
                                 miniBatchFraction=1.0, regType="l2", intercept=False,
                                 validateData=True, convergenceTol=convergence_tol)
    model.clearThreshold()
    return model


def svm_weights(model, feature_names: Sequence[str] | None = None) -> LinearWeights:
    w = tuple(float(x) for x in model.weights.toArray())
    names = tuple(feature_names) if feature_names is not None else tuple(
        str(i + 1) for i in range(len(w)))
    return LinearWeights(names, w, float(model.intercept))


def hinge_objective(df: DataFrame, margin: Column, label: str, weights: Sequence[float],
                    reg_param: float = 0.01) -> float:
    """``reg_param/2 * |w|^2 + mean(max(0, 1 - y * margin))`` with ``y = 2*label - 1``."""
    y = F.col(label).cast("double") * 2.0 - 1.0
    mean_hinge = df.agg(F.avg(F.greatest(F.lit(0.0), F.lit(1.0) - y * margin))).first()[0]
    return reg_param / 2.0 * sum(w * w for w in weights) + float(mean_hinge or 0.0)
