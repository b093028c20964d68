"""Model fits against closed forms, an independent solver, and save/reload identity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintab.operators.linear_models import (fit_elastic_net, fit_logistic, fit_svm_sgd,
                                            logistic_scores, regression_scores, svm_weights)
from lintab.operators.metrics import classification_report, regression_metrics
from lintab.sources.model_store import load_model, save_model


def test_logistic_closed_form(spark):
    rows = [([0.0], 0.0)] * 3 + [([0.0], 1.0)] + [([1.0], 0.0)] + [([1.0], 1.0)] * 3
    df = spark.createDataFrame(rows, "features array<double>, label double")
    for solver in ("irls", "lbfgs"):
        w = fit_logistic(df, ["x"], tol=1e-12, max_iter=500, solver=solver).weights
        assert math.isclose(w.intercept, -math.log(3), abs_tol=1e-6)
        assert math.isclose(w.weights[0], 2 * math.log(3), abs_tol=1e-6)
    assert math.isclose(w.intercept, -math.log(3), abs_tol=1e-6)
    assert math.isclose(w.weights[0], 2 * math.log(3), abs_tol=1e-6)
    acc = classification_report(logistic_scores(df, w)).first().ratio_correct
    assert math.isclose(acc, 0.75)


def test_logistic_matches_newton_on_survey(spark, sf001):
    from lintab.jobs import survey
    rows = survey._rows(spark, sf001)
    data = rows.select("features", "label").collect()
    X = np.array([r.features for r in data])
    y = np.array([r.label for r in data])
    A = np.c_[X, np.ones(len(X))]
    w = np.zeros(A.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-A @ w))
        w += np.linalg.solve((A * (p * (1 - p))[:, None]).T @ A, A.T @ (y - p))
    for solver in ("irls", "lbfgs"):
        got = fit_logistic(rows, list("abcdefghi"), tol=1e-10, max_iter=1000,
                           solver=solver).weights
        assert np.allclose(got.weights, w[:-1], rtol=1e-3, atol=1e-4)
        assert math.isclose(got.intercept, w[-1], rel_tol=1e-3)


def test_elastic_net_fixture(spark):
    rows = [([float(x)], 2.0 * x) for x in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    fit = fit_elastic_net(df, ["x"], tol=1e-12)
    assert math.isclose(fit.weights.weights[0], 1.9553, abs_tol=1e-4)
    assert math.isclose(fit.weights.intercept, 0.1118, abs_tol=1e-4)
    m = regression_metrics(regression_scores(df, fit.weights)).first()
    assert math.isclose(m.rmse, 0.0500, abs_tol=1e-4)
    assert math.isclose(m.r2, 0.9995, abs_tol=1e-4)
    assert len(fit.objective_history) == fit.total_iterations + 1


def test_svm_one_step(spark):
    df = spark.createDataFrame([(1.0, [2.0, 0.0]), (0.0, [0.0, 1.0])],
                               "label double, features array<double>")
    w = svm_weights(fit_svm_sgd(df, "label", "features", iterations=1))
    assert np.allclose(w.weights, [1.0, -0.5])
    margins = [r.m for r in df.select(w.margin(F.col("features")).alias("m")).collect()]
    assert np.allclose(margins, [2.0, -0.5])


def test_saved_models_score_identically(spark, scratch):
    rows = [([float(i % 7), float(i % 3)], float(i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    w = fit_logistic(df, ["a", "b"]).weights
    save_model(spark, f"{scratch}/lr", "logistic", w, label="label")
    again = load_model(spark, f"{scratch}/lr").weights
    before = logistic_scores(df, w).select("probability").collect()
    after = logistic_scores(df, again).select("probability").collect()
    assert before == after

    svm = fit_svm_sgd(df, "label", "features", iterations=5)
    save_model(spark, f"{scratch}/svm", "svm", svm_weights(svm, ["a", "b"]), svm)
    loaded = load_model(spark, f"{scratch}/svm")
    assert loaded.weights.weights == svm_weights(svm).weights
    assert loaded.model.threshold is None and loaded.model.predict([1.0, 2.0]) == svm.predict([1.0, 2.0])
    other = fit_svm_sgd(df, "label", "features", iterations=1)
    save_model(spark, f"{scratch}/svm", "svm", svm_weights(other, ["a", "b"]), other, overwrite=True)
    assert load_model(spark, f"{scratch}/svm").weights == svm_weights(other, ["a", "b"]) != loaded.weights

    fit = fit_elastic_net(df, ["a", "b"])
    save_model(spark, f"{scratch}/enet", "linear", fit.weights, fit.model, "label")
    assert load_model(spark, f"{scratch}/enet").weights == fit.weights


def test_unknown_solver_is_refused(spark):
    df = spark.createDataFrame([([1.0], 1.0)], "features array<double>, label double")
    with pytest.raises(ValueError):
        fit_logistic(df, ["a"], solver="none")


def test_exact_elastic_net_meets_the_optimality_conditions(spark):
    from lintab.operators.linear_models import exact_elastic_net
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 5)) * [1, 10, 100, 1, 1]
    x[:, 3] = x[:, 0] + 0.01 * x[:, 3]  # nearly the same feature twice
    x[:, 4] = 2.0  # without variation
    y = x[:, 0] + 0.05 * x[:, 1] + rng.normal(size=400)
    df = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    found = exact_elastic_net(df, list("abcde"), reg_param=0.1, elastic_net=0.9)
    w, sx, sy = np.array(found.weights), x.std(0), y.std()
    rest = y - x @ w - found.intercept
    slope = x[:, :4].T @ (rest - rest.mean()) / 400 / sx[:4] - 0.1 * 0.1 / sy * (w * sx)[:4]
    assert abs(rest.mean()) < 1e-9 and w[4] == 0
    assert (np.abs(slope) <= 0.09 + 1e-7).all()
    used = np.flatnonzero(w)
    assert len(used) and np.allclose(slope[used], 0.09 * np.sign(w[used]), atol=1e-7)
