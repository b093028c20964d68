"""Confusion counts, ratios, ROC areas and regression metrics on small invented tables."""

import math

from pyspark.sql import functions as F

from lintab.operators import metrics
from lintab.operators.tables import count_rows, equal, not_equal

PAIRS = [(0.0, 0.0)] * 4 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 3


def test_confusion_cells_and_ratios(spark):
    df = spark.createDataFrame(PAIRS, "label double, prediction double")
    r = metrics.classification_report(df).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (4, 1, 2, 3)
    assert math.isclose(r.ratio_correct, 0.7) and math.isclose(r.ratio_wrong, 0.3)


def test_null_label_counts_in_total_only(spark):
    df = spark.createDataFrame(PAIRS + [(None, 1.0)], "label double, prediction double")
    r = count_rows(df, {"correct": equal("label", "prediction"),
                        "wrong": not_equal("label", "prediction")}).first()
    assert (r.total, r.correct, r.wrong) == (11, 7, 3)


def test_empty_cells_are_zero(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    r = metrics.classification_report(df).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (0, 0, 0, 2)


def test_auc_ties_count_half(spark):
    rows = [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (-0.2, 0.0), (-1.0, 1.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    r = metrics.auc_exact(df, "score", "label").first()
    assert (r.positives, r.negatives) == (3, 2)
    assert math.isclose(r.auc, 3.5 / 6)


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_grouped_matches_brute_force_and_negation(spark):
    import random
    rnd = random.Random(5)
    rows = [("g%d" % (i % 3), float(rnd.randint(0, 20)), float(rnd.random() < 0.4))
            for i in range(600)]
    # odd rows: NULL and NaN scores, a label outside 0/1, and a group with no positives
    rows += [("g0", None, 1.0), ("g1", float("nan"), 0.0), ("g2", 3.0, 2.0), ("solo", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r.g: r for r in metrics.auc_exact(df, "score", "label", ["g"]).collect()}
    for g in ("g0", "g1", "g2"):
        clean = [(s, y) for gg, s, y in rows
                 if gg == g and s is not None and not math.isnan(s) and y in (0.0, 1.0)]
        assert math.isclose(got[g].auc, _brute_auc(clean), rel_tol=1e-12)
    assert got["solo"].auc is None and got["solo"].negatives == 1
    neg = {r.g: r.auc for r in metrics.auc_exact(df.withColumn("score", -F.col("score")),
                                                   "score", "label", ["g"]).collect()}
    for g in ("g0", "g1", "g2"):
        assert math.isclose(neg[g], 1 - got[g].auc, rel_tol=1e-12)


def test_binned_auc_close_to_exact(spark):
    df = spark.range(0, 20000).select(
        F.lit("a").alias("g"), (F.rand(3) + F.col("id") % 2 * 0.3).alias("score"),
        (F.col("id") % 2).cast("double").alias("label"))
    exact = metrics.auc_exact(df, "score", "label", ["g"]).first().auc
    binned = metrics.auc_binned(df, "score", "label", ["g"]).first().auc
    assert abs(exact - binned) <= 0.005


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "label double, prediction double")
    r = metrics.regression_metrics(df).first()
    assert math.isclose(r.rmse, math.sqrt(0.5 / 3))
    assert math.isclose(r.r2, 1 - 0.5 / 2.0)
    same = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    assert metrics.regression_metrics(same).first().r2 is None


def test_binned_auc_is_exact_for_small_groups(spark):
    rows = [("tiny", float(i % 7), float(i % 3 == 0)) for i in range(60)]
    rows += [("big", float(i % 1500), float(i % 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    exact = {r.g: r.auc for r in metrics.auc_exact(df, "score", "label", ["g"]).collect()}
    binned = {r.g: r for r in metrics.auc_binned(df, "score", "label", ["g"]).collect()}
    assert binned["tiny"].auc == exact["tiny"]
    assert abs(binned["big"].auc - exact["big"]) <= 0.005
    assert (binned["big"].positives, binned["big"].negatives) == (1500, 1500)
