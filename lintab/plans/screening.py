"""Screening-instrument evaluation: calls against confirmed outcomes, per instrument.

Instruments are grouped by their name as exact text; one instrument holds
most rows, so every report here is an aggregation with map-side partial
combine (or the sliced exact ranking), never one task per instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintab.operators import metrics
from lintab.operators.dictionary import label_index
from lintab.operators.tables import count_rows, equal, filter_chained, not_equal

GROUP = "screener"


def correct_rows(scores: DataFrame) -> DataFrame:
    """Rows whose call equals the confirmed outcome (both present)."""
    return scores.where(equal("predicted", "outcome"))


def wrong_rows(scores: DataFrame) -> DataFrame:
    """Rows whose call differs from the confirmed outcome (both present)."""
    return scores.where(not_equal("predicted", "outcome"))


def false_positive_rows(scores: DataFrame) -> DataFrame:
    """Rows called positive whose confirmed outcome disagrees."""
    return filter_chained(scores, "predicted", 1.0, not_equal("predicted", "outcome"))


def correct_wrong_counts(scores: DataFrame) -> DataFrame:
    """One row: all rows, correct calls and wrong calls, in one scan."""
    return count_rows(scores, {"correct": equal("predicted", "outcome"),
                               "wrong": not_equal("predicted", "outcome")})


def confusion_by_instrument(scores: DataFrame) -> DataFrame:
    """total, labelled, tn, fp, fn, tp, correct, wrong per instrument."""
    return metrics.confusion_counts(scores, "outcome", "predicted", [GROUP]).select(
        GROUP, *metrics.CONFUSION_COLUMNS)


def accuracy_by_instrument(scores: DataFrame) -> DataFrame:
    """Shares of correct and wrong calls among all rows of each instrument."""
    counts = metrics.with_ratios(metrics.confusion_counts(scores, "outcome", "predicted", [GROUP]))
    return counts.select(GROUP, "total", "correct", "wrong", "ratio_correct", "ratio_wrong")


def auc_by_instrument(scores: DataFrame) -> DataFrame:
    """Exact ROC area of raw scores per instrument."""
    return metrics.auc_exact(scores, "score", "outcome", [GROUP])


def best_cutoff_by_instrument(scores: DataFrame) -> DataFrame:
    """The score cut-off of each instrument with the best sensitivity and specificity."""
    return metrics.best_cutoff(scores, "score", "outcome", [GROUP])


def accuracy_by_gender(scores: DataFrame, responses: DataFrame) -> DataFrame:
    """Confusion cells, sensitivity and specificity per instrument and respondent's gender.

    Case and surrounding spaces of the gender don't matter. Scores whose response is missing
    or has no answer form a group of their own, with gender NULL, so the totals over gender
    are those of :func:`confusion_by_instrument`.
    """
    gender = responses.groupBy("response_id").agg(F.max(F.lower(F.trim("gender"))).alias("gender"))
    counts = metrics.confusion_counts(scores.join(gender, "response_id", "left"), "outcome", "predicted", [GROUP, "gender"])
    return counts.select(GROUP, "gender", "total", "tn", "fp", "fn", "tp",
                         F.try_divide("tp", F.col("tp") + F.col("fn")).alias("sensitivity"),
                         F.try_divide("tn", F.col("tn") + F.col("fp")).alias("specificity"))


def binned_auc_by_instrument(scores: DataFrame, max_thresholds: int = 1000) -> DataFrame:
    """ROC area per instrument from at most ``max_thresholds`` thresholds."""
    return metrics.auc_binned(scores, "score", "outcome", [GROUP], max_thresholds)


def outcome_label(scores: DataFrame) -> DataFrame:
    """The outcome re-coded by frequency: the majority outcome becomes label 0.0."""
    return label_index(scores, "outcome", "label").select("screen_id", "outcome", "label")
