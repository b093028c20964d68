"""Screening jobs over a folder of raw tables: each is ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintab.plans import screening as plan
from lintab.sources.raw_tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "screening_scores", spread_out=False)


def correct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose instrument call equals the confirmed outcome."""
    return plan.correct_rows(_scores(spark, tables_dir))


def wrong_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose instrument call differs from the confirmed outcome."""
    return plan.wrong_rows(_scores(spark, tables_dir))


def false_positive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows called positive whose outcome disagrees."""
    return plan.false_positive_rows(_scores(spark, tables_dir))


def correct_wrong_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows, correct and wrong calls over the whole table."""
    return plan.correct_wrong_counts(_scores(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells per instrument."""
    return plan.confusion_by_instrument(_scores(spark, tables_dir))


def accuracy_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct and wrong shares per instrument."""
    return plan.accuracy_by_instrument(_scores(spark, tables_dir))


def auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per instrument."""
    return plan.auc_by_instrument(_scores(spark, tables_dir))


def auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area per instrument from at most 1,000 thresholds."""
    return plan.binned_auc_by_instrument(_scores(spark, tables_dir))


def best_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score cut-off with the best balance of sensitivity and specificity per instrument."""
    return plan.best_cutoff_by_instrument(_scores(spark, tables_dir))


def accuracy_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells and ratios per instrument and gender of the respondent."""
    return plan.accuracy_by_gender(_scores(spark, tables_dir), read_table(spark, tables_dir, "survey_responses", spread_out=False))


def outcome_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome re-coded by frequency into a label."""
    return plan.outcome_label(_scores(spark, tables_dir))


# ------------------------------------------------------------------ expected results

CORRECT_ROWS_SQL = """
SELECT * FROM screening_scores
WHERE predicted IS NOT NULL AND outcome IS NOT NULL AND predicted = outcome
"""

WRONG_ROWS_SQL = """
SELECT * FROM screening_scores
WHERE predicted IS NOT NULL AND outcome IS NOT NULL AND NOT (predicted = outcome)
"""

FALSE_POSITIVE_ROWS_SQL = """
SELECT * FROM screening_scores
WHERE predicted = 1.0 AND outcome IS NOT NULL AND NOT (outcome = predicted)
"""

CORRECT_WRONG_COUNTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE predicted IS NOT NULL AND outcome IS NOT NULL
                        AND predicted = outcome) AS correct,
       count(*) FILTER (WHERE predicted IS NOT NULL AND outcome IS NOT NULL
                        AND NOT (predicted = outcome)) AS wrong
FROM screening_scores
"""

_LABELLED = ("predicted IS NOT NULL AND outcome IS NOT NULL "
             "AND NOT isnan(predicted) AND NOT isnan(outcome)")

CONFUSION_COUNTS_SQL = f"""
SELECT screener,
       count(*) AS total,
       count(*) FILTER (WHERE {_LABELLED}) AS labelled,
       count(*) FILTER (WHERE {_LABELLED} AND outcome = 0 AND predicted = 0) AS tn,
       count(*) FILTER (WHERE {_LABELLED} AND outcome = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE {_LABELLED} AND outcome = 1 AND predicted = 0) AS fn,
       count(*) FILTER (WHERE {_LABELLED} AND outcome = 1 AND predicted = 1) AS tp,
       count(*) FILTER (WHERE {_LABELLED} AND outcome = predicted) AS correct,
       count(*) FILTER (WHERE {_LABELLED} AND outcome <> predicted) AS wrong
FROM screening_scores
GROUP BY screener
"""

ACCURACY_RATIOS_SQL = f"""
SELECT screener, total, correct, wrong,
       CASE WHEN total > 0 THEN correct / total END AS ratio_correct,
       CASE WHEN total > 0 THEN wrong / total END AS ratio_wrong
FROM ({CONFUSION_COUNTS_SQL})
"""

# Rank-sum form of the exact area: average ranks give ties one half.
AUC_EXACT_SQL = """
WITH counted AS (
  SELECT screener, score, outcome FROM screening_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND outcome IN (0.0, 1.0)
), ranked AS (
  SELECT screener, outcome,
         rank() OVER (PARTITION BY screener ORDER BY score)
           + (count(*) OVER (PARTITION BY screener, score) - 1) / 2.0 AS r
  FROM counted
), per AS (
  SELECT screener,
         count(*) FILTER (WHERE outcome = 1.0) AS positives,
         count(*) FILTER (WHERE outcome = 0.0) AS negatives,
         sum(r) FILTER (WHERE outcome = 1.0) AS rank_sum
  FROM ranked GROUP BY screener
)
SELECT g.screener,
       COALESCE(p.positives, 0) AS positives,
       COALESCE(p.negatives, 0) AS negatives,
       CASE WHEN p.positives > 0 AND p.negatives > 0
            THEN (p.rank_sum - p.positives * (p.positives + 1) / 2.0)
                 / (p.positives * p.negatives) END AS auc
FROM (SELECT DISTINCT screener FROM screening_scores) g
LEFT JOIN per p ON g.screener = p.screener
"""

ACCURACY_BY_GENDER_SQL = """
WITH c AS (
  SELECT s.screener, lower(trim(r.gender)) AS gender, count(*) AS total,
         count(*) FILTER (WHERE outcome = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE outcome = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE outcome = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE outcome = 1 AND predicted = 1) AS tp
  FROM screening_scores s LEFT JOIN survey_responses r ON s.response_id = r.response_id
  GROUP BY 1, 2
)
SELECT *, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity FROM c
"""

BEST_CUTOFF_SQL = """
WITH counted AS (
  SELECT screener, score + 0.0 AS score, outcome FROM screening_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND outcome IN (0.0, 1.0)
), totals AS (
  SELECT screener, count(*) FILTER (WHERE outcome = 1.0) AS p, count(*) FILTER (WHERE outcome = 0.0) AS n
  FROM counted GROUP BY screener
), points AS (
  SELECT screener, score, count(*) FILTER (WHERE outcome = 1.0) AS p1, count(*) FILTER (WHERE outcome = 0.0) AS n1
  FROM counted GROUP BY screener, score
), cut AS (
  SELECT screener, score AS cutoff,
         CAST(sum(n1) OVER below - n1 AS HUGEINT) AS tn, CAST(sum(p1) OVER below - p1 AS HUGEINT) AS fn
  FROM points WINDOW below AS (PARTITION BY screener ORDER BY score)
), ranked AS (
  SELECT c.*, t.p, t.n, row_number() OVER (PARTITION BY c.screener ORDER BY tn * t.p - fn * t.n DESC, cutoff) AS place
  FROM cut c JOIN totals t ON c.screener IS NOT DISTINCT FROM t.screener
  WHERE t.p > 0 AND t.n > 0
)
SELECT g.screener, cutoff, CAST(tn AS BIGINT) AS tn, CAST(n - tn AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(p - fn AS BIGINT) AS tp, (p - fn) / p AS sensitivity, tn / n AS specificity
FROM (SELECT DISTINCT screener FROM screening_scores) g
LEFT JOIN ranked r ON g.screener IS NOT DISTINCT FROM r.screener AND place = 1
"""

OUTCOME_LABEL_INDEX_SQL = """
WITH d AS (
  SELECT outcome,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(outcome AS VARCHAR)) - 1
              AS DOUBLE) AS label
  FROM screening_scores WHERE outcome IS NOT NULL GROUP BY outcome
)
SELECT s.screen_id, s.outcome, d.label
FROM screening_scores s JOIN d ON s.outcome = d.outcome
"""
