"""Data-quality jobs over a folder of raw tables: each is ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintab.plans import quality as plan
from lintab.sources.raw_tables import read_table


def survey_double_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later copies of a questionnaire submitted twice."""
    return plan.double_submissions(read_table(spark, tables_dir, "survey_responses"))


def screening_rescored_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses an instrument scored more than once with different results."""
    return plan.rescored_responses(read_table(spark, tables_dir, "screening_scores"))


def flu_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports revised after first sending, with first and latest case counts."""
    return plan.revision_history(read_table(spark, tables_dir, "flu_weekly"))


def libsvm_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed LIBSVM lines counted per reason."""
    return plan.quarantine_summary(read_table(spark, tables_dir, "libsvm_lines"))


# ------------------------------------------------------------------ expected results

SURVEY_DOUBLE_SUBMISSIONS_SQL = """
WITH g AS (
  SELECT response_id,
         count(*) OVER w AS copies,
         first_value(response_id) OVER (w ORDER BY received_at, response_id) AS first_response_id
  FROM survey_responses
  WINDOW w AS (PARTITION BY submitted, gender, age, course, study_year, cgpa, marital,
                            depression, anxiety, panic_attack, sought_specialist)
)
SELECT response_id, first_response_id, copies FROM g
WHERE copies > 1 AND response_id <> first_response_id
"""

SCREENING_RESCORED_RESPONSES_SQL = """
SELECT response_id, screener, count(*) AS scores, count(DISTINCT predicted) AS distinct_calls,
       min(score) AS min_score, max(score) AS max_score
FROM screening_scores
GROUP BY response_id, screener
HAVING count(*) > 1
   AND (count(DISTINCT predicted) > 1 OR min(score) IS DISTINCT FROM max(score))
"""

FLU_REVISION_HISTORY_SQL = """
SELECT area, week_ending, disease, count(DISTINCT row_id) AS versions, count(*) AS rows,
       arg_min_null(infected, (reported_at, row_id)) AS first_infected,
       arg_max_null(infected, (reported_at, row_id)) AS latest_infected,
       min(reported_at) AS first_reported_at, max(reported_at) AS latest_reported_at
FROM flu_weekly
GROUP BY area, week_ending, disease
HAVING count(DISTINCT row_id) > 1
"""
