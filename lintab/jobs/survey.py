"""Survey jobs over a folder of raw tables: each is ``job(spark, tables_dir)``.

Jobs that save models or write folders put them under the cluster's
shared folder (``spark.checkpoint.dir``) in a fresh path per run.
SQL constants state the expected result of a job for an independent
engine, with the raw tables registered as views under their own names.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.jobs.sql_text import dictionary_sql, encoded_sql
from lintab.operators.dictionary import encode_or_quarantine, fit_dictionaries
from lintab.operators.linear_models import logistic_scores
from lintab.operators.metrics import auc_exact
from lintab.operators.tables import drop_incomplete, first_rows
from lintab.plans import survey as plan
from lintab.session import scratch_path
from lintab.sources import csv as csv_io
from lintab.sources.model_store import load_dictionaries, save_dictionaries
from lintab.sources.raw_tables import SURVEY_RESPONSES, read_table, table_path

# Rows received before this instant fit the dictionaries of the saved-dictionary job.
DICTIONARY_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)
# Newton (IRLS) tolerance on the relative change of the weights; convergence is
# quadratic, so stopping here leaves the weights ~1e-9 from the exact optimum.
EXACT_TOL = 1e-6
EXACT_MAX_ITER = 100


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses")


def _cutoff():
    return F.timestamp_seconds(F.lit(int(DICTIONARY_CUTOFF.timestamp())))


def _rows(spark, tables_dir):
    encoded, _ = plan.encode_then_clean(_raw(spark, tables_dir))
    return plan.feature_rows(encoded)


def course_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of the free-text course answers."""
    d = fit_dictionaries(_raw(spark, tables_dir), ["course"])
    return d.select("value", "code", "row_count")


def all_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of all nine answer columns, fitted in one pass."""
    return fit_dictionaries(_raw(spark, tables_dir), plan.ANSWER_COLUMNS)


def dictionary_fit_order_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where fitting on complete rows only would change a code."""
    return plan.dictionary_fit_order_diff(_raw(spark, tables_dir))


def drop_incomplete_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses with no NULL in any column."""
    return drop_incomplete(_raw(spark, tables_dir))


def first_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 responses with the smallest ids, for inspection."""
    return first_rows(_raw(spark, tables_dir), ["response_id"], 20)


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw survey as CSV to a new folder and read it back with inferred types."""
    path = scratch_path(spark, "survey-csv")
    csv_io.write_csv(_raw(spark, tables_dir), path)
    text = [f.name for f in SURVEY_RESPONSES if f.dataType.simpleString() == "string"]
    back = csv_io.read_csv(spark, path, text_columns=text)
    return csv_io.conform(back, SURVEY_RESPONSES)


def encode_then_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric survey table, written as CSV with its dictionaries saved."""
    out = scratch_path(spark, "survey-encoded")
    return plan.run_encode_then_clean(spark, table_path(tables_dir, "survey_responses"),
                                      f"{out}/table", f"{out}/dictionaries")


def encode_saved_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every response with dictionaries fitted on rows received before 2023.

    The dictionaries are saved and read back before encoding; rows with a
    missing or unseen answer go to a quarantine table with the failing column.
    """
    raw = _raw(spark, tables_dir)
    out = scratch_path(spark, "survey-saved-dictionary")
    early = raw.where(F.col("received_at") < _cutoff())
    save_dictionaries(fit_dictionaries(early, plan.ANSWER_COLUMNS), f"{out}/dictionaries")
    dictionaries = load_dictionaries(spark, f"{out}/dictionaries")
    good, bad = encode_or_quarantine(raw, dictionaries, plan.ANSWER_CODES)
    bad.select("response_id", "reason").write.parquet(f"{out}/quarantine")
    return good.select("response_id", *plan.ANSWER_CODES.values())


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-feature arrays with the depression label, one row per kept response."""
    return _rows(spark, tables_dir)


def logistic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row confusion counts and ratios; model and dictionaries saved."""
    return plan.run_logistic_report(spark, table_path(tables_dir, "survey_responses"),
                                    scratch_path(spark, "survey-logistic"),
                                    max_iter=EXACT_MAX_ITER, tol=EXACT_TOL)


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and intercept of the depression model."""
    fit = plan.fit_depression_model(_rows(spark, tables_dir), EXACT_MAX_ITER, EXACT_TOL)
    return fit.weights.terms(spark)


def logistic_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and class of every training row."""
    rows = _rows(spark, tables_dir)
    fit = plan.fit_depression_model(rows, EXACT_MAX_ITER, EXACT_TOL)
    return logistic_scores(rows, fit.weights).select("response_id", "margin", "probability",
                                                 "prediction")


def logistic_train_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the model's margins on its training rows."""
    rows = _rows(spark, tables_dir)
    fit = plan.fit_depression_model(rows, EXACT_MAX_ITER, EXACT_TOL)
    return auc_exact(logistic_scores(rows, fit.weights), "margin", "label")


def logistic_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 60/40 hold-out: counts, ratios and ROC area on the 40%."""
    return plan.holdout_report(_rows(spark, tables_dir), EXACT_MAX_ITER, EXACT_TOL)


def svm_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 60/40 hold-out of the 100-step SVM: ROC area on the 40%."""
    return plan.svm_holdout_report(_rows(spark, tables_dir))


def logistic_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depression model fitted on responses before 2023, judged on them and on all later ones."""
    raw, early = _raw(spark, tables_dir), F.col("received_at") < _cutoff()
    return plan.evaluation_report(raw.where(early), scratch_path(spark, "survey-evaluated"), raw.where(~early))


def odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios of depression for age and four yes/no answers, with 95% intervals."""
    return plan.odds_ratios(_raw(spark, tables_dir))


def answer_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each month's answers from those the saved dictionaries were fitted on."""
    return plan.answer_drift(_raw(spark, tables_dir), _cutoff())


def logistic_model_save_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save model and dictionaries, reload them, score raw responses."""
    path = scratch_path(spark, "survey-logistic-saved")
    plan.run_logistic_report(spark, table_path(tables_dir, "survey_responses"), path,
                             max_iter=EXACT_MAX_ITER, tol=EXACT_TOL)
    return plan.score_raw_with_saved(spark, _raw(spark, tables_dir), path)


# ------------------------------------------------------------------ expected results

COURSE_DICTIONARY_SQL = f"""
SELECT value, code, row_count
FROM ({dictionary_sql("survey_responses", ["course"])})
"""

ALL_DICTIONARIES_SQL = dictionary_sql("survey_responses", plan.ANSWER_COLUMNS)

_ALL_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in SURVEY_RESPONSES.fieldNames())

DROP_INCOMPLETE_SQL = f"SELECT * FROM survey_responses WHERE {_ALL_NOT_NULL}"

FIRST_ROWS_SQL = "SELECT * FROM survey_responses ORDER BY response_id LIMIT 20"

CSV_ROUNDTRIP_SQL = "SELECT * FROM survey_responses"

ENCODE_THEN_CLEAN_SQL = encoded_sql(
    "survey_responses", plan.ANSWER_CODES, keep=["response_id", "age"],
    row_filter=_ALL_NOT_NULL)

FEATURE_VECTORS_SQL = f"""
SELECT response_id,
       [CAST(age AS DOUBLE), {", ".join(c for c in plan.FEATURES[1:])}] AS features,
       indexed_depr AS label
FROM ({ENCODE_THEN_CLEAN_SQL})
"""

DICTIONARY_FIT_ORDER_DIFF_SQL = f"""
SELECT a.column_name, a.value, a.code AS code_all, b.code AS code_complete,
       COALESCE(a.code = b.code, false) AS same
FROM ({dictionary_sql("survey_responses", plan.ANSWER_COLUMNS)}) a
LEFT JOIN ({dictionary_sql("survey_responses", plan.ANSWER_COLUMNS, row_filter=_ALL_NOT_NULL)}) b
  ON a.column_name = b.column_name AND a.value = b.value
"""

_CUTOFF_SQL = "received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'"

ENCODE_SAVED_DICTIONARY_SQL = encoded_sql(
    "survey_responses", plan.ANSWER_CODES, keep=["response_id"],
    dictionary_filter=_CUTOFF_SQL)

ANSWER_DRIFT_SQL = f"""
WITH a AS (
  SELECT CASE WHEN NOT {_CUTOFF_SQL} THEN CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) END AS month,
         UNNEST([{', '.join(f"'{c}'" for c in plan.ANSWER_COLUMNS)}]) AS column_name,
         UNNEST([{', '.join(plan.ANSWER_COLUMNS)}]) AS value
  FROM survey_responses
), base AS (
  SELECT column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
  FROM a WHERE month IS NULL AND value IS NOT NULL GROUP BY column_name, value
), later AS (
  SELECT month, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY month, column_name) AS share
  FROM a WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY month, column_name, value
), months AS (
  SELECT a.month, a.column_name, count(*) AS rows, count(*) FILTER (WHERE a.value IS NULL) AS missing,
         count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NULL) AS unseen
  FROM a LEFT JOIN base b ON a.column_name = b.column_name AND a.value = b.value
  WHERE a.month IS NOT NULL GROUP BY a.month, a.column_name
), moved AS (
  SELECT m.month, m.column_name, sum(abs(COALESCE(l.share, 0) - COALESCE(b.share, 0))) / 2 AS distance
  FROM months m JOIN (SELECT DISTINCT column_name, value FROM a WHERE value IS NOT NULL) v ON m.column_name = v.column_name
  LEFT JOIN later l ON l.month = m.month AND l.column_name = m.column_name AND l.value = v.value
  LEFT JOIN base b ON b.column_name = m.column_name AND b.value = v.value
  GROUP BY m.month, m.column_name
)
SELECT month, column_name, rows, missing, unseen, distance FROM months JOIN moved USING (month, column_name)
"""
