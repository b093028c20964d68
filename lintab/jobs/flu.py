"""Influenza jobs over a folder of raw tables: each is ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintab.jobs.sql_text import dictionary_sql
from lintab.operators import metrics
from lintab.operators.linear_models import logistic_scores
from lintab.operators.tables import drop_columns, drop_incomplete, select_columns
from lintab.plans import flu as plan
from lintab.session import scratch_path
from lintab.sources.raw_tables import FLU_WEEKLY, read_table, table_path

# Solver tolerance: Newton (IRLS) relative change of the weights, which
# leaves them ~1e-9 from the exact optimum.
EXACT_TOL = 1e-6
EXACT_MAX_ITER = 100


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flu_weekly")


def _rows(spark, tables_dir, label=plan.outbreak_label):
    raw = _raw(spark, tables_dir)
    return plan.encoded_rows(raw, plan.fit_flu_dictionaries(raw), label)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifying, feature and label columns in model order."""
    return select_columns(_raw(spark, tables_dir), plan.SELECTED_COLUMNS)


def drop_columns_any_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table without the fourteen unused columns, names matched ignoring case."""
    return drop_columns(_raw(spark, tables_dir), plan.UNUSED_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any double column."""
    return drop_incomplete(_raw(spark, tables_dir), nan_is_missing=True)


def dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County, region and disease codes over all rows."""
    return plan.fit_flu_dictionaries(_raw(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-feature arrays per row with complete features."""
    return plan.feature_vectors(_raw(spark, tables_dir))


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test part of every row by the seeded hash of row_id."""
    return plan.keyed_split(_raw(spark, tables_dir))


def prune_encode_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row outbreak predictions; encoded table, model and dictionaries saved."""
    out = scratch_path(spark, "flu-classify")
    return plan.run_prune_encode_classify(spark, table_path(tables_dir, "flu_weekly"),
                                          f"{out}/encoded", f"{out}/model",
                                          max_iter=EXACT_MAX_ITER, tol=EXACT_TOL)


def outbreak_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and intercept of the outbreak classifier."""
    fit = plan.fit_outbreak_model(_rows(spark, tables_dir), EXACT_MAX_ITER, EXACT_TOL)
    return fit.weights.terms(spark)


def outbreak_confusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and ratios of the classifier on its training rows."""
    rows = _rows(spark, tables_dir)
    fit = plan.fit_outbreak_model(rows, EXACT_MAX_ITER, EXACT_TOL)
    return metrics.classification_report(logistic_scores(rows, fit.weights))


def outbreak_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 60/40 hold-out of the classifier."""
    return plan.outbreak_holdout_report(_rows(spark, tables_dir), EXACT_MAX_ITER, EXACT_TOL)


def infected_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net regression of weekly cases: terms, RMSE and R^2; model saved."""
    return plan.run_case_regression(spark, table_path(tables_dir, "flu_weekly"), scratch_path(spark, "flu-cases"))


def infected_regression_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 60/40 hold-out of the case regression."""
    return plan.case_regression_holdout(_rows(spark, tables_dir, plan.case_count_label))


def season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cases and peak week per season, region and disease, from latest revisions."""
    return plan.season_report(_raw(spark, tables_dir))


def excess_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks with unusually many cases for the time of year, per region and disease."""
    return plan.excess_weeks(_raw(spark, tables_dir))


# ------------------------------------------------------------------ expected results

EXCESS_WEEKS_SQL = """
WITH latest AS (
  SELECT lower(trim(region)) AS region, lower(trim(disease)) AS disease, area, week_ending, infected
  FROM flu_weekly WHERE infected >= 0
  QUALIFY row_number() OVER (PARTITION BY area, week_ending, lower(trim(disease)) ORDER BY reported_at DESC, row_id DESC) = 1
), weeks AS (
  SELECT region, disease, week_ending, count(DISTINCT area) AS areas, CAST(sum(infected) AS BIGINT) AS cases,
         sum(infected) / count(DISTINCT area) AS rate
  FROM latest GROUP BY ALL
), compared AS (
  SELECT w.*, CAST(count(p.rate) AS INT) AS baseline_weeks, avg(p.rate) AS expected,
         avg(p.rate) + 2 * stddev_samp(p.rate) AS threshold
  FROM weeks w LEFT JOIN weeks p ON p.region IS NOT DISTINCT FROM w.region AND p.disease IS NOT DISTINCT FROM w.disease
    AND w.week_ending - p.week_ending BETWEEN 357 AND 1827 AND (w.week_ending - p.week_ending + 7) % 364 IN (0, 7, 14)
  GROUP BY ALL
)
SELECT *, rate > threshold AS excess FROM compared
"""

SEASON_REPORT_SQL = """
WITH t AS (
  SELECT season, lower(trim(region)) AS region, lower(trim(disease)) AS disease, area, week_ending, infected, reported_at, row_id
  FROM flu_weekly WHERE infected >= 0
), latest AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY area, week_ending, disease ORDER BY reported_at DESC, row_id DESC) = 1
), weeks AS (
  SELECT season, region, disease, week_ending, sum(infected) AS n FROM latest GROUP BY ALL
), peaks AS (
  SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY season, region, disease ORDER BY n DESC, week_ending) = 1
)
SELECT l.season, l.region, l.disease, count(DISTINCT l.area) AS areas, CAST(sum(l.infected) AS BIGINT) AS cases,
       any_value(p.week_ending) AS peak_week, CAST(any_value(p.n) AS BIGINT) AS peak_cases
FROM latest l JOIN peaks p ON l.season = p.season AND l.region IS NOT DISTINCT FROM p.region AND l.disease = p.disease
GROUP BY l.season, l.region, l.disease
"""

SELECT_FEATURES_SQL = f"SELECT {', '.join(plan.SELECTED_COLUMNS)} FROM flu_weekly"

DROP_COLUMNS_ANY_CASE_SQL = """
SELECT county, region, disease, season, year, month, week, avg_household_size, population,
       under_18, age_18_24, age_25_44, age_45_64, above_65, median_age, infected, reported_at
FROM flu_weekly
"""

_FLOATING = {f.name for f in FLU_WEEKLY.fields if f.dataType.simpleString() == "double"}

DROP_INCOMPLETE_SQL = "SELECT * FROM flu_weekly WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _FLOATING else "")
    for c in FLU_WEEKLY.fieldNames())

DICTIONARIES_SQL = dictionary_sql("flu_weekly", list(plan.CATEGORY_CODES))

_FEATURE_SQL_LIST = ", ".join(
    [*(f"CAST(t.{c} AS DOUBLE)" for c in plan.NUMERIC_FEATURES),
     "dc.code", "dr.code", "dd.code"])

_FEATURES_PRESENT = " AND ".join(
    [*(f"t.{c} IS NOT NULL" + (f" AND NOT isnan(t.{c})" if c in _FLOATING else "")
       for c in plan.NUMERIC_FEATURES)])

FEATURE_VECTORS_SQL = f"""
WITH d AS ({DICTIONARIES_SQL})
SELECT t.row_id, [{_FEATURE_SQL_LIST}] AS features
FROM flu_weekly t
JOIN d dc ON dc.column_name = 'county' AND dc.value = t.county
JOIN d dr ON dr.column_name = 'region' AND dr.value = t.region
JOIN d dd ON dd.column_name = 'disease' AND dd.value = t.disease
WHERE {_FEATURES_PRESENT}
"""

KEYED_SPLIT_SQL = """
SELECT row_id,
       CASE WHEN CAST(('0x' || substr(md5('11:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS part
FROM flu_weekly
"""
