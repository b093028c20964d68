"""Country jobs over a folder of raw tables: each is ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintab.jobs.sql_text import dictionary_sql, encoded_sql
from lintab.operators import metrics
from lintab.operators.dictionary import encode
from lintab.operators.linear_models import history_table, regression_scores
from lintab.operators.tables import drop_incomplete
from lintab.operators.vectors import feature_array
from lintab.plans import country as plan
from lintab.session import scratch_path
from lintab.sources import csv as csv_io
from lintab.sources.model_store import load_model
from lintab.sources.raw_tables import COUNTRY_STATS, read_table, table_path

# Tight solver tolerance: reports must match the exact optimum within 1e-4.
EXACT_TOL = 1e-12


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_stats")


def _rows(spark, tables_dir, keep_sources=False):
    encoded, _ = plan.clean_then_encode(_raw(spark, tables_dir), keep_sources=keep_sources)
    return plan.training_rows(encoded)


def _fit(spark, tables_dir):
    rows = _rows(spark, tables_dir)
    return rows, plan.fit_deaths_model(rows, tol=EXACT_TOL)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country rows with no NULL in any column."""
    return drop_incomplete(_raw(spark, tables_dir))


def dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of country, sex and age band fitted on complete rows."""
    _, d = plan.clean_then_encode(_raw(spark, tables_dir))
    return d


def clean_then_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric country table, written as CSV with its dictionaries saved."""
    out = scratch_path(spark, "country-encoded")
    return plan.run_clean_then_encode(spark, table_path(tables_dir, "country_stats"),
                                      f"{out}/table", f"{out}/dictionaries")


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the encoded country rows as CSV and read them back with declared types."""
    path = scratch_path(spark, "country-csv")
    encoded, _ = plan.clean_then_encode(_raw(spark, tables_dir))
    csv_io.write_csv(encoded, path)
    return csv_io.read_csv(spark, path, schema=encoded.schema, multiline=False)


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients, intercept, RMSE and R^2 of the elastic net; model saved."""
    return plan.run_regression_report(spark, table_path(tables_dir, "country_stats"),
                                      scratch_path(spark, "country-elastic-net"),
                                      tol=EXACT_TOL)


def elastic_net_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercept of the elastic net."""
    _, fit = _fit(spark, tables_dir)
    return fit.weights.terms(spark)


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective value after each solver iteration."""
    _, fit = _fit(spark, tables_dir)
    return history_table(spark, fit)


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction and residual for every training row."""
    rows, fit = _fit(spark, tables_dir)
    return regression_scores(rows, fit.weights).select(*plan.ENCODED_COLUMNS, "prediction",
                                                        "residual")


def regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE on the training rows."""
    rows, fit = _fit(spark, tables_dir)
    return metrics.regression_metrics(regression_scores(rows, fit.weights)).select("rows", "rmse")


def regression_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R^2 on the training rows."""
    rows, fit = _fit(spark, tables_dir)
    return metrics.regression_metrics(regression_scores(rows, fit.weights)).select("rows", "r2")


def regression_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 60/40 hold-out of the elastic net: RMSE and R^2 on the 40%."""
    return plan.holdout_report(_rows(spark, tables_dir, keep_sources=True), tol=EXACT_TOL)


def regression_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression of deaths fitted on years up to 2005, judged on them and on all later years."""
    raw = _raw(spark, tables_dir)
    return plan.evaluation_report(raw.where("year <= 2005"), scratch_path(spark, "country-forecast"), raw.where("year > 2005"))


def penalty_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of four penalties by five-fold cross-validation; the best model saved."""
    return plan.run_penalty_search(spark, table_path(tables_dir, "country_stats"),
                                   scratch_path(spark, "country-penalty"))


def standardised_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per 100,000 people by country, year and sex, crude and standardised by age."""
    return plan.standardised_rates(_raw(spark, tables_dir))


def elastic_net_model_save_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the elastic net, reload it, predict every cleaned row."""
    path = scratch_path(spark, "country-elastic-net-saved")
    plan.run_regression_report(spark, table_path(tables_dir, "country_stats"), path,
                               tol=EXACT_TOL)
    saved = load_model(spark, path)
    clean = drop_incomplete_rows(spark, tables_dir)
    rows = encode(clean, saved.dictionaries, saved.encodings).withColumn("features", feature_array(saved.weights.features))
    scored = regression_scores(rows, saved.weights, label=None)
    return scored.select("country", "year", "sex", "age", "suicides_no", "prediction")


# ------------------------------------------------------------------ expected results

_ALL_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in COUNTRY_STATS.fieldNames())

STANDARDISED_RATES_SQL = f"""
WITH bands AS (
  SELECT country, year, sex, age, sum(suicides_no) AS d, sum(population) AS p
  FROM (SELECT DISTINCT lower(trim(country)) AS country, year, lower(trim(sex)) AS sex, lower(trim(age)) AS age, suicides_no, population
        FROM country_stats WHERE {_ALL_NOT_NULL} AND suicides_no >= 0 AND population >= 1)
  GROUP BY ALL
), weights AS (
  SELECT age, sum(p) / (SELECT sum(p) FROM bands) AS w FROM bands GROUP BY age
)
SELECT country, year, sex, CAST(sum(d) AS BIGINT) AS deaths, CAST(sum(p) AS BIGINT) AS population,
       100000 * sum(d) / sum(p) AS crude_rate, sum(w) AS coverage, 100000 * sum(w * d / p) / sum(w) AS standard_rate
FROM bands JOIN weights USING (age) GROUP BY country, year, sex
"""

DROP_INCOMPLETE_SQL = f"SELECT * FROM country_stats WHERE {_ALL_NOT_NULL}"

DICTIONARIES_SQL = dictionary_sql("country_stats", list(plan.CATEGORY_CODES),
                                  row_filter=_ALL_NOT_NULL)

CLEAN_THEN_ENCODE_SQL = encoded_sql(
    "country_stats", plan.CATEGORY_CODES, keep=["year", "suicides_no", "population"],
    row_filter=_ALL_NOT_NULL, dictionary_filter=_ALL_NOT_NULL)

CSV_EXPORT_SQL = CLEAN_THEN_ENCODE_SQL
