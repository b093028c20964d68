"""Jobs over the raw tables: equal to their SQL at sf0.01, robust on odd rows, good plans."""

import contextlib
import datetime
import io
import math
import re

import duckdb
import pytest

from lintab.jobs import country, flu, inspect, quality, screening, streams, survey

RAW = ["survey_responses", "screening_scores", "country_stats", "flu_weekly", "libsvm_lines"]

WITH_SQL = [
    (flu.excess_weeks, flu.EXCESS_WEEKS_SQL),
    (country.standardised_rates, country.STANDARDISED_RATES_SQL),
    (survey.course_dictionary, survey.COURSE_DICTIONARY_SQL),
    (survey.all_dictionaries, survey.ALL_DICTIONARIES_SQL),
    (survey.dictionary_fit_order_diff, survey.DICTIONARY_FIT_ORDER_DIFF_SQL),
    (survey.drop_incomplete_responses, survey.DROP_INCOMPLETE_SQL),
    (survey.first_responses, survey.FIRST_ROWS_SQL),
    (survey.csv_roundtrip, survey.CSV_ROUNDTRIP_SQL),
    (survey.encode_then_clean, survey.ENCODE_THEN_CLEAN_SQL),
    (survey.encode_saved_dictionary, survey.ENCODE_SAVED_DICTIONARY_SQL),
    (survey.feature_vectors, survey.FEATURE_VECTORS_SQL),
    (screening.correct_rows, screening.CORRECT_ROWS_SQL),
    (screening.wrong_rows, screening.WRONG_ROWS_SQL),
    (screening.false_positive_rows, screening.FALSE_POSITIVE_ROWS_SQL),
    (screening.correct_wrong_counts, screening.CORRECT_WRONG_COUNTS_SQL),
    (screening.confusion_counts, screening.CONFUSION_COUNTS_SQL),
    (screening.accuracy_ratios, screening.ACCURACY_RATIOS_SQL),
    (screening.auc_exact, screening.AUC_EXACT_SQL),
    (screening.outcome_label_index, screening.OUTCOME_LABEL_INDEX_SQL),
    (country.drop_incomplete_rows, country.DROP_INCOMPLETE_SQL),
    (country.dictionaries, country.DICTIONARIES_SQL),
    (country.clean_then_encode, country.CLEAN_THEN_ENCODE_SQL),
    (country.csv_export, country.CSV_EXPORT_SQL),
    (flu.select_features, flu.SELECT_FEATURES_SQL),
    (flu.drop_columns_any_case, flu.DROP_COLUMNS_ANY_CASE_SQL),
    (screening.best_cutoff, screening.BEST_CUTOFF_SQL),
    (screening.accuracy_by_gender, screening.ACCURACY_BY_GENDER_SQL),
    (survey.answer_drift, survey.ANSWER_DRIFT_SQL),
    (flu.season_report, flu.SEASON_REPORT_SQL),
    (flu.drop_incomplete_rows, flu.DROP_INCOMPLETE_SQL),
    (flu.dictionaries, flu.DICTIONARIES_SQL),
    (flu.feature_vectors, flu.FEATURE_VECTORS_SQL),
    (flu.keyed_split, flu.KEYED_SPLIT_SQL),
    (inspect.table_row_counts, inspect.TABLE_ROW_COUNTS_SQL),
    (streams.flu_ingest, streams.FLU_INGEST_SQL),
    (streams.survey_encode_merge, streams.SURVEY_ENCODE_MERGE_SQL),
    (streams.screening_confusion, screening.CONFUSION_COUNTS_SQL),
    (quality.survey_double_submissions, quality.SURVEY_DOUBLE_SUBMISSIONS_SQL),
    (quality.screening_rescored_responses, quality.SCREENING_RESCORED_RESPONSES_SQL),
    (quality.flu_revision_history, quality.FLU_REVISION_HISTORY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}"
                                                   for j, _ in WITH_SQL])
def test_job_equals_sql(job, sql, spark, sf001, duck):
    assert _rows(job(spark, sf001).collect()) == _rows(duck.execute(sql).fetchall())


ODD = WITH_SQL[:11] + WITH_SQL[19:30] + WITH_SQL[33:]


@pytest.mark.parametrize("job,sql", ODD, ids=[j.__name__ for j, _ in ODD])
def test_job_equals_sql_on_odd_rows(job, sql, spark, tables_root):
    odd = f"{tables_root}/odd"
    assert _rows(job(spark, odd).collect()) == _rows(_duck(odd).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", WITH_SQL[-2:], ids=["parse", "validate"])
def test_libsvm_jobs_equal_sql_at_larger_scale(job, sql, spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    assert _rows(job(spark, folder).collect()) == _rows(_duck(folder).execute(sql).fetchall())


def test_schema_report(spark, sf001):
    rows = inspect.raw_schema_report(spark, sf001).collect()
    flu_cols = [r.column_name for r in sorted(rows, key=lambda r: r.position)
                if r.table_name == "flu_weekly"]
    assert flu_cols[:3] == ["row_id", "week_ending", "area"] and len(flu_cols) == 31
    assert {r.data_type for r in rows} >= {"bigint", "int", "double", "string", "date", "timestamp"}


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plans_push_filters_and_stay_in_jvm(spark, sf001):
    fp = _plan(screening.false_positive_rows(spark, sf001))
    assert "PushedFilters: [EqualTo(predicted,1.0)" in fp
    for df in (survey.encode_then_clean(spark, sf001), survey.logistic_predict(spark, sf001),
               screening.confusion_counts(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    scans = re.findall(r"^\(\d+\) Scan parquet", _plan(screening.confusion_counts(spark, sf001)),
                       re.MULTILINE)
    assert len(scans) == 1
