"""Entry points with arguments other than their defaults."""

from lintab.jobs import country as country_jobs
from lintab.plans import country


def test_country_encoding_takes_other_columns(spark, sf001, scratch):
    codes = {"country": "country_code", "age": "age_code"}
    rows = country.run_clean_then_encode(spark, f"{sf001}/country_stats.parquet", f"{scratch}/out", codes=codes)
    assert rows.columns == ["year", "sex", "suicides_no", "population", "country_code", "age_code"]
    assert rows.count() == country_jobs.drop_incomplete_rows(spark, sf001).count()


def test_reloaded_country_model_predicts_like_the_fitted_one(spark, sf001):
    saved = country_jobs.elastic_net_model_save_reload(spark, sf001).select("suicides_no", "prediction")
    fitted = country_jobs.regression_residuals(spark, sf001).select("suicides_no", "prediction")
    assert sorted(saved.collect()) == sorted(fitted.collect())
