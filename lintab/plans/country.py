"""Country mortality pipelines: clean, encode, and regress deaths with an elastic net.

Here incomplete rows are dropped *before* the dictionaries are fitted (the
opposite order to the survey), so codes come from complete rows only.
Identical repeated rows are kept and count each time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintab.functions.columns import complete_codes, keyed_unit_hash
from lintab.operators import metrics
from lintab.operators.dictionary import encode, fit_dictionaries
from lintab.operators.linear_models import RegressionFit, exact_elastic_net, fit_elastic_net, regression_scores
from lintab.operators.penalty_search import search_penalty
from lintab.operators.ranking import freeze
from lintab.operators.split import split_part
from lintab.operators.tables import drop_incomplete
from lintab.operators.vectors import feature_array
from lintab.sources import csv as csv_io
from lintab.sources.model_store import save_dictionaries, save_model
from lintab.sources.raw_tables import COUNTRY_STATS, read_parquet, read_raw

# Category column -> code column.
CATEGORY_CODES: dict[str, str] = {
    "country": "indexed_country",
    "sex": "indexed_sex",
    "age": "indexed_age",
}
ENCODED_COLUMNS = ["year", "suicides_no", "population", *CATEGORY_CODES.values()]
FEATURES = ["year", "population", "indexed_country", "indexed_age"]
LABEL = "suicides_no"
# Elastic-net penalty: overall strength and the L1 share.
REG_PARAM = 0.05
ELASTIC_NET = 0.99
MAX_ITER = 200
# Penalties that the search compares, and the folds it compares them on.
PENALTIES = (0.05, 0.5, 5.0, 50.0)
FOLDS = 5


def clean_then_encode(raw: DataFrame, codes: Mapping[str, str] = CATEGORY_CODES,
                      keep_sources: bool = False) -> tuple[DataFrame, DataFrame]:
    """Drop incomplete rows, fit dictionaries on the rest, encode.

    Returns ``(encoded, dictionaries)``; with ``keep_sources`` the category
    text stays beside its code.
    """
    clean = drop_incomplete(raw)
    dictionaries = fit_dictionaries(clean, list(codes))
    encoded = encode(clean, dictionaries, codes)
    if keep_sources:
        return encoded, dictionaries
    kept = [c for c in raw.columns if c not in codes]
    return encoded.select(*kept, *codes.values()), dictionaries


def run_clean_then_encode(spark: SparkSession, input_path: str, output_path: str,
                          dictionaries_path: str | None = None,
                          codes: Mapping[str, str] = CATEGORY_CODES,
                          overwrite: bool = False) -> DataFrame:
    """Entry point: raw Parquet in, encoded CSV folder out, dictionaries saved.

    Returns the written rows read back with their declared types.
    """
    raw = read_parquet(spark, input_path, COUNTRY_STATS)
    encoded, dictionaries = clean_then_encode(raw, codes)
    if dictionaries_path is not None:
        save_dictionaries(dictionaries, dictionaries_path, overwrite)
    csv_io.write_csv(encoded, output_path, overwrite)
    return csv_io.read_csv(spark, output_path, schema=encoded.schema, multiline=False)


def training_rows(encoded: DataFrame, features: Sequence[str] = FEATURES,
                  label: str = LABEL) -> DataFrame:
    """The encoded rows with ``features`` (array<double>) and ``label`` appended."""
    return (encoded.withColumn("features", feature_array(features))
                   .withColumn("label", F.col(label).cast("double")))


def fit_deaths_model(rows: DataFrame, features: Sequence[str] = FEATURES,
                     max_iter: int = MAX_ITER, tol: float = 1e-6) -> RegressionFit:
    """Elastic-net regression of the label on the features."""
    return fit_elastic_net(rows, features, "features", "label", max_iter=max_iter,
                           reg_param=REG_PARAM, elastic_net=ELASTIC_NET, tol=tol)


def regression_report(spark: SparkSession, rows: DataFrame, fit: RegressionFit) -> DataFrame:
    """Coefficient and intercept rows, then rmse and r2 over ``rows``."""
    m = metrics.regression_metrics(regression_scores(rows, fit.weights)).first()
    return fit.weights.terms(spark, extra=[("rmse", m["rmse"]), ("r2", m["r2"])])


def run_regression_report(spark: SparkSession, input_path: str, model_path: str,
                          features: Sequence[str] = FEATURES, label: str = LABEL,
                          max_iter: int = MAX_ITER, tol: float = 1e-6,
                          overwrite: bool = False) -> DataFrame:
    """Entry point: clean, encode, fit, report on the training rows, save the model."""
    raw = read_parquet(spark, input_path, COUNTRY_STATS)
    encoded, dictionaries = clean_then_encode(raw)
    rows = freeze(training_rows(encoded, features, label))  # encoded once for the fit and the report
    fit = fit_deaths_model(rows, features, max_iter, tol)
    save_model(spark, model_path, "linear", fit.weights, fit.model, label,
               dictionaries=dictionaries, encodings=CATEGORY_CODES, overwrite=overwrite)
    return regression_report(spark, rows, fit)


def evaluation_report(training: DataFrame, model_path: str, evaluation: DataFrame | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Fit on raw ``training`` rows; report on them and on a separate ``evaluation`` table.

    Dictionaries and the exact elastic net come from the complete training rows alone and are
    saved. Complete rows whose country or age has no code are counted as set aside. One row
    per table given: part, rows, set_aside, rmse and r2 of the scored rows.
    """
    spark = training.sparkSession
    clean = drop_incomplete(training)
    dictionaries = fit_dictionaries(clean, list(CATEGORY_CODES))
    tables = {"training": clean} | ({} if evaluation is None else {"evaluation": drop_incomplete(evaluation)})
    parts = [encode(table, dictionaries, CATEGORY_CODES).select(
        F.lit(name).alias("part"), F.when(complete_codes(FEATURES), feature_array(FEATURES)).alias("features"),
        F.col(LABEL).cast("double").alias("label")) for name, table in tables.items()]
    rows = freeze(reduce(DataFrame.unionByName, parts))
    usable = rows.where("features IS NOT NULL")
    weights = exact_elastic_net(usable.where("part = 'training'"), FEATURES, reg_param=REG_PARAM, elastic_net=ELASTIC_NET)
    save_model(spark, model_path, "linear", weights, label=LABEL, dictionaries=dictionaries,
               encodings=CATEGORY_CODES, overwrite=overwrite)
    counts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("features").isNull()).alias("set_aside"))
    errors = metrics.regression_metrics(regression_scores(usable, weights), group_cols=["part"]).drop("rows")
    names = spark.createDataFrame([(name,) for name in tables], "part string")
    return (names.join(counts, "part", "left").join(errors, "part", "left").fillna(0, ["rows", "set_aside"])
            .select("part", "rows", "set_aside", "rmse", "r2"))


def run_evaluation_report(spark: SparkSession, training_path: str, model_path: str,
                          evaluation_path: str | None = None, input_format: str = "parquet",
                          overwrite: bool = False) -> DataFrame:
    """Entry point: :func:`evaluation_report` of raw tables stored as Parquet or CSV."""
    read = lambda path: read_raw(spark, path, COUNTRY_STATS, input_format)
    return evaluation_report(read(training_path), model_path,
                             None if evaluation_path is None else read(evaluation_path), overwrite)


def split_key() -> F.Column:
    """Text of the source values that identifies a cell: country|year|sex|age."""
    return F.concat_ws("|", F.col("country"), F.col("year").cast("string"), F.col("sex"),
                       F.col("age"))


def holdout_report(rows: DataFrame, max_iter: int = MAX_ITER, tol: float = 1e-6) -> DataFrame:
    """Fit on the keyed 60% of cells, report RMSE and R^2 on the other 40%."""
    tagged = rows.withColumn("_part", split_part(split_key()))
    train = tagged.where(F.col("_part") == "train")
    test = tagged.where(F.col("_part") == "test")
    fit = fit_deaths_model(train, FEATURES, max_iter, tol)
    m = metrics.regression_metrics(regression_scores(test, fit.weights))
    counts = tagged.agg(F.count_if(F.col("_part") == "train").alias("train_rows"),
                        F.count_if(F.col("_part") == "test").alias("test_rows"))
    return counts.crossJoin(m.select("rmse", "r2"))


def run_penalty_search(spark: SparkSession, input_path: str, model_path: str,
                       penalties: Sequence[float] = PENALTIES, folds: int = FOLDS, seed: int = 11,
                       overwrite: bool = False) -> DataFrame:
    """Entry point: choose the penalty by cross-validation, fit it on all rows, save that model.

    Folds are keyed by the cell's source values, so identical rows share one. Returns
    ``(lambda, rmse, chosen)`` per penalty, the error being that of held-out rows.
    """
    raw = read_parquet(spark, input_path, COUNTRY_STATS)
    encoded, dictionaries = clean_then_encode(raw, keep_sources=True)
    fold = F.floor(keyed_unit_hash(split_key(), seed) * folds).cast("int").alias("fold")
    rows = freeze(training_rows(encoded).select(fold, "features", "label"))
    search = search_penalty(rows, FEATURES, penalties, elastic_net=ELASTIC_NET)
    save_model(spark, model_path, "linear", search.weights, label=LABEL, dictionaries=dictionaries,
               encodings=CATEGORY_CODES, overwrite=overwrite)
    return spark.createDataFrame([(float(p), e, p == search.best) for p, e in search.errors.items()],
                                 "lambda double, rmse double, chosen boolean")


def standardised_rates(raw: DataFrame) -> DataFrame:
    """Deaths per 100,000 people by country, year and sex, crude and standardised by age.

    The standard population is that of the whole table: an age band weighs as much as its
    share of all people. Where a country lacks bands, the weights of the others are scaled up,
    and ``coverage`` says how much weight they have. Case and surrounding spaces of names
    don't matter. Incomplete and impossible rows are left out, and repeated rows count once.
    """
    names = ("country", "sex", "age")
    group = ["country", "year", "sex"]
    rows = raw.select(*[F.lower(F.trim(c)).alias(c) for c in names], "year", "suicides_no", "population")
    bands = (rows.dropna().where("suicides_no >= 0 AND population >= 1").distinct().groupBy(*group, "age")
             .agg(F.sum("suicides_no").alias("deaths"), F.sum("population").alias("population")))
    people = bands.groupBy("age").agg(F.sum("population").alias("people"))
    everyone = F.sum("people").over(Window.partitionBy(F.lit(0)))  # over the few age bands
    weights = people.select("age", (F.col("people") / everyone).alias("weight"))
    found = bands.join(weights, "age").groupBy(*group).agg(
        F.sum("deaths").alias("deaths"), F.sum("population").alias("population"), F.sum("weight").alias("coverage"),
        F.sum(F.col("weight") * F.col("deaths") / F.col("population")).alias("weighted"))
    return found.select(*group, "deaths", "population", (100_000 * F.col("deaths") / F.col("population")).alias("crude_rate"),
                        "coverage", (100_000 * F.col("weighted") / F.col("coverage")).alias("standard_rate"))
