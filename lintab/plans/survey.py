"""Student survey pipelines: encode answers, fit and evaluate depression models.

The raw table has one row per submitted questionnaire with nine free-text
answers.  Dictionaries are fitted on all rows (incomplete rows and double
submissions included) *before* incomplete rows are dropped: fitting after
cleaning can give other codes, and downstream models depend on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lintab.functions.columns import complete_codes
from lintab.operators import metrics
from lintab.operators.dictionary import encode, encode_or_quarantine, fit_dictionaries
from lintab.operators.linear_models import (LogisticFit, fit_logistic, fit_svm_sgd,
                                            logistic_scores, standard_errors, svm_weights)
from lintab.operators.ranking import freeze
from lintab.operators.split import split_part
from lintab.operators.tables import drop_incomplete
from lintab.operators.vectors import feature_array
from lintab.sources import csv as csv_io
from lintab.sources.model_store import load_model, save_dictionaries, save_model
from lintab.sources.raw_tables import SURVEY_RESPONSES, read_parquet, read_raw

# Answer column -> code column, in the order the encoded table lists the codes.
ANSWER_CODES: dict[str, str] = {
    "gender": "indexed_gender",
    "course": "indexed_course",
    "marital": "indexed_marital",
    "depression": "indexed_depr",
    "anxiety": "indexed_anx",
    "panic_attack": "indexed_pan",
    "sought_specialist": "indexed_spec",
    "study_year": "indexed_year",
    "cgpa": "indexed_cgpa",
}
# The nine answer columns in stored order.
ANSWER_COLUMNS = ["gender", "course", "study_year", "cgpa", "marital", "depression",
                  "anxiety", "panic_attack", "sought_specialist"]
FEATURES = ["age", "indexed_gender", "indexed_course", "indexed_marital", "indexed_anx",
            "indexed_pan", "indexed_spec", "indexed_year", "indexed_cgpa"]
LABEL = "indexed_depr"
ENCODED_COLUMNS = ["response_id", "age", *ANSWER_CODES.values()]
ENCODED_TABLE = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("age", T.IntegerType()),
                              *[T.StructField(c, T.DoubleType()) for c in ANSWER_CODES.values()]])
# Answers of Yes or No whose odds are compared, beside age.
YES_NO_FEATURES = ["marital", "anxiety", "panic_attack", "sought_specialist"]
# Standard errors on either side of a weight that cover it with 95% probability.
NORMAL_95 = 1.959964
# Answers a scoring job needs: every feature's source (depression is the label).
FEATURE_SOURCES = {k: v for k, v in ANSWER_CODES.items() if k != "depression"}


def encode_then_clean(raw: DataFrame, dictionaries: DataFrame | None = None,
                      codes: Mapping[str, str] = ANSWER_CODES,
                      keep: Sequence[str] = ("response_id", "age")) -> tuple[DataFrame, DataFrame]:
    """Fit dictionaries on all rows, then drop incomplete rows and the sources.

    Returns ``(encoded, dictionaries)``.  The completeness filter runs below
    the encoding joins, so it reaches the scan.
    """
    if dictionaries is None:
        dictionaries = fit_dictionaries(raw, list(codes))
    encoded = encode(drop_incomplete(raw), dictionaries, codes)
    return encoded.select(*keep, *codes.values()), dictionaries


def feature_rows(encoded: DataFrame, features: Sequence[str] = FEATURES,
                 label: str = LABEL, key: str = "response_id") -> DataFrame:
    """``(key, features array<double>, label)`` per encoded response."""
    return encoded.select(key, feature_array(features).alias("features"),
                          F.col(label).cast("double").alias("label"))


def keyed_parts(rows: DataFrame, key: str = "response_id", seed: int = 11,
                train_share: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """Train and test rows by the seeded key hash."""
    part = split_part(F.col(key), (train_share, 1.0 - train_share), seed)
    tagged = rows.withColumn("_part", part)
    return (tagged.where(F.col("_part") == "train").drop("_part"),
            tagged.where(F.col("_part") == "test").drop("_part"))


def run_encode_then_clean(spark: SparkSession, input_path: str, output_path: str,
                          dictionaries_path: str | None = None,
                          codes: Mapping[str, str] = ANSWER_CODES,
                          overwrite: bool = False, input_format: str = "parquet") -> DataFrame:
    """Entry point: raw Parquet or CSV in, encoded CSV folder out, dictionaries saved.

    Returns the written table read back with its declared types.
    """
    raw = read_raw(spark, input_path, SURVEY_RESPONSES, input_format)
    encoded, dictionaries = encode_then_clean(raw, codes=codes)
    if dictionaries_path is not None:
        save_dictionaries(dictionaries, dictionaries_path, overwrite)
    csv_io.write_csv(encoded, output_path, overwrite)
    return csv_io.read_csv(spark, output_path, schema=encoded.schema, multiline=False)


def fit_depression_model(rows: DataFrame, max_iter: int = 100, tol: float = 1e-6,
                         features: Sequence[str] = FEATURES) -> LogisticFit:
    """Unpenalised logistic regression of the label on the feature array."""
    return fit_logistic(rows, features, "features", "label", max_iter=max_iter, tol=tol)


def run_logistic_report(spark: SparkSession, input_path: str, model_path: str,
                        features: Sequence[str] = FEATURES, label: str = LABEL,
                        max_iter: int = 100, tol: float = 1e-6,
                        overwrite: bool = False) -> DataFrame:
    """Entry point: encode, fit, score the training rows, save model and dictionaries.

    Returns one row of confusion counts and accuracy ratios (on the rows the
    model was fitted on).
    """
    raw = read_parquet(spark, input_path, SURVEY_RESPONSES)
    encoded, dictionaries = encode_then_clean(raw)
    rows = freeze(feature_rows(encoded, features, label))  # encoded once for the fit and the report
    fit = fit_depression_model(rows, max_iter, tol, features)
    save_model(spark, model_path, "logistic", fit.weights, fit.model, label,
               dictionaries=dictionaries, overwrite=overwrite,
               encodings={k: v for k, v in ANSWER_CODES.items() if v in features})
    return metrics.classification_report(logistic_scores(rows, fit.weights))


def run_encoded_logistic_report(spark: SparkSession, encoded_path: str, model_path: str,
                                max_iter: int = 100, tol: float = 1e-6,
                                overwrite: bool = False) -> DataFrame:
    """Entry point: fit the depression model from the encoded CSV of :func:`run_encode_then_clean`.

    Saves the model and returns the same report as :func:`run_logistic_report`.
    """
    rows = freeze(feature_rows(csv_io.read_csv(spark, encoded_path, ENCODED_TABLE)))
    fit = fit_depression_model(rows, max_iter, tol)
    save_model(spark, model_path, "logistic", fit.weights, fit.model, LABEL, overwrite=overwrite)
    return metrics.classification_report(logistic_scores(rows, fit.weights))


def evaluation_report(training: DataFrame, model_path: str, evaluation: DataFrame | None = None,
                      max_iter: int = 100, tol: float = 1e-6, overwrite: bool = False) -> DataFrame:
    """Fit on raw ``training`` responses; report on them and on a separate ``evaluation`` table.

    Dictionaries and model come from the training table alone and are saved. Responses that
    lack the age or an answer, or hold an answer without a code, are counted as set aside.
    One row per table given: part, rows, set_aside, the confusion counts and ratios of the
    scored responses, and the exact ROC area of their margins.
    """
    spark = training.sparkSession
    dictionaries = fit_dictionaries(training, list(ANSWER_CODES))
    tables = {"training": training} | ({} if evaluation is None else {"evaluation": evaluation})
    ready = complete_codes(["age", *ANSWER_CODES.values()])
    parts = [encode(table, dictionaries, ANSWER_CODES).select(
        F.lit(name).alias("part"), F.when(ready, feature_array(FEATURES)).alias("features"),
        F.col(LABEL).cast("double").alias("label")) for name, table in tables.items()]
    rows = freeze(reduce(DataFrame.unionByName, parts))
    usable = rows.where("features IS NOT NULL")
    fit = fit_depression_model(usable.where("part = 'training'"), max_iter, tol)
    save_model(spark, model_path, "logistic", fit.weights, fit.model, LABEL, dictionaries=dictionaries,
               encodings=FEATURE_SOURCES, overwrite=overwrite)
    scored = logistic_scores(usable, fit.weights)
    counts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("features").isNull()).alias("set_aside"))
    cells = metrics.confusion_counts(scored, "label", "prediction", ["part"])
    areas = metrics.auc_exact(scored, "margin", "label", ["part"]).select("part", "auc")
    names = spark.createDataFrame([(name,) for name in tables], "part string")
    numbers = ["rows", "set_aside", "total", "correct", "wrong", "tn", "fp", "fn", "tp"]
    report = names.join(counts, "part", "left").join(cells, "part", "left").join(areas, "part", "left").fillna(0, numbers)
    return metrics.with_ratios(report).select("part", *numbers, "ratio_correct", "ratio_wrong", "auc")


def odds_ratios(raw: DataFrame) -> DataFrame:
    """Adjusted odds ratios of depression for age and each yes/no answer, with 95% intervals.

    Uses rows with an age whose answers are exactly ``Yes`` or ``No``; the others may be
    missing. A ratio above 1 says that depression is more frequent with ``Yes``, or at a
    higher age, among respondents alike in the other answers.
    """
    answers = ["depression", *YES_NO_FEATURES]
    used = F.col("age").isNotNull()
    for c in answers:
        used = used & F.col(c).isin("Yes", "No")
    yes = lambda c: (F.col(c) == "Yes").cast("double")
    rows = freeze(raw.where(used).select(
        F.array(F.col("age").cast("double"), *map(yes, YES_NO_FEATURES)).alias("features"), yes("depression").alias("label")))
    names = ["age", *YES_NO_FEATURES]
    weights = fit_logistic(rows, names).weights
    found = zip([*names, "intercept"], [*weights.weights, weights.intercept], standard_errors(rows, weights))
    terms = raw.sparkSession.createDataFrame(list(found), "term string, weight double, standard_error double")
    reach = NORMAL_95 * F.col("standard_error")
    return terms.select("*", F.exp("weight").alias("odds_ratio"), F.exp(F.col("weight") - reach).alias("lower"),
                        F.exp(F.col("weight") + reach).alias("upper"))


def answer_drift(raw: DataFrame, cutoff: Column, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """How far each month's answers have moved from those received before ``cutoff``.

    Per UTC month from the cut-off on and answer column: rows, missing and unseen answers,
    and the total variation distance between the month's answers and the earlier ones: 0 for
    equal shares of every value, 1 for no value in common. The shares' differences are added
    as whole numbers. Earlier answers that the month lacks count too: they are what its own
    values leave over.
    """
    utc = F.to_utc_timestamp("received_at", F.current_timezone())
    month = F.when(F.col("received_at") >= cutoff, F.trunc(utc.cast("date"), "month"))
    counts = freeze(raw.where("received_at IS NOT NULL").select(month.alias("month"), *columns)
                    .unpivot("month", list(columns), "column_name", "value")
                    .groupBy("month", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    before = counts.where("month IS NULL AND value IS NOT NULL").select("column_name", "value", F.col("n").alias("before"))
    all_before = before.groupBy("column_name").agg(F.sum("before").alias("all_before"))
    later = counts.where("month IS NOT NULL")
    answered = later.groupBy("month", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("answered"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    apart = F.abs(whole("n") * whole("all_before") - F.coalesce(whole("before"), F.lit(0)) * whole("answered"))
    # One row per column and one per month and column: small at any size of the table.
    per = (later.join(F.broadcast(answered), ["month", "column_name"]).join(F.broadcast(all_before), "column_name", "left")
           .join(before, ["column_name", "value"], "left").groupBy("month", "column_name", "answered", "all_before")
           .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
                F.sum(F.when(F.col("value").isNotNull() & F.col("before").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
                F.sum(F.when(F.col("value").isNotNull(), apart)).alias("apart"), F.coalesce(F.sum("before"), F.lit(0)).alias("shared")))
    left_over = (F.col("all_before") - F.col("shared")).cast("decimal(19,0)") * whole("answered")
    both = F.lit(2.0) * F.col("answered") * F.col("all_before")
    return per.select("month", "column_name", "rows", "missing", "unseen",
                      F.try_divide((F.col("apart") + left_over).cast("double"), both).alias("distance"))


def holdout_report(rows: DataFrame, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Fit on the keyed 60%, report counts, ratios and exact ROC area on the 40%."""
    train, test = keyed_parts(rows)
    scored = logistic_scores(test, fit_depression_model(train, max_iter, tol).weights)
    report = metrics.classification_report(scored)
    auc = metrics.auc_exact(scored, "margin", "label").select("auc")
    return report.crossJoin(auc)


def svm_holdout_report(rows: DataFrame, iterations: int = 100) -> DataFrame:
    """Train the step-budget SVM on the keyed 60%; exact ROC area on the 40%."""
    train, test = keyed_parts(rows)
    model = fit_svm_sgd(train, "label", "features", iterations=iterations)
    weights = svm_weights(model, FEATURES)
    scored = test.withColumn("score", weights.margin(F.col("features")))
    auc = metrics.auc_exact(scored, "score", "label").select("auc")
    counts = rows.agg(
        F.count_if(split_part(F.col("response_id")) == "train").alias("train_rows"),
        F.count_if(split_part(F.col("response_id")) == "test").alias("test_rows"))
    return counts.crossJoin(auc)


def score_raw_with_saved(spark: SparkSession, raw: DataFrame, model_path: str) -> DataFrame:
    """Encode raw responses with the saved dictionaries and score them with the saved model.

    Rows with a missing or unseen feature answer, or no age, are left out
    (see :func:`quarantine_raw_with_saved` for them).
    """
    saved = load_model(spark, model_path)
    good, _ = encode_or_quarantine(raw, saved.dictionaries, saved.encodings, required=["age"])
    rows = good.select("response_id", feature_array(saved.weights.features).alias("features"))
    return logistic_scores(rows, saved.weights).select("response_id", "probability", "prediction")


def quarantine_raw_with_saved(spark: SparkSession, raw: DataFrame, model_path: str) -> DataFrame:
    """Rows the saved model cannot score, with the first reason."""
    saved = load_model(spark, model_path)
    _, bad = encode_or_quarantine(raw, saved.dictionaries, saved.encodings, required=["age"])
    return bad.select("response_id", "reason")


def dictionary_fit_order_diff(raw: DataFrame, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """Codes fitted on all rows beside codes fitted on complete rows, per value."""
    on_all = fit_dictionaries(raw, columns)
    on_complete = fit_dictionaries(drop_incomplete(raw), columns)
    right = on_complete.select("column_name", "value", F.col("code").alias("code_complete"))
    joined = on_all.select("column_name", "value", F.col("code").alias("code_all")).join(
        right, ["column_name", "value"], "left")
    same = F.coalesce(F.col("code_all") == F.col("code_complete"), F.lit(False))
    return joined.select("column_name", "value", "code_all", "code_complete", same.alias("same"))
