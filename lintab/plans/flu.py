"""Weekly influenza pipelines: prune, encode, classify outbreak weeks, regress cases.

The table has one row per reporting area, week and disease, with re-sent
batches (identical rows, same ``row_id``) and revisions (same area, week
and disease with a later ``reported_at``).  The batch jobs keep every row
as stored; the streaming ingest (:mod:`lintab.streaming.flu`) builds the
latest-revision table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.functions.columns import complete
from lintab.operators import metrics
from lintab.operators.dictionary import encode, fit_dictionaries
from lintab.operators.linear_models import (LinearWeights, exact_elastic_net, fit_logistic, logistic_scores,
                                            regression_scores)
from lintab.operators.ranking import freeze
from lintab.operators.split import split_part
from lintab.operators.tables import drop_columns
from lintab.operators.vectors import feature_array
from lintab.sources import csv as csv_io
from lintab.sources.model_store import save_model
from lintab.sources.raw_tables import FLU_WEEKLY, read_parquet

# Columns no model uses, as the source file names them (matched regardless
# of case; a name the table lacks is ignored).
UNUSED_COLUMNS = [
    "ROW_ID", "Week_Ending", "AREA", "Number_Households", "Beds_Adult_Facility_Care",
    "Beds_Hospital", "County_Served_Hospital", "Service_Hospital", "Unemp_Rate",
    "Median_Family_Income", "Discharges_Other_Hospital_Intervention",
    "Discharges_Respiratory_System_Interventions", "Total_Charge_Other_Hospital_Intervention",
    "Total_Charge_Respiratory_System_Interventions", "Beds_Total",
]
CATEGORY_CODES: dict[str, str] = {
    "county": "indexed_county",
    "region": "indexed_region",
    "disease": "indexed_disease",
}
# Encoded categories and the listed-but-unused season leave the encoded table.
SOURCE_COLUMNS = ["county", "region", "disease", "season"]
NUMERIC_FEATURES = ["year", "month", "week", "avg_household_size", "population", "under_18",
                    "age_18_24", "age_25_44", "age_45_64", "above_65", "median_age"]
FEATURES = [*NUMERIC_FEATURES, *CATEGORY_CODES.values()]
SELECTED_COLUMNS = ["row_id", "county", "region", "disease", *NUMERIC_FEATURES, "infected"]
# Elastic-net penalty of the case regression: overall strength and the L1 share.
REG_PARAM = 0.05
ELASTIC_NET = 0.99


def outbreak_label(df: DataFrame) -> Column:
    """1.0 for a week with at least one confirmed case, else 0.0."""
    return F.when(F.col("infected") >= 1, F.lit(1.0)).otherwise(F.lit(0.0))


def case_count_label(df: DataFrame) -> Column:
    """The confirmed case count as a double."""
    return F.col("infected").cast("double")


def fit_flu_dictionaries(raw: DataFrame) -> DataFrame:
    """County, region and disease codes over all rows, repeats counting each time."""
    return fit_dictionaries(raw, list(CATEGORY_CODES))


def encoded_rows(raw: DataFrame, dictionaries: DataFrame,
                 label: Callable[[DataFrame], Column] | None = outbreak_label,
                 keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Encoded rows with complete features (and infected when a label is asked).

    Returns ``keep`` columns, ``features`` (array<double>, order of
    ``FEATURES``) and ``label``.  Rows with a NULL or NaN feature are dropped.
    """
    return complete_rows(encode(raw, dictionaries, CATEGORY_CODES), label, keep)


def complete_rows(encoded: DataFrame, label: Callable[[DataFrame], Column] | None = outbreak_label,
                  keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """The rows of :func:`encoded_rows` from a table that is already encoded."""
    needed = [*FEATURES, "infected"] if label is not None else FEATURES
    kept = encoded.where(complete(encoded, needed, nan_is_missing=True))
    cols = [*keep, feature_array(FEATURES).alias("features")]
    if label is not None:
        cols.append(label(kept).alias("label"))
    return kept.select(*cols)


def feature_vectors(raw: DataFrame) -> DataFrame:
    """``(row_id, features)`` for every row with all fourteen features present."""
    return encoded_rows(raw, fit_flu_dictionaries(raw), label=None)


def fit_outbreak_model(rows: DataFrame, max_iter: int = 100, tol: float = 1e-6):
    """Maximum-likelihood logistic regression of the outbreak label; returns the fit."""
    return fit_logistic(rows, FEATURES, "features", "label", max_iter=max_iter, tol=tol)


def run_prune_encode_classify(spark: SparkSession, input_path: str, output_path: str,
                              model_path: str,
                              label: Callable[[DataFrame], Column] = outbreak_label,
                              max_iter: int = 100, tol: float = 1e-6,
                              overwrite: bool = False) -> DataFrame:
    """Entry point: prune, encode, write the encoded CSV, fit and save the classifier.

    Returns ``(row_id, label, probability, prediction)`` for every row the
    model was fitted on.
    """
    raw = read_parquet(spark, input_path, FLU_WEEKLY)
    dictionaries = fit_flu_dictionaries(raw)
    unused = [c for c in UNUSED_COLUMNS if c != "ROW_ID"]
    encoded = freeze(drop_columns(encode(raw, dictionaries, CATEGORY_CODES), [*unused, *SOURCE_COLUMNS]))
    csv_io.write_csv(encoded.drop("row_id"), output_path, overwrite)
    rows = complete_rows(encoded, label)
    fit = fit_outbreak_model(rows, max_iter, tol)
    save_model(spark, model_path, "logistic", fit.weights, fit.model, "infected",
               dictionaries=dictionaries, encodings=CATEGORY_CODES, overwrite=overwrite)
    return logistic_scores(rows, fit.weights).select("row_id", "label", "probability", "prediction")


def keyed_split(raw: DataFrame, seed: int = 11, train_share: float = 0.6) -> DataFrame:
    """``(row_id, part)`` per row; re-sent copies share a part."""
    return raw.select("row_id", split_part(F.col("row_id"), (train_share, 1 - train_share),
                                           seed).alias("part"))


def _parts(rows: DataFrame):
    tagged = rows.withColumn("_part", split_part(F.col("row_id")))
    return (tagged, tagged.where(F.col("_part") == "train"),
            tagged.where(F.col("_part") == "test"))


def outbreak_holdout_report(rows: DataFrame, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Fit on the keyed 60%, report counts, ratios and ROC area of probabilities on the 40%."""
    _, train, test = _parts(rows)
    scored = logistic_scores(test, fit_outbreak_model(train, max_iter, tol).weights)
    auc = metrics.auc_exact(scored, "probability", "label").select("auc")
    return metrics.classification_report(scored).crossJoin(auc)


def case_weights(rows: DataFrame) -> LinearWeights:
    """The exact elastic-net weights of the case regression."""
    return exact_elastic_net(rows, FEATURES, reg_param=REG_PARAM, elastic_net=ELASTIC_NET)


def case_regression_report(spark: SparkSession, rows: DataFrame, weights: LinearWeights) -> DataFrame:
    m = metrics.regression_metrics(regression_scores(rows, weights)).first()
    return weights.terms(spark, extra=[("rmse", m["rmse"]), ("r2", m["r2"])])


def case_regression_holdout(rows: DataFrame) -> DataFrame:
    tagged, train, test = _parts(rows)
    m = metrics.regression_metrics(regression_scores(test, case_weights(train)))
    counts = tagged.agg(F.count_if(F.col("_part") == "train").alias("train_rows"),
                        F.count_if(F.col("_part") == "test").alias("test_rows"))
    return counts.crossJoin(m.select("rmse", "r2"))


def run_case_regression(spark: SparkSession, input_path: str, model_path: str,
                        overwrite: bool = False) -> DataFrame:
    """Entry point: encode, fit the case regression, save it with its dictionaries, report.

    The rows are encoded once and stored for the fit and the report.
    """
    raw = read_parquet(spark, input_path, FLU_WEEKLY)
    dictionaries = fit_flu_dictionaries(raw)
    rows = freeze(encoded_rows(raw, dictionaries, case_count_label, keep=()))
    weights = case_weights(rows)
    save_model(spark, model_path, "linear", weights, label="infected", dictionaries=dictionaries,
               encodings=CATEGORY_CODES, overwrite=overwrite)
    return case_regression_report(spark, rows, weights)


def latest_counts(raw: DataFrame) -> DataFrame:
    """season, region, disease, area, week_ending and infected of the latest revisions.

    Case and surrounding spaces of region and disease don't matter; reports without a case
    count are left out.
    """
    tidy = lambda c: F.lower(F.trim(c)).alias(c)
    return (raw.where("infected >= 0").select("season", tidy("region"), tidy("disease"), "area", "week_ending", "infected",
                                              "reported_at", "row_id")
            .groupBy("area", "week_ending", "disease")
            .agg(F.max_by(F.struct("season", "region", "infected"), F.struct("reported_at", "row_id")).alias("last"))
            .select("area", "week_ending", "disease", "last.*"))


def season_report(raw: DataFrame) -> DataFrame:
    """Cases, reporting areas and the peak week of every season, region and disease.

    Of each area, week and disease only the latest revision counts. Case and surrounding
    spaces of region and disease don't matter; reports without a case count are left out.
    Areas are added up by week first, so a region with most of the rows is spread over tasks.
    """
    latest = latest_counts(raw)
    group = ["season", "region", "disease"]
    weeks = latest.groupBy(*group, "week_ending").agg(F.sum("infected").alias("n"))
    peak = F.struct("n", -F.unix_date("week_ending"))
    areas = latest.groupBy(*group, "area").count().groupBy(*group).agg(F.count(F.lit(1)).alias("areas"))
    found = weeks.groupBy(*group).agg(F.sum("n").alias("cases"), F.max_by("week_ending", peak).alias("peak_week"),
                                      F.max("n").alias("peak_cases"))
    areas = areas.withColumnsRenamed({c: f"_{c}" for c in group})
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return found.join(areas, same).select(*group, "areas", "cases", "peak_week", "peak_cases")


def excess_weeks(raw: DataFrame, years: int = 5) -> DataFrame:
    """Weeks in which a region has unusually many cases per reporting area for the time of year.

    A week is held against the same week and its two neighbours in each of the ``years``
    before, as far as they were reported. Its rate is in excess above their mean plus two
    standard deviations. Each week is sent to the weeks that it serves as a baseline, at most
    3 * ``years`` rows, after all areas are added up.
    """
    group = ["region", "disease", "week_ending"]
    weeks = (latest_counts(raw).groupBy(*group, "area").agg(F.sum("infected").alias("n"))
             .groupBy(*group).agg(F.count(F.lit(1)).alias("areas"), F.sum("n").alias("cases"))
             .withColumn("rate", F.col("cases") / F.col("areas")))
    shifts = F.array(*[F.lit(364 * year + days) for year in range(1, years + 1) for days in (-7, 0, 7)])
    own = weeks.select(*group, "areas", "cases", "rate", F.lit(None).cast("double").alias("past"))
    past = weeks.select("region", "disease", "week_ending", F.col("rate").alias("past"), F.explode(shifts).alias("days")).select(
        "region", "disease", F.date_add("week_ending", F.col("days")).alias("week_ending"),
        *[F.lit(None).cast(kind).alias(c) for c, kind in (("areas", "long"), ("cases", "long"), ("rate", "double"))], "past")
    found = own.union(past).groupBy(*group).agg(
        *[F.max(c).alias(c) for c in ("areas", "cases", "rate")], F.count("past").cast("int").alias("baseline_weeks"),
        F.avg("past").alias("expected"), F.stddev_samp("past").alias("spread")).where("areas IS NOT NULL")
    return (found.withColumn("threshold", F.col("expected") + 2 * F.col("spread"))
            .withColumn("excess", F.col("rate") > F.col("threshold")).drop("spread"))
