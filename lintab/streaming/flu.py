"""Streaming influenza jobs: latest-revision ingest, and scoring with a saved classifier.

Late rows are never dropped for lateness: there is no watermark, and the
keyed table decides which revision wins by ``reported_at`` (then the
larger ``row_id``), not by arrival.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.operators.dictionary import dictionary_sizes, encode, failure_reason
from lintab.operators.linear_models import logistic_scores
from lintab.operators.vectors import feature_array
from lintab.operators.tables import spread
from lintab.plans import flu as plan
from lintab.sources.model_store import load_model, save_model
from lintab.sources.raw_tables import FLU_WEEKLY
from lintab.streaming.keyed_table import read_latest, write_batch
from lintab.streaming.runner import run_until_caught_up

REVISION_KEY = ["area", "week_ending", "disease"]


def ingest(spark: SparkSession, stream: DataFrame, table_path: str, quarantine_path: str,
           checkpoint: str) -> None:
    """Merge arriving reports into a table keyed by area, week and disease.

    Rows with a NULL or negative case count are quarantined.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        valid = F.col("infected").isNotNull() & (F.col("infected") >= 0)
        write_batch(batch.where(valid), table_path, batch_id)
        reason = F.when(F.col("infected").isNull(), F.lit("missing infected")).otherwise(
            F.lit("negative infected"))
        write_batch(batch.where(~valid).select("row_id", "reported_at", reason.alias("reason")),
                    quarantine_path, batch_id)
        batch.unpersist()

    run_until_caught_up(stream, process, checkpoint)


def latest_revisions(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per area, week and disease: the latest reported (then largest row_id)."""
    merged = read_latest(spark, table_path, REVISION_KEY,
                         [F.col("reported_at"), F.col("row_id")])
    return merged.select(*FLU_WEEKLY.fieldNames())


def prepare_scoring(spark: SparkSession, raw: DataFrame, cutoff: datetime, model_path: str,
                    max_iter: int = 100, tol: float = 1e-6) -> None:
    """Fit dictionaries and the outbreak classifier on rows reported before ``cutoff``; save."""
    early = raw.where(F.col("reported_at") < F.timestamp_seconds(F.lit(int(cutoff.timestamp()))))
    dictionaries = plan.fit_flu_dictionaries(early)
    rows = plan.encoded_rows(early, dictionaries, plan.outbreak_label)
    fit = plan.fit_outbreak_model(rows, max_iter, tol)
    save_model(spark, model_path, "logistic", fit.weights, fit.model, "infected",
               dictionaries=dictionaries, encodings=plan.CATEGORY_CODES)


def _feature_failure(encodings) -> F.Column:
    nan = F.coalesce(*[F.when(F.isnan(c), F.lit(f"nan {c}"))
                       for c in ("avg_household_size", "median_age")])
    return F.coalesce(failure_reason(encodings, plan.NUMERIC_FEATURES), nan)


def score(spark: SparkSession, stream: DataFrame, model_path: str, cutoff: datetime,
          predictions_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Score reports on or after ``cutoff``; rows that cannot be encoded are quarantined."""
    saved = load_model(spark, model_path)
    sizes = dictionary_sizes(saved.dictionaries)
    cutoff_ts = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        late = batch.where(F.col("reported_at") >= cutoff_ts)
        encoded = encode(late, saved.dictionaries, saved.encodings, sizes).withColumn(
            "_reason", _feature_failure(saved.encodings))
        encoded.persist(StorageLevel.MEMORY_AND_DISK)
        rows = encoded.where(F.col("_reason").isNull()).select(
            "row_id", "reported_at", feature_array(saved.weights.features).alias("features"))
        scored = logistic_scores(rows, saved.weights)
        write_batch(scored.select("row_id", "probability", "prediction", "reported_at"),
                    predictions_path, batch_id)
        write_batch(encoded.where(F.col("_reason").isNotNull())
                    .select("row_id", "reported_at", F.col("_reason").alias("reason")),
                    quarantine_path, batch_id)
        encoded.unpersist()

    run_until_caught_up(stream, process, checkpoint)


def predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    """One prediction per distinct row_id (re-sent copies score the same)."""
    merged = read_latest(spark, predictions_path, ["row_id"], [F.col("reported_at")])
    return merged.select("row_id", "probability", "prediction")
