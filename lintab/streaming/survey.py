"""Streaming survey jobs: encode-and-merge, and scoring with a saved model.

Dictionaries (and the model) are fitted on rows received before a cutoff
and saved before the stream starts; each micro-batch then encodes with
the saved copies, so codes never depend on which rows arrived when.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.operators.dictionary import dictionary_sizes, encode_or_quarantine, fit_dictionaries
from lintab.operators.linear_models import logistic_scores
from lintab.operators.vectors import feature_array
from lintab.operators.tables import spread
from lintab.plans import survey as plan
from lintab.sources.model_store import load_dictionaries, load_model, save_dictionaries, save_model
from lintab.streaming.keyed_table import read_latest, write_batch
from lintab.streaming.runner import run_until_caught_up


def cutoff_column(cutoff: datetime) -> F.Column:
    """A timestamp literal for an aware ``datetime`` (independent of session time zone)."""
    return F.timestamp_seconds(F.lit(int(cutoff.timestamp())))


def prepare_dictionaries(raw: DataFrame, cutoff: datetime, path: str) -> None:
    """Fit the nine answer dictionaries on rows received before ``cutoff`` and save them."""
    early = raw.where(F.col("received_at") < cutoff_column(cutoff))
    save_dictionaries(fit_dictionaries(early, plan.ANSWER_COLUMNS), path)


def encode_merge(spark: SparkSession, stream: DataFrame, dictionaries_path: str,
                 table_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Encode arriving responses and upsert them into a table keyed by response_id.

    Rows with a NULL age or answer, or an answer the dictionaries lack, go
    to the quarantine table with the reason.
    """
    dictionaries = load_dictionaries(spark, dictionaries_path)
    sizes = dictionary_sizes(dictionaries)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        good, bad = encode_or_quarantine(batch, dictionaries, plan.ANSWER_CODES,
                                         required=["age"], sizes=sizes)
        write_batch(good.select(*plan.ENCODED_COLUMNS, "received_at"), table_path, batch_id)
        write_batch(bad.select("response_id", "received_at", "reason"), quarantine_path, batch_id)
        batch.unpersist()

    run_until_caught_up(stream, process, checkpoint)


def encoded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table: the latest received row per response."""
    merged = read_latest(spark, table_path, ["response_id"], [F.col("received_at")])
    return merged.select(*plan.ENCODED_COLUMNS)


def prepare_scoring(spark: SparkSession, raw: DataFrame, cutoff: datetime, model_path: str,
                    max_iter: int = 100, tol: float = 1e-6) -> None:
    """Fit dictionaries and the depression model on rows received before ``cutoff``; save both."""
    early = raw.where(F.col("received_at") < cutoff_column(cutoff))
    dictionaries = fit_dictionaries(early, plan.ANSWER_COLUMNS)
    encoded, _ = plan.encode_then_clean(early, dictionaries)
    fit = plan.fit_depression_model(plan.feature_rows(encoded), max_iter, tol)
    save_model(spark, model_path, "logistic", fit.weights, fit.model, plan.LABEL,
               dictionaries=dictionaries, encodings=plan.FEATURE_SOURCES)


def score(spark: SparkSession, stream: DataFrame, model_path: str, cutoff: datetime,
          predictions_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Score responses received on or after ``cutoff`` with the saved model."""
    saved = load_model(spark, model_path)
    sizes = dictionary_sizes(saved.dictionaries)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        late = batch.where(F.col("received_at") >= cutoff_column(cutoff))
        late.persist(StorageLevel.MEMORY_AND_DISK)
        good, bad = encode_or_quarantine(late, saved.dictionaries, saved.encodings,
                                         required=["age"], sizes=sizes)
        rows = good.select("response_id", "received_at",
                           feature_array(saved.weights.features).alias("features"))
        scored = logistic_scores(rows, saved.weights)
        write_batch(scored.select("response_id", "probability", "prediction", "received_at"),
                    predictions_path, batch_id)
        write_batch(bad.select("response_id", "received_at", "reason"), quarantine_path, batch_id)
        late.unpersist()

    run_until_caught_up(stream, process, checkpoint)


def predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    """One prediction per response (the latest received)."""
    merged = read_latest(spark, predictions_path, ["response_id"], [F.col("received_at")])
    return merged.select("response_id", "probability", "prediction")
