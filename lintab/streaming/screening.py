"""Streaming confusion counts per screening instrument.

A stateful streaming aggregation keeps one row of counts per instrument
in the state store (checkpointed, so restarts resume from it); each
micro-batch emits the instruments it changed, and the keyed table keeps
the latest emitted row per instrument.  The final table equals a batch
count over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintab.operators.metrics import CONFUSION_COLUMNS, confusion_aggs
from lintab.streaming.keyed_table import read_latest, write_batch
from lintab.streaming.runner import run_until_caught_up


def confusion(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Maintain per-instrument confusion counts as scores arrive."""
    counts = stream.groupBy("screener").agg(*confusion_aggs("outcome", "predicted"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    run_until_caught_up(counts, process, checkpoint, output_mode="update")


def confusion_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest counts per instrument."""
    return read_latest(spark, table_path, ["screener"]).select("screener", *CONFUSION_COLUMNS)
