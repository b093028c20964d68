"""A keyed table that streaming jobs upsert into, stored as plain Parquet.

Each micro-batch writes its rows to its own folder ``<table>/batch=<id>``
with mode ``overwrite``.  A batch replayed after a failure rewrites the
same folder, so the sink is idempotent and the stream exactly-once.
Readers see the table merged on read: for each key, the row with the
greatest ordering value wins (an aggregation with ``max_by`` - partial
aggregation, no sort, no single task per key range).

:func:`compact` rewrites the merged view into a new table, which takes
further batches, so a long-running job can move on to it and keep reads cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
COMPACTED_BATCH = -1  # below the id of any streamed batch


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; replaying the batch replaces them."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written so far, with the ``batch`` id they came in."""
    return spark.read.parquet(path)


def latest_rows(rows: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (compared left to right)."""
    value_cols = [c for c in rows.columns if c not in key]
    rank = F.struct(*order)
    merged = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), rank).alias("_row"))
    return merged.select(*key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def read_latest(spark: SparkSession, path: str, key: Sequence[str],
                order: Sequence[Column] | None = None) -> DataFrame:
    """The merged table; by default a later batch replaces an earlier one."""
    rows = read_batches(spark, path)
    order = list(order) if order is not None else [F.col(BATCH_COLUMN)]
    return latest_rows(rows, key, [*order, F.col(BATCH_COLUMN)]).drop(BATCH_COLUMN)


def compact(spark: SparkSession, path: str, key: Sequence[str], target: str,
            order: Sequence[Column] | None = None) -> None:
    """Write the merged view of ``path`` to the new table ``target``, as its earliest batch."""
    (read_latest(spark, path, key, order).write.mode("errorifexists")
     .parquet(f"{target}/{BATCH_COLUMN}={COMPACTED_BATCH}"))
