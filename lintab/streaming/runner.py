"""Reading raw tables as file streams and running micro-batch jobs.

A producer drops Parquet files into a folder; the stream picks them up in
arrival order.  Every job checkpoints its progress (and any state) under
a caller-given folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` (optionally only names matching ``file_glob``) as a stream.

    ``folder`` may be a glob pattern, also one that matches a single file.

    The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(schema)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None,
                  output_mode: str = "append") -> StreamingQuery:
    """Start ``process(batch_df, batch_id)`` for each micro-batch.

    ``available_now`` processes what has arrived and stops (a scheduled
    job); otherwise the query keeps running with ``processing_time``.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has arrived, then return."""
    start_batches(stream, process, checkpoint, True, output_mode=output_mode).awaitTermination()
