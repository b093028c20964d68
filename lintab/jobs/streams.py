"""Streaming jobs over a folder of raw tables: each is ``job(spark, tables_dir)``.

Each reads its raw table as a file stream, processes everything that has
arrived (``availableNow``), and returns the resulting keyed table.  Models,
dictionaries, checkpoints and output tables go to a fresh path under the
shared folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lintab.jobs.sql_text import encoded_sql
from lintab.plans.survey import ANSWER_CODES
from lintab.session import scratch_path
from lintab.sources.raw_tables import (FLU_WEEKLY, SCREENING_SCORES, SURVEY_RESPONSES,
                                       read_table)
from lintab.streaming import flu as flu_stream
from lintab.streaming import screening as screening_stream
from lintab.streaming import survey as survey_stream
from lintab.streaming.runner import file_stream

# Rows received before this instant fit the survey dictionaries and model.
SURVEY_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)
# Reports before this instant fit the influenza dictionaries and classifier.
FLU_CUTOFF = datetime(2016, 1, 1, tzinfo=timezone.utc)
EXACT_TOL = 1e-6
EXACT_MAX_ITER = 100
# Files that one micro-batch takes, so a long history comes in pieces.
FILES_PER_BATCH = 1000


def _stream(spark, tables_dir, name, schema):
    # In braces the path is a pattern, which stands for a single file as well as for a folder.
    return file_stream(spark, f"{tables_dir.rstrip('/')}/{{{name}.parquet}}", schema,
                       max_files_per_trigger=FILES_PER_BATCH)


def survey_encode_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode arriving survey responses with saved dictionaries; upsert by response_id."""
    out = scratch_path(spark, "survey-stream-encode")
    survey_stream.prepare_dictionaries(read_table(spark, tables_dir, "survey_responses"),
                                       SURVEY_CUTOFF, f"{out}/dictionaries")
    survey_stream.encode_merge(
        spark, _stream(spark, tables_dir, "survey_responses", SURVEY_RESPONSES),
        f"{out}/dictionaries", f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint")
    return survey_stream.encoded_table(spark, f"{out}/table")


def survey_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score arriving survey responses with a saved model and dictionaries."""
    out = scratch_path(spark, "survey-stream-score")
    survey_stream.prepare_scoring(spark, read_table(spark, tables_dir, "survey_responses"),
                                  SURVEY_CUTOFF, f"{out}/model", EXACT_MAX_ITER, EXACT_TOL)
    survey_stream.score(
        spark, _stream(spark, tables_dir, "survey_responses", SURVEY_RESPONSES),
        f"{out}/model", SURVEY_CUTOFF, f"{out}/predictions", f"{out}/quarantine",
        f"{out}/checkpoint")
    return survey_stream.predictions(spark, f"{out}/predictions")


def flu_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest revision per area, week and disease from streamed reports."""
    out = scratch_path(spark, "flu-stream-ingest")
    flu_stream.ingest(spark, _stream(spark, tables_dir, "flu_weekly", FLU_WEEKLY),
                      f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint")
    return flu_stream.latest_revisions(spark, f"{out}/table")


def flu_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score streamed reports from 2016 on with a classifier fitted on earlier ones."""
    out = scratch_path(spark, "flu-stream-score")
    flu_stream.prepare_scoring(spark, read_table(spark, tables_dir, "flu_weekly"), FLU_CUTOFF,
                               f"{out}/model", EXACT_MAX_ITER, EXACT_TOL)
    flu_stream.score(spark, _stream(spark, tables_dir, "flu_weekly", FLU_WEEKLY),
                     f"{out}/model", FLU_CUTOFF, f"{out}/predictions", f"{out}/quarantine",
                     f"{out}/checkpoint")
    return flu_stream.predictions(spark, f"{out}/predictions")


def screening_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-instrument confusion counts maintained over a stream of scores."""
    out = scratch_path(spark, "screening-stream")
    screening_stream.confusion(
        spark, _stream(spark, tables_dir, "screening_scores", SCREENING_SCORES),
        f"{out}/table", f"{out}/checkpoint")
    return screening_stream.confusion_table(spark, f"{out}/table")


# ------------------------------------------------------------------ expected results

FLU_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY area, week_ending, disease
                               ORDER BY reported_at DESC, row_id DESC) AS rn
  FROM flu_weekly WHERE infected IS NOT NULL AND infected >= 0
) WHERE rn = 1
"""

SURVEY_ENCODE_MERGE_SQL = encoded_sql(
    "survey_responses", ANSWER_CODES, keep=["response_id", "age"],
    row_filter="age IS NOT NULL",
    dictionary_filter="received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'")
