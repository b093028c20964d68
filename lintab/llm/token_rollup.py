"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Changes arrive in named batches of signed counts: +1 for an inserted document, -1 for a
deleted one, both for a revised one. A batch is summed up and appended to the rollup's
table; totals are the sums of all batches, so no batch reads what is already there. A batch
that is sent again, or whose first attempt broke off half-way, counts once: each attempt
says how many rows it has, and the first complete one counts.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.llm.packing import _encoder
from lintab.llm.texts import map_texts
from lintab.session import ensure_checkpoint_dir, scratch_path
from lintab.sources.raw_tables import table_path

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the file's name) and n_tokens of every document.

    The tokenizer is a byte-level vocabulary given as ranks. NULL texts have no tokens.
    """
    with open(ranks_file, "rb") as file:
        ranks_text = file.read()
    version = os.path.basename(ranks_file).split(".")[0]

    def make():
        encode = _encoder(ranks_text)
        return lambda text: (len(encode(text.decode("utf-8", "replace"))),)

    counted = map_texts(docs, ["doc_id", "source", "lang"], {"n_tokens": "long"}, make)
    return counted.withColumn("tokenizer", F.lit(version))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(1))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(-1))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that put new counts in the place of old ones, also under other keys."""
    return deleted(old).unionByName(inserted(new))


def commit(path: str, batch: str, changes: DataFrame) -> None:
    """Append a batch of signed counts to the rollup at ``path``.

    Repeated rows count as often as they occur, NULL keys as a group of their own, and NULL
    token counts as 0. An empty batch is recorded too.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    delta = changes.groupBy(*KEYS).agg(
        F.sum("sign").alias("n_docs"),
        F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
    # A row of zeros without keys stands for the batch itself, which may hold no other.
    kind = {f.name: f.dataType for f in delta.schema}
    zeros = changes.sparkSession.range(1).select(*[F.lit(None if c in KEYS else 0).cast(kind[c]).alias(c) for c in kind])
    delta = delta.unionByName(zeros).checkpoint()
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"  # earlier attempts sort first
    (delta.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt), "rows": F.lit(delta.count())})
     .write.mode("append").parquet(path))


def totals(spark: SparkSession, path: str) -> DataFrame:
    """n_docs and n_tokens per source, lang and tokenizer; groups that are empty again go."""
    rows = spark.read.parquet(path)
    whole = rows.groupBy("batch", "attempt").agg(F.count("*").alias("there"), F.max("rows").alias("rows")).where("there = rows")
    counting = whole.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (rows.join(F.broadcast(counting), ["batch", "attempt"])  # one short row per batch
            .groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .where("n_docs <> 0 OR n_tokens <> 0"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all documents, committed as one batch of inserts to a new rollup."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = scratch_path(spark, "token-rollup")
    commit(path, "documents", inserted(count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))))
    return totals(spark, path)
