"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, one of each group of near copies stays, passages that occur earlier are
cut out, documents that hold benchmark items go, and the rest is packed. Each stage takes
``(spark, docs, tables_dir)`` and returns the documents it keeps with their columns; the
last returns the packed pieces.
"""

from pyspark.sql import DataFrame, SparkSession

from lintab.llm import chunks, decontamination, ngram_join, packing, toxicity
from lintab.session import scratch_path
from lintab.sources.raw_tables import table_path


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("near_copies", ngram_join.without_near_copies),
    ("repeated_passages", chunks.without_repeated_passages),
    ("benchmark_items", decontamination.without_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
