"""Substring deduplication with content-defined chunks.

A gear hash rolls over the text. A word boundary becomes a chunk boundary where the hash is
the smallest among the neighbouring boundaries, so cuts depend on some words around them
only: text inserted elsewhere moves the chunks but does not change them. Equal minima are all
cuts, so a line repeated over and over falls into equal chunks. Chunks are
deduplicated by digest in runs of some words, the first occurrence in order of document and
position counting as the original. Repeated runs that overlap make a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintab.llm.texts import map_texts
from lintab.session import ensure_checkpoint_dir
from lintab.sources.raw_tables import table_path

GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)
REACH = 3  # boundaries on either side whose hashes a cut may equal but not exceed
#: Words of repeated chunks that make a passage. Passages lose some 16 words to the chunks
#: at their ends that also hold text outside, so this finds those of 50 words and more.
MIN_WORDS = 25
COMMON, PARTS = 10_000, 64  # most stretches that count as common, and the parts that each is dealt to
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte; it covers the last 16 bytes."""
    rolled = GEAR[data]
    for step in (1, 2, 4, 8):
        before = rolled[:-step] << np.uint16(step)
        rolled = rolled.copy()
        rolled[step:] += before
    return rolled


def cut(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (in bytes) and number of words of each chunk; they cover the text."""
    data = np.frombuffer(text, np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1])) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    value = np.full(len(starts) + 2 * REACH, np.iinfo(np.int64).max)
    value[REACH:len(value) - REACH][1:] = gear_hash(data)[starts[1:] - 1]
    own, lowest = value[REACH:-REACH], np.ones(len(starts), bool)
    for k in range(1, REACH + 1):
        lowest &= (own <= value[REACH - k:-REACH - k]) & (own <= value[REACH + k:len(value) - REACH + k])
    lowest[0] = True
    first = np.flatnonzero(lowest)
    begins = starts[first]
    begins[0] = 0
    return begins, np.append(begins[1:], len(text)), np.diff(np.append(first, len(starts)))


def stretches(text: bytes, min_words: int) -> tuple[np.ndarray, ...]:
    """From every chunk on, the shortest run of whole chunks with ``min_words`` words or more.

    Returns digest, number of words before it, start and length in bytes, and words.
    """
    begins, ends, words = cut(text)
    total = np.append(0, np.cumsum(words))
    last = np.searchsorted(total, total[:-1] + min_words)  # chunk after the run; beyond the text if words run out
    place = np.flatnonzero(last < len(total))
    last = last[place]
    chunks = np.array([xxhash.xxh3_64_intdigest(b" ".join(text[a:b].split())) for a, b in zip(begins.tolist(), ends.tolist())],
                      np.uint64).tobytes()
    digests = [xxhash.xxh3_64_intdigest(chunks[8 * a:8 * b]) - (1 << 63) for a, b in zip(place.tolist(), last.tolist())]
    start = begins[place]
    return np.array(digests, np.int64), total[place], start, ends[last - 1] - start, total[last] - total[place]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Passages of each document that occur earlier, in another document or in the same.

    Columns: doc_id, start and length in bytes of UTF-8, n_words, and first_doc_id, the
    document that holds the original (of several, the smallest). Chunks make a passage only
    where they also stand together earlier, over ``min_words`` words at least. Rows equal in
    doc_id and text count as one document. NULL and blank texts have no passages. ``keep``
    names further columns to return.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    fields = {"digest": "long", "place": "long", "start": "long", "length": "long", "words": "long"}
    found = map_texts(marked, ["doc_id", "__row", *keep], fields, lambda: lambda text: stretches(text, min_words), many=True)

    place = F.struct("doc_id", "__row", "place")
    firsts = (found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
              .where("first <> last").select(F.col("digest").alias("same"), "first", "n").checkpoint())
    # Stretches that make up over 1 / COMMON of all repeats, so fewer than COMMON, are dealt to many tasks.
    least = (firsts.agg(F.sum("n")).first()[0] or 0) / COMMON
    common = F.broadcast(firsts.where(F.col("n") > least).select(F.col("same").alias("often")))
    firsts = firsts.withColumn("part", F.explode(F.sequence(F.lit(0), F.when(F.col("n") > least, PARTS - 1).otherwise(0))))
    dealt = found.join(common, F.col("digest") == F.col("often"), "left").withColumn(
        "own", F.when(F.col("often").isNull(), 0).otherwise(F.pmod(F.hash("__row", "place"), F.lit(PARTS))))
    again = (dealt.join(firsts, (F.col("digest") == F.col("same")) & (F.col("own") == F.col("part")))
             .where("NOT (first.__row = __row AND first.place = place)")
             .select("doc_id", "__row", *keep, "place", "start", (F.col("start") + F.col("length")).alias("end"), "words",
                     F.col("first.doc_id").alias("first_doc_id")).distinct())

    # Stretches that overlap make one passage.
    by_place = Window.partitionBy("doc_id", "__row").orderBy("place")
    before = F.lag("end").over(by_place)
    runs = again.withColumn("opens", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(by_place))
    return (runs.groupBy("doc_id", "__row", *keep, "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("place").alias("low"),
                 F.max(F.col("place") + F.col("words")).alias("high"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", *keep, "start", (F.col("end") - F.col("start")).alias("length"),
                    (F.col("high") - F.col("low")).alias("n_words"), "first_doc_id"))


def without_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated passages cut out; texts that hold nothing else go.

    A column n_chars, if there is one, is set anew where a text changes.
    """
    marked = docs.withColumn("__text_hash", F.xxhash64("text"))
    spans = (repeated_passages(marked.select("doc_id", "text", "__text_hash"), min_words, ("__text_hash",))
             .groupBy("doc_id", "__text_hash").agg(F.collect_set(F.struct("start", "length")).alias("__spans"))
             .withColumnsRenamed({"doc_id": "__id", "__text_hash": "__hash"}))
    joined = marked.join(spans, marked["doc_id"].eqNullSafe(spans["__id"]) & (marked["__text_hash"] == spans["__hash"]), "left")
    at = joined.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column("__spans").to_pylist()):
                if spans:
                    data, kept, end = texts[i].encode(), [], 0
                    for start, length in sorted((s["start"], s["length"]) for s in spans):
                        kept.append(data[end:start])
                        end = start + length
                    texts[i] = b"".join([*kept, data[end:]]).decode()
            arrays = batch.columns
            arrays[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    rewritten = joined.mapInArrow(rewrite, joined.schema).where("__spans IS NULL OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        rewritten = rewritten.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return rewritten.select(*docs.columns)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages in all documents."""
    return repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with passages that occur earlier cut out."""
    return without_passages(docs)
