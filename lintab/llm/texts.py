"""Shared helpers: running Python over whole texts in Arrow batches, words, folds, samples.

Texts are handled as UTF-8 bytes. A NULL text counts as an empty one. Words are the
stretches between ASCII white space (space, tab, line feed, vertical tab, form feed,
carriage return), which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
}
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_texts(docs: DataFrame, keep: Iterable[str], fields: dict[str, str],
              make: Callable[[], Callable], many: bool = False, batched: bool = False) -> DataFrame:
    """Run a function over every whole text and put its values beside the kept columns.

    ``make`` is called once per task and returns the function. That function gets one
    text as bytes and returns one value per field, or with ``many`` one array per field,
    which become as many rows. With ``batched`` it gets a list of texts and returns a list
    of such tuples. Field names must not clash with kept columns.
    """
    keep = list(keep)
    source = docs.select(*[docs[f"`{c}`"] for c in keep], docs["text"].alias("__text"))
    schema = StructType([source.schema[c] for c in keep]
                        + [StructField(k, StructType.fromDDL(f"x {v}")[0].dataType) for k, v in fields.items()])
    types = [ARROW[v] for v in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            text = batch.column(len(keep)).cast(pa.binary())
            for start in range(0, len(text), 500):
                texts = [x or b"" for x in text.slice(start, 500).to_pylist()]
                rows = apply(texts) if batched else list(map(apply, texts))
                part = batch.slice(start, 500)
                if many:
                    counts = [len(r[0]) for r in rows]
                    at = pa.array(np.repeat(np.arange(len(rows)), counts))
                    kept = [part.column(i).take(at) for i in range(len(keep))]
                    made = [pa.array(np.concatenate([r[k] for r in rows]), t) for k, t in enumerate(types)]
                else:
                    kept = [part.column(i) for i in range(len(keep))]
                    made = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays(kept + made, names=schema.names)

    return source.mapInArrow(run, schema)


def frozen(df: DataFrame) -> DataFrame:
    """The rows, written to the checkpoint folder and held in no more partitions than they need."""
    df = df.checkpoint()
    return df.coalesce(max(8, df.count() // 200_000))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; the whole sequence if it is shorter."""
    if len(hashes) == 0:
        return hashes
    n = min(n, len(hashes))
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = mixed(out + hashes[k:len(hashes) - n + 1 + k] + np.uint64(k + 1))
    return out


def fold(doc_id: Column) -> Column:
    """The fold 0 to 4 of a document: CRC-32 of its id as text, modulo 5 (NULL: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(0))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[bytes, int, float]]:
    """Texts to learn from: at most ``per_class`` of either label, with weights.

    Takes the documents with the smallest hashes of their id outside fold 0. The weights
    restore the share that each label has among all labelled documents outside fold 0.
    Rows without id or label are left out; of an id labelled twice, the larger label counts.
    """
    known = (labels.where(labels["doc_id"].isNotNull() & labels[label].isin(0, 1) & (fold(labels["doc_id"]) != 0))
             .groupBy(labels["doc_id"].alias("__id")).agg(F.max(labels[label]).alias("__y")))
    totals = {r["__y"]: r["n"] for r in known.groupBy("__y").agg(F.count("*").alias("n")).collect()}
    order = [F.xxhash64("__id"), F.col("__id")]
    chosen = known.where("__y = 0").orderBy(*order).limit(per_class).union(
        known.where("__y = 1").orderBy(*order).limit(per_class))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
            .groupBy("__id", "__y").agg(F.min("text").alias("text")).orderBy(*order).collect())
    sizes = {y: sum(r["__y"] == y for r in rows) for y in (0, 1)}
    return [((r["text"] or "").encode(), r["__y"], totals[r["__y"]] / sizes[r["__y"]]) for r in rows]
