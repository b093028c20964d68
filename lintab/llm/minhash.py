"""Near-duplicate documents by one-permutation hashing.

The hashes of a text's word shingles are cut into equal ranges, one bin each, and the
smallest hash of every bin makes the sketch: one permutation gives all its values. An empty
bin borrows the value of a filled one, found by a fixed sequence of probes of its own
(optimal densification), so short texts have full sketches too.

Bins are grouped into bands. Texts that agree on a whole band meet in its bucket, and there
one member serves as hub: candidate edges lead from it to the others, a star instead of all
pairs. Candidates are confirmed on the full shingle sets. Members that a star leaves apart
are compared with the rest of their bucket by sketch, and near ones confirmed on the spot.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.llm.components import connected_components
from lintab.llm.texts import frozen, map_texts, mixed, ngram_hashes, word_hashes
from lintab.session import ensure_checkpoint_dir, scratch_path
from lintab.sources.raw_tables import table_path

#: Two sets with a similarity of 0.8 miss each other in all bands once in 100,000 times.
BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
PROBES = 4096  # of an empty bin before it takes the next filled one
MARGIN = 0.08  # by which sketches may understate a similarity: four standard deviations
SLICE = 4_000  # members of a bucket that are compared with as many others in one task
SEARCHED_AT_ONCE = 20_000  # members that a task handles together, of many small buckets
MOST_SENT = 2_000_000  # document ids that are sent to every task; more are joined by shuffling


def shingles(text: bytes, n: int) -> np.ndarray:
    """Hashes of the distinct word n-grams, ascending; a shorter text counts as one."""
    return np.unique(ngram_hashes(word_hashes(text.lower().split()), n))


@functools.lru_cache(maxsize=1)
def _probes() -> np.ndarray:
    """The bins that each empty bin looks at, one row per attempt."""
    cells = np.arange(1, PROBES * BINS + 1, dtype=np.uint64).reshape(PROBES, BINS)
    return (mixed(cells << np.uint64(20)) % np.uint64(BINS)).astype(np.int16)


def sketch(grams: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin of a non-empty ascending set, empty bins filled."""
    edges = np.searchsorted(grams, np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))
    filled = np.diff(edges, append=len(grams)) > 0
    source, empty, start, step = np.arange(BINS), np.flatnonzero(~filled), 0, 8
    while len(empty) and start < PROBES:
        looked = _probes()[start:start + step, empty]
        hit = filled[looked]
        done = hit.any(0)
        source[empty[done]] = looked[hit.argmax(0)[done], np.flatnonzero(done)]
        empty, start, step = empty[~done], start + step, 4 * step
    if len(empty):
        there = np.flatnonzero(filled)
        source[empty] = there[np.searchsorted(there, empty) % len(there)]
    return grams[edges[source]]


def bands(grams: np.ndarray, percent: int) -> np.ndarray:
    """The bucket of each band; none for sets too small to be similar to another one."""
    if len(grams) * (100 - percent) < percent:
        return np.empty(0, np.int64)
    values, keys = sketch(grams).reshape(BANDS, ROWS), np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys + values[:, k])
    return keys.view(np.int64)


def similar(x: bytes, y: bytes, percent: int) -> bool:
    """Whether two sets of hashes have a Jaccard similarity of ``percent`` / 100."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirmed(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough."""

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            good = [similar(x, y, percent) for x, y in zip(rows["x"], rows["y"])]
            yield rows.loc[np.array(good, bool), ["a", "b"]]

    member = grams.select(F.col("set_id").alias("b"), F.col("grams").alias("y"))
    hub = grams.select(F.col("set_id").alias("a"), F.col("grams").alias("x"))
    return pairs.join(member, "b").join(hub, "a").mapInPandas(check, "a long, b long")


def _starred(members: DataFrame, percent: int) -> DataFrame:
    """Candidate edges (a, b) from the hub a of each bucket to its other members.

    A set found in many full buckets is likely the text that others were copied from, so it
    serves as hub wherever it occurs, and most edges of its buckets are the same.
    """
    weights = members.groupBy("set_id").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "set_id").groupBy("bucket").agg(
        F.max_by(F.struct("set_id", "size"), F.struct("weight", "set_id")).alias("hub"))
    return (members.join(hubs, "bucket").where("set_id <> hub.set_id")
            .where(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
            .select(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b")).distinct())


def _left_apart(members: DataFrame, found: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket that its star did not connect.

    Each set outside the largest component of its bucket is compared with all members by
    sketch, and those with near sketches are confirmed on the full sets. Full buckets are cut
    into slices, so that a task holds two of them at most, and only links leave it.
    """
    state = (members.join(found, F.col("set_id") == F.col("node"), "left")
             .select("bucket", "set_id", F.coalesce("component", "set_id").alias("component")))
    parts = state.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = (parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                           F.max("n").alias("most"), F.sum("n").alias("all"))
               .where("most < all").select("bucket", "main", F.expr("int(all / {0}) + 1".format(SLICE)).alias("slices"),
                                           F.expr("int((all - most) / {0}) + 1".format(SLICE)).alias("askers")))
    here = frozen(state.join(buckets, "bucket"))
    dealt = lambda parts: F.expr(f"int(pmod(xxhash64(set_id), {parts}))")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["set_id", "component", "grams", "sketch"]
    full = here.join(grams, "set_id")
    held = full.select("bucket", dealt("slices").alias("slice"), every("askers").alias("asker"), *columns, F.lit(False).alias("asks"))
    asks = full.where("component <> main").select(
        "bucket", every("slices").alias("slice"), dealt("askers").alias("asker"), *columns, F.lit(True).alias("asks"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, BINS)
        ids, component, asking = (rows[c].to_numpy() for c in ("set_id", "component", "asks"))
        sets, tried = rows["grams"], {}
        for part in rows.groupby(["bucket", "slice", "asker"]).indices.values():
            there = part[~asking[part]]
            for i in part[asking[part]]:
                near = there[component[there] != component[i]]
                near = near[(sketch[near] == sketch[i]).sum(1) >= (percent / 100 - MARGIN) * BINS]
                for j in near:
                    pair = min(ids[i], ids[j]), max(ids[i], ids[j])
                    if pair not in tried:
                        tried[pair] = similar(sets.iloc[i], sets.iloc[j], percent)
        out = [pair for pair, linked in tried.items() if linked]
        return pd.DataFrame(out, columns=["a", "b"]).astype("int64")

    tasks = here.count() // SEARCHED_AT_ONCE + 1
    return (held.unionByName(asks).groupBy(F.pmod(F.xxhash64("bucket", "slice", "asker"), F.lit(tasks)))
            .applyInPandas(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest linked doc_id) of every document row.

    Documents link when their sets of word n-grams have a Jaccard similarity of ``percent``
    / 100 or more. Words are lower-cased in A-Z; a text shorter than n words counts as one
    shingle. A NULL, empty or blank text has an empty set, links with nothing and is its own
    component. Rows with a NULL doc_id take part, but never name a component that has
    another id. Rows that repeat a doc_id are all returned. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    set_id = lambda grams: xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)

    def signature():
        def of(text: bytes) -> tuple:
            grams = shingles(text, n)
            return len(grams), set_id(grams), bands(grams, percent)
        return of

    def contents():
        def of(text: bytes) -> tuple:
            grams = shingles(text, n)
            near = sketch(grams).astype(np.uint8) if len(grams) else np.zeros(BINS, np.uint8)
            return set_id(grams), grams.tobytes(), near.tobytes()
        return of

    # Written as a table, so that later steps read only the columns they need.
    path = scratch_path(spark, "sketches")
    map_texts(docs, ["doc_id"], {"n_shingles": "long", "set_id": "long", "buckets": "array<long>"},
              signature).write.parquet(path)
    rows = spark.read.parquet(path)
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    placed = (rows.where("size(buckets) > 0")
              .groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("buckets").alias("buckets"))
              .select("set_id", "size", F.explode("buckets").alias("bucket")))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = frozen(placed.join(shared, "bucket"))

    involved = members.select("set_id").distinct()
    chosen = frozen(sets.join(involved, "set_id").select(F.col("low").alias("doc_id")).distinct())
    if chosen.count() <= MOST_SENT:
        chosen = F.broadcast(chosen)
    texts = docs.select("doc_id", "text")
    texts = texts.join(chosen, "doc_id", "left_semi").union(texts.where("doc_id IS NULL"))
    grams = (map_texts(texts, [], {"set_id": "long", "grams": "binary", "sketch": "binary"}, contents)
             .join(involved, "set_id", "left_semi").dropDuplicates(["set_id"]).checkpoint())

    links = frozen(_confirmed(frozen(_starred(members, percent)), grams, percent))
    found = connected_components(links.union(frozen(_left_apart(members, connected_components(links), grams, percent))))
    joined = sets.join(found, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "low", F.coalesce("component", "set_id").alias("component"))
    lows = joined.groupBy("component").agg(F.min("low").alias("component_id"))
    named = joined.join(lows, "component").select("set_id", "component_id")
    own = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    return own.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def marked_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their near-copy component: word 4-grams, similarity of 0.8.

    ``kept`` marks the document with the smallest id of each component.
    """
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), 4, 80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
