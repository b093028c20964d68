"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

A set is indexed as a point of counts: its n-grams are hashed into groups, and coordinate
g says how many fall into group g. Two sets share at most the sum over all coordinates of
the smaller count, so a pair whose sum is too small needs no further look.

Sets that are similar enough differ in few n-grams. The coordinates are therefore cut into
one block more than that number, and such a pair must agree on all counts of some block.
Grouping the points by their blocks spreads the index over the cluster. Inside a group one
member serves as hub and the others are first tried against it; what a hub leaves apart is
searched with R-trees over bounded slices of the group. Pairs that survive the coordinate
bound are verified on the n-grams themselves. No link is lost and no group is enumerated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintab.llm.components import connected_components
from lintab.llm.rtree import RTree
from lintab.llm.texts import frozen, map_texts, mixed, ngram_hashes, word_hashes
from lintab.session import ensure_checkpoint_dir
from lintab.sources.raw_tables import table_path

COORDINATES = 256  # of the point that is compared
CELLS = 1 << 20  # groups within a block of coordinates
SLICE = 2_000  # points that one R-tree holds
HUB_ROUNDS = 2
SEARCHED_AT_ONCE = 20_000  # points that a task searches together, of many small groups
MOST_SENT = 2_000_000  # document ids that are sent to every task; more are joined by shuffling


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Hashes of the distinct word n-grams, ascending; shorter texts count as one n-gram."""
    return np.unique(ngram_hashes(word_hashes(text.lower().split()), n))


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of counts on which a similar set may agree.

    Sizes fall into classes. A set uses the blocks of its own class and, near the upper end,
    those of the next, where larger partners lie. Each n-gram in which two sets differ spoils
    one block at most, so the first blocks suffice, one more than such n-grams.
    """
    size, keys = len(grams), []
    differ = lambda size: size * (100 - percent) // percent  # most n-grams in one of two similar sets alone
    if differ(size) == 0:
        return np.empty(0, np.int64)
    step = (100 / percent) ** 3
    own = int(np.log(size) / np.log(step) + 1e-9)
    for level in {own, int(np.log(size * 100 / percent + 1) / np.log(step) + 1e-9)}:
        blocks = differ(int(step ** (level + 1)) + 1) + 4
        blocks += blocks // 50
        block = (grams % np.uint64(blocks)).astype(np.int64)
        totals, filled = np.zeros(blocks, np.uint64), np.zeros(blocks, bool)
        np.add.at(totals, block, mixed((grams >> np.uint64(40)) % np.uint64(CELLS) + np.uint64(1)))
        filled[block] = True
        if filled.sum() > differ(size):
            chosen = np.flatnonzero(filled)[:differ(size) + 1]  # a similar set agrees on a block that has n-grams
        else:
            chosen = np.arange(blocks)
        keys.append(mixed(totals[chosen] + mixed(chosen.astype(np.uint64) + np.uint64(level << 32))))
    return np.concatenate(keys).view(np.int64)


def point(grams: np.ndarray) -> np.ndarray:
    """Counts of n-grams per coordinate, in as few bytes as the largest needs."""
    counts = np.bincount((grams >> np.uint64(20)) % np.uint64(COORDINATES), minlength=COORDINATES)
    return counts.astype(np.min_scalar_type(counts.max()))


def counts_of(stored: bytes) -> np.ndarray:
    """The counts of a stored point."""
    return np.frombuffer(stored, f"u{len(stored) // COORDINATES}").astype(np.int32)


def _sent(rows: DataFrame) -> DataFrame:
    """Stored rows, marked to be sent to every task if they are few."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def _only(table: DataFrame, column: str, ids: DataFrame, every: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``column`` is one of ``ids``; ``every`` holds all its values.

    The table stays where it is if the ids, or else the values left out, are few enough to
    be sent to every task.
    """
    ids = frozen(ids.distinct())
    if ids.count() > MOST_SENT:
        others = frozen(every.where(F.col(column).isNotNull()).join(ids, column, "left_anti").distinct())
        if others.count() <= MOST_SENT:
            return table.where(F.col(column).isNotNull()).join(F.broadcast(others), column, "left_anti")
    return table.join(_sent(ids), column, "left_semi")


def _compared(pairs: DataFrame, sets: DataFrame, value: str, similar: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs (a, b) of set ids whose values pass ``similar``. Only sets in pairs are moved.

    The pairs are read more than once, so they should be stored.
    """

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield rows.loc[np.array([similar(x, y) for x, y in zip(rows["x"], rows["y"])], bool), ["a", "b"]]

    first = sets.select(F.col("set_id").alias("a"), F.col(value).alias("x")).join(_sent(pairs), "a")
    second = sets.select(F.col("set_id").alias("b"), F.col(value).alias("y")).join(_sent(pairs.select("b")), "b", "left_semi")
    return first.join(second, "b").mapInPandas(check, "a long, b long")


def _verified(pairs: DataFrame, points: DataFrame, contents: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose similarity is at least ``percent``.

    The counts, which are smaller, bound the shared n-grams first; whole sets are made and
    compared for the pairs that may still be similar. ``contents`` gives the sets of some ids.
    """

    def bound(x: bytes, y: bytes) -> bool:
        x, y = counts_of(x), counts_of(y)
        return np.minimum(x, y).sum() >= percent * (x.sum() + y.sum()) / (100 + percent) - 1e-6

    def exact(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    near = frozen(_compared(pairs, points, "point", bound))
    return _compared(near, contents(near.select(F.explode(F.array("a", "b")).alias("set_id"))), "grams", exact)


def _searched(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs of one group but different components that pass the bound, found in R-trees.

    A group is cut into slices by hash. Members outside the group's main component are
    tried against every slice, so the work is that of the few that are still apart.
    """
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    groups = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        (F.sum("n") / SLICE + 1).cast("int").alias("slices"))
    here = members.join(groups, "key").join(points, "set_id").withColumn("own", F.expr("int(pmod(xxhash64(set_id), slices))"))
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    held = here.select("key", F.col("own").alias("held"), every.alias("asker"), "set_id", "component", "point",
                       F.lit(False).alias("asks"))
    asks = here.where("component <> main").select(
        "key", every.alias("held"), F.col("own").alias("asker"), "set_id", "component", "point", F.lit(True).alias("asks"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.array([counts_of(p) for p in rows["point"]])
        ids, component, asking = (rows[c].to_numpy() for c in ("set_id", "component", "asks"))
        out = []
        for part in rows.groupby(["key", "held", "asker"]).indices.values():
            there, asks = part[~asking[part]], part[asking[part]]
            if len(there) and len(asks):
                tree = RTree(points[there])
                for i in asks:
                    near = there[tree.overlapping(points[i], percent)]
                    out += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in near if component[i] != component[j]]
        return pd.DataFrame(out, columns=["a", "b"]).astype("int64").drop_duplicates()

    batches = members.count() // SEARCHED_AT_ONCE + 1
    return (held.unionByName(asks)
            .groupBy(F.pmod(F.xxhash64("key", "held", "asker"), F.lit(batches)))
            .applyInPandas(search, "a long, b long").distinct())


def _hubs(state: DataFrame, first: bool) -> DataFrame:
    """Each group's hub and the component it stands for.

    At first that is the member found in the most and largest groups, likely the text that
    the others were copied from; later one of the group's smallest component.
    """
    best = F.struct("weight", "set_id")
    if first:
        return state.groupBy("key").agg(F.max_by("set_id", best).alias("hub"), F.max_by("component", best).alias("of"))
    parts = state.groupBy("key", "component").agg(F.count("*").alias("n"), F.max_by("set_id", best).alias("hub"))
    smallest = F.struct("n", "component")
    return parts.groupBy("key").agg(F.min_by("hub", smallest).alias("hub"), F.min_by("component", smallest).alias("of"))


def _links(members: DataFrame, points: DataFrame, contents: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) of set ids that join all sets of a component, without every pair."""
    weights = members.groupBy("set_id").agg(F.sum("n").alias("weight"))
    state = members.join(weights, "set_id").withColumn("component", F.col("set_id")).drop("n")
    links = tried = None
    for step in range(HUB_ROUNDS + 1):
        if step < HUB_ROUNDS:
            pairs = state.join(_hubs(state, step == 0), "key").where("component <> of").select(
                F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
        else:
            pairs = _searched(state, points, percent)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = frozen(pairs)
        tried = pairs if tried is None else tried.union(pairs)
        good = _verified(pairs, points, contents, percent)
        links = frozen(good if links is None else links.union(good))
        if step == HUB_ROUNDS:
            break
        found = connected_components(links)
        state = (state.drop("component").join(found, F.col("set_id") == F.col("node"), "left")
                 .withColumn("component", F.coalesce("component", "set_id")).drop("node"))
        apart = state.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        state = frozen(state.join(apart.select("key"), "key", "left_semi"))
        if state.isEmpty():
            break
    return links


def similar_components(docs: DataFrame, n: int = 3, percent: int = 90, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_ngrams and component_id (smallest linked doc_id) of every document row.

    Documents link when their n-gram sets have a Jaccard similarity of ``percent`` / 100 or
    more. Words are lower-cased in A-Z. A text without words has an empty set and links
    with nothing; its component is its own doc_id. Rows with a NULL doc_id take part, but
    never name a component that has another id. Rows that repeat a doc_id are all returned.
    ``keep`` names further columns to return.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    set_id = lambda grams: xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)

    def signature():
        def of(text: bytes) -> tuple:
            grams = ngram_set(text, n)
            return len(grams), set_id(grams), point(grams).tobytes()
        return of

    def blocks():
        def of(text: bytes) -> tuple:
            grams = ngram_set(text, n)
            return set_id(grams), block_keys(grams, percent) if len(grams) else np.empty(0, np.int64)
        return of

    def whole():
        def of(text: bytes) -> tuple:
            grams = ngram_set(text, n)
            return set_id(grams), grams.tobytes()
        return of

    rows = map_texts(docs, ["doc_id", *keep], {"n_ngrams": "long", "set_id": "long", "point": "binary"}, signature).checkpoint()
    sets = frozen(rows.where("n_ngrams > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"), F.first("point").alias("point")))

    def holders(chosen: DataFrame) -> DataFrame:
        """A text of each chosen set; some sets twice where doc_ids are repeated or NULL."""
        texts = docs.select("doc_id", "text")
        lows = chosen.select(F.col("low").alias("doc_id"))
        return _only(texts, "doc_id", lows, rows.select("doc_id")).union(texts.where("doc_id IS NULL"))

    def contents(ids: DataFrame) -> DataFrame:
        """The n-grams of these sets, made anew from their texts; few sets are ever needed whole."""
        ids = frozen(ids.distinct())
        made = map_texts(holders(sets.join(ids, "set_id")), [], {"set_id": "long", "grams": "binary"}, whole).checkpoint()
        return made if made.count() <= ids.count() else made.dropDuplicates(["set_id"]).checkpoint()

    # Blocks that different sets agree on. Blocks with the same members make one group.
    # Keys are many and most occur once, so they are made anew from the texts, not stored.
    group = Window.partitionBy("block")
    over = {"n": F.count("*"), "mark": F.bit_xor(F.xxhash64("set_id")), "least": F.min("set_id"), "most": F.max("set_id")}
    members = (map_texts(holders(sets), [], {"set_id": "long", "keys": "array<long>"}, blocks)
               .select("set_id", F.explode("keys").alias("block"))
               .withColumns({name: value.over(group) for name, value in over.items()})
               .where("least < most").select(F.xxhash64("n", "mark", "least", "most").alias("key"), "set_id", "n")
               .distinct().checkpoint())

    found = connected_components(_links(members, sets.select("set_id", "point"), contents, percent))
    grouped = (sets.select("set_id", "low").join(found, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "low", F.coalesce("component", "set_id").alias("component")))
    lows = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(lows, "component").select("set_id", "component_id")
    return (rows.select("doc_id", *keep, "n_ngrams", F.when(F.col("n_ngrams") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left")
            .select("doc_id", *keep, "n_ngrams", F.when(F.col("n_ngrams") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the smallest doc_id stays.

    Rows equal in doc_id and text count as copies, and one stays. Rows without doc_id stay
    once per text; so do texts without words.
    """
    marked = docs.withColumn("__text_hash", F.xxhash64("text"))
    found = similar_components(marked.select("doc_id", "text", "__text_hash"), n, percent, ("__text_hash",))
    # Only texts of repeated rows are moved; all others stay where they are or are left out there.
    listed = frozen(found.groupBy(F.col("doc_id").alias("__id"), F.col("__text_hash").alias("__hash"))
                    .agg(F.count("*").alias("__rows"), F.max(F.expr("coalesce(doc_id <> component_id, false)")).alias("__leaves"))
                    .where("__rows > 1 OR __leaves"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("__text_hash").eqNullSafe(F.col("__hash"))
    single = marked.join(_sent(listed), same, "left_anti")
    repeated = marked.join(_sent(listed.where("NOT __leaves")), same, "left_semi").dropDuplicates(["doc_id", "__text_hash"])
    return single.union(repeated).select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy components of all documents: word 3-grams, similarity of 0.9."""
    found = similar_components(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: word 5-grams, similarity of 0.8."""
    return one_of_each(docs)
