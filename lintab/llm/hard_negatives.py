"""Hard negatives for contrastive training, mined with packed R-trees.

For an anchor and each of its nearest rows of the same label, the hard negatives are the
highest scoring rows of other labels within a window below the positive's score.

Vectors are dealt at random into trees of bounded size, each packed by sort-tile-recursive:
sorted and sliced by one coordinate after the other. The corners of a box give an interval
for the inner product of any vector inside with a query, coordinate by coordinate. A queue
opens boxes best first and leaves out those outside the score window or strictly below the
k-th score found. Anchors search a tree in batches; results of all trees are merged. The
search is exact: no row is missed, and ties go to the smaller id.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintab.llm.texts import frozen
from lintab.session import ensure_checkpoint_dir
from lintab.sources.raw_tables import table_path

LEAF, FAN = 128, 8  # vectors of a leaf, children of an inner box
TREE_ROWS = 25_000  # vectors that one tree holds on average
BLOCK_ANCHORS = 20_000  # anchors that search a tree in one task
BATCH = 128  # anchors that share a queue
#: Largest component after scaling; the inner products of up to 500 such stay exact.
MOST = 1 << 22


def tiles(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of ``points`` per leaf, packed by sort-tile-recursive on the most spread coordinates."""
    leaves = math.ceil(len(points) / leaf)
    axes = np.argsort(-points.var(0), kind="stable")[:max(1, min(points.shape[1], int(math.log2(leaves)) if leaves > 1 else 1))]
    parts = [np.arange(len(points))]
    for k, axis in enumerate(axes):
        cut = []
        for part in parts:
            pages = math.ceil(len(part) / leaf)
            slabs = math.ceil(pages ** (1 / (len(axes) - k)))
            size = math.ceil(pages / slabs) * leaf
            order = part[np.argsort(points[part, axis], kind="stable")]
            cut += [order[i:i + size] for i in range(0, len(order), size)]
        parts = cut
    return parts


class PackedTree:
    """Boxes over integer vectors, searched by inner product."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        self.points, self.labels, self.ids = points, labels, ids
        self.leaves = tiles(points)
        self.low = [np.array([points[leaf].min(0) for leaf in self.leaves])]
        self.high = [np.array([points[leaf].max(0) for leaf in self.leaves])]
        while len(self.low[-1]) > FAN:
            starts = np.arange(0, len(self.low[-1]), FAN)
            self.low.append(np.minimum.reduceat(self.low[-1], starts))
            self.high.append(np.maximum.reduceat(self.high[-1], starts))

    def best(self, queries: np.ndarray, own: np.ndarray, labels: np.ndarray, same: bool, k: int,
             least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of the k best rows for every query.

        Rows have the query's label (``same``) or another one, an id other than ``own``, and
        a score from ``least`` to ``most``. Rows that tie with the k-th are returned too.
        """
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        top = np.full((len(queries), k), -np.inf)  # scores found, in no order
        kth, found, queue = np.maximum(top.min(1), least), [], []

        def push(level: int, nodes: np.ndarray) -> None:
            low, high = self.low[level][nodes], self.high[level][nodes]
            above, below = up @ high.T + down @ low.T, up @ low.T + down @ high.T
            open_ = (above >= kth[:, None]) & (below <= most[:, None])
            for i in np.flatnonzero(open_.any(0)):
                asks = np.flatnonzero(open_[:, i])
                heapq.heappush(queue, (-above[asks, i].max(), level, int(nodes[i]), asks, above[asks, i]))

        push(len(self.low) - 1, np.arange(len(self.low[-1])))
        while queue:
            _, level, node, asks, above = heapq.heappop(queue)
            asks = asks[above >= kth[asks]]
            if not len(asks):
                continue
            if level:
                push(level - 1, np.arange(node * FAN, min((node + 1) * FAN, len(self.low[level - 1]))))
                continue
            rows = self.leaves[node]
            scores = queries[asks] @ self.points[rows].T
            fits = (self.labels[rows] == labels[asks, None]) == same
            fits &= (scores >= kth[asks, None]) & (scores <= most[asks, None]) & (self.ids[rows] != own[asks, None])
            q, r = np.nonzero(fits)
            if len(q):
                found.append((asks[q], rows[r], scores[q, r]))
                both = np.concatenate([top[asks], np.where(fits, scores, -np.inf)], axis=1)
                top[asks] = np.partition(both, -k, axis=1)[:, -k:]
                kth[asks] = np.maximum(top[asks].min(1), least[asks])
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        q, r, s = (np.concatenate(x) for x in zip(*found))
        stay = s >= kth[q]
        return q[stay], r[stay], s[stay]


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and the vector with each component x as floor(scale * x).

    Rows with a NULL id, label, vector or component, or a component that is not finite, are
    left out; so are components beyond what stays exact (16,384 at the usual scale), and
    empty vectors. Of rows that share an id one counts, that of the smallest label and vector.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) * scale < MOST))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable)
            .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), x.cast("array<int>").alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _searched(points: DataFrame, asks: DataFrame, trees: int, same: bool, k: int) -> DataFrame:
    """ask_id, vec_id and score of the k best rows for each row of ``asks``.

    ``asks`` has ask_id, anchor_id, label, vector, least and most (scores). Every tree is
    searched by every block of anchors, in tasks of bounded size.
    """
    blocks = math.ceil(asks.count() / BLOCK_ANCHORS) or 1
    one = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    here = points.select(one("vec_id", trees).alias("tree"), every(blocks).alias("block"), "vec_id", "label", "vector")
    there = asks.select(every(trees).alias("tree"), one("ask_id", blocks).alias("block"),
                        "ask_id", "anchor_id", F.col("label").alias("own_label"), F.col("vector").alias("query"), "least", "most")

    def search(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asks):
            width = max(rows["vector"].map(len).max(), asks["query"].map(len).max())
            tree = PackedTree(_matrix(rows["vector"], width), rows["label"].to_numpy(), rows["vec_id"].to_numpy())
            for start in range(0, len(asks), BATCH):
                part = asks.iloc[start:start + BATCH]
                q, r, s = tree.best(_matrix(part["query"], width), part["anchor_id"].to_numpy(), part["own_label"].to_numpy(),
                                    same, k, part["least"].to_numpy(), part["most"].to_numpy())
                found = pd.DataFrame({"ask_id": part["ask_id"].to_numpy()[q], "vec_id": tree.ids[r], "score": s.astype(np.int64)})
                out.append(found.sort_values(["ask_id", "score", "vec_id"], ascending=[True, False, True]).groupby("ask_id").head(k))
        return pd.concat(out) if out else pd.DataFrame({"ask_id": [], "vec_id": [], "score": []}).astype("int64")

    found = here.groupBy("tree", "block").cogroup(there.groupBy("tree", "block")).applyInPandas(search, "ask_id long, vec_id long, score long")
    best = Window.partitionBy("ask_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mined_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                    window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``rows`` has vec_id (distinct), label and vector (whole numbers), ``anchors`` some of
    these rows. An anchor's positives are its best other rows of the same label. The
    negatives are the best rows of other labels whose score lies between the percentages
    ``window`` of the positive's. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score. Pairs without negatives give no row.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = frozen(rows)
    trees = math.ceil(rows.count() / TREE_ROWS) or 1
    asks = anchors.select(F.col("vec_id").alias("ask_id"), F.col("vec_id").alias("anchor_id"), "label", "vector",
                          F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    near = _searched(rows, asks, trees, True, positives).select(
        F.col("ask_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = (F.col("positive_score") * share / 100 for share in window)
    # An anchor and a positive together ask one question, numbered for the merge.
    pairs = frozen(near.where(F.ceil(low) <= F.floor(high)).withColumn("ask_id", F.monotonically_increasing_id()))
    asks = pairs.join(anchors.select(F.col("vec_id").alias("anchor_id"), "label", "vector"), "anchor_id").select(
        "ask_id", "anchor_id", "label", "vector", F.ceil(low).cast("double").alias("least"), F.floor(high).cast("double").alias("most"))
    return (_searched(rows, asks, trees, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(pairs, "ask_id")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, against all vectors.

    A seventh of the labels is moved on by one first, so that near rows of another label
    exist for every label.
    """
    rows = scaled_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = frozen(rows.withColumn("label", moved))
    return mined_negatives(rows, rows.where("vec_id % 50 = 0"))
