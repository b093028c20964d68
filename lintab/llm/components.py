"""Connected components of a table of links, by alternating star contraction.

Each round points every node at the smallest node it is linked with, first for its larger
and then for its smaller neighbours, until nothing changes. Links stay on the cluster;
every round is written to the shared checkpoint folder, so lost executors cost one round.
A table of links that is counted and small enough for one task is solved there instead,
which saves the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintab.llm.texts import frozen

TASK_LINKS = 2_000_000  # links that one task joins up, in some 200 MB


def joined_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b), ascending, and the smallest node it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        # Hang the larger root of each link below the smaller, then let all point at their root.
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def _in_one_task(links: DataFrame) -> DataFrame:
    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(frames)
        if rows:
            a, b = (np.concatenate([r[c].to_numpy() for r in rows]) for c in ("a", "b"))
            yield pd.DataFrame(dict(zip(("node", "component"), joined_up(a, b))))

    return links.coalesce(1).mapInPandas(solve, "node long, component long")


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction of links (a, b); ``larger`` keeps the neighbours above each node."""
    ways = links if not larger else links.union(links.select("b", "a"))
    if not larger:
        ways = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    least = least.withColumn("low", F.least("node", "low"))
    joined = ways.join(least, ways["a"] == least["node"])
    moved = joined.where("b > a" if larger else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(least.select("node", "low"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of links (a, b).

    Nodes are whole numbers. Links with a NULL end or with two equal ends are left out. Up to
    ``task_links`` links are joined up in one task, more of them in rounds over the cluster.
    The links are read twice, so they should be stored.
    """
    links = links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    if links.count() <= task_links:
        return frozen(_in_one_task(links))
    stars = frozen(links.distinct())
    before = None
    while True:
        stars = frozen(_star(_star(stars, True), False))
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b")).distinct())
