"""Finding benchmark items inside documents, also with small edits.

An item counts as found with edits to a tenth of its bytes. Cut into enough separate segments,
one of them then holds at most one edit. Of its first 15 bytes, one half is unchanged, and so
is the nearer or the farther part of the other half, the latter moved by at most one byte.
Looking up these few patterns at every byte of a document misses no item. Candidates are
verified by the exact edit distance of the whole item to the best matching stretch of the
document. Short items, which edits would turn into other wording, are looked up as they are,
by their whole sequence of words at every word of a document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.llm.texts import MIX_A, MIX_B, map_texts, ngram_hashes, word_hashes
from lintab.sources.raw_tables import table_path

SEGMENT = 15  # bytes of a segment that are looked up
#: Two pieces of a segment (start and length of each) that stay whole, and how far the second
#: may have moved against the first.
PATTERNS = [((0, 7), (7, 4), (0,)), ((7, 8), (4, 3), (0,)), ((0, 7), (11, 4), (-1, 0, 1)), ((7, 8), (0, 4), (-1, 0, 1))]
MOST_EDITS = 0.1  # of an item's bytes
SHORTEST = 48  # bytes; shorter items are found as exact copies only
BITS = 22  # of a key that are looked up first
STRIDE = 1 << 14  # positions looked up at once, few enough for the processor's cache
ITEM_BYTES = 32 << 20  # of items that are sent to every task at once
BLOCK_BYTES = 2 << 20
SPACES = bytes(32 if i in (9, 10, 11, 12, 13) else i for i in range(256))


def normal(text: bytes) -> bytes:
    return text.lower().translate(SPACES)


def pieces(data: bytes) -> np.ndarray:
    """The eight bytes from every position, packed, the first one lowest."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()


def keys_of(one: np.ndarray, other: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
    """A hash of the first bytes of both pieces."""
    one, other = (x << np.uint64(64 - 8 * n) for x, n in zip((one, other), sizes))
    return ((one ^ (one >> np.uint64(31))) * MIX_A + (other >> np.uint64(29))) * MIX_B


def joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts in one, apart by zeros that no segment holds, and where each begins."""
    gap = b"\0" * (2 * SEGMENT)
    begins = np.cumsum([len(gap)] + [len(t) + len(gap) for t in texts])[:-1]
    return gap + b"".join(t + gap for t in texts), begins


def segments(size: int) -> range:
    """Where the segments of an item begin, one of which holds at most one edit."""
    count = int(MOST_EDITS * size) // 2 + 1
    return range(0, size // count * count, size // count)


def edits_to(item: bytes, text: bytes) -> int:
    """The smallest edit distance of the item to any stretch of the text, bit-parallel."""
    where: dict[int, int] = {}
    for i, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << i
    every = (1 << len(item)) - 1
    last = 1 << len(item) - 1
    up, down, score = every, 0, len(item)
    best = score
    for byte in text:
        same = where.get(byte, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(same | down | rise)), rise & (same | down)
    return best


def shares_enough(item: bytes, text: bytes, edits: int, size: int = 4) -> bool:
    """Whether the text holds what at least stays of the item after so many edits.

    One of ``edits`` + 1 separate pieces stays whole, and all but ``edits`` * ``size`` of
    the different sequences of ``size`` bytes.
    """
    piece = len(item) // (edits + 1)
    if not any(item[i:i + piece] in text for i in range(0, piece * (edits + 1), piece)):
        return False
    here, there = ({t[i:i + size] for i in range(len(t) - size + 1)} for t in (item, text))
    return len(here & there) >= len(here) - edits * size


class ItemIndex:
    """The patterns of all segments of the items, for lookup."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [(i, normal(t).strip()) for i, t in items]
        self.items = [(i, t) for i, t in self.items if len(t) >= SHORTEST]
        data, begins = joined([t for _, t in self.items])
        offsets = [np.array(segments(len(t))) for _, t in self.items]
        owner = np.repeat(np.arange(len(offsets)), [len(o) for o in offsets])
        offset = np.concatenate([np.empty(0, np.int64), *offsets]).astype(np.int64)
        packed, at = pieces(data), begins[owner] + offset
        self.tables = []
        for (a, n), (b, m), _ in PATTERNS:
            keys = keys_of(packed[at + a], packed[at + b], (n, m))
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << BITS, bool)
            seen[keys >> np.uint64(64 - BITS)] = True
            self.tables.append((seen, keys[order], owner[order], offset[order]))

    def candidates(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where items may begin, which items, in order of place."""
        packed, out = pieces(data), [np.empty((3, 0), np.int64)]
        for low in range(1, len(packed) - SEGMENT, STRIDE):  # the gaps at both ends leave room
            high = min(low + STRIDE, len(packed) - SEGMENT)
            for ((a, n), (b, m), moves), (seen, keys, owner, offset) in zip(PATTERNS, self.tables):
                for move in moves:
                    here = keys_of(packed[low + a:high + a], packed[low + b + move:high + b + move], (n, m))
                    at = np.flatnonzero(seen[(here >> np.uint64(64 - BITS)).view(np.int64)])
                    first, last = (np.searchsorted(keys, here[at], side) for side in ("left", "right"))
                    count = last - first
                    if count.any():
                        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                        at = np.repeat(at, count) + low
                        out.append(np.array([at - offset[entry], owner[entry], at]))
        begin, which, at = np.unique(np.concatenate(out, axis=1), axis=1)
        return begin, which, at

    def find(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """For each text the items in it: id, start of the stretch and number of edits."""
        texts = [normal(t) for t in texts]
        data, begins = joined(texts)
        found: list[dict] = [{} for _ in texts]
        tried = set()
        starts, owners, at = self.candidates(data)
        docs = np.maximum(np.searchsorted(begins, at + SEGMENT // 2, "right") - 1, 0)
        for begin, which, doc in zip((starts - begins[docs]).tolist(), owners.tolist(), docs.tolist()):
            item_id, item = self.items[which]
            slack = int(MOST_EDITS * len(item))
            if item_id in found[doc] or (doc, which, begin // (slack + 1)) in tried:
                continue
            tried.add((doc, which, begin // (slack + 1)))
            stretch = texts[doc][max(0, begin - 2 * slack):max(0, begin + len(item) + 2 * slack)]
            if item in stretch:
                edits = 0
            elif shares_enough(item, stretch, slack):
                edits = edits_to(item, stretch)
            else:
                continue
            if edits <= slack:
                found[doc][item_id] = (item_id, max(0, begin), edits)
        return [sorted(f.values()) for f in found]


class ShortItems:
    """Items by the hash of their words, for each number of words."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.by_size: dict[int, dict[int, list]] = {}
        for item_id, text in items:
            words = normal(text).split()
            if words and len(normal(text).strip()) < SHORTEST:
                key = int(ngram_hashes(word_hashes(words), len(words))[0])
                self.by_size.setdefault(len(words), {}).setdefault(key, []).append((item_id, words))
        self.keys = {n: np.array(sorted(held), np.uint64) for n, held in self.by_size.items()}

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """The items in the text: id, where the first copy starts, and no edits."""
        if not self.keys:
            return []
        text = normal(text)
        words, found = text.split(), {}
        hashes, starts = word_hashes(words), None
        for n, keys in self.keys.items():
            if n > len(words):
                continue
            here = ngram_hashes(hashes, n)
            at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, here), len(keys) - 1)] == here)
            for key, first in zip(*(x.tolist() for x in np.unique(here[at], return_index=True))):
                for item_id, item in self.by_size[n][key]:
                    if item == words[at[first]:at[first] + n]:
                        if starts is None:
                            data = np.frombuffer(b" " + text, np.uint8)
                            starts = np.flatnonzero((data[1:] != 32) & (data[:-1] == 32))
                        found.setdefault(item_id, (item_id, int(starts[at[first]]), 0))
        return list(found.values())


def _finder(items: list[tuple[int, bytes]]) -> Callable[[], Callable]:
    def make():
        index, short = ItemIndex(items), ShortItems(items)

        def search(block: list[bytes]) -> list[list[tuple[int, int, int]]]:
            return [rows + [r for r in short.find(text) if r[0] not in {x[0] for x in rows}]
                    for text, rows in zip(block, index.find(block))]

        def find(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
            out, block, size = [], [], 0
            for text in texts:
                block.append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    out += search(block)
                    block, size = [], 0
            return out + (search(block) if block else [])

        return find

    return make


def _item_slices(benchmark: DataFrame):
    """The items in slices small enough for every task to hold one."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // ITEM_BYTES + 1
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield [(r["item_id"], r["text"].encode()) for r in part.collect()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, about where the item starts (bytes) and its number of edits.

    One row per document row and item found with edits of at most a tenth of its length.
    Case and kinds of white space do not count. Items below 48 bytes are found
    as exact copies only. Items without text or item_id are left out. NULL and empty documents hold no items.
    """
    fields, out = {"item_id": "long", "start": "long", "edits": "long"}, None
    for items in _item_slices(benchmark):
        finder = _finder(items)

        def make(finder=finder):
            find = finder()
            return lambda texts: [tuple(np.array(rows, np.int64).reshape(-1, 3).T) for rows in find(texts)]

        found = map_texts(docs, ["doc_id"], fields, make, many=True, batched=True)
        out = found if out is None else out.union(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for items in _item_slices(benchmark):
        finder = _finder(items)

        def make(finder=finder):
            find = finder()
            return lambda texts: [(len(rows),) for rows in find(texts)]

        docs = (map_texts(docs, docs.columns, {"__leaks": "long"}, make, batched=True)
                .where("__leaks = 0").drop("__leaks"))
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark")))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without those that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
