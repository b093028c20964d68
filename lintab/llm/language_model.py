"""Language-model scoring by prediction by partial matching over bytes.

A trie holds how often each byte followed each context of up to six bytes in the training
texts. A text's probability is the product over its bytes: the longest known context either
knows the byte, or escapes to the next shorter one; bytes that the longer context knew are
excluded there, as they cannot follow an escape. The escape takes half a count from every
follower of the context, and all counts that the trie does not hold.

All counts of all training texts are used. They are split by the last three bytes of the
context, so each part holds all longer contexts of its own and predicts on its own; shorter
contexts are few and go to every part. Texts are scored in blocks: the different contexts of
a block are sent to the parts that know them and come back with their probabilities.

Beside it stands a plain word-frequency score, for comparison. Its counts are split by word
and asked for in the same way. Texts are taken as words in lower case (A to Z) with one space
between and an end mark, so both score the same tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lintab.llm.texts import fold, mixed, word_hashes
from lintab.session import ensure_checkpoint_dir
from lintab.sources.raw_tables import table_path

ORDER = 6  # bytes of context
SHORT = 3  # bytes of context that decide which part holds it
BLOCK_BYTES = 16 << 20  # of texts that are scored together
PARTS, PART_BYTES = 24, 128 << 20  # least number of parts; training bytes that add one more
END = b"\n"
FLUSH = 2_000_000  # distinct keys that a task sums up before it hands them on
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def mask(order: int) -> np.uint64:
    return np.uint64((1 << 8 * order) - 1)


def contexts(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of all texts itself and the bytes before, packed; and each text's length."""
    texts = [b" ".join(w) + END for w in words]
    data = b"\0" + b"".join(END * ORDER + t for t in texts)
    # Eight bytes from every position on; the last one is the byte itself.
    packed = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64) & mask(ORDER + 1)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + ORDER) - ORDER
    real = np.ones(len(packed), bool)
    for k in range(ORDER):
        real[ends[:-1] + k] = False
    return packed[real], lengths


def vocabulary(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different words of all texts; and which of them each word is, end marks included."""
    tokens = list(chain.from_iterable([*w, END] for w in words))
    different = list(dict.fromkeys(tokens))
    place = dict(zip(different, range(len(different))))
    return word_hashes(different), np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order. Sorting takes a tenth of the time of ``np.unique``, which hashes them."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Counts of keys, summed up whenever many have come together."""

    def __init__(self):
        self.parts, self.held, self.limit = [], 0, FLUSH

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((keys, n))
        self.held += len(keys)
        if self.held > self.limit:
            self.limit = max(FLUSH, 2 * len(self.summed()[0]))

    def summed(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) != 1:
            self.parts = [_summed(self.parts or [(np.empty(0, np.uint64), np.empty(0, np.int64))])]
            self.held = len(self.parts[0][0])
        return self.parts[0]


def squeezed(values: np.ndarray) -> bytes:
    """The values compressed, with bytes of equal weight side by side."""
    return zstd.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def restored(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstd.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def by_part(keys: np.ndarray, parts: int, words: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Every part, and which of the keys it holds; words have parts of their own behind those of contexts."""
    part = (mixed(keys if words else (keys >> np.uint64(8)) & mask(SHORT)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return enumerate(np.split(order, np.searchsorted(part[order], np.arange(1, parts))), parts * words)


def gathered(docs: DataFrame, parts: int) -> DataFrame:
    """Counts over the texts of each task, before they are summed up over all tasks.

    For each part its bytes with their contexts, or its words, compressed (``keys``, ``counts``).
    Without a part: bytes with their short contexts (``key``, ``n``).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [Tally(), Tally()]  # of contexts, of words

        def rows(*columns) -> pa.RecordBatch:
            types = {"part": pa.int32(), "keys": pa.binary(), "counts": pa.binary(), "key": pa.int64(), "n": pa.int64()}
            size = max(len(c) for c in columns if c is not None)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(size, t) if c is None else pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        def out(words: bool) -> Iterator[pa.RecordBatch]:
            keys, n = tallies[words].summed()
            tallies[words] = Tally()
            if not words:
                short, times = _summed([(keys & mask(SHORT), n)])
                yield rows(None, None, None, short.view(np.int64), times)
            yield rows(*zip(*((part, squeezed(keys[i]), squeezed(n[i])) for part, i in by_part(keys, parts, words))), None, None)

        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for start in range(0, len(texts), 200):
                words = [(t or b"").lower().split() for t in texts.slice(start, 200).to_pylist()]
                tallies[False].add(*np.unique(contexts(words)[0], return_counts=True))
                hashes, which = vocabulary(words)
                tallies[True].add(hashes, np.bincount(which))
                for kind in (False, True):
                    if tallies[kind].limit > 2 * FLUSH:
                        yield from out(kind)
        for kind in (False, True):
            if tallies[kind].held:
                yield from out(kind)

    return docs.select("text").mapInArrow(count, "part int, keys binary, counts binary, key long, n long")


class Slots:
    """Positions of 64-bit keys, found for many keys at once by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(len(keys) * 3).bit_length()))
        self.last = (1 << 64 - int(self.shift)) - 1
        self.keys, self.index = np.full(self.last + 1, NONE), np.full(self.last + 1, -1, np.int32)
        rest, slot = np.arange(len(keys)), self._first(keys)
        while len(rest):
            free = self.keys[slot] == NONE
            self.keys[slot[free]] = keys[rest[free]]
            placed = self.keys[slot] == keys[rest]
            self.index[slot[placed]] = rest[placed]
            rest, slot = rest[~placed], (slot[~placed] + 1) & self.last

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, -1 for unknown ones."""
        slot = self._first(keys)
        out, held = self.index[slot], self.keys[slot]
        rest = np.flatnonzero((held != keys) & (held != NONE))
        while len(rest):
            out[rest] = -1
            slot_of = (slot[rest] + 1) & self.last
            slot[rest] = slot_of
            held = self.keys[slot_of]
            hit = held == keys[rest]
            out[rest[hit]] = self.index[slot_of[hit]]
            rest = rest[~hit & (held != NONE)]
        return out


class ContextTrie:
    """Byte predictions from (order, key, n) counts; a key packs the byte and its context."""

    def __init__(self, order: np.ndarray, key: np.ndarray, n: np.ndarray, all_bytes: int):
        self.levels = []
        for k in range(ORDER + 1):
            keys, counts = key[order == k].astype(np.uint64), n[order == k].astype(float)
            by_key = np.argsort(keys >> np.uint64(8), kind="stable")
            keys, counts = keys[by_key], counts[by_key]
            nodes, first, followers = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, first) if len(first) else np.empty(0)
            if k and len(nodes):
                there = self.levels[-1]["symbols"].find(nodes)  # the context itself, as a byte after a shorter one
                times = np.where(there >= 0, self.levels[-1]["n"][there], 0)
            else:
                times = np.full(len(nodes), all_bytes)
            lost = np.maximum(times - total, 0)
            level = {"symbols": Slots(keys), "n": counts, "nodes": Slots(nodes), "total": total + lost,
                     "escape": followers / 2 + lost, "followers": followers, "lost": lost}
            if k and len(nodes):  # what stays in the next shorter context without the followers here
                below, short = self.levels[-1], keys & mask(k)
                seen = np.add.reduceat(below["n"][below["symbols"].find(short)], first)
                shorter = below["nodes"].find(nodes & mask(k - 1))
                level["rest"] = np.maximum(below["total"][shorter] - seen, 0)
                level["rest_escape"] = (below["followers"][shorter] - followers) / 2 + below["lost"][shorter]
            if k == ORDER and len(nodes):
                node = level["nodes"].find(keys >> np.uint64(8))
                level["direct"] = np.log10((counts - 0.5) / level["total"][node])
            self.levels.append(level)
        self.unseen = -np.log10(max(1, 256 - len(self.levels[0]["n"])))

    def score(self, packed: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after its context."""
        out, top = np.zeros(len(packed)), self.levels[ORDER]
        at = top["symbols"].find(packed)
        known = at >= 0
        if known.any():
            out[known] = top["direct"][at[known]]
        left = np.flatnonzero(~known)
        x, above = packed[left], np.full(len(left), -1)  # the longer context that escaped
        for k in range(ORDER, -1, -1):
            level = self.levels[k]
            node = level["nodes"].find((x >> np.uint64(8)) & mask(k))
            symbol = level["symbols"].find(x & mask(k + 1))
            fresh, after = (node >= 0) & (above < 0), (node >= 0) & (above >= 0)
            total, leave = np.zeros(len(x)), np.zeros(len(x))
            total[fresh], leave[fresh] = level["total"][node[fresh]], level["escape"][node[fresh]]
            if after.any():
                longer = self.levels[k + 1]
                total[after], leave[after] = longer["rest"][above[after]], longer["rest_escape"][above[after]]
            hit = symbol >= 0
            out[left[hit]] += np.log10((level["n"][symbol[hit]] - 0.5) / total[hit])
            escape = ~hit & (leave > 0)
            out[left[escape]] += np.log10(leave[escape] / total[escape])
            left, x, above = left[~hit], x[~hit], node[~hit]
        out[left] += self.unseen
        return out


def trie_of(keys: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> ContextTrie:
    """The trie of one part: its own long contexts and all short ones."""
    levels = [_summed([((short[0] if k < SHORT else keys) & mask(k + 1), short[1] if k < SHORT else n)])
              if len(short[0] if k < SHORT else keys) else (keys[:0], n[:0]) for k in range(ORDER + 1)]
    return ContextTrie(np.repeat(np.arange(ORDER + 1), [len(x) for x, _ in levels]),
                       *(np.concatenate([level[i] for level in levels]) for i in (0, 1)), int(short[1].sum()))


def asked(texts: DataFrame, parts: int) -> DataFrame:
    """The different contexts and words in each block of texts, compressed, for the parts that hold them.

    The first two columns are the block and the text; those of a block are in one partition.
    Every part is asked, if only for its totals.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = None, ([], [])  # contexts, words

        def out() -> pa.RecordBatch:
            made = [(block, part, squeezed(keys[i])) for words in (False, True)
                    for keys in [distinct(np.concatenate(found[words]))] for part, i in by_part(keys, parts, words)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int32(), pa.binary()))], ["block", "part", "keys"])

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for start, end in runs(blocks):
                if blocks[start] != block:
                    if block is not None:
                        yield out()
                    block, found = int(blocks[start]), ([], [])
                for i in range(start, end, 200):
                    rows = batch.column(1).slice(i, min(200, end - i)).cast(pa.binary()).to_pylist()
                    words = [(t or b"").lower().split() for t in rows]
                    for keys, more in zip(found, (contexts(words)[0], vocabulary(words)[0])):
                        keys.append(distinct(more))
                        if len(keys) > 32:
                            keys[:] = [distinct(np.concatenate(keys))]
        if block is not None:
            yield out()

    return texts.sortWithinPartitions("__block").mapInArrow(gather, "block int, part int, keys binary")


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def answered(questions: DataFrame, counts: DataFrame, short, parts: int) -> DataFrame:
    """The contexts of each block with log10 of their probabilities, and its words with their counts.

    Each part of the words also tells how many it holds, in all and different ones.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tally, trie, held = None, Tally(), None, None
        for batch in batches:
            for part, block, keys, n in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current:
                    current, tally, trie, held = part, Tally(), None, None
                if block < 0:
                    tally.add(restored(keys, np.uint64), restored(n, np.int64))
                    continue
                if part < parts:
                    trie = trie or trie_of(*tally.summed(), short.value)
                    values, totals = trie.score(restored(keys, np.uint64)).astype(np.float32), (0, 0)
                else:
                    if held is None:
                        known, times = tally.summed()
                        held, totals = (Slots(known), np.append(times, 0)), (int(times.sum()), len(times))
                    values = held[1][held[0].find(restored(keys, np.uint64))]  # the last one, 0, for unknown words
                yield pa.RecordBatch.from_pylist([dict(zip(answer.names, (block, part >= parts, keys, squeezed(values), *totals)))], answer)

    answer = pa.schema([("__block", pa.int32()), ("__word", pa.bool_()), ("__keys", pa.binary()), ("__values", pa.binary()),
                        ("__all", pa.int64()), ("__different", pa.int64())])
    known = counts.where("part IS NOT NULL").select("part", F.lit(-1).alias("block"), "keys", "counts")
    return (known.union(questions.select("part", "block", "keys", F.lit(None).cast("binary")))
            .repartitionById(2 * parts, F.col("part")).sortWithinPartitions("part", "block")
            .mapInArrow(predict, "__block int, __word boolean, __keys binary, __values binary, __all long, __different long"))


def score_texts(docs: DataFrame, training: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Scores of all whole texts by a model gathered from the training texts.

    Adds n_tokens and n_known (words and the end mark), train_tokens, base_score and score,
    both log10 probabilities. A NULL or blank text is the end mark alone. Rows stay as they
    are, repeated ones too. Without training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sizes = [d.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for d in (docs, training)]
    blocks, parts = sizes[0] // BLOCK_BYTES + 1, PARTS + sizes[1] // PART_BYTES
    counts = gathered(training, parts).checkpoint()
    few = counts.where("part IS NULL").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    short = spark.sparkContext.broadcast((few["key"].to_numpy().view(np.uint64), few["n"].to_numpy()))

    block = F.pmod(F.xxhash64(*keep, "text"), F.lit(blocks)).cast("int").alias("__block")
    # Dealt out once, with all columns: the questions and the scores read the same shuffled texts.
    texts = docs.select(block, F.col("text").alias("__text"), *keep).repartition(blocks, "__block")
    answers = answered(asked(texts, parts), counts, short, parts).repartition(blocks, "__block")
    made = {"n_tokens": LongType(), "n_known": LongType(), "train_tokens": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    schema = StructType([docs.schema[c] for c in keep] + [StructField(k, t) for k, t in made.items()])

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        def table(word: bool, kind: type) -> tuple[Slots, np.ndarray]:
            keys, values = zip(*((restored(k, np.uint64), restored(v, kind)) for w, k, v in zip(
                *(answers[c].to_pylist() for c in ("__word", "__keys", "__values"))) if w == word))
            return Slots(np.concatenate(keys)), np.concatenate(values)

        (places, values), (entries, times) = table(False, np.float32), table(True, np.int64)
        n_words, different = (sum(answers[c].to_pylist()) for c in ("__all", "__different"))
        values, weight, out = values.astype(float), np.log10(times + 0.5) - np.log10(n_words + 0.5 * (different + 1)), []
        for i in range(0, len(rows), 100):
            words = [(t or b"").lower().split() for t in rows["__text"].slice(i, 100).cast(pa.binary()).to_pylist()]
            packed, lengths = contexts(words)
            hashes, which = vocabulary(words)
            at, tokens = entries.find(hashes)[which], np.array([len(w) + 1 for w in words])
            begins = np.cumsum(tokens) - tokens
            out.append((tokens, np.add.reduceat((times[at] > 0).astype(np.int64), begins), np.full(len(words), n_words),
                        np.add.reduceat(weight[at], begins),
                        np.add.reduceat(values[places.find(packed)], np.cumsum(lengths) - lengths)))
        return pa.table([*(rows[c] for c in keep), *(np.concatenate(c) for c in zip(*out))], schema.names)

    return texts.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(score, schema).checkpoint()


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; those of fold 1 are held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = score_texts(docs, docs.where(fold(docs["doc_id"]) != 1))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), *scored.columns[1:])
