"""Repeated passages found with a sparse suffix array.

Only suffixes at minimiser positions are kept: word starts whose next bytes hash lowest
among the words around, so equal passages keep the same positions. Where words repeat over and
over, all equal positions are kept. Suffixes are sorted so that those which share their first
bytes stand together, among them those which share more and more of the following words, and
each is compared with the one before it. Where the first bytes of two agree, the two
documents are matched there, and the match is extended to the left and to the right as far as
the texts agree. Hashes bound how far that can be, so only such a stretch is sent to the other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard as zstd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintab.llm.texts import map_texts, mixed, word_hashes
from lintab.session import ensure_checkpoint_dir
from lintab.sources.raw_tables import table_path

NEIGHBOURS = 6  # word starts on either side whose hashes a kept position may equal but not exceed
HEAD = 48  # bytes that two suffixes must share to be compared
DIGEST = 8  # bytes that stand for them in the sort key
WORDS = 64  # words of a suffix that are sorted one by one, and beyond them by doubled lengths
BEFORE = np.array([8, 32, 128, 512])  # numbers of words before a suffix of which a byte each is kept
LEVELS = 12  # doubled lengths that are looked at to bound what two suffixes share
ENDLESS = 1 << 29
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
BACK = pow(STEP, -1, 1 << 64)
AHEAD = np.array([pow(0x100000001B3, 11 - k, 1 << 64) for k in range(12)], np.uint64)  # weights of the next bytes
MIN_WORDS = 50
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def word_starts(blank: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~blank & np.append(True, blank[:-1])[:len(blank)])


def minimisers(text: bytes) -> np.ndarray:
    """Kept positions: word starts with the lowest hash of the next 12 bytes around."""
    data = np.frombuffer(text + bytes(12), np.uint8)
    blank = BLANK[data[:-12]]
    starts = word_starts(blank)
    if not len(starts):
        return starts
    ahead = sliding_window_view(data, 12)[starts] @ AHEAD
    value = np.full(len(starts) + 2 * NEIGHBOURS, 0xFFFFFFFFFFFFFFFF, np.uint64)
    value[NEIGHBOURS:-NEIGHBOURS] = mixed(ahead)
    lowest = value[:len(starts)].copy()
    for k in range(1, 2 * NEIGHBOURS + 1):
        np.minimum(lowest, value[k:k + len(starts)], out=lowest)
    return starts[value[NEIGHBOURS:-NEIGHBOURS] == lowest]


def sort_keys(text: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that order the suffixes at these word starts by what they share.

    A digest of the first bytes, a byte for each of the next words, and hashes of the first
    128, 256, 512, ... words until the text ends. Suffixes that share more words share more of
    the key. Beside each key stand four bytes, hashes of the last 8, 32, 128 and 512 words before.
    """
    if not len(at):
        return np.empty(0, object), np.empty(0, np.int32)
    hashes = word_hashes(text.split())
    word = np.searchsorted(word_starts(BLANK[np.frombuffer(text, np.uint8)]), at)
    digests = np.array([xxhash.xxh3_64_intdigest(text[i:i + HEAD]) for i in at.tolist()], np.uint64)
    each = np.append((hashes >> np.uint64(56)).astype(np.uint8), np.zeros(WORDS, np.uint8))
    parts = [digests.view(np.uint8).reshape(-1, DIGEST), each[word[:, None] + np.arange(WORDS)]]
    power, back = (np.cumprod(np.full(len(hashes) + 1, x, np.uint64)) for x in (STEP, BACK))
    sums = np.append(np.uint64(0), np.cumsum(hashes * power[:-1]))
    sizes = 2 * WORDS << np.arange(((len(hashes) - 1) // WORDS).bit_length())
    if len(sizes):
        first = (sums[np.minimum(word[:, None] + sizes, len(hashes))] - sums[word][:, None]) * back[word][:, None]
        parts.append((mixed(first) >> np.uint64(32)).astype(np.uint32).view(np.uint8))
    rows = np.concatenate(parts, axis=1)
    data, width = rows.tobytes(), rows.shape[1]
    out = np.empty(len(at), object)
    out[:] = [data[i:i + width] for i in range(0, len(data), width)]
    since = np.maximum(word[:, None] - BEFORE, 0)
    before = mixed((sums[word][:, None] - sums[since]) * back[since]) >> np.uint64(56)
    return out, before.astype(np.uint8).view(np.int32).ravel()


def first_difference(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The first column in which the rows differ, the number of columns for equal ones."""
    return np.append(x != y, np.ones((len(x), 1), bool), axis=1).argmax(axis=1)


def shared_words(heads: list[pa.Array], before: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """At most how many whole words two texts share before and from suffixes that start alike."""
    width = WORDS + 4 * LEVELS
    keys = [np.frombuffer(b"".join(k[DIGEST:DIGEST + width].ljust(width, b"\0") for k in h.to_pylist()), np.uint8)
            .reshape(-1, width) for h in heads]
    around = [np.ascontiguousarray(b.to_numpy()).view(np.uint8).reshape(-1, len(BEFORE)) for b in before]
    lengths = np.concatenate([np.arange(WORDS), np.repeat(2 * WORDS << np.arange(LEVELS), 4), [ENDLESS]])
    return np.append(BEFORE, ENDLESS)[first_difference(*around)], lengths[first_difference(*keys)]


def stretch(text: bytes, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Start and end of what must be compared around the seeds: all that may be shared, and a word more."""
    starts = word_starts(BLANK[np.frombuffer(text, np.uint8)])
    word = np.searchsorted(starts, at)
    first, end = (word - left).min() - 2, (word + right).max() + 2
    return int(starts[first]) if first > 0 else 0, int(starts[end]) if end < len(starts) else len(text)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values agree."""
    n, size = min(len(a), len(b)), 256
    done = 0
    while done < n:
        differ = np.flatnonzero(a[done:min(n, done + size)] != b[done:min(n, done + size)])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, size * 4
    return n


def extended(text: bytes, other: bytes, seeds: list[tuple[int, int]], min_words: int) -> list[tuple[int, int, int, int]]:
    """Maximal matches around the seeds: start, length, words, start in the other text."""
    a, b = (np.frombuffer(t, np.uint8) for t in (text, other))
    out, reached = [], {}
    for i, j in sorted(seeds):
        if reached.get(i - j, -1) > i:
            continue  # inside a match on the same shift
        left, right = common(a[:i][::-1], b[:j][::-1]), common(a[i:], b[j:])
        reached[i - j] = i + right
        words = len(text[i - left:i + right].split())
        if words >= min_words:
            out.append((i - left, left + right, words, j - left))
    return out


def unnested(seeds: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each list of structs begins and ends, and the fields of all of them."""
    edges = np.append(0, np.cumsum(pc.list_value_length(seeds).to_numpy()))
    return edges, [x.to_numpy() for x in seeds.flatten().flatten()]


def neighbours(suffixes: DataFrame) -> DataFrame:
    """Suffixes that start like the one sorted before them: __row, at, __other, there.

    Beside them stands how many whole words the texts share at most before (``left``) and from
    there on (``right``), as far as the keys and the hashes in ``before``, if given, tell.

    The order is by head, row and position over all suffixes, dealt out by range, so a
    start that very many texts share is spread over many tasks. The first suffix of a range
    is compared with the last one of the range before it.
    """
    order = ["head", "__row", "at"]
    before = F.col("before") if "before" in suffixes.columns else F.lit(0).alias("before")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*order, "__other", "there", "left", "right", "first"]
        nothing = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())]
        last = None
        for batch in filter(len, batches):
            if last is None:
                yield pa.RecordBatch.from_arrays([*batch.slice(0, 1).columns[:3], *nothing, pa.array([True])], names)
            else:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last = batch.slice(len(batch) - 1)
            both = batch.slice(1), batch.slice(0, len(batch) - 1)
            alike = pc.equal(*(pc.binary_slice(b.column(0), 0, DIGEST) for b in both))
            (heads, rows, at, around), (heads_before, other, there, around_before) = (b.filter(alike).columns for b in both)
            shared = [pa.array(x, pa.int32()) for x in shared_words([heads, heads_before], [around, around_before])]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(rows), pa.binary()), rows, at, other, there, *shared, pa.nulls(len(rows), pa.bool_())], names)
        if last is not None:
            yield pa.RecordBatch.from_arrays([*last.columns[:3], *nothing, pa.array([False])], names)

    found = (suffixes.select(*order, before).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(compare, "head binary, __row long, at long, __other long, there long, left int, right int, first boolean")
             .checkpoint())
    # Two rows per range: few enough for one task.
    previous = F.lag(F.struct(*order)).over(Window.orderBy(*order, F.col("first").desc()))
    borders = (found.where("first IS NOT NULL").withColumn("before", previous).where(f"first AND substring(before.head, 1, {DIGEST}) = substring(head, 1, {DIGEST})")
               .select("__row", "at", F.col("before.__row").alias("__other"), F.col("before.at").alias("there"),
                       F.lit(ENDLESS).alias("left"), F.lit(ENDLESS).alias("right")))
    return (found.where("first IS NULL").select("__row", "at", "__other", "there", "left", "right").union(borders)
            .where("NOT (__row = __other AND at = there)"))  # a repeated row


def matched_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that a document shares with another, or with an earlier place of its own.

    Columns: doc_id, start, length (bytes of UTF-8), n_words, other_doc_id, other_start.
    Every holder of a passage is matched with one before it in the sorted order. This links all
    that share up to 64 words from a kept position; longer passages may be linked by a part. Rows equal in doc_id and text count as one document. NULL and
    blank texts have no passages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", "text").withColumn("__row", F.xxhash64("doc_id", "text"))

    def make():
        def heads(text: bytes) -> tuple:
            at = minimisers(text)
            at = at[at + HEAD <= len(text)]
            return at, *sort_keys(text, at)
        return heads

    suffixes = map_texts(marked, ["__row"], {"at": "long", "head": "binary", "before": "int"}, make, many=True)
    # A match may hold a cut word at either end besides the whole ones.
    seeds = (neighbours(suffixes).where(F.col("left") + F.col("right") + 2 >= min_words)
             .repartition("__row").groupBy("__row", "__other")
             .agg(F.collect_set(F.struct("at", "there", "left", "right")).alias("seeds")))

    def compressor():
        compress = zstd.ZstdCompressor(level=1).compress
        return lambda text: (compress(text),)

    texts = map_texts(marked, ["doc_id", "__row"], {"packed": "binary"}, compressor).dropDuplicates(["__row"])
    other = texts.select(F.col("__row").alias("__other"), F.col("doc_id").alias("other_doc_id"), F.col("packed").alias("other"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the stretch around the seeds goes to the other text; a text matched with itself stays."""
        restore, compress = zstd.ZstdDecompressor().decompress, zstd.ZstdCompressor(level=1).compress
        for batch in batches:
            doc, row, other, packed, seeds = batch.columns
            edges, (at, there, left, right) = unnested(seeds)
            begins, parts = np.zeros(len(batch), np.int64), [None] * len(batch)
            for i in np.flatnonzero(row.to_numpy() != other.to_numpy()).tolist():
                text, own = restore(packed[i].as_py()), slice(edges[i], edges[i + 1])
                begins[i], end = stretch(text, at[own], left[own], right[own])
                parts[i] = compress(text[begins[i]:end])
            places = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x)) for x in (at, there)]
            yield pa.RecordBatch.from_arrays([doc, other, pa.array(begins), pa.array(parts, pa.binary()), *places],
                                             ["doc_id", "__other", "begin", "part", "at", "there"])

    pairs = (seeds.join(texts, "__row").select("doc_id", "__row", "__other", "packed", "seeds")
             .mapInArrow(cut, f"doc_id {kind}, __other long, begin long, part binary, at array<long>, there array<long>")
             .join(other, "__other").select("doc_id", "begin", "part", "other_doc_id", "other", "at", "there"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = zstd.ZstdDecompressor().decompress
        for batch in batches:
            doc, begins, parts, other_doc, others, at, there = batch.columns
            found = []
            for i, (begin, part, other, *places) in enumerate(zip(*(c.to_pylist() for c in (begins, parts, others, at, there)))):
                second = restore(other)
                first = second if part is None else restore(part)
                found += [(i, begin + start, *rest) for start, *rest
                          in extended(first, second, [(x - begin, y) for x, y in zip(*places)], min_words)]
            pair, start, length, words, other_start = (pa.array(c, pa.int64()) for c in np.array(found, np.int64).reshape(-1, 5).T)
            yield pa.RecordBatch.from_arrays([doc.take(pair), start, length, words, other_doc.take(pair), other_start],
                                             ["doc_id", "start", "length", "n_words", "other_doc_id", "other_start"])

    return pairs.mapInArrow(extend, f"doc_id {kind}, start long, length long, n_words long, other_doc_id {kind}, other_start long")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share."""
    return matched_passages(spark.read.parquet(table_path(tables_dir, "documents")))
