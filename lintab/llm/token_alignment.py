"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both token sequences of a text are compared by the byte offsets where tokens end. As long as
tokens match one to one, equal ends lie on a diagonal: position i of one sequence and
i + shift of the other. The stretch is skipped with exponential probing, comparing slices of
doubled length. Where the ends differ, tokens are merged one by one until both end together,
and the difference in their numbers becomes the new shift.

Two tokens whose bytes overlap are linked. How many documents hold a pair of ids linked is
counted over the whole corpus, and each document is told how well its links agree with that.
Documents are handled in blocks of bounded size: a block sends each of its id pairs once and
gets one count back for it, however often its documents use the pair.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.llm.packing import _encoder
from lintab.session import ensure_checkpoint_dir, scratch_path
from lintab.sources.raw_tables import table_path

BLOCK_LINKS = 1_000_000  # links after which a block of documents is closed
DOC_FIELDS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Linked positions in a and b, in no order, and the positions in a and b after each group.

    Both arrays ascend and have the same last element.
    """
    a, b = a_ends.tolist(), b_ends.tolist()
    # Slices of raw bytes compare fastest; a position takes four of them.
    x, y, size = a_ends.astype(np.int32).tobytes(), b_ends.astype(np.int32).tobytes(), len(a)
    starts, stops, shifts, a_odd, b_odd, a_stops, b_stops = [], [], [], [], [], [], []
    i = j = 0
    while i < size:
        if a[i] == b[j]:
            starts.append(i)
            shifts.append(j - i)
            i, j, width = 4 * i + 4, 4 * j + 4, 4
            while x[i:i + width] == y[j:j + width] and i < 4 * size:
                i, j, width = i + width, j + width, 2 * width
            while width > 4:
                width //= 2
                if x[i:i + width] == y[j:j + width]:
                    i, j = i + width, j + width
            i = min(i // 4, size)
            j = i + shifts[-1]
            stops.append(i)
        while i < size:
            a_odd.append(i)
            b_odd.append(j)
            behind = a[i] - b[j]
            i, j = i + (behind <= 0), j + (behind >= 0)
            if not behind:
                a_stops.append(i)
                b_stops.append(j)
                break
    lengths = np.array(stops, np.int64) - np.array(starts, np.int64)
    straight = np.arange(lengths.sum()) + np.repeat(np.array(starts, np.int64) - lengths.cumsum() + lengths, lengths)
    across = straight + np.repeat(np.array(shifts, np.int64), lengths)
    join = lambda even, odd: np.concatenate([even, np.array(odd, np.int64)])
    return join(straight, a_odd), join(across, b_odd), np.sort(join(straight + 1, a_stops)), np.sort(join(across + 1, b_stops))


@functools.lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary (special tokens: their text)."""
    letters, out = _byte_letters(), [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return out


def piece_tokens(model) -> list[bytes]:
    """The bytes of every id of a sentencepiece model; U+2581 stands for a space."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class Aligner:
    """Tokenises texts twice and aligns the results."""

    def __init__(self, tokenizer_json: bytes, ranks: bytes, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.encode = _encoder(ranks, special=False)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = byte_level_tokens(Tokenizer.from_buffer(tokenizer_json).get_vocab())
        self.b_bytes = piece_tokens(self.model)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        #: Every id as text with the sign after it: within a group and at its end.
        self.a_names = [f"{i}{sign}" for i in range(len(self.a_bytes)) for sign in ",|"]
        self.names = self.a_names + [f"{i}{sign}" for i in range(len(self.b_bytes)) for sign in ",;"]

    def __call__(self, text: str) -> tuple[tuple, np.ndarray, np.ndarray]:
        """The values of ``DOC_FIELDS``, and the distinct linked id pairs with their numbers."""
        none = np.empty(0, np.int64)
        if not text:
            return (0, 0, 0, 0, ""), none, none
        a, b = self.encode(" " + text), self.model.encode(text)
        whole = (" " + text).encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return (0, 0, 0, 0, ""), none, none
        a, b = np.array(a), np.array(b)
        a_links, b_links, a_stops, b_stops = align(self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum())
        pairs, times = np.unique(a[a_links] * len(self.b_bytes) + b[b_links], return_counts=True)
        return (len(a), len(b), len(a_stops), len(a_links), self._digest(a, b, a_stops, b_stops)), pairs, times

    def _digest(self, a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> str:
        """SHA-256 of the groups as text, like ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_stops - 1] = b_last[b_stops - 1] = 1
        words = np.empty(len(a) + len(b), np.int64)
        words[np.arange(len(a)) + np.repeat(np.append(0, b_stops[:-1]), np.diff(a_stops, prepend=0))] = 2 * a + a_last
        words[np.arange(len(b)) + np.repeat(a_stops, np.diff(b_stops, prepend=0))] = len(self.a_names) + 2 * b + b_last
        return hashlib.sha256("".join(map(self.names.__getitem__, words.tolist()))[:-1].encode()).hexdigest()


def _block(number: int, ids: list, values: list, pairs: list[np.ndarray], times: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
    """One row per document, and a first row with the block's id pairs and their holders.

    Documents name a pair by its place in that row, where the most common pairs come first.
    """
    known, where, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    order = np.argsort(-holders, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    ends = np.cumsum([0, 0, *map(len, pairs)])
    lists = lambda flat: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
    only_first = lambda flat, kind: pa.array([flat, *[None] * len(ids)], pa.list_(kind))
    columns = {"block": pa.array([number] * (len(ids) + 1), pa.int64()), "doc_id": pa.array([None, *ids], id_type)}
    columns |= {name: pa.array([None, *[v[k] for v in values]], kind) for k, (name, kind) in enumerate(DOC_FIELDS.items())}
    columns |= {"places": lists(place[where]), "times": lists(np.concatenate(times)),
                "pairs": only_first(known[order], pa.int64()), "holders": only_first(holders[order], pa.int64())}
    return pa.RecordBatch.from_pydict(columns)


def aligned_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document.

    Columns: doc_id, n_a and n_b (tokens of the space and the text in either vocabulary),
    n_groups (smallest stretches where both end together), n_links (overlapping tokens),
    groups_sha256, n_best (links to the id that is linked with their first id in most
    documents of the corpus, ties included) and count_sum (these numbers of documents, summed
    over the links). Strings of special tokens count as text. NULL and empty texts, and texts
    that a tokenizer does not give back byte by byte, have zeros and an empty groups_sha256.
    Repeated rows count as documents of their own. ``tokenizer_dir`` defaults to
    ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder, files = tokenizer_dir or os.environ["TOKENIZER_DIR"], []
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    from sentencepiece import SentencePieceProcessor
    width = SentencePieceProcessor(model_proto=files[2]).get_piece_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(*files), TaskContext.get().partitionId() << 32
        ids, values, pairs, times, links = [], [], [], [], 0
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                row, own, often = aligner(text.as_py())
                ids.append(doc_id)
                values.append(row)
                pairs.append(own)
                times.append(often)
                links += row[3]
                if links >= BLOCK_LINKS:
                    yield _block(number, ids, values, pairs, times, kind)
                    ids, values, pairs, times, links, number = [], [], [], [], 0, number + 1
        if ids:
            yield _block(number, ids, values, pairs, times, kind)

    path = scratch_path(spark, "aligned-tokens")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").mapInArrow(run, f"""
        block long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
        places array<int>, times array<int>, pairs array<long>, holders array<long>""").write.parquet(path))
    table = spark.read.parquet(path)

    held = (table.where("pairs IS NOT NULL").select("block", "holders", F.posexplode("pairs").alias("place", "pair"))
            .select("block", "place", "pair", F.expr("holders[place]").alias("docs")))
    counts = held.groupBy("pair").agg(F.sum("docs").alias("n_docs")).checkpoint()
    first = F.expr(f"pair div {width}")
    most = counts.groupBy(first.alias("a")).agg(F.max("n_docs").alias("most"))  # no more rows than the vocabulary has ids
    rated = counts.join(F.broadcast(most), first == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    answers = held.select("block", "place", "pair").join(rated, "pair").select("block", "place", "n_docs", "best")

    out = ["doc_id", *DOC_FIELDS, "n_best", "count_sum"]

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows, answers = rows.combine_chunks(), answers.combine_chunks()
        n_docs = np.zeros(len(answers), np.int64)
        best = np.zeros(len(answers), np.int64)
        where = answers["place"].to_numpy()
        n_docs[where], best[where] = answers["n_docs"].to_numpy(), answers["best"].to_numpy()
        places, times = (rows[c].combine_chunks() for c in ("places", "times"))
        lengths = places.value_lengths().to_numpy()
        place, often = places.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.append(0, lengths.cumsum())
        total = lambda values: np.diff(np.append(0, (values[place] * often).cumsum())[ends])
        return pa.table([*[rows[c] for c in out[:-2]], pa.array(total(best)), pa.array(total(n_docs))], names=out)

    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return (spark.read.parquet(path).where("pairs IS NULL").drop("pairs", "holders").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(finish, schema))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of all documents."""
    return aligned_tokens(spark.read.parquet(table_path(tables_dir, "documents")))
