"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Documents are tokenised, ended with one end token and, if longer than a sequence, cut
into full pieces after a shorter first one. Pieces are then placed one by one: of all
open sequences that have room, and a new one, each piece takes the place after which the
sum of squares of the numbers of open sequences per remaining gap is smallest. That rule
keeps many different gaps in stock, so later pieces find an exact fit.

Only (piece, length) rows are packed. They are dealt at random into groups of about
``GROUP_PIECES``, which are packed independently, so any number of documents packs in
parallel; each group wastes some tens of sequences at most.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.llm.texts import map_texts
from lintab.session import ensure_checkpoint_dir
from lintab.sources.raw_tables import table_path

GROUP_PIECES = 32_000
#: Pieces below this share of a sequence are placed last, longest first, to fill the gaps.
SMALL = 0.14
END_TOKEN, SPECIAL = 0, {"<|endoftext|>": 50256}
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


#: Runs of white space too long for the look-ahead of the usual split pattern.
LONG_BLANK = re.compile("[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@functools.lru_cache(maxsize=2)
def _encoder(ranks_text: bytes, special: bool = True):
    """A function from text to ids of a byte-level BPE vocabulary given as ranks.

    With ``special``, the strings of special tokens get their own ids; else they are text.
    The usual split pattern looks ahead inside runs of white space. Most texts have no
    such runs, and for them a pattern without the look-ahead cuts alike and runs faster.
    Very long runs, which overflow the look-ahead, are encoded by themselves: such a run is
    one piece without its last character, or with it where the text ends.
    """
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_text.splitlines())}
    plain, full, blank = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL)
                          for name, pattern in (("plain", PATTERN + r"|\s+"), ("full", PATTERN + r"|\s+(?!\S)|\s+"),
                                                ("blank", r"\s+")))
    runs = re.compile(r"\s\s")

    def short(text: str) -> list[int]:
        which = full if runs.search(text) else plain
        return which.encode(text, allowed_special="all") if special and "<|" in text else which.encode_ordinary(text)

    def encode(text: str) -> list[int]:
        if len(text) < 10000 or not LONG_BLANK.search(text):
            return short(text)
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            closed = run.end() == len(text) or special and text.startswith(tuple(SPECIAL), run.end())
            end = run.end() if closed else run.end() - 1
            ids += short(text[at:run.start()]) + blank.encode_ordinary(text[run.start():end])
            at = end
        return ids + short(text[at:])

    return encode


def tokenised_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids.

    ``ranks_file`` holds the vocabulary as base64 token and rank per line. An empty or
    NULL text gives one piece with the end token alone.
    """
    with open(ranks_file, "rb") as file:
        ranks_text = file.read()

    def make():
        encode = _encoder(ranks_text)

        def cut(text: bytes) -> tuple:
            ids = np.array([*encode(text.decode("utf-8", "replace")), END_TOKEN], "<u4")
            first = len(ids) % capacity or capacity
            ends = np.arange(first, len(ids) + 1, capacity)
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            return np.arange(len(ends)), starts, ends - starts, np.array(sums)

        return cut

    fields = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    return map_texts(docs, ["doc_id"], fields, make, many=True)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length, placed in the order given."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)  # of open bins by gap
    leave = np.ones(capacity + 1, np.int64)  # change of the sum of squares when a bin leaves a gap
    leave[:capacity] = 1 << 40  # no bin there
    leave[capacity] = 0
    arrive = np.ones(capacity + 1, np.int64)  # ... and when one more has it
    arrive[0] = 0
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        gap = size + int((leave[size:] + arrive[:capacity + 1 - size]).argmin())
        if gap == capacity:
            chosen, made = made, made + 1
        else:
            chosen = open_bins[gap].pop()
            counts[gap] -= 1
            leave[gap] = 1 - 2 * counts[gap] if counts[gap] else 1 << 40
            arrive[gap] = 2 * counts[gap] + 1
        bins[i], offsets[i], rest = chosen, capacity - gap, gap - size
        if rest:
            open_bins[rest].append(chosen)
            counts[rest] += 1
            leave[rest], arrive[rest] = 1 - 2 * counts[rest], 2 * counts[rest] + 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    ``pieces`` needs a ``length`` of 1 to ``capacity``. Offsets of a sequence leave no gap
    before its end. Repeated rows are packed as often as they occur.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    dealt = pieces.withColumn("__deal", F.xxhash64(*pieces.columns, F.monotonically_increasing_id())).checkpoint()
    groups = max(1, math.ceil(dealt.count() / GROUP_PIECES))

    def one_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        small = rows["length"] < SMALL * capacity
        order = np.lexsort((rows["__deal"], np.where(small, -rows["length"], 0), small))
        rows = rows.iloc[order]
        bins, offsets = place(rows["length"].to_numpy(), capacity)
        rows = rows.drop(columns=["__deal", "__group"])
        return rows.assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return (dealt.withColumn("__group", F.pmod("__deal", F.lit(groups)))
            .groupBy("__group").applyInPandas(one_group, schema))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = 2048) -> DataFrame:
    """Tokenise and pack a documents table; the vocabulary is the 50k byte-level one."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(tokenised_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
