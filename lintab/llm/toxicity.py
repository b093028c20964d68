"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the wording that
toxic texts use far more often than ordinary ones. Both also hold the same ordinary prose,
so an ordinary passage compresses to the same length with either. Every document is cut
into short windows; how many bytes the toxic dictionary saves in them, over the whole
text, is turned into a calibrated score.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable

import numpy as np
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.llm.calibration import Calibration
from lintab.llm.texts import fold, labelled_texts, map_texts
from lintab.sources.raw_tables import table_path

SAMPLE_PER_CLASS = 4_000  # labelled texts of each kind that the model learns from
SHARED_BYTES, OWN_BYTES, WINDOW_BYTES = 262_144, 4_096, 128
PUNCTUATION = b".,;:!?\"()"


def plain(text: bytes) -> bytes:
    """Lower case, without punctuation, each word between single spaces."""
    return b" " + b" ".join(text.lower().translate(None, PUNCTUATION).split()) + b" "


def windows(text: bytes) -> list[bytes]:
    """Stretches of about ``WINDOW_BYTES``, cut at spaces; together they are the whole text."""
    text, out, start = plain(text), [], 0
    while start < len(text):
        end = text.find(b" ", start + WINDOW_BYTES, start + WINDOW_BYTES + 64) + 1 or start + WINDOW_BYTES + 64
        out.append(text[start:end])
        start = end - 1 if end < len(text) and text[end - 1:end] == b" " else end
    return out


def telling_words(toxic: list[bytes], ordinary: list[bytes], ratio: float = 80) -> list[bytes]:
    """Words in at least ``ratio`` times the share of toxic texts, the most frequent first."""
    inside, outside = (Counter(w for t in texts for w in set(plain(t).split())) for texts in (toxic, ordinary))
    least = max(3, len(toxic) // 200)
    share = lambda w: (inside[w] + 0.5) / len(toxic) * len(ordinary) / (outside[w] + 0.5)
    ratio = min(ratio, 4 * len(ordinary) / len(toxic))
    return sorted((w for w, n in inside.items() if n >= least and share(w) >= ratio), key=lambda w: (-inside[w], w))


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """The contents of the toxic and of the ordinary dictionary, of equal length."""
    own = b" "
    for word in telling_words(toxic, ordinary):
        if len(own) + len(word) < OWN_BYTES:
            own += word + b" "
    prose = b"".join(plain(t)[:3_000] for t in ordinary)
    shared, more = prose[OWN_BYTES:][:SHARED_BYTES] + echoes(own, ordinary), prose[:OWN_BYTES]
    return shared + own.rjust(OWN_BYTES), shared + more.rjust(OWN_BYTES)


def echoes(own: bytes, ordinary: list[bytes]) -> bytes:
    """Bits of ordinary text that hold the same short byte sequences as ``own``.

    With them in both dictionaries, common word endings that toxic words happen to share
    no longer count as savings.
    """
    out = []
    for n in (10, 8, 6):
        wanted = {own[i:i + n] for i in range(len(own) - n)}
        for text in map(plain, ordinary):
            for i in range(len(text) - n):
                if text[i:i + n] in wanted:
                    wanted.discard(text[i:i + n])
                    out.append(text[max(0, i - 2):i + n + 2])
    return b"".join(out)


def compressor(content: bytes) -> zstd.ZstdCompressor:
    """A compressor that knows a dictionary and leaves literals as they are."""
    settings = zstd.ZstdCompressionParameters(
        window_log=19, hash_log=19, chain_log=19, search_log=1, min_match=6, target_length=1,
        strategy=zstd.STRATEGY_FAST, write_content_size=0, write_checksum=0, write_dict_id=0)
    known = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=known, compression_params=settings)


def signals_of(dictionaries: tuple[bytes, bytes]) -> Callable[[bytes], np.ndarray]:
    """A function from a text to what the toxic dictionary saves in its windows."""
    toxic, ordinary = map(compressor, dictionaries)

    def signals(text: bytes) -> np.ndarray:
        saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(text)])
        big = [np.count_nonzero(saved >= k) for k in (1, 2, 3, 4, 6)]
        n = len(saved)
        return np.array([min(saved.max(), 20), np.maximum(saved - 2, 0).sum() / n, np.maximum(saved, 0).mean(),
                         min(max(saved.mean(), -5), 10), *np.log1p(big), *(np.sqrt(b / n) for b in big), np.log(n)])

    return signals


class ToxicityModel:
    """Dictionaries and calibration, fitted on (text, label, weight) rows.

    Two thirds of the rows train the dictionaries, the rest sets the calibration. Without
    texts of both labels every document scores 0.
    """

    def __init__(self, rows: list[tuple[bytes, int, float]]):
        rows = sorted(rows)
        random.Random(7).shuffle(rows)
        train, rest = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        by_label = [[t for t, y, _ in train if y == label] for label in (1, 0)]
        self.fitted = all(by_label) and len({y for _, y, _ in rest}) == 2
        if self.fitted:
            self.dictionaries = train_dictionaries(*by_label)
            signals = signals_of(self.dictionaries)
            self.calibration = Calibration(np.array([signals(t) for t, _, _ in rest]),
                                           *(np.array([r[k] for r in rest], float) for k in (1, 2)), decision=0.5)

    def scorer(self) -> Callable[[bytes], float]:
        if not self.fitted:
            return lambda text: 0.0
        signals = signals_of(self.dictionaries)
        return lambda text: float(self.calibration.score(signals(text)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents outside fold 0."""
    return ToxicityModel(labelled_texts(docs, labels, "toxic", per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], name: str = "score") -> DataFrame:
    """The kept columns and the score (0 to 1) of every whole text; NULL scores as empty."""

    def make():
        score = model.scorer()
        return lambda text: (score(text),)

    return map_texts(docs, keep, {name: "double"}, make)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that do not score as toxic, with all their columns."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), docs.columns, "__toxicity")
    return scored.where("__toxicity < 0.5").select(*docs.columns)
