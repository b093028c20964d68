"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lintab.llm.boosting import BoostedTrees
from lintab.llm.calibration import Calibration
from lintab.llm.texts import labelled_texts, map_texts, ngram_hashes, word_hashes
from lintab.sources.raw_tables import table_path

SYMBOLS, BLANKS = b"#*$%&|<>", b" \t\n\r\x0b\x0c"
CAPITALS, DIGITS, SHOUTS, STOPS = bytes(range(65, 91)), b"0123456789", b"!?", b".,;:"
WINDOW, FEWEST_WORDS, MOST_REPEATED = 8, 20, 30
SAMPLE_PER_CLASS = 8_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Whether quality may only fall (-1) with a feature: symbols, repeated lines, repeated words.
SIGNS = [-1, -1, -1, 0, 0, 0, 0, 0, 0, 0]


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which words lie in a window of consecutive words that the text holds twice or more."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= window:
        _, which, times = np.unique(ngram_hashes(hashes, window), return_inverse=True, return_counts=True)
        at = np.flatnonzero(times[which] > 1)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + window, -1)
    return np.cumsum(covered)[:-1] > 0


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS``, and the features that the trees look at."""
    words = text.split()
    hashes = word_hashes(words)
    letters = sum(len(w.decode("utf-8", "replace")) for w in words) if not text.isascii() else sum(map(len, words))
    count = lambda these: len(text) - len(text.translate(None, these))
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    counts = [len(words), letters, count(SYMBOLS), len(lines) - len(set(lines)), int(repeated_words(hashes).sum())]
    n, size = max(1, len(words)), max(1, letters)
    features = [counts[2] / size, counts[3] / max(1, len(lines)), counts[4] / n, np.log1p(len(words)), letters / n,
                count(CAPITALS) / size, count(DIGITS) / size, count(SHOUTS) / size, count(STOPS) / size,
                len(np.unique(hashes)) / n]
    return counts, features


def fails_limits(counts: list[int]) -> bool:
    return counts[0] < FEWEST_WORDS or 100 * counts[4] > MOST_REPEATED * counts[0]


class QualityTrees:
    """Trees and a cut at 0.5, learned from (text, label, weight) rows; label 1 is good.

    Two thirds of the rows grow the trees, the rest sets the cut. Without texts of both
    labels every document scores 1.
    """

    def __init__(self, rows: list[tuple[bytes, int, float]]):
        x = np.array([statistics(t)[1] for t, _, _ in rows]).reshape(-1, len(SIGNS))
        y, w = (np.array([r[k] for r in rows], float) for k in (1, 2))
        rest = np.random.default_rng(5).random(len(rows)) < 1 / 3
        self.fitted = len(set(y[rest])) == 2 == len(set(y[~rest]))
        if self.fitted:
            self.trees = BoostedTrees(x[~rest], y[~rest], w[~rest], SIGNS)
            self.calibration = Calibration(self.trees.score(x[rest])[:, None], y[rest], w[rest], decision=0.5)

    def score(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.score(self.trees.score(features)[:, None]) if self.fitted else np.ones(len(features))


def judge(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The counts, base_failed, kept and quality (0 to 1) of every whole text.

    A NULL or empty text has no words and fails the limits.
    """
    model = QualityTrees(labelled_texts(docs, labels, "quality", SAMPLE_PER_CLASS))

    def make():
        def apply(texts: list[bytes]) -> list[tuple]:
            found = [statistics(t) for t in texts]
            scores = model.score(np.array([f for _, f in found]).reshape(-1, len(SIGNS)))
            return [(*c, fails_limits(c), bool(not fails_limits(c) and s >= 0.5), float(s)) for (c, _), s in zip(found, scores)]
        return apply

    fields = dict.fromkeys(COUNTS, "long") | {"base_failed": "boolean", "kept": "boolean", "quality": "double"}
    return map_texts(docs, keep, fields, make, batched=True)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of all documents."""
    return judge(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels")))
