"""Quality by attention over passages, learned from labels of whole documents.

Every document is a bag of passages. A small network encodes each passage from its mix of
characters and repeated words, a gate gives it an attention weight, and the weighted mean of
the encodings is scored. Only documents have labels, so the weights learn by themselves
which passages tell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.llm.calibration import Calibration
from lintab.llm.quality_rules import repeated_words
from lintab.llm.texts import fold, labelled_texts, map_texts, word_hashes
from lintab.sources.raw_tables import table_path

SAMPLE_PER_CLASS = 4_000
PASSAGE_WORDS, HIDDEN, STEPS, RATE = 80, 16, 300, 0.02
#: Characters that count as kinds of their own; the others are counted by class.
OWN = b"#*$%&|<>!?.,;:-_/=@'\"()[]{}\n "
KIND = np.full(256, len(OWN), np.int64)
KIND[128:], KIND[48:58], KIND[65:91] = len(OWN) + 1, len(OWN) + 2, len(OWN) + 3
KIND[list(OWN)] = np.arange(len(OWN))
KINDS = len(OWN) + 4


def passages(text: bytes) -> np.ndarray:
    """One row of features per passage of ``PASSAGE_WORDS`` words; an empty text has one."""
    words = text.split()
    count = max(1, -(-len(words) // PASSAGE_WORDS))
    data = np.frombuffer(text, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = ~blank & np.append(True, blank[:-1])[:len(data)]
    passage = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    mix = np.bincount(passage * KINDS + KIND[data], minlength=count * KINDS).reshape(count, KINDS)
    of_word = np.arange(len(words)) // PASSAGE_WORDS
    n = np.bincount(of_word, minlength=count)
    again = np.bincount(of_word, repeated_words(word_hashes(words)), count) / np.maximum(n, 1)
    size = mix.sum(1)
    return np.column_stack([np.sqrt(mix / np.maximum(size, 1)[:, None]), again, np.log1p(n), size / np.maximum(n, 1) / 10])


class AttentionModel:
    """Encoder, gated attention and output, trained on (text, label, weight) rows by Adam.

    A third of the rows sets where the score of 0.3 falls. Without texts of both labels
    every document scores 1.
    """

    def __init__(self, rows: list[tuple[bytes, int, float]]):
        rng = np.random.default_rng(9)
        y, w = (np.array([r[k] for r in rows], float) for k in (1, 2))
        rest = rng.random(len(rows)) < 1 / 3
        self.fitted = len(set(y[rest])) == 2 == len(set(y[~rest]))
        if not self.fitted:
            return
        bags = [passages(t) for t, _, _ in rows]
        seen = np.concatenate([b for b, r in zip(bags, rest) if not r])
        self.mean, self.scale = seen.mean(0), seen.std(0) + 1e-3
        d = seen.shape[1]
        self.p = {"encode": rng.normal(0, d ** -0.5, (d, HIDDEN)), "bias": np.zeros(HIDDEN),
                  "look": rng.normal(0, 0.3, (HIDDEN, HIDDEN)), "gate": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
                  "attend": rng.normal(0, 0.3, HIDDEN), "out": rng.normal(0, 0.3, HIDDEN), "level": np.zeros(1)}
        self._train([b for b, r in zip(bags, rest) if not r], y[~rest], w[~rest] / w[~rest].sum())
        odds = self.odds([b for b, r in zip(bags, rest) if r])
        self.calibration = Calibration(odds[:, None], y[rest], w[rest], decision=0.3)

    def _forward(self, bags: list[np.ndarray]) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.array([len(b) for b in bags])
        first, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        x = (np.concatenate(bags) - self.mean) / self.scale
        code = np.tanh(x @ p["encode"] + p["bias"])
        look, gate = np.tanh(code @ p["look"]), 1 / (1 + np.exp(-code @ p["gate"]))
        raw = (look * gate) @ p["attend"]
        share = np.exp(raw - np.maximum.reduceat(raw, first)[bag])
        share /= np.add.reduceat(share, first)[bag]
        mean = np.add.reduceat(share[:, None] * code, first)
        return {"first": first, "bag": bag, "x": x, "code": code, "look": look, "gate": gate, "share": share,
                "mean": mean, "odds": mean @ p["out"] + p["level"]}

    def odds(self, bags: list[np.ndarray]) -> np.ndarray:
        return self._forward(bags)["odds"]

    def _train(self, bags: list[np.ndarray], y: np.ndarray, w: np.ndarray) -> None:
        p = self.p
        speed, size = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            f = self._forward(bags)
            error = w * (1 / (1 + np.exp(-np.clip(f["odds"], -30, 30))) - y)
            to_mean = (error[:, None] * p["out"])[f["bag"]]
            pull = (f["code"] * to_mean).sum(1)
            to_raw = f["share"] * (pull - np.add.reduceat(f["share"] * pull, f["first"])[f["bag"]])
            to_both = to_raw[:, None] * p["attend"]
            to_look = to_both * f["gate"] * (1 - f["look"] ** 2)
            to_gate = to_both * f["look"] * f["gate"] * (1 - f["gate"])
            to_code = f["share"][:, None] * to_mean + to_look @ p["look"].T + to_gate @ p["gate"].T
            to_code *= 1 - f["code"] ** 2
            slopes = {"encode": f["x"].T @ to_code, "bias": to_code.sum(0), "look": f["code"].T @ to_look,
                      "gate": f["code"].T @ to_gate, "attend": (f["look"] * f["gate"]).T @ to_raw,
                      "out": f["mean"].T @ error, "level": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + 1e-5 * p[k]
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                size[k] = 0.99 * size[k] + 0.01 * slope ** 2
                p[k] -= RATE * (speed[k] / (1 - 0.9 ** step)) / (np.sqrt(size[k] / (1 - 0.99 ** step)) + 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not self.fitted:
            return np.ones(len(texts))
        return self.calibration.score(self.odds([passages(t) for t in texts])[:, None])


def score_quality(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and a score (0 to 1, good from 0.3) of every whole text."""
    model = AttentionModel(labelled_texts(docs, labels, "quality", SAMPLE_PER_CLASS))
    return map_texts(docs, keep, {"score": "double"},
                     lambda: lambda texts: [(float(s),) for s in model.score(texts)], batched=True)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    scored = score_quality(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
