"""Text quality by a naive Bayes support vector machine.

A text is a set of n-gram indicators.  Each indicator is scaled by its log-count
ratio between good and poor training texts, and a linear model with hinge loss is
fitted to the scaled indicators by dual coordinate descent.

There are two kinds of n-grams.  Those of words tell what a text says; scripts written
without spaces count every character as a word.  Those of the text's *shape* tell how it
is put together: runs of small letters, capitals, digits and white space each count as
one symbol, punctuation marks as themselves.  Words that repeat the one before give
indicators of their own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.executors import ship_package
from tillscope.llm.samples import held_out, training_texts

# Training texts per class, and the longest text used for training.
PER_CLASS = 3_000
MAX_TRAINING_CHARS = 20_000
GRAMS = 4
# Score from which a text counts as good.
THRESHOLD = 0.3
COST, ROUNDS, SMOOTHING = 0.1, 20, 1.0


def _shape_table() -> np.ndarray:
    """Symbol of each byte: 0-3 for small letters (and all non-ASCII), capitals,
    digits and white space, then one for each punctuation mark, one for the rest."""
    table = np.full(256, 36, np.int64)
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[marks] = np.arange(4, 4 + len(marks))
    table[128:] = table[97:123] = 0
    table[65:91] = 1
    table[48:58] = 2
    table[[9, 11, 12, 13, 32]] = 3
    table[10] = 37
    return table


SHAPE = _shape_table()
SYMBOLS = int(SHAPE.max()) + 1
REPEATS = 10
SHAPES = sum(SYMBOLS**n for n in range(1, GRAMS + 1)) + REPEATS + 1
# Words and pairs of words share this many indicators by their hashes.
WORDS = 1 << 19
FEATURES = SHAPES + WORDS
# Runs of letters, or single characters of Thai, Lao, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
WORD = re.compile(f"[{UNSPACED}]|[^\\W\\d_{UNSPACED}]+")


def word_indicators(text: str) -> np.ndarray:
    """Sorted distinct indicator numbers of a text's words and pairs of neighbouring words."""
    one = np.array([zlib.crc32(w.encode("utf-8")) for w in WORD.findall(text.lower())], np.uint64)
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
    return np.unique(np.concatenate([one, two]) % np.uint64(WORDS)).astype(np.int64) + SHAPES


def indicators(text: str | None) -> np.ndarray:
    """Sorted distinct indicator numbers of a whole text."""
    data = (text or "").encode("utf-8")
    shape = SHAPE[np.frombuffer(data, np.uint8)]
    if len(shape):
        # Runs of letters, digits and blanks count once; marks are kept apart.
        shape = shape[np.r_[True, (shape[1:] != shape[:-1]) | (shape[1:] > 3)]]
    found, grams, base = [], np.zeros(len(shape), np.int64), 0
    for n in range(1, GRAMS + 1):
        grams = grams[: max(0, len(shape) - n + 1)] * SYMBOLS + shape[n - 1 :]
        found.append(np.unique(grams) + base)
        base += SYMBOLS**n
    words = data.split()
    same = sum(map(bytes.__eq__, words, words[1:])) if len(words) > 1 else 0
    share = -(-same * REPEATS // max(1, len(words) - 1))
    found += [np.array([base + share]), word_indicators(text or "")]
    return np.concatenate(found)


class QualityModel:
    """Weights over indicators and the sigmoid that turns margins into scores."""

    def __init__(self, samples: list[tuple[str, int]]):
        self.weights, self.slope, self.offset = np.zeros(FEATURES, np.float32), 0.0, 0.0
        sets = [indicators(t) for t, _ in samples]
        labels = np.array([1 if y else -1 for _, y in samples])
        if len(set(labels.tolist())) < 2:
            self.offset = float(labels[0]) * 4 if len(labels) else 0.0
            return
        ratio = self._log_count_ratios(sets, labels)
        weights, bias = self._fit(sets, labels, ratio)
        self.weights = (weights * ratio).astype(np.float32)
        margins = np.array([self.weights[s].sum() for s in sets]) + bias
        self._calibrate(margins, labels > 0, bias)

    @staticmethod
    def _log_count_ratios(sets, labels) -> np.ndarray:
        counts = {s: np.full(FEATURES, SMOOTHING) for s in (1, -1)}
        for own, label in zip(sets, labels):
            counts[int(label)][own] += 1
        good, poor = (counts[s] / ((labels == s).sum() + 2 * SMOOTHING) for s in (1, -1))
        return np.log(good / poor)

    @staticmethod
    def _fit(sets, labels, ratio) -> tuple[np.ndarray, float]:
        """Dual coordinate descent on the hinge loss; the bias is one more input."""
        weights, bias = np.zeros(FEATURES), 0.0
        values = [ratio[s] for s in sets]
        norms = np.array([v @ v + 1 for v in values])
        alpha = np.zeros(len(sets))
        order = np.random.default_rng(1)
        for _ in range(ROUNDS):
            for i in order.permutation(len(sets)):
                gradient = labels[i] * (weights[sets[i]] @ values[i] + bias) - 1
                new = min(max(alpha[i] - gradient / norms[i], 0.0), COST)
                if new != alpha[i]:
                    step = (new - alpha[i]) * labels[i]
                    weights[sets[i]] += step * values[i]
                    bias += step
                    alpha[i] = new
        return weights, bias

    def _calibrate(self, margins, good, bias) -> None:
        """Fit score = sigmoid(slope * margin + offset) by gradient steps on log loss."""
        slope, offset = 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))) - good
            slope -= 0.5 * (error * margins).mean() / max(1.0, margins.var())
            offset -= 0.5 * error.mean()
        self.slope, self.offset = slope, slope * bias + offset

    def score(self, text: str | None) -> float:
        margin = self.slope * float(self.weights[indicators(text)].sum()) + self.offset
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def quality_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """A function that scores a text column (0 to 1, higher is better).

    Learns from a bounded sample of ``labels`` (doc_id, quality) that is not held
    out, with the texts in ``docs``.  Null texts score like empty ones.  Labels of
    one class, or none, give every text the same score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    samples = training_texts(docs, labels, "quality", PER_CLASS, MAX_TRAINING_CHARS)
    model = spark.sparkContext.broadcast(QualityModel(samples))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(t.as_py()) for t in texts], pa.float64())

    return scores


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``."""
    score = quality_scorer(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    return docs.where(quality_scorer(docs, labels)("text") >= THRESHOLD)
