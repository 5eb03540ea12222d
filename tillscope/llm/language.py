"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts up to ``ORDER`` bytes long is counted on
training texts and then frozen.  A byte's probability comes from the longest
context it was seen in; each step to a shorter context costs an escape, whose
probability is the context's share of distinct followers.  The language whose
statistics give a text the shortest code is its prediction.

With frozen statistics the code length of a byte after a context never changes, so it
is worked out once, for all languages, for every run of bytes seen in training.  The
trees are kept as one hash table per depth.  A text is scored by looking up the longest
run that ends at each of its bytes; where that is unknown, the escapes of its context are
added and the next shorter run is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.executors import ship_package
from tillscope.llm.samples import held_out, training_texts

ORDER = 5
# Training texts per language, and the longest text used for training.
PER_LANGUAGE = 600
MAX_TRAINING_CHARS = 20_000
# How often a language must show a run of two or more bytes for its tree to have it.
LEAST_SEEN = 3
# Bytes scored at once.
PIECE = 1 << 18
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


class RunTable:
    """Places of distinct numbers above zero in a table with open addressing."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.zeros(1 << self.bits, np.int64)
        self.places = np.zeros(1 << self.bits, np.int32)
        todo, slot = np.arange(len(keys)), self._slots(keys)
        while len(todo):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[todo[free]]
            won = self.keys[slot] == keys[todo]
            self.places[slot[won]] = todo[won]
            todo, slot = todo[~won], (slot[~won] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot = self._slots(keys)
        there = self.keys[slot]
        found = np.where(there == keys, self.places[slot], -1)
        todo = np.flatnonzero((there != keys) & (there != 0))
        slot = slot[todo]
        while len(todo):
            slot = slot + 1 & len(self.keys) - 1
            there = self.keys[slot]
            hit = there == keys[todo]
            found[todo[hit]] = self.places[slot[hit]]
            on = ~hit & (there != 0)
            todo, slot = todo[on], slot[on]
        return found


def runs_ending(data: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes up to each byte from the ORDER-th on, as one number
    above zero."""
    runs = np.zeros(len(data) - ORDER, np.int64)
    for back in range(length - 1, -1, -1):
        runs = runs << 8 | data[ORDER - back : len(data) - back]
    return runs + 1


class ContextTrees:
    """Frozen code lengths, in bits, for all languages: of each run of bytes seen in
    training (``costs``, by its length) and of the escapes from each context."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        data = [
            np.frombuffer(b" " * ORDER + (b" " * ORDER).join(t.encode("utf-8") for t in texts[lang]), np.uint8)
            for lang in self.languages
        ]
        many = len(self.languages)
        self.runs, self.costs, self.contexts, self.escapes = [], [], [], []
        shorter = np.full((256, many), 8.0)
        for order in range(ORDER + 1):
            seen = [np.unique(runs_ending(d, order + 1), return_counts=True) for d in data]
            runs = np.unique(np.concatenate([np.arange(1, 257)] * (order == 0) + [r for r, _ in seen] + [np.empty(0, np.int64)]))
            counts = np.zeros((len(runs), many))
            for k, (own, n) in enumerate(seen):
                counts[np.searchsorted(runs, own), k] = n
            if order:
                # What a language shows only once or twice may come from a wrong label.
                counts[counts < LEAST_SEEN] = 0
                runs, counts = runs[counts.any(axis=1)], counts[counts.any(axis=1)]
            contexts, context = np.unique((runs - 1 >> 8) + 1, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), many))
            np.add.at(total, context, counts)
            np.add.at(kinds, context, counts > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
            if order:
                shorter = self.costs[-1][self.runs[-1].find((runs - 1 & (1 << 8 * order) - 1) + 1)]
            known = np.log2((total + kinds)[context] / np.maximum(counts, 1), where=counts > 0, out=np.zeros_like(counts))
            self.runs.append(RunTable(runs))
            self.costs.append(np.where(counts > 0, known, escape[context] + shorter).astype(np.float32))
            self.contexts.append(RunTable(contexts))
            self.escapes.append(escape.astype(np.float32))

    def _bits(self, data: np.ndarray) -> np.ndarray:
        """Code length of each byte from the ORDER-th on in each language."""
        runs = runs_ending(data, ORDER + 1)
        place = self.runs[ORDER].find(runs)
        bits = np.zeros((len(runs), len(self.languages)), np.float32)
        bits[place >= 0] = self.costs[ORDER][place[place >= 0]]
        todo = np.flatnonzero(place < 0)
        runs = runs[todo] - 1
        for order in range(ORDER, 0, -1):
            context = self.contexts[order].find((runs >> 8) + 1)
            known = context >= 0
            bits[todo[known]] += self.escapes[order][context[known]]
            runs = runs & (1 << 8 * order) - 1
            place = self.runs[order - 1].find(runs + 1)
            found = place >= 0
            bits[todo[found]] += self.costs[order - 1][place[found]]
            todo, runs = todo[~found], runs[~found]
        return bits

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Code length of each whole text in each language, in bits."""
        total = np.zeros((len(texts), len(self.languages)))
        for owners, starts, data in self._pieces(texts):
            bits = self._bits(np.frombuffer(data, np.uint8))
            # The first bytes of a piece only serve as context.
            bits[(starts[1:, None] - 1 - np.arange(ORDER)).ravel()] = 0
            np.add.at(total, owners, np.add.reduceat(bits, starts, axis=0, dtype=np.float64))
        return total

    @staticmethod
    def _pieces(texts) -> Iterator[tuple[list[int], np.ndarray, bytes]]:
        """Texts as runs of bytes, each after its context, joined up to about PIECE bytes."""
        owners, starts, parts, size = [], [], [], 0
        for i, text in enumerate(texts):
            data = b" " * ORDER + (text or "").encode("utf-8")
            for at in range(0, len(data) - ORDER, PIECE):
                owners.append(i)
                starts.append(size)
                parts.append(data[at : at + PIECE + ORDER])
                size += len(parts[-1])
                if size >= PIECE:
                    yield owners, np.array(starts), b"".join(parts)
                    owners, starts, parts, size = [], [], [], 0
        if parts:
            yield owners, np.array(starts), b"".join(parts)


def identify_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``.

    Learns from the text and ``lang`` of a bounded sample of the documents that are
    not held out.  ``lang_pred`` is one of the learned values, or ``und`` for texts
    that are null or have no letter, and for all texts if there is nothing to
    learn from; ``score`` is the prediction's probability (0 for ``und``).
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts: dict[str, list[str]] = {}
    for text, lang in training_texts(docs, docs, "lang", PER_LANGUAGE, MAX_TRAINING_CHARS):
        texts.setdefault(lang, []).append(text)
    trees = spark.sparkContext.broadcast(ContextTrees(texts))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        model, texts = trees.value, column.to_pylist()
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if model.languages:
            bits = model.score(texts)
            best = bits.argmin(axis=1)
            sure = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            for i, text in enumerate(texts):
                if text and LETTER.search(text):
                    names[i], scores[i] = model.languages[best[i]], sure[i]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")
