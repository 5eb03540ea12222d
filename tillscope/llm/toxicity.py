"""Toxicity scores from a bidirectional gated recurrent network with attention.

Each word enters as the sum of its own vector (frequent training words have one)
and the mean of the vectors of its character pairs.  A gated recurrent network
reads a window of words in both directions; attention pools its states into one
score per window.  A document's score is that of its most toxic window; windows
overlap, so every phrase is seen with words on both sides.  The
network is trained here, in numpy.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.executors import ship_package
from tillscope.llm.samples import held_out, training_texts

# Training texts per class, and the longest text used for training.
PER_CLASS = 1_500
MAX_TRAINING_CHARS = 20_000
EPOCHS, BATCH, RATE = 10, 128, 0.01
# Epochs on windows drawn at random, before each text is represented by its most
# toxic window.
BLIND_EPOCHS = 3

WINDOW, STRIDE = 32, 24
VOCABULARY, PAIRS = 4_096, 1_024
INPUT, HIDDEN = 16, 8
# Input vectors of words kept per Python worker; the table starts anew when full.
CACHED_WORDS = 250_000
# Windows that run through the network at once.
AT_ONCE = 4_096

# The two reading directions, as slices over time.
WAYS = {"f": slice(None), "b": slice(None, None, -1)}

# Everything in ASCII that isn't a letter parts words.
PARTING = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, in UTF-8."""
    return (text or "").lower().encode("utf-8").translate(PARTING).split()


class Spelling:
    """Character pairs of many words, one after the other.

    ``start`` and ``length`` tell where each word's pairs are; ``take`` picks words.
    """

    def __init__(self, listed: list[bytes]):
        data = np.frombuffer(b" " + b"  ".join(listed) + b" ", np.uint8).astype(np.int32)
        self.pairs = (data[:-1] * 257 + data[1:] * 31) % PAIRS
        size = np.array(list(map(len, listed)), np.int64) + 2
        self.start = np.cumsum(size) - size
        self.length = size - 1  # the pair across two words is no one's

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of the chosen words, where each word begins in them, and the lengths."""
        length = self.length[chosen]
        begin = np.cumsum(length) - length
        return self.pairs[np.arange(length.sum()) + np.repeat(self.start[chosen] - begin, length)], begin, length


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def window_starts(count: int) -> range:
    """Starts of the overlapping windows that cover ``count`` words."""
    return range(0, max(1, count - (WINDOW - STRIDE)), STRIDE)


class Network:
    """The trained network; ``score`` takes whole texts."""

    def __init__(self, samples: list[tuple[str, int]]):
        rng = np.random.default_rng(3)
        texts = [words(t) for t, _ in samples]
        labels = np.array([float(y) for _, y in samples], np.float32)
        common = Counter(w for t in texts for w in set(t)).most_common(VOCABULARY - 1)
        self.vocab = {w: i + 1 for i, (w, _) in enumerate(common)}
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {"word": draw(VOCABULARY, INPUT), "pair": draw(PAIRS, INPUT), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": draw(INPUT, 3 * HIDDEN), f"own_{way}": draw(HIDDEN, 3 * HIDDEN), f"off_{way}": np.zeros(3 * HIDDEN, np.float32)}
        self.p["word"][0] = 0
        self.slope, self.offset = 1.0, 0.0
        if len(set(labels.tolist())) > 1:
            self._train(texts, labels, rng)
        self._open()
        if len(set(labels.tolist())) > 1:
            self._calibrate([t for t, _ in samples], labels)

    def _open(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.table = np.zeros((2, CACHED_WORDS + 1, 3 * HIDDEN), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "table")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    # One direction: inputs (time, window, 3 * HIDDEN) and mask (time, window, 1).
    def _forward(self, inputs, mask, own, keep: list | None = None):
        state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
        for t in range(len(inputs)):
            past = state @ own
            gates = _sigmoid(inputs[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[t, :, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, update, reset, new, past[:, 2 * HIDDEN :]))
            state = state + mask[t] * (1 - update) * (new - state)
            states[t] = state
        return states

    def _backward(self, grad, mask, own, kept):
        """Gradients for the inputs and the recurrent weights, from those of the states."""
        d_own, d_in = np.zeros_like(own), np.empty((*grad.shape[:2], 3 * HIDDEN), np.float32)
        carry = np.zeros_like(grad[0])
        for t in range(len(grad) - 1, -1, -1):
            state, update, reset, new, past = kept[t]
            d = grad[t] + carry
            d_new = d * mask[t] * (1 - update) * (1 - new * new)
            d_update = -d * mask[t] * (new - state) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            d_in[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_own += state.T @ d_past
            carry = d * (1 - mask[t] * (1 - update)) + d_past @ own.T
        return d_in, d_own

    def _pool(self, states, mask):
        """Attention weights and the pooled states (window, 2 * HIDDEN)."""
        scores = states @ self.p["attend"] - 1e4 * (1 - mask[..., 0])
        weights = np.exp(scores - scores.max(axis=0))
        weights /= weights.sum(axis=0)
        return weights, np.einsum("tb,tbh->bh", weights, states)

    def _train(self, texts, labels, rng) -> None:
        """Fit to one window per text, chosen anew in each epoch out of all it has: a
        text is toxic if its most toxic window is."""
        p, number = self.p, {b"": 0}
        windows, owner = [], []
        for i, text in enumerate(texts):
            for s in window_starts(len(text)):
                own = [number.setdefault(w, len(number)) for w in text[s : s + WINDOW]]
                windows.append(own + [0] * (WINDOW - len(own)))
                owner.append(i)
        owner, windows, listed = np.array(owner), np.array(windows, np.int32), list(number)
        spelling, known = Spelling(listed), np.array([self.vocab.get(w, 0) for w in listed])
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        step = 0
        for epoch in range(EPOCHS):
            if epoch < BLIND_EPOCHS:
                rank = rng.random(len(windows))
            else:
                table = self._inputs(self._vectors(spelling, known, np.arange(len(listed))))
                rank = np.concatenate([self._windows(windows[k : k + AT_ONCE], table) for k in range(0, len(windows), AT_ONCE)])
            order = np.lexsort((rank, owner))
            chosen = rng.permutation(order[np.r_[owner[order][1:] != owner[order][:-1], True]])
            for at in range(0, len(chosen), BATCH):
                own = chosen[at : at + BATCH]
                step += 1
                grads = self._gradients(windows[own], labels[owner[own]], spelling, known)
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p[k] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                p["word"][0] = 0

    def _calibrate(self, texts, labels) -> None:
        """Fit the sigmoid that turns the highest window score of a whole text into
        the text's score."""
        best = self._best_windows(texts)
        center, spread = best.mean(), best.std() + 1e-6
        x, slope, offset = (best - center) / spread, 1.0, 0.0
        for _ in range(500):
            error = _sigmoid(slope * x + offset) - labels
            slope -= (error * x).mean()
            offset -= error.mean()
        self.slope, self.offset = float(slope / spread), float(offset - slope * center / spread)

    def _vectors(self, spelling: Spelling, known: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Input vectors of words: their own vector plus the mean of their pairs'."""
        pairs, begin, length = spelling.take(chosen)
        return self.p["word"][known[chosen]] + np.add.reduceat(self.p["pair"][pairs], begin) / length[:, None].astype(np.float32)

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What words give to the gates in either direction (2, word, 3 * HIDDEN)."""
        return np.stack([vectors @ self.p[f"in_{way}"] + self.p[f"off_{way}"] for way in WAYS])

    def _gradients(self, windows, target, spelling, known) -> dict[str, np.ndarray]:
        p, kept, states = self.p, {way: [] for way in WAYS}, []
        used, place = np.unique(windows.T, return_inverse=True)
        vectors = self._vectors(spelling, known, used)
        x, mask = vectors[place], (windows.T > 0)[..., None].astype(np.float32)
        for (way, turn), inputs in zip(WAYS.items(), self._inputs(vectors)):
            states.append(self._forward(inputs[place][turn], mask[turn], p[f"own_{way}"], kept[way])[turn])
        states = np.concatenate(states, axis=2)
        weights, pooled = self._pool(states, mask)
        out = pooled @ p["out"] + p["bias"]
        error = (_sigmoid(out) - target) / len(target)
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_score = weights * (d_weight - (weights * d_weight).sum(axis=0))
        d_states = weights[..., None] * d_pooled + d_score[..., None] * p["attend"]
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", d_score, states)}
        d_x = np.zeros_like(x)
        for k, (way, turn) in enumerate(WAYS.items()):
            part = d_states[turn, :, k * HIDDEN : (k + 1) * HIDDEN]
            d_in, grads[f"own_{way}"] = self._backward(part, mask[turn], p[f"own_{way}"], kept[way])
            d_in = d_in[turn]
            grads[f"off_{way}"] = d_in.sum(axis=(0, 1))
            grads[f"in_{way}"] = np.einsum("tbi,tbh->ih", x, d_in, optimize=True)
            d_x += d_in @ p[f"in_{way}"].T
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, place.ravel(), d_x.reshape(-1, INPUT))
        pairs, _, length = spelling.take(used)
        grads["word"], grads["pair"] = np.zeros_like(p["word"]), np.zeros_like(p["pair"])
        np.add.at(grads["word"], known[used], d_vectors)
        np.add.at(grads["pair"], pairs, np.repeat(d_vectors / length[:, None].astype(np.float32), length, axis=0))
        return grads

    def _windows(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Outputs of windows given as table rows (window, WINDOW); row 0 is padding."""
        rows = np.ascontiguousarray(rows.T)
        mask = (rows > 0)[..., None].astype(np.float32)
        forward = self._forward(table[0][rows], mask, self.p["own_f"])
        backward = self._forward(table[1][rows[::-1]], mask[::-1], self.p["own_b"])[::-1]
        _, pooled = self._pool(np.concatenate([forward, backward], axis=2), mask)
        return pooled @ self.p["out"] + self.p["bias"]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Score of each whole text, from 0 to 1."""
        return _sigmoid(self.slope * self._best_windows(texts) + self.offset)

    def _best_windows(self, texts: list[str | None]) -> np.ndarray:
        """The network's highest output over all windows of each whole text."""
        best = np.full(len(texts), -np.inf, np.float32)
        owners, windows, held, new = [], [], 0, []

        def row(word: bytes) -> int:
            new.append(word)
            self.rows[word] = len(self.rows) + 1
            return len(self.rows)

        def run() -> None:
            nonlocal owners, windows, held, new
            if new:
                known = np.array([self.vocab.get(w, 0) for w in new])
                end = len(self.rows) + 1
                self.table[:, end - len(new) : end] = self._inputs(self._vectors(Spelling(new), known, np.arange(len(new))))
                new = []
            rows, own = np.concatenate(windows), np.concatenate(owners)
            for at in range(0, len(rows), AT_ONCE):
                np.maximum.at(best, own[at : at + AT_ONCE], self._windows(rows[at : at + AT_ONCE], self.table))
            owners, windows, held = [], [], 0

        for i, text in enumerate(texts):
            found = words(text)
            for start in range(0, max(1, len(found)), CACHED_WORDS // 2):
                # Long texts go in parts that overlap like any two windows.
                part = found[max(0, start - (WINDOW - STRIDE)) : start + CACHED_WORDS // 2]
                if len(self.rows) + len(part) > CACHED_WORDS:
                    if windows:
                        run()
                    self.rows.clear()
                get = self.rows.get
                ids = [get(w) or row(w) for w in part]
                starts = np.array(window_starts(len(ids)))
                padded = np.zeros(starts[-1] + WINDOW, np.int32)
                padded[: len(ids)] = ids
                windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts])
                owners.append(np.full(len(starts), i))
                held += len(starts)
                if held >= AT_ONCE:
                    run()
        if windows:
            run()
        return best


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Learns from a bounded sample of ``labels`` (doc_id, toxic) that is not held out.
    ``score`` is from 0 to 1, higher for toxic texts, and depends on the text only;
    null and empty texts get the network's score of no words.  Labels of one
    class, or none, leave the network untrained and the scores without meaning.
    """
    spark = docs.sparkSession
    ship_package(spark)
    network = spark.sparkContext.broadcast(Network(training_texts(docs, labels, "toxic", PER_CLASS, MAX_TRAINING_CHARS)))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.score(texts.to_pylist()).astype(np.float64))

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scores("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
