"""Byte-pair encoding and decoding by a tokenization automaton.

The merge list is compiled into a deterministic automaton over token ids.  It
starts with one state that lets every symbol follow every other one.  Each merge
``u v -> w`` then applies one gadget: ``v`` may no longer follow ``u``; ``w`` may
follow whatever ``u`` may follow; and whatever may follow ``v`` may follow ``w``.
Afterwards the automaton accepts exactly one token sequence per word, the one
byte-pair encoding gives.  States that let the same tokens follow are merged, and
so are tokens that may follow the same states.

A word is encoded by following the automaton from its start, longest tokens first.
Each prefix has one accepted sequence, hence one state, so a place in the word that
turns out to lead nowhere is never tried again.
Decoding emits the label of each arc.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillscope.executors import ship_package

# Encoded words kept per Python worker, and the longest that are.  The table is
# emptied when full, so its memory stays bounded on any text.
CACHED_WORDS = 200_000
CACHED_LENGTH = 64
# Symbols looked at to tell how long the next token of a word can be.
PREFIX = 4


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1 bytes
    stand for themselves, the others take characters from U+0100 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _classes(rows) -> tuple[list[int], np.ndarray]:
    """First index of each distinct row and, for every row, its class."""
    first: dict[bytes, int] = {}
    keep, label = [], []
    for i, row in enumerate(rows):
        digest = hashlib.blake2b(row.tobytes(), digest_size=16).digest()
        if digest not in first:
            first[digest] = len(keep)
            keep.append(i)
        label.append(first[digest])
    return keep, np.array(label, np.int32)


def compile_merges(vocab: dict[str, int], merges: list, end: str):
    """Apply the gadget of every merge and minimise the result.

    Returns ``(state, arc, width, blocked)``: the state reached by each token, the
    class of each token as an arc label, and the bit table of blocked arcs, one
    row of ``width`` bytes per state.  Tokens that end a word lead nowhere.
    """
    size = max(vocab.values()) + 1
    inner = [i for t, i in vocab.items() if not end or not t.endswith(end)]
    row = np.full(size, -1, np.int64)
    row[inner] = np.arange(len(inner))
    # Column-major: a gadget copies one column of all states, the longer side.
    table = np.zeros((len(inner), (size + 7) // 8), np.uint8, order="F")
    for left, right in merges:
        u, v, w = vocab[left], vocab[right], vocab[left + right]
        if row[w] >= 0:
            table[row[w]] = table[row[v]]
        table[row[u], v >> 3] |= 1 << (v & 7)
        table[:, w >> 3] |= ((table[:, u >> 3] >> (u & 7)) & 1) << (w & 7)
    keep, state_class = _classes(table)
    table = np.asfortranarray(table[keep])
    keep, arc = _classes(
        np.packbits((table[:, t >> 3] >> (t & 7)) & 1) for t in range(size)
    )
    blocked = np.zeros((table.shape[0], (len(keep) + 7) // 8), np.uint8, order="F")
    for k, t in enumerate(keep):
        blocked[:, k >> 3] |= ((table[:, t >> 3] >> (t & 7)) & 1) << (k & 7)
    state = np.full(size, -1, np.int32)
    state[inner] = state_class
    return state.tolist(), arc.tolist(), blocked.shape[1], blocked.tobytes()


class _Known(dict):
    """Results by key, made by ``make`` when first asked for."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        made = self.make(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[key] = made
        return made


class Tokenizer:
    """A compiled tokenizer: pre-splitting, the automaton's tables and labels."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.state, self.arc, self.width, self.blocked = compile_merges(self.vocab, merges, self.end)
        # Length of the longest token that starts with ``PREFIX`` given symbols.
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            token = token.removesuffix(self.end)
            if len(token) >= PREFIX:
                self.reach[token[:PREFIX]] = max(len(token), self.reach.get(token[:PREFIX], 0))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (self.vocab | self.special).items()}
        splits = spec["pre_tokenizer"]["pretokenizers"]
        pattern = next(p["pattern"]["Regex"] for p in splits if p["type"] == "Split")
        # White space means the Unicode property, without the control characters
        # that Python counts as white space too.
        self.pattern = pattern.replace(r"\s", r"\p{White_Space}")
        self._open()

    def _open(self) -> None:
        self.words = regex.compile(self.pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()
        self.known = _Known(self._encode_piece)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "specials", "symbols", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one pre-split word."""
        plain = word.isascii() and word.isalnum()  # stands for itself
        s = word if plain else "".join(map(self.symbols.__getitem__, word.encode("utf-8")))
        n, find, end, reach = len(s), self.vocab.get, self.end, self.reach.get
        whole = find(s + end)
        if whole is not None:
            return (whole,)
        state, arc, width, blocked = self.state, self.arc, self.width, self.blocked
        ids, starts = [], []
        i, row, j = 0, -1, min(n, reach(s[:PREFIX], PREFIX - 1))
        while True:
            while j > i:
                t = find(s[i:j] if j < n else s[i:] + end)
                if t is not None and (row < 0 or not blocked[row + (arc[t] >> 3)] >> (arc[t] & 7) & 1):
                    break
                j -= 1
            else:  # nothing may follow here: go on with a shorter token before it
                ids.pop()
                i, j = starts.pop(), i - 1
                row = state[ids[-1]] * width if ids else -1
                continue
            ids.append(t)
            if j == n:
                return tuple(ids)
            starts.append(i)
            i, row = j, state[t] * width
            j = min(n, i + reach(s[i:i + PREFIX], PREFIX - 1))

    def _encode_piece(self, piece: str) -> bytes:
        """Token ids, as 32-bit integers, of a piece of text between spaces."""
        words = self.words.findall(piece)
        if words == [piece]:
            return array("i", self.encode_word(piece)).tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def _encode_plain(self, text: str, out: array) -> None:
        text = unicodedata.normalize("NFC", text)
        # Lower-casing goes letter by letter, so a final sigma is not special.
        text = text.replace("Σ", "σ").lower()
        # No word holds a space, and what lies between two spaces often comes again.
        out.frombytes(b"".join(map(self.known.__getitem__, text.split(" "))))

    def encode(self, text: str | None) -> array:
        """Token ids of a whole text; special tokens written out in it count."""
        out = array("i")
        if text:
            parts = self.specials.split(text) if self.specials else [text]
            for part in parts:
                if part in self.special:
                    out.append(self.special[part])
                elif part:
                    self._encode_plain(part, out)
        return out

    def decode(self, ids) -> str:
        """The arc labels of ``ids``, joined by spaces; unknown ids are left out."""
        labels = self.labels
        try:
            return " ".join(map(labels.__getitem__, ids))
        except KeyError:
            return " ".join([labels[i] for i in ids if i in labels])


@functools.cache
def load_tokenizer(path: str) -> Tokenizer:
    """Compile the tokenizer file at ``path`` (JSON with vocabulary and merges)."""
    with open(path, encoding="utf-8") as file:
        return Tokenizer(json.load(file))


class BpeCodec:
    """Column functions that encode and decode with one tokenizer file.

    The compiled tables have a size fixed by the vocabulary and go to the
    executors once, as a broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self.shared = spark.sparkContext.broadcast(load_tokenizer(path))

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts, ``array<int>``; null and empty texts give none."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return _lists([shared.value.encode(t.as_py()) for t in texts])

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """Decoded text of token ids; no ids give the empty text."""
        shared = self.shared

        @F.arrow_udf("string")
        def decode_ids(lists: pa.Array) -> pa.Array:
            return pa.array([shared.value.decode(x.values.to_pylist() if x.is_valid else ()) for x in lists], pa.string())

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """``struct<ids, decoded>`` of whole texts, to check an encoding in one pass."""
        shared = self.shared

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def there_and_back(texts: pa.Array) -> pa.Array:
            coded = [shared.value.encode(t.as_py()) for t in texts]
            decoded = pa.array([shared.value.decode(ids) for ids in coded], pa.string())
            return pa.StructArray.from_arrays([_lists(coded), decoded], ["ids", "decoded"])

        return there_and_back(text)


def _lists(coded: list[array]) -> pa.ListArray:
    offsets = pa.array(np.cumsum([0, *map(len, coded)]), pa.int32())
    values = np.concatenate([np.empty(0, np.int32), *(np.frombuffer(ids, np.int32) for ids in coded)])
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
