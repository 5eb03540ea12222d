"""Byte-level byte-pair encoding and decoding by a two-tier lookup.

A text is split into words by a pattern.  A word that is in the vocabulary as a
whole is resolved by a minimal perfect hash: every entry has a slot of its own and
no slot is empty, so one comparison tells whether the word is there.  Any other
word is merged from its bytes: a heap gives the pair of lowest rank, the leftmost
first, and the pieces are linked so that a merge touches only its neighbours.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from array import array
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillscope.executors import ship_package

# How texts are split into words.  White space means the Unicode property.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Encoded words kept per Python worker, and the longest word worth keeping.  The
# table is emptied when full, so its memory stays bounded on any text.
CACHED_WORDS, CACHED_LENGTH = 400_000, 64
# Entries that share a displacement, on average.
BUCKET = 2


class PerfectHash:
    """Minimal perfect hash from byte strings to their places in ``keys``.

    Entries are hashed into buckets.  The largest buckets come first; each gets the
    smallest displacement that sends all its entries to free slots.  Entries alone
    in their bucket take the slots that are left.
    """

    def __init__(self, keys: list[bytes]):
        size = self.size = len(keys)
        self.buckets = size // BUCKET + 1
        groups: list[list] = [[] for _ in range(self.buckets)]
        for at, key in enumerate(keys):
            a, b = divmod(xxhash.xxh3_128_intdigest(key), 1 << 64)
            groups[a % self.buckets].append((a, b, at))
        self.shift, self.slots = [0] * self.buckets, [-1] * size
        order = sorted(range(self.buckets), key=lambda k: -len(groups[k]))
        for bucket in order:
            if len(groups[bucket]) < 2:
                break
            for shift in count():
                places = {self._slot(a, b, shift) for a, b, _ in groups[bucket]}
                if len(places) == len(groups[bucket]) and all(self.slots[p] < 0 for p in places):
                    break
            self.shift[bucket] = shift
            for a, b, at in groups[bucket]:
                self.slots[self._slot(a, b, shift)] = at
        free = (p for p, at in enumerate(self.slots) if at < 0)
        for bucket in order:
            if len(groups[bucket]) == 1:
                place = next(free)
                self.shift[bucket], self.slots[place] = -1 - place, groups[bucket][0][2]

    def _slot(self, a: int, b: int, shift: int) -> int:
        return -1 - shift if shift < 0 else (((b + shift * a) >> 20) & 0xFFFFFFFF) * self.size >> 32

    def __call__(self, key: bytes) -> int:
        """The place of ``key``, if it is one of the keys; any place otherwise."""
        a, b = divmod(xxhash.xxh3_128_intdigest(key), 1 << 64)
        return self.slots[self._slot(a, b, self.shift[a % self.buckets])]


# Characters beyond the first 65,536.
RARE = re.compile("[\U00010000-\U0010ffff]")


@functools.cache
def _members(name: str) -> str:
    """The characters below RARE with a Unicode property, as ranges for a character class."""
    common = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(rf"\u{ord(r[0]):04x}-\u{ord(r[-1]):04x}" for r in regex.findall(rf"\p{{{name}}}+", common))


def _spelled_out(split: str) -> str:
    """``split`` with its Unicode properties written out, for texts without RARE
    characters: the standard library's expressions are faster but don't know them."""
    for name in ("White_Space", "L", "N"):
        inside = _members(name)
        split = split.replace(rf"\P{{{name}}}", f"[^{inside}]")
        split = re.sub(rf"(\[[^]]*)\\p{{{name}}}", lambda m: m[1] + inside, split)
        split = split.replace(rf"\p{{{name}}}", f"[{inside}]")
    return split


class _Encoded(dict):
    """Token ids of words, worked out when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word.encode("utf-8"))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ByteTokenizer:
    """A vocabulary of byte strings by rank; a rank is the token's id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.split, self.keys, self.ranks = split, list(ranks), list(ranks.values())
        self.place = PerfectHash(self.keys)
        self.longest = max(map(len, self.keys))
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        # The token that two neighbouring tokens merge into; its rank is its id.
        self.merged = {
            ranks[left] << 32 | ranks[right]: rank
            for piece, rank in ranks.items() for cut in range(1, len(piece))
            if (left := piece[:cut]) in ranks and (right := piece[cut:]) in ranks
        }
        self._open()

    def _open(self) -> None:
        self.words = regex.compile(self.split).findall
        self.plain_words = re.compile(_spelled_out(self.split)).findall
        self.labels = dict(zip(self.ranks, self.keys))
        self.encoded = _Encoded(self.encode_word)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "plain_words", "labels", "encoded")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one word."""
        if len(word) <= self.longest:
            at = self.place(word)
            if self.keys[at] == word:
                return (self.ranks[at],)
        return self.merge(word)

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Token ids of a word merged from its bytes."""
        size, merged = len(word), self.merged.get
        ids = [self.bytes[b] for b in word]
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # What each piece and the next one merge into; a heap entry that says
        # something else is out of date.
        into = [merged(a << 32 | b, -1) for a, b in zip(ids, ids[1:])] + [-1]
        heap = [rank << 32 | at for at, rank in enumerate(into) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            rank, at = top >> 32, top & 0xFFFFFFFF
            if into[at] != rank:
                continue
            gone = after[at]
            ids[at], ids[gone], into[gone] = rank, -1, -1
            after[at] = follows = after[gone]
            before[follows] = at
            into[at] = -1
            if follows < size and (new := merged(rank << 32 | ids[follows], -1)) >= 0:
                into[at] = new
                heapq.heappush(heap, new << 32 | at)
            if at:
                left = before[at]
                into[left] = new = merged(ids[left] << 32 | rank, -1)
                if new >= 0:
                    heapq.heappush(heap, new << 32 | left)
        return tuple([i for i in ids if i >= 0])

    def encode(self, text: str | None) -> array:
        """Token ids of a whole text."""
        words = self.words if text and RARE.search(text) else self.plain_words
        return array("I", chain.from_iterable(map(self.encoded.__getitem__, words(text or ""))))

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for; unknown ids are left out."""
        labels = self.labels
        return b"".join([labels[i] for i in ids if i in labels])


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a file of base64-coded byte strings and their ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


class ByteBpeCodec:
    """Column functions that encode and decode with one vocabulary file.

    Token ids are kept as ``binary``: 32-bit unsigned little-endian numbers, as
    training jobs map them into memory.  The vocabulary has a fixed size and goes
    to the executors once, as a broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self.shared = spark.sparkContext.broadcast(ByteTokenizer(read_ranks(path)))

    def encode(self, text: Column | str) -> Column:
        """Token ids of whole texts; null and empty texts give none."""
        shared = self.shared

        @F.arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return pa.array([_packed(shared.value.encode(t.as_py())) for t in texts], pa.binary())

        return encode_texts(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes of token ids, ``binary``; no ids or null give none."""
        shared = self.shared

        @F.arrow_udf("binary")
        def decode_ids(lists: pa.Array) -> pa.Array:
            return pa.array([shared.value.decode(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in lists], pa.binary())

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """``struct<ids, decoded>`` of whole texts, to check an encoding in one pass."""
        shared = self.shared

        @F.arrow_udf("struct<ids: binary, decoded: binary>")
        def there_and_back(texts: pa.Array) -> pa.Array:
            coded = [shared.value.encode(t.as_py()) for t in texts]
            columns = [map(_packed, coded), map(shared.value.decode, coded)]
            return pa.StructArray.from_arrays([pa.array(list(c), pa.binary()) for c in columns], ["ids", "decoded"])

        return there_and_back(text)


def _packed(ids: array) -> bytes:
    return np.asarray(ids, "<u4").tobytes()
