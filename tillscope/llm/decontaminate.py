"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items meet on shared seeds: runs of ``SEED_WORDS`` words
with equal rolling (Karp-Rabin) hashes.  For each document and item that share
enough of them, the longest common run of words not yet covered is marked, again and
again, until no run of that length is left.  An item counts as leaked if the marked
runs cover enough of it, in whatever order the document has them.  An item of fewer
words is its own seed: it must occur as a whole.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.executors import ship_package

# Shortest run of words that counts as shared, and the part of an item's words
# that must be covered.
SEED_WORDS = 5
COVERAGE = 0.8
# Items are matched in blocks of this many characters, so what an executor holds
# is bounded whatever the benchmark's size; each block scans the documents once.
BLOCK_CHARS = 4_000_000

# Scripts written without spaces: each character, with its marks, counts as a word.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
HAS_UNSPACED = regex.compile(f"[{UNSPACED}]")
WORD = regex.compile(r"[\p{L}\p{N}]+")
WORD_OR_CHARACTER = regex.compile(rf"(?V1)[{UNSPACED}]\p{{M}}*|[[\p{{L}}\p{{N}}]--[{UNSPACED}]]+")

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
# What marked words of an item turn into; no document has it.
MARKED = np.uint64(2**64 - 1)


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; single characters where a script has
    no spaces."""
    text = (text or "").lower()
    return (WORD_OR_CHARACTER if HAS_UNSPACED.search(text) else WORD).findall(text)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def rolling_hashes(ids: np.ndarray):
    """A function that gives the Karp-Rabin hash of each run of so many word ids."""
    sums = np.r_[np.uint64(0), np.cumsum(ids * _powers(BASE, len(ids))[:-1], dtype=np.uint64)]
    shift = _powers(INVERSE, len(ids))
    return lambda length: (sums[length:] - sums[:-length]) * shift[: max(0, len(ids) - length + 1)]


def _found(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Places of ``hashes`` whose value occurs in ``among``."""
    if not len(among):
        return np.empty(0, np.int64)
    among = np.sort(among)
    return np.flatnonzero(among[np.minimum(np.searchsorted(among, hashes), len(among) - 1)] == hashes)


def _shared_part(doc: np.ndarray, item: np.ndarray, least: int) -> np.ndarray:
    """The words of ``doc`` in runs of ``least`` words that ``item`` has too, with a
    zero after each stretch."""
    kept = np.zeros(len(doc) + 1, bool)
    starts = _found(rolling_hashes(doc)(least), rolling_hashes(item)(least))
    for k in range(least):
        kept[starts + k] = True
    gap = ~kept & np.r_[False, kept[:-1]]
    return np.where(gap, np.uint64(0), np.r_[doc, np.uint64(0)])[kept | gap]


def tile(doc: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> int:
    """Words of ``item`` that greedy string tiling covers with runs of ``doc``.

    Both are word ids; zero in ``doc`` stands for words that no item has.  Each round
    finds the greatest length at which any unmarked runs agree and marks all such
    runs, so repeated words cost no more than others.
    """
    doc, item, covered = _shared_part(doc, item, least), item.copy(), 0
    most = min(len(doc), len(item))
    while most >= least:
        in_doc, in_item = rolling_hashes(doc), rolling_hashes(item)
        low = least - 1  # the greatest length so far at which runs agree
        while low < most:
            length = (low + most + 1) // 2
            if len(_found(in_doc(length), in_item(length))):
                low = length
            else:
                most = length - 1
        if low < least:
            break
        ours, theirs, places, end = in_doc(low), in_item(low), defaultdict(deque), 0
        for j in _found(theirs, ours).tolist():
            places[theirs[j]].append(j)
        for i in _found(ours, theirs).tolist():
            left = places[ours[i]]
            while left and i >= end:
                j = left.popleft()
                if np.array_equal(doc[i : i + low], item[j : j + low]):
                    end = i + low
                    doc[i:end], item[j : j + low] = 0, MARKED
                    covered += low
        most = low - 1
    return covered


class SeedIndex:
    """Word ids and hashed seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocab: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            ids = np.array([self.vocab.setdefault(w, len(self.vocab) + 1) for w in words(text)], np.uint64)
            if len(ids):
                self.items.append((item_id, ids))
        # For each seed length: sorted hashes, and where they are among all items' words.
        sizes = np.array([len(ids) for _, ids in self.items], np.int64)
        self.owner, begin = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        self.seeds = {}
        for least in np.unique(np.minimum(sizes, SEED_WORDS)).tolist():
            own = np.flatnonzero(np.minimum(sizes, SEED_WORDS) == least)
            hashes = np.concatenate([rolling_hashes(self.items[k][1])(least) for k in own])
            places = np.concatenate([begin[k] + np.arange(sizes[k] - least + 1) for k in own])
            order = np.argsort(hashes, kind="stable")
            self.seeds[least] = hashes[order], places[order]

    def _candidates(self, hashes: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
        """Items that share seeds with a document, each with the words these cover."""
        known, places = self.seeds[least]
        hashes = np.unique(hashes)
        low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
        low, count = low[high > low], (high - low)[high > low]
        if not len(low):
            return
        at = np.sort(places[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)])
        owner, reach = self.owner[at], np.minimum(np.diff(at, append=at[-1] + least), least)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        yield from zip(owner[starts].tolist(), np.add.reduceat(reach, starts).tolist())

    def leaks(self, text: str | None, coverage: float) -> Iterator[tuple[int, float, int]]:
        """Items that ``text`` covers, each with the covered part and its words."""
        get = self.vocab.get
        doc = np.array([get(w, 0) for w in words(text)], np.uint64)
        hashes = rolling_hashes(doc)
        for least in self.seeds:
            if least > len(doc):
                continue
            for item, most in self._candidates(hashes(least), least):
                item_id, ids = self.items[item]
                if most >= coverage * len(ids):  # else no tiling can cover enough
                    part = tile(doc, ids, least) / len(ids)
                    if part >= coverage:
                        yield item_id, part, len(ids)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, coverage, item_words)`` for each benchmark item leaked into
    a document.

    Both tables need an id and ``text``; other columns are ignored.  Null and
    empty texts leak nothing.  Items shorter than SEED_WORDS words match where a
    document has all their words in a row; ``item_words`` tells how far such a match
    may be chance.  Repeated rows of either table give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = []
    for block in _blocks(benchmark):
        index = spark.sparkContext.broadcast(SeedIndex(block))

        def search(batches, index=index):
            for batch in batches:
                found = [
                    (doc_id, *leak)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for leak in index.value.leaks(text.as_py(), coverage)
                ]
                columns = zip(*found) if found else [[]] * 4
                types = {"doc_id": pa.int64(), "item_id": pa.int64(), "coverage": pa.float64(), "item_words": pa.int64()}
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        parts.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, coverage double, item_words long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def remove_leaked(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents into which a benchmark item leaked.

    Items shorter than SEED_WORDS words remove nothing: any clean document may have
    a few words in a row.  Rows without a doc_id stay.
    """
    leaked = find_leaks(docs, benchmark, coverage).where(F.col("item_words") >= SEED_WORDS)
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti")
