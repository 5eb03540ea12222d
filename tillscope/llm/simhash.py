"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of
the text's word shingles.  Two fingerprints within ``distance`` differing bits are
linked, and links join documents into components.

Links are found with pivot distance tables.  Each fingerprint has a row of Hamming
distances to fixed reference fingerprints.  Two fingerprints whose rows differ by
more than ``distance`` in any place can't be linked (triangle inequality), so only
the rest are compared bit by bit.  Fingerprints meet in groups that agree on some
of their bits: ``distance + 1`` disjoint parts can't all differ, so linked
fingerprints share a group.  Equal fingerprints count once, and a group gives a
spanning tree of its links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.executors import ship_package
from tillscope.llm.components import connected_components
from tillscope.storage import materialize

HASH_SEED = 42
PIVOTS = 16
# Runs up to this length are compared pair by pair in one sweep; longer ones are
# searched from node to node.
SHORT_RUN = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  Fewer words than a
    shingle form one shingle; no words (or null) give zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(g), HASH_SEED) for g in grams], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Column of ``fingerprint`` values (long)."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle) for x in texts], pa.int64())

    return fingerprints(text)


def _reference_fingerprints() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, PIVOTS, np.uint64)


def agreeing_bits(distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` agree on at least one.

    Splits the 64 bits into ``distance + 1`` parts, one of which must agree, and
    the rest again, which makes groups small.
    """
    parts = distance + 1
    masks = []
    for i in range(parts):
        first = [b for b in range(64) if b % parts == i]
        rest = [b for b in range(64) if b % parts != i] or first
        masks += [sum(1 << b for b in {*first, *rest[j::parts]}) for j in range(parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(prints: np.ndarray, table: np.ndarray, a, b, distance: int) -> np.ndarray:
    """Which of the pairs (a, b) are within ``distance``: pivot rows first, then bits."""
    gap = np.abs(table[a] - table[b]).max(axis=-1)
    found = gap <= distance
    if found.any():
        exact = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        found &= exact
    return found


def _search(prints: np.ndarray, table: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that span the components of one long run: each fingerprint reached
    takes its neighbours out of those not reached yet."""
    left, right = [], []
    rest = np.arange(len(prints))
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = _near(prints, table, at, rest, distance)
            found = rest[near]
            left += [int(prints[at])] * len(found)
            right += prints[found].tolist()
            todo += found.tolist()
            rest = rest[~near]
    return left, right


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among rows (part, key, print) that come sorted by part and key."""
    pivots = _reference_fingerprints()

    def linked(part, key, prints):
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])])
        lengths = np.diff(np.r_[starts, len(part)])
        run = np.repeat(np.arange(len(starts)), lengths)
        keep = lengths[run] > 1
        prints, run = prints[keep], run[keep]
        table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
        short = lengths[run] <= SHORT_RUN
        left, right = [], []
        for step in range(1, SHORT_RUN):
            a = np.flatnonzero(short[:-step] & (run[:-step] == run[step:]))
            a = a[_near(prints, table, a, a + step, distance)] if len(a) else a
            left += prints[a].tolist()
            right += prints[a + step].tolist()
        for r in np.flatnonzero(lengths > SHORT_RUN):
            own = slice(*np.searchsorted(run, [r, r + 1]))
            x, y = _search(prints[own], table[own], distance)
            left += x
            right += y
        to_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        return pa.RecordBatch.from_arrays([to_long(left), to_long(right)], ["a", "b"])

    held: list[list[np.ndarray]] = []  # rows of the last, perhaps unfinished run

    def flush() -> pa.RecordBatch:
        part, key, prints = map(np.concatenate, zip(*held))
        return linked(part, key, prints.view(np.uint64))

    for batch in batches:
        if not batch.num_rows:
            continue
        part, key, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        changes = np.flatnonzero((part[1:] != part[:-1]) | (key[1:] != key[:-1]))
        cut = changes[-1] + 1 if len(changes) else 0
        if held and (cut or held[-1][0][-1] != part[0] or held[-1][1][-1] != key[0]):
            held.append([part[:cut], key[:cut], prints[:cut]])
            yield flush()
            held = []
        elif cut:
            yield linked(part[:cut], key[:cut], prints[:cut].view(np.uint64))
        held.append([part[cut:], key[cut:], prints[cut:]])
    if held:
        yield flush()


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``prints.print`` within
    ``distance`` bits of each other, as the full set of links would."""
    masks = F.array(*map(F.lit, agreeing_bits(distance)))
    grouped = (
        prints.select("print").distinct()
        .select("print", F.posexplode(masks).alias("part", "mask"))
        .select("part", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
    )
    return (
        grouped.repartition("part", "key").sortWithinPartitions("part", "key")
        .mapInArrow(lambda batches: _links(batches, distance), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``distance`` differing bits, the document itself included; ``fingerprint`` is
    written as 16 hexadecimal digits.  Null and empty texts have the fingerprint
    zero and are linked like any other.  Rows with a null doc_id keep their
    fingerprint but never name a component.  Other columns are ignored; an empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    prints = materialize(docs.select("doc_id", simhash(F.col("text"), shingle).alias("print")))
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(first, distance))
    rooted = first.join(roots, first["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = rooted.join(named, "root").select("print", "component_id")
    return prints.join(member, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the smallest doc_id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    removed = (
        near_duplicates(docs, shingle, distance)
        .groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    )
    return docs.join(removed, "doc_id", "left_anti")
