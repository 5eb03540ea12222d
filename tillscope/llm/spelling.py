"""Spelling variants of words, found with a dictionary of trie-node pairs.

All words go into two tries, one read forwards and one backwards, whose nodes are
numbered.  A word cut at a position is a pair of numbers: the node of what stands
before and the node of what stands after.  Two words that differ by one replaced
character have the same pair once that character is skipped; a word with one
character more has, once it is skipped, the pair of the other word's cut.  So one
equality join on pairs of integers finds exactly the neighbours, without comparing
any texts.  Nodes that only one word passes can't be in a shared pair and are left
out, which leaves few pairs a word.

Words that share a pair differ in one letter, so no pair has more words than the
alphabet has letters, however large the vocabulary.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.executors import ship_package
from tillscope.storage import materialize

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words sampled per partition to place the partition bounds.  Bounds only balance
# the tasks; they never change a result.
SAMPLE_PER_PARTITION = 32
# Numbers that one part of a trie may give out, as a power of two.
PART_BITS = 40


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)``: runs of Latin letters in ``docs.text`` with A-Z lower-cased, of at
    least ``min_length`` characters, and how often they occur, if ``min_count`` times."""
    found = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{min_length},}})"), F.lit(1))
    words = docs.select(F.explode(found).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _bounds(words: DataFrame) -> list[str]:
    """Words that cut ``words`` into about equal ranges, from a sample picked by hash."""
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picked = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_PER_PARTITION * parts)
    sample = sorted(r["word"] for r in picked.collect())
    return sorted(set(sample[SAMPLE_PER_PARTITION // 2 :: SAMPLE_PER_PARTITION]))


def _shared_length(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _number_part(part: int, words: list[str], across: dict[str, int]) -> Iterator[tuple[int, list[int]]]:
    """For each of the sorted ``words`` of a range its own number and those of the trie
    nodes on its path, the root first, as deep as another word may share them."""
    free = part << PART_BITS
    path: list[int] = []
    last = ""
    for k, word in enumerate(words):
        depth = _shared_length(last, word)
        follows = words[k + 1] if k + 1 < len(words) else ""
        path = path[: depth + 1]
        while len(path) <= len(word):
            node = across.get(word[: len(path)])
            if node is None:
                free += 1
                node = free
            path.append(node)
        shared = max(depth, _shared_length(word, follows))
        while shared < len(word) and path[shared + 1] < 0:  # goes on in another range
            shared += 1
        yield (part << PART_BITS) + k, path[: shared + 1]
        last = word


def number_nodes(words: DataFrame) -> DataFrame:
    """``words`` (distinct ``word``) with ``id``, which rises with the word, and ``nodes``:
    numbers of the trie nodes on its path that other words may share.

    The words are cut into sorted ranges, and each task numbers the nodes of its
    range.  A node that several ranges share begins one of the bounds, so those few
    have numbers (below zero) that every task knows.
    """
    bounds = _bounds(words)
    across = {p: -k - 1 for k, p in enumerate(sorted({"", *(b[:n] for b in bounds for n in range(len(b) + 1))}))}

    @F.arrow_udf("int")
    def part_of(column: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, w) for w in column.to_pylist()], pa.int32())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _ranges(batches):
            listed = [w for b in rows for w in b["word"].to_pylist()]
            ids, nodes = zip(*_number_part(part, listed, across))
            kept = pa.Table.from_batches(rows).drop_columns("part").combine_chunks()
            kept = kept.append_column("id", pa.array(ids, pa.int64())).append_column("nodes", pa.array(nodes, pa.list_(pa.int64())))
            yield from kept.to_batches()

    schema = ", ".join(f"{name} {kind}" for name, kind in words.dtypes)
    return (
        words.withColumn("part", part_of("word"))
        .repartition("part").sortWithinPartitions("part", "word")
        .mapInArrow(number, f"{schema}, id long, nodes array<long>")
    )


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """The rows of each ``part``, from rows sorted by it."""
    held, part = [], None
    for batch in batches:
        parts = batch["part"].to_numpy()
        at = 0
        while at < len(parts):
            end = int(parts.searchsorted(parts[at], "right"))
            if held and parts[at] != part:
                yield part, held
                held = []
            part = int(parts[at])
            held.append(batch.slice(at, end - at))
            at = end
    if held:
        yield part, held


def _cuts(words: DataFrame) -> DataFrame:
    """One row for each pair of nodes that ``words`` (id, word, n, nodes, tails) may share.

    ``skips`` tells whether a character is left out between the two nodes or the
    word is just cut.  ``counts`` is off where skipping the next character gives the
    same text, so that each shorter word is met once.
    """
    size = F.length("word")
    deepest, latest = F.size("nodes") - 1, F.size("tails") - 1
    same = F.substring("word", F.col("at") + 1, F.lit(1)) == F.substring("word", F.col("at") + 2, F.lit(1))

    def rows(skip: int) -> DataFrame:
        """Cuts at every place whose two nodes are both shared."""
        first, last = F.greatest(F.lit(0), size - skip - latest), F.least(deepest, size - skip)
        places = F.when(first <= last, F.sequence(first, last))
        return (
            words.select("id", "n", "word", "nodes", "tails", F.explode(places).alias("at"))
            .select(
                F.get("nodes", F.col("at")).alias("before"), F.get("tails", size - skip - F.col("at")).alias("after"),
                "id", "n", F.lit(bool(skip)).alias("skips"), (F.lit(bool(skip)) & ~same).alias("counts"),
            )
        )

    return rows(0).union(rows(1))


def neighbours(words: DataFrame) -> DataFrame:
    """``(id, n_near, top)`` for every word of ``words`` (id, word, n, nodes, tails) with
    others that differ by exactly one inserted, deleted or replaced character.

    ``top`` is (n, -id) of the most frequent of them, or of the word itself where it
    is more frequent than those it shares a pair with.
    """
    pair = Window.partitionBy("before", "after")
    me = F.struct("n", (-F.col("id")).alias("other"))
    skips, counts = F.col("skips"), F.col("counts")

    def over(which: Column, name: str) -> dict[str, Column]:
        return {f"n_{name}": F.count_if(which).over(pair), f"top_{name}": F.max(F.when(which, me)).over(pair)}

    met = _cuts(words).withColumns(over(skips, "replaced") | over(counts, "longer") | over(~skips, "shorter"))
    none = F.lit(0)
    near = F.when(skips, F.col("n_replaced") - 1 + F.when(counts, F.col("n_shorter")).otherwise(none)).otherwise(F.col("n_longer"))
    top = F.when(skips, F.greatest("top_replaced", F.when(counts, F.col("top_shorter")))).otherwise(F.col("top_longer"))
    return (
        met.select("id", near.alias("near"), top.alias("top")).where("near > 0")
        .groupBy("id").agg(F.sum("near").alias("n_near"), F.max("top").alias("top"))
    )


def _roots(links: DataFrame) -> DataFrame:
    """``(id, root)``: the last word reached from each ``id`` over its ``form``.

    Every pass doubles the length of the paths followed.  Frequencies grow along a
    path by the given factor, so there are few passes.
    """
    paths = materialize(links.select("id", F.col("form_id").alias("root")))
    while True:
        onward = paths.select(F.col("id").alias("root"), F.col("root").alias("further"))
        longer = materialize(paths.join(onward, "root", "left").select("id", "root", "further"))
        if longer.where("further is not null").isEmpty():
            return paths
        paths = longer.select("id", F.coalesce("further", "root").alias("root"))


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs.text``.

    Words are runs of Latin letters (see ``count_words``).  Two are near if they
    differ by exactly one inserted, deleted or replaced character; ``n_near`` counts
    a word's near words.  Its ``form`` is the most frequent of them, the first in
    alphabetical order among equals, if that is at least ``ratio`` (over 1) times as
    frequent as the word; otherwise null.  ``root`` is where following forms ends.
    Null and empty texts have no words; other columns are ignored; repeated rows
    count again, and an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms would go round in circles")
    ship_package(docs.sparkSession)
    vocabulary = materialize(count_words(docs, min_length, min_count))
    forward = materialize(number_nodes(vocabulary))
    backward = number_nodes(vocabulary.select(F.reverse("word").alias("word")))
    tails = backward.select(F.reverse("word").alias("word"), F.col("nodes").alias("tails"))
    near = materialize(neighbours(forward.join(tails, "word")))
    words = forward.select("id", "word", "n").join(near, "id", "left")
    has_form = F.col("top.n") >= F.col("n") * ratio
    formed = words.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("top.other")).alias("form_id"), F.when(has_form, F.col("top.n")).alias("form_n"),
    )
    roots = _roots(formed.where("form_id is not null"))
    names = forward.select("id", "word")
    return (
        formed.join(names.toDF("form_id", "form"), "form_id", "left")
        .join(roots.join(names.toDF("root", "root_word"), "root").select("id", "root_word"), "id", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )
