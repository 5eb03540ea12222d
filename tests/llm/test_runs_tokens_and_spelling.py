"""Periodic runs, byte-level tokens and spelling variants against brute force, the
tokenizer library and plain comparison.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillscope.llm import byte_bpe, jobs, runs, spelling

CLASHING = ("runs", "collapsed", "word", "n", "id", "nodes", "part", "top", "form", "ids")


def with_clashing_names(df):
    """More columns, named like those that the operators use inside."""
    return df.withColumns({c: F.lit("x") for c in CLASHING})


def plain_runs(words: list) -> list[tuple]:
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(24, 3 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted((*run, p) for run, p in found.items())


def repetitive(rng: random.Random, n: int) -> list[str]:
    words = []
    while len(words) < n:
        part = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 30))
        words += (part * rng.randint(1, 9))[: rng.randint(1, 200)]
    return words


def test_runs_equal_a_scan_of_every_period(monkeypatch):
    rng = random.Random(5)
    for trial in range(40):
        monkeypatch.setattr(runs, "AT_ONCE", 16 if trial % 2 else 1 << 18)
        texts = [repetitive(rng, rng.randint(0, 400)) for _ in range(rng.randint(1, 8))] + [[], ["a"]]
        assert [[tuple(r) for r in own.tolist()] for own in runs.periodic_runs(texts)] == list(map(plain_runs, texts))


def test_long_texts_of_one_run():
    assert runs.periodic_runs([["a"] * 50_000])[0].tolist() == [[0, 50_000, 1]]
    assert runs.periodic_runs([[str(i % 9_000) for i in range(40_000)]])[0].tolist() == [[0, 40_000, 9_000]]


def test_repetition_is_collapsed(spark, monkeypatch):
    monkeypatch.setattr(runs, "CHUNK", 300)
    rng = random.Random(6)
    texts = [" ".join(repetitive(rng, 200)) for _ in range(30)] + [None, "", " \n", "one  two x\tthree", "x y z " * 20 + "end"]
    rows = list(enumerate(texts)) + [(30, None), (3, texts[3])]
    docs = with_clashing_names(spark.createDataFrame(rows, "doc_id long, text string"))
    got = runs.collapse_repetition(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    assert got.count() == len(rows) and runs.collapse_repetition(docs.limit(0)).count() == 0
    for r in got.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        want = plain_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == want
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert got.where("doc_id = 34").first()["collapsed"] == "x y z end"


def test_perfect_hash_has_one_slot_for_each_key():
    keys = [f"key {i}".encode() for i in range(5_000)]
    place = byte_bpe.PerfectHash(keys)
    assert [place(k) for k in keys] == list(range(5_000)) and sorted(place.slots) == list(range(5_000))
    assert 0 <= place(b"another") < 5_000


def test_byte_tokens_equal_the_tiktoken_library(spark):
    import tiktoken

    path = jobs.tokenizer_path(name=jobs.BYTE_TOKENIZER_FILE)
    ranks = byte_bpe.read_ranks(path)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    reference = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    marks = " abc'\x1c\x85　\n\té中文²½\U0001f600\U00010400̀s1!ᚁ​ ﻿᠎"
    texts = ["".join(rng.choices(marks, k=60)) for _ in range(400)] + ["".join(rng.choices("etaoins rhld", k=300)) for _ in range(100)]
    texts += ["<|endoftext|> it's We'Re", "a" * 3_000, "ab" * 9_999, " " * 500, "", None, texts[0]]
    codec = byte_bpe.ByteBpeCodec(spark, path)
    docs = with_clashing_names(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    coded = docs.select("doc_id", codec.round_trip("text").alias("r"), codec.encode("text").alias("again"))
    got = {r["doc_id"]: r for r in coded.withColumn("back", codec.decode("again")).collect()}
    for i, text in enumerate(texts):
        ids = b"".join(t.to_bytes(4, "little") for t in reference.encode_ordinary(text or ""))
        assert got[i]["r"]["ids"] == got[i]["again"] == ids
        assert got[i]["r"]["decoded"] == got[i]["back"] == (text or "").encode()
    assert docs.limit(0).select(codec.round_trip("text")).count() == 0


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_variants_equal_a_comparison_of_all_words(spark, partitions):
    rng, listed = random.Random(3), []
    for _ in range(120):
        word = "".join(rng.choices("abcé", k=rng.randint(6, 9)))
        listed += [word] * rng.choice([1, 2, 3, 30, 400])
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(word))
            listed += [word[:at] + rng.choice(["", "a", "d", "D" + word[at]]) + word[at + 1 :]] * rng.randint(1, 40)
    rng.shuffle(listed)
    rows = [(i, "; ".join(listed[i * 50 : i * 50 + 50])) for i in range(len(listed) // 50 + 1)] + [(-1, None), (-2, ""), (-3, "12 中文")]
    docs = with_clashing_names(spark.createDataFrame(rows, "doc_id long, text string"))
    counts = Counter(w.replace("D", "d") for w in listed if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n > 1}
    near = {w: [u for u in counts if is_near(w, u)] for w in counts}
    best = {w: min(near[w], key=lambda u: (-counts[u], u), default=None) for w in counts}
    form = {w: u if u and counts[u] >= 10 * counts[w] else None for w, u in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = spelling.group_variants(docs).collect()
        assert spelling.group_variants(docs.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = [(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(f is not None for f in form.values()) > 20
