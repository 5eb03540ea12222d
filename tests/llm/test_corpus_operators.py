"""Corpus operators against brute force, exact round trips and held-out accuracy,
on small tables with odd rows: nulls, empty and long texts, ties, repeated rows and
extra columns.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillscope.llm import (
    bpe, components, decontaminate, jobs, language, line_spread, quality, samples, simhash, spotsigs,
    toxicity, url_rules,
)

SYLLABLES = "ka lo mi ren tu sol va pe dor ish an el".split()
LINE = "the same notice on every page of many different sites"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) if rng.random() < 0.7 else rng.choice(["the", "of", "and"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """(doc_id, text, source): prose, exact and near copies, shared passages, odd rows."""
    rng = random.Random(11)
    rows = [(i * 3, prose(rng, rng.randint(1, 200)), f"s{i % 12}") for i in range(120)]
    passage = prose(rng, 30)
    rows += [(1000 + i, f"{prose(rng, 20)}\n{LINE}\n{passage} {prose(rng, 10)}", f"s{i % 12}") for i in range(40)]
    rows += [(2000 + i, rows[i][1], "s1") for i in range(30)]
    rows += [(3000 + i, rows[i][1] + " extra", None) for i in range(30)]
    rows += [(4000, None, "s1"), (4001, "", None), (4002, " \n\t ", "s2"), (4003, "a" * 3000, "s3"), (4004, "ÄÖ ñ 中文 😀", "s4")]
    return rows + [(4005, prose(rng, 20_000), "s5"), (4006, "one two", "s6"), (-7, "one two", "s6")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns carry names that the operators use inside.
    return (
        spark.createDataFrame(texts, "doc_id long, text string, source string")
        .withColumns({c: F.lit("x") for c in ("key", "part", "block", "node", "line", "n_removed", "score", "label", "print")})
    )


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id is null and text = 'none'")


def test_spot_signatures_follow_edits(docs, texts, empty):
    got = {r["doc_id"]: r for r in spotsigs.compare_with_edits(docs).collect()}
    order = sorted(((i, t or "") for i, t, _ in texts), reverse=True)
    for k, (i, text) in enumerate(order):
        other, half = order[(k + 1) % len(order)][1], len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_next"] <= 1 and 0 <= got[i]["near_edited"] <= 1
    assert got[0]["fingerprint"] == got[2000]["fingerprint"]
    assert len({got[i * 3]["fingerprint"] for i in range(120)}) > 110
    long = [r for r in got.values() if r["n_chars"] > 300 and r["doc_id"] != 4003]
    assert np.mean([r["near_edited"] for r in long]) > 0.2 > np.mean([r["near_next"] for r in long])
    assert spotsigs.compare_with_edits(empty).count() == 0


def test_likeness_is_jaccard_above_the_bound(spark):
    rows = [([1, 2, 3], [2, 3, 4]), ([1], [1, 2, 3, 4]), ([], []), ([], [1]), ([5], [5])]
    df = spark.createDataFrame(rows, "a array<long>, b array<long>")
    plain = [r[0] for r in df.select(spotsigs.likeness(F.col("a"), F.col("b"))).collect()]
    assert plain == [0.5, 0.25, 1.0, 0.0, 1.0]
    bounded = [r[0] for r in df.select(spotsigs.likeness(F.col("a"), F.col("b"), 0.5)).collect()]
    assert bounded == [0.5, 0.0, 1.0, 0.0, 1.0]


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_simhash_groups_equal_brute_force(docs, texts, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t) for i, t, _ in texts}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(prints, 3)
    kept = [r["doc_id"] for r in simhash.keep_first_of_each(docs).select("doc_id").collect()]
    assert sorted(kept) == sorted({r["component_id"] for r in got.values()})
    assert simhash.near_duplicates(empty).count() == 0


def test_dense_groups_of_fingerprints_are_linked_whole(spark):
    rng = random.Random(5)
    prints = {}
    for center in range(4):
        base = rng.getrandbits(64)
        for _ in range(120):
            flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            prints.setdefault(base ^ flips, center)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "print long"), 3)
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    want = plain_components({p[0]: p[0] % (1 << 64) for p in signed}, 3)
    assert {i: roots.get(i, i) for i in want} == want


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, 100), (100, 200), (300, 300), (7, 3)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {i: 0 for i in range(61)} | {100: 100, 200: 100}
    assert sorted(map(tuple, got.collect())) == sorted(want.items())


def test_automaton_encodes_like_the_tokenizers_library(spark, docs, texts):
    from tokenizers import Tokenizer

    reference, codec = Tokenizer.from_file(jobs.tokenizer_path()), bpe.BpeCodec(spark, jobs.tokenizer_path())
    coded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).withColumn("decoded", codec.decode(F.col("ids")))
    both = {r["doc_id"]: tuple(r["r"]) for r in docs.select("doc_id", codec.round_trip("text").alias("r")).collect()}
    got = {r["doc_id"]: r for r in coded.collect()}
    for i, text, _ in texts:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids
        assert got[i]["decoded"] == reference.decode(ids, skip_special_tokens=False)
        assert both[i] == (ids, got[i]["decoded"])
    mine, rng = bpe.load_tokenizer(jobs.tokenizer_path()), random.Random(2)
    odd = ["<|endoftext|>it's<|startoftext|>", "ΑΣ ΑΣ.", "İstanbul\x1c²½'ll", "aaaaaaaaaa"]
    odd += ["".join(rng.choices("aeinrsthé'1!\x85 ", k=40)) for _ in range(500)]
    assert [list(mine.encode(t)) for t in odd] == [e.ids for e in reference.encode_batch(odd, add_special_tokens=False)]


class CountedLookups(dict):
    n = 0

    def get(self, key, default=None):
        self.n += 1
        return super().get(key, default)


def test_words_are_encoded_without_trying_all_their_parts():
    tokenizer, rng = bpe.load_tokenizer(jobs.tokenizer_path()), random.Random(7)
    words = ["".join(rng.choices(SYLLABLES, k=8)) for _ in range(300)]
    plain, tokenizer.vocab = tokenizer.vocab, CountedLookups(tokenizer.vocab)
    try:
        coded = [tokenizer.encode_word(w) for w in words]
        assert tokenizer.vocab.n < 3 * sum(map(len, words))
    finally:
        tokenizer.vocab = plain
    assert [tokenizer.decode(ids).replace(" ", "") for ids in coded] == [w + tokenizer.end for w in words]


def test_url_rules_equal_a_check_of_every_rule(spark):
    hosts = ["com", "a.com", "example.com", "www.example.com", "wwwexample.com", "x.net", "net", "org", "EXAMPLE.com", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/es/", "/es/a#b", "/fr/", "?x=://net/es/")]
    rows = list(enumerate([*urls, None, "no scheme", "://net/es/", "http://a.com/en/"] * 2))
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumns({"host": F.lit(1), "rule": F.lit(2)})
    rules = [*jobs.URL_RULES, (None, "/", "block")]

    def verdict(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, url_rules.DEFAULT_VERDICT))

    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(tuple(r) for r in got) == sorted(((i, *verdict(u)) for i, u in rows), key=lambda r: r[0])
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


@pytest.mark.parametrize("sites", [2, 10, 12, 13])
def test_widespread_lines_equal_exact_counts(docs, texts, sites, empty):
    spread, first = {}, {}
    for i, text, site in texts:
        for line in (text or "").split("\n"):
            if line := line.strip(" \t\r\f\v"):
                spread.setdefault(line, set()).update({site} - {None})
                first[line] = min(i, first.get(line, i))
    gone = lambda i, x: len(spread.get(x := x.strip(" \t\r\f\v"), ())) >= sites and first[x] < i
    want = {i: t and "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t, _ in texts}
    got = line_spread.remove_widespread_lines(docs, sites)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert line_spread.remove_widespread_lines(empty, sites).count() == 0


def test_leaks_are_found_in_any_order(spark, empty):
    rng = random.Random(8)
    item = prose(rng, 40)
    w = item.split()
    rows = [
        (1, f"{prose(rng, 50)} {item.upper()}, {prose(rng, 9)}"), (2, " ".join(w[20:] + ["x"] + w[:20])),
        (3, " ".join(w[:25])), (4, prose(rng, 500)), (5, None), (6, ""), (7, " ".join(w[::-1])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("coverage", F.lit(0))
    bench = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (12, prose(rng, 30))], "item_id long, text string")
    assert {tuple(r)[:3] for r in decontaminate.find_leaks(docs, bench).collect()} == {(1, 9, 1.0), (2, 9, 1.0)}
    assert {r["doc_id"] for r in decontaminate.remove_leaked(docs, bench).collect()} == {3, 4, 5, 6, 7}
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontaminate.find_leaks(empty, bench).count() == 0


def test_tiling_prefers_long_runs_and_never_overlaps():
    item = np.arange(1, 21, dtype=np.uint64)
    doc = np.concatenate([item[:12], item[5:], item[:3]])
    assert decontaminate.tile(doc, item) == 20
    assert decontaminate.tile(item[:7], item) == 7


def plain_tiling(doc: list, item: list, least: int) -> int:
    """Greedy string tiling by its definition: the longest unmarked run first, ties by
    place in the document, then in the item."""
    doc, item, covered = list(doc), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < least:
            return covered
        doc[-i : n - i], item[-j : n - j] = ["x"] * n, [None] * n
        covered += n


def test_tiling_equals_its_definition():
    rng = random.Random(6)
    for _ in range(150):
        item = rng.choices(range(1, rng.randint(2, 6)), k=rng.randint(3, 30))
        doc = rng.choices(range(0, 6), k=rng.randint(0, 20)) + item[rng.randint(0, 9) :] + rng.choices(range(1, 3), k=9)
        least = rng.randint(2, 5)
        assert decontaminate.tile(np.array(doc, np.uint64), np.array(item, np.uint64), least) == plain_tiling(doc, item, least)


def test_short_items_and_scripts_without_spaces_leak():
    sentence = "今天天气很好我们去公园散步"
    index = decontaminate.SeedIndex([(1, "Three short words"), (2, sentence), (3, "สวัสดีครับทุกคน"), (4, ""), (5, "one")])
    found = lambda text: sorted(leak[0] for leak in index.leaks(text, 0.8))
    assert found("here are three short, words") == [1]
    assert found("three words, short") == []
    assert found(f"他说：{sentence}。") == [2]
    assert found("我们今天去公园") == []
    assert found("ก สวัสดีครับทุกคน ข one") == [3, 5]
    assert found(None) == found("") == []


def test_repeated_words_tile_fast():
    index = decontaminate.SeedIndex([(1, "again " * 200), (2, "again and " * 100)])
    start = time.perf_counter()
    assert [leak[:2] for leak in index.leaks("again " * 20_000, 0.8)] == [(1, 1.0)]
    assert time.perf_counter() - start < 1


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: language by syllables, toxic by a few words, poor by marks."""
    rng, rows = random.Random(3), []
    for i in range(600):
        toxic, poor = i % 3 == 0, i % 4 == 0
        kinds = SYLLABLES[:6] if i % 2 else SYLLABLES[6:]
        words = ["".join(rng.choices(kinds, k=3)) for _ in range(rng.randint(30, 90))]
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["rotten", "vile", "worm"])
        rows.append((i, ("## " if poor else " ").join(words), "xa" if i % 2 else "xb", int(not poor), int(toxic)))
    rows += [(900, None, "xa", 1, 0), (901, "", None, None, 1), (902, "12 34 !!", "xb", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


@pytest.mark.parametrize("job, label, limit", [(toxicity.classify_toxicity, "toxic", 0.9), (quality.classify_quality, "quality", 0.95)])
def test_classifiers_on_held_out_documents(labelled, job, label, limit):
    got = job(labelled, labelled).join(labelled.select("doc_id", label), "doc_id").collect()
    assert len(got) == 603 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert np.mean([r["predicted"] == r[label] for r in held]) > limit
    assert job(labelled.limit(0), labelled).count() == 0
    assert job(labelled, labelled.limit(0)).count() == 603


def test_network_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(1)
    net = toxicity.Network([("some words to know", 0), ("some other words", 0)])
    listed = [b"", *b"some words to know and others unknown".split()]
    spelling, known = toxicity.Spelling(listed), np.array([net.vocab.get(w, 0) for w in listed])
    windows = rng.integers(1, len(listed), (6, toxicity.WINDOW))
    windows[:3, 9:] = 0
    target = np.array([0, 1, 0, 1, 1, 0], np.float32)

    def loss() -> float:
        table = net._inputs(net._vectors(spelling, known, np.arange(len(listed))))
        out = net._windows(windows, table).astype(float)
        return float(np.mean(np.log1p(np.exp(out)) - target * out))

    for name, grad in net._gradients(windows, target, spelling, known).items():
        was, size = net.p[name], np.linalg.norm(grad)
        losses = []
        for step in (0.02, -0.02):
            net.p[name] = was + np.float32(step / size) * grad
            losses.append(loss())
        net.p[name] = was
        assert np.isclose((losses[0] - losses[1]) / 0.04, size, rtol=0.03, atol=1e-4), name


def test_single_toxic_phrases_in_long_texts_are_learned():
    rng = random.Random(12)
    plain = [prose(rng, 300) for _ in range(440)]
    toxic = [" ".join([*(w := prose(rng, 300).split())[:225], "vile", "worm", *w[225:]]) for _ in range(440)]
    net = toxicity.Network([(t, 0) for t in plain[:400]] + [(t, 1) for t in toxic[:400]])
    assert (net.score(toxic[400:]) > 0.5).mean() > 0.9 > 0.1 > (net.score(plain[400:]) > 0.5).mean()


def test_languages_on_held_out_documents(labelled):
    got = {r["doc_id"]: r for r in language.identify_languages(labelled).collect()}
    want = {r["doc_id"]: r["lang"] for r in labelled.collect()}
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert np.mean([got[i]["lang_pred"] == want[i] for i in range(600) if got[i]["held_out"]]) > 0.97
    assert language.identify_languages(labelled.limit(0)).count() == 0


def test_code_lengths_equal_counted_contexts(monkeypatch):
    monkeypatch.setattr(language, "LEAST_SEEN", 2)
    rng, order = random.Random(9), language.ORDER
    texts = {"a": [prose(rng, 80), "über die hunde"], "b": ["".join(rng.choices("abcé ", k=900)), ""]}
    trees = language.ContextTrees(texts)

    def code_length(lang: str, text: str) -> float:
        data = b" " * order + (b" " * order).join(t.encode() for t in texts[lang])
        seen: dict[bytes, dict[int, int]] = {}
        for i in range(order, len(data)):
            for k in range(order + 1):
                own = seen.setdefault(data[i - k : i], {})
                own[data[i]] = own.get(data[i], 0) + 1
        seen = {c: {b: n for b, n in own.items() if n >= 2 or not c} for c, own in seen.items()}
        data, bits = b" " * order + text.encode(), 0.0
        for i in range(order, len(data)):
            for k in range(order, -1, -1):
                if own := seen.get(data[i - k : i]):
                    total = sum(own.values()) + len(own)
                    bits += np.log2(total / own.get(data[i], len(own)))
                    if data[i] in own:
                        break
            else:
                bits += 8
        return bits

    for text in (prose(rng, 20), "abca écab", "die hunde über 中文"):
        assert np.allclose(trees.score([text])[0], [code_length(lang, text) for lang in "ab"], rtol=1e-5)


def test_quality_tells_texts_apart_by_their_words():
    for a, b in (("A fine essay on history.", "A dumb spams of rubbish."), ("中文很好", "天地玄黄")):
        assert set(quality.indicators(a).tolist()) != set(quality.indicators(b).tolist())
    assert quality.indicators(None).tolist() == quality.indicators("").tolist()


def test_code_lengths_of_long_texts_add_up(monkeypatch):
    trees = language.ContextTrees({"a": ["abab abba"], "b": ["cdcd dccd"]})
    whole = trees.score(["abcd" * 500, None, "", "ba"])
    monkeypatch.setattr(language, "PIECE", 64)
    assert np.allclose(trees.score(["abcd" * 500, None, "", "ba"]), whole)
    assert whole[3].argmin() == 0 and (whole[1:3] == 0).all()


def test_held_out_rows_never_train(labelled):
    picked = samples.training_texts(labelled, labelled, "toxic", 1000, 10_000)
    free = labelled.where(~samples.held_out(F.col("doc_id"))).where("toxic is not null and text is not null")
    assert sorted(t for t, _ in picked) == sorted(r["text"] for r in free.collect())


def test_pipeline_keeps_columns_and_drops_what_it_should(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns and 0 < out.count() <= docs.count(), name
        few = stage(spark, docs.drop("n_chars").limit(0), root)
        assert few.columns == [c for c in docs.columns if c != "n_chars"] and few.count() == 0, name
    tokens = corpus_pipeline.run(spark, root)
    assert 0 < tokens.count() < docs.count() and tokens.where("n_tokens <> size(ids)").count() == 0
