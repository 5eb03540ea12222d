"""Jobs over the corpus tables in one folder: ``documents`` (doc_id, text, lang,
source), ``pages`` (page_id, url), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text).

Every job takes the session and the folder and covers the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import (
    bpe, byte_bpe, decontaminate, language, line_spread, quality, simhash, spotsigs, substrings, toxicity, url_rules,
)

TOKENIZER_FILE, BYTE_TOKENIZER_FILE = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
# A line found on this many sites is boilerplate.
BOILERPLATE_SITES = 10
# Host, path and verdict of each URL rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spot-signature fingerprints of all documents, and how far they follow edits."""
    return spotsigs.compare_with_edits(_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, distance=3)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of each document's token ids and of their decoded text, to
    compare tokenizer versions without moving the tokens."""
    codec = bpe.BpeCodec(spark, tokenizer_path())
    return (
        _table(spark, root, "documents")
        .select("doc_id", codec.round_trip("text").alias("r"))
        .select(
            "doc_id", F.size("r.ids").cast("long").alias("n_tokens"),
            F.sha2(F.encode(F.array_join(F.col("r.ids").cast("array<string>"), " "), "UTF-8"), 256).alias("ids_sha256"),
            F.sha2(F.encode("r.decoded", "UTF-8"), 256).alias("decoded_sha256"),
        )
    )


def tokenize_bytes(spark: SparkSession, root: str) -> DataFrame:
    """The same for byte-level tokens, which keep case and white space."""
    codec = byte_bpe.ByteBpeCodec(spark, tokenizer_path(name=BYTE_TOKENIZER_FILE))
    coded = _table(spark, root, "documents").select("doc_id", codec.round_trip("text").alias("r"))
    return coded.select(
        "doc_id", (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("r.ids", 256).alias("ids_sha256"), F.sha2("r.decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    return substrings.remove_repeats(_table(spark, root, "documents"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules for each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, root, "pages"), rules)


def remove_boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    return line_spread.remove_widespread_lines(_table(spark, root, "documents"), BOILERPLATE_SITES)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that leaked into documents."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.classify_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document."""
    return language.identify_languages(_table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document."""
    return quality.classify_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))
