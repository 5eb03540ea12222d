"""Training-data pipeline: from raw documents to tokens.

``STAGES`` lists the stages in order.  Each takes the session, the documents its
predecessor kept and the folder of the corpus tables, and returns a DataFrame; all
but the last return documents with the columns they got.

Documents need ``doc_id``, ``text`` and, for lines and tokens, ``source``; tokens also
take ``lang``.  Empty tables give empty results, and repeated rows stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import bpe, decontaminate, jobs, line_spread, quality, simhash
from tillscope.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.  Null and empty texts are
    judged as texts without words."""
    return quality.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def dedup_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove boilerplate lines that many sites share; every document stays, null texts
    as they are.  ``n_chars``, where there is one, is counted anew."""
    cleaned = line_spread.remove_widespread_lines(docs, jobs.BOILERPLATE_SITES)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.  Texts without words, null
    ones included, form one group; rows without a doc_id stay."""
    return simhash.keep_first_of_each(docs, shingle=3, distance=3)


def decontaminate_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents into which benchmark items leaked.  Null and empty texts and
    rows without a doc_id stay."""
    return decontaminate.remove_leaked(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document; none for null and empty texts."""
    codec = bpe.BpeCodec(spark, jobs.tokenizer_path())
    ids = docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("lines", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("benchmark", decontaminate_documents),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, writing each one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
