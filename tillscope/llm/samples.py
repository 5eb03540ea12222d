"""Bounded training samples for the classifiers, and the rows held out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
# Hash ranges, as a power of two, by which the rows of a label are counted before any
# are ranked.
RANGE_BITS = 16


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in FOLDS, by a checksum of its id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % FOLDS == 0, F.lit(False))


def training_texts(
    docs: DataFrame, labelled: DataFrame, label: str, per_class: int, max_chars: int
) -> list[tuple[str, object]]:
    """``(text, label)`` of at most ``per_class`` documents of each label.

    Chosen by a hash of doc_id among labelled documents that are not held out, so
    the same tables give the same sample.  Documents longer than ``max_chars`` are
    left out of training (never of scoring), which bounds what the driver holds.
    """
    pool = (
        labelled.select("doc_id", F.col(label).alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .join(docs.select("doc_id").where(F.length("text") <= max_chars), "doc_id", "left_semi")
    )
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    pool = _lowest_ranges(pool, per_class)
    picked = pool.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_class).drop("rank")
    rows = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(picked), "doc_id").collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]


def _lowest_ranges(pool: DataFrame, per_class: int) -> DataFrame:
    """The rows of ``pool`` (doc_id, label) whose hashes lie in the lowest ranges that
    hold ``per_class`` of a label: all that can be picked and hardly more, so a label
    on most documents isn't ranked in one task.  One row a label is broadcast."""
    placed = pool.withColumn("range", F.shiftright(F.xxhash64("doc_id"), 64 - RANGE_BITS))
    below = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("label", "range").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(below), F.lit(0)))
    last = before.where(F.col("before") < per_class).groupBy("label").agg(F.max("range").alias("last"))
    return placed.join(F.broadcast(last), "label").where("range <= last").select("doc_id", "label")
