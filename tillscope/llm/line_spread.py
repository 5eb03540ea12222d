"""Removal of boilerplate lines by the number of distinct sites they occur on.

Every line hash gets a HyperLogLog sketch of its sites; sketches are merged by
aggregation, so a line on every page costs one small row per task.  Where the
estimate is too close to the threshold to decide, the distinct sites are counted
exactly.  Only built-in column functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches have 2^LG_K registers; three standard errors around the threshold are
# counted exactly.
LG_K = 10
MARGIN = 3 * 1.04 / math.sqrt(2**LG_K)


def _line_key(line: Column) -> Column:
    """Identity of a line, apart from white space at its ends; null if it has no other."""
    bare = F.btrim(line, F.lit(" \t\r\f\u000b"))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("h"), F.crc32(F.encode(bare, "UTF-8")).alias("c")))


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, site, pos, line)`` for each non-blank line; ``line`` is its identity."""
    keys = F.transform(F.split("text", "\n"), _line_key)
    return docs.select("doc_id", F.col("source").alias("site"), F.posexplode(keys).alias("pos", "line")).where("line is not null")


def widespread_lines(docs: DataFrame, sites: int) -> DataFrame:
    """``(line, first_id)``: lines found on at least ``sites`` distinct sites and the
    smallest doc_id that has them.

    Estimates decide clear cases; those within the sketches' error of ``sites`` are
    counted exactly.  A null site counts as no site.
    """
    lines = _lines(docs)
    spread = (
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(LG_K)).alias("sketch"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") >= sites)
        .select("line", "first_id", F.hll_sketch_estimate("sketch").alias("estimate"))
        .where(F.col("estimate") >= math.floor(sites * (1 - MARGIN)))
    )
    sure = F.col("estimate") > math.ceil(sites * (1 + MARGIN))
    close = spread.where(~sure)
    exact = (
        lines.join(close.select("line"), "line", "left_semi")
        .select("line", "site").distinct()
        .groupBy("line").agg(F.count("site").alias("n")).where(F.col("n") >= sites)
    )
    return spread.where(sure).select("line", "first_id").union(close.join(exact, "line", "left_semi").select("line", "first_id"))


def remove_widespread_lines(docs: DataFrame, sites: int) -> DataFrame:
    """``docs`` without its boilerplate lines, plus ``n_lines`` and ``n_removed`` (long).

    A line on at least ``sites`` distinct values of ``source`` is kept in the
    document with the smallest doc_id that has it and removed from all others,
    so no content is lost altogether.  Every row stays, in the worst case with an
    empty text.  Blank lines are never boilerplate; null texts stay null, with no
    lines.  Rows without a doc_id are counted but not changed.
    """
    wide = widespread_lines(docs, sites)
    marked = (
        _lines(docs).drop("site").join(wide, "line").where("doc_id > first_id")
        .groupBy("doc_id").agg(F.collect_set("line").alias("_wide"))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_wide", _line_key(x)), F.lit(False)))
    touched = F.col("_wide").isNotNull() & F.col("text").isNotNull()
    n_lines = F.coalesce(F.size(lines), F.lit(0)).cast("long")
    text = F.when(touched, F.array_join("_kept", "\n")).otherwise(F.col("text"))
    return (
        docs.drop("n_lines", "n_removed")
        .join(marked, "doc_id", "left")
        .withColumn("_kept", F.when(touched, kept))
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long"))
        .withColumn("n_removed", F.when(touched, F.col("n_lines") - F.size("_kept")).otherwise(0).cast("long"))
        .withColumn("text", text)
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
    )
