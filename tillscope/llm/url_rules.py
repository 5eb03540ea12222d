"""Allow and block rules for URLs by a sort-merge range join.

A rule names a host and the start of a path and fits that host and all its
subdomains.  Hosts are written with their labels reversed, so a rule's pages all
start with the rule's key and form one interval of the sorted keys.  A sweep over
the sorted pages keeps a stack of the rules whose intervals are open; they are
nested, and the longest one whose path fits decides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.executors import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Verdict for a URL that no rule fits.
DEFAULT_VERDICT = "allow"
# Page keys sampled per partition to place the partition bounds.  Bounds only
# balance the tasks; they never change a result.
SAMPLE_PER_PARTITION = 32
# Follows every other string that starts with the text before it.
LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, parts, 1), UPPER, LOWER), F.regexp_extract(whole, parts, 2)


def _key(host: Column) -> Column:
    """Labels of a host in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _bounds(pages: DataFrame) -> list[str]:
    """Keys that cut ``pages`` into about equal ranges, one per shuffle partition.

    From a sample of fixed size per partition, picked by hash.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picked = pages.select("key").orderBy(F.xxhash64("key")).limit(SAMPLE_PER_PARTITION * parts)
    keys = sorted(r["key"] for r in picked.collect())
    return sorted(set(keys[SAMPLE_PER_PARTITION // 2 :: SAMPLE_PER_PARTITION]))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge sorted rows; rows with a rule come before the pages they may fit."""
    part, open_rules = None, []  # (key, path, length, verdict, text), outermost first
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["part"] != part:
                part, open_rules = row["part"], []
            while open_rules and not row["key"].startswith(open_rules[-1][0]):
                open_rules.pop()
            if row["rule"] is not None:
                open_rules.append((row["key"], row["path"], len(row["rule"]), row["verdict"], row["rule"]))
                continue
            fits = [r for r in open_rules if row["path"].startswith(r[1])]
            best = max(fits, key=lambda r: (r[2], r[3] == "block"), default=None)
            out.append((row["page_id"], row["host"], row["path"], best and best[4], best[3] if best else DEFAULT_VERDICT))
        names = ["page_id", "host", "path", "rule", "verdict"]
        types = [pa.int64(), *[pa.string()] * 4]
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``).  The longest
    fitting rule wins, ``block`` among equal ones; without one, ``rule`` is null
    and the verdict is ``allow``.  Null URLs and those without ``://`` have an
    empty host and path, which no rule fits.  Rules with a null part are
    ignored.  Repeated pages are judged each; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    # The hash tells equal URLs apart, so one URL on very many pages can be cut too.
    keyed = pages.select(
        "page_id", host.alias("host"), path.alias("path"),
        F.concat(_key(host), path, F.lit("\0"), F.hex(F.xxhash64("page_id"))).alias("key"),
    )
    bounds = _bounds(keyed)

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, k) for k in keys.to_pylist()], pa.int32())

    @F.arrow_udf("array<int>")
    def parts_under(keys: pa.Array) -> pa.Array:
        spans = ((bisect_right(bounds, k), bisect_left(bounds, k + LAST)) for k in keys.to_pylist())
        return pa.array([list(range(a, b + 1)) for a, b in spans], pa.list_(pa.int32()))

    none = F.lit(None).cast("string")
    rule_rows = (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .select(
            F.explode(parts_under(_key(F.col("host")))).alias("part"), _key(F.col("host")).alias("key"),
            F.lit(None).cast("long").alias("page_id"), "host", "path",
            F.concat("host", "path").alias("rule"), "verdict",
        )
    )
    page_rows = keyed.select(part_of("key").alias("part"), "key", "page_id", "host", "path", none.alias("rule"), none.alias("verdict"))
    return (
        page_rows.union(rule_rows)
        .repartition("part").sortWithinPartitions("part", "key", F.col("rule").asc_nulls_last())
        .mapInArrow(_sweep, "page_id long, host string, path string, rule string, verdict string")
    )
