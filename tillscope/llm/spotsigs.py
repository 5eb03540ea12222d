"""Document fingerprints by spot signatures.

A spot signature is an anchor word and the chain of content words that follow
it.  Anchors are common function words, which running prose is full of; so that
lists, tables and other languages get signatures too, one word in sixteen,
chosen by its hash, is an anchor as well.  A fingerprint is the set of a text's
signatures.  Two sets are compared by their Jaccard similarity, which their sizes
bound from above: sets too far apart in size are settled without comparing them.
Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Function words of English, German, French and Spanish that serve as anchors and
# are left out of chains.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine im ist mit sich und von zu "
    "au aux ce dans du est et il le les ou par pas pour que qui sur un une "
    "como con de del el en es la las lo los no o para por se su y"
).split()
CHAIN = 2
# Words after an anchor in which its chain is looked for.
REACH = 6
HASHED_ANCHORS = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def signatures(text: Column) -> Column:
    """Sorted distinct spot signatures of whole texts, ``array<long>``.

    The text's start is an anchor too, so any word at all gives a signature; null
    texts and those without letters or digits give an empty set.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def spots(ws: Column) -> Column:
        def spot(word: Column, i: Column) -> Column:
            anchor = word.isin(COMMON_WORDS) | (F.pmod(F.xxhash64(word), F.lit(HASHED_ANCHORS)) == 0) | (i == 0)
            chain = F.slice(F.filter(F.slice(ws, i + 2, REACH), lambda w: ~w.isin(COMMON_WORDS)), 1, CHAIN)
            return F.when(anchor, F.xxhash64(word, chain))

        return F.array_sort(F.array_compact(F.array_distinct(F.transform(ws, spot))))

    return _let(words, spots)


def digest(sigs: Column) -> Column:
    """A set of signatures as a short string; equal sets have equal strings."""
    return F.md5(F.encode(F.array_join(sigs.cast("array<string>"), ","), "UTF-8"))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, or 0 if it is below ``at_least``.

    Sets whose sizes differ too much to reach ``at_least`` aren't compared.  Two
    empty sets are equal.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    similarity = shared / (small + large - shared)
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < large * at_least), 0.0)
        .otherwise(_let(similarity, lambda s: F.when(s >= at_least, s).otherwise(0.0)))
    )


def _with_next_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, next, block, border)``: each document with the text of the
    next one in descending doc_id (after the last: the first).

    Documents are cut into blocks of neighbouring ids at quantiles of doc_id, and
    the highest document of each block also goes to the block above as its border
    row.  So each block finds its neighbours alone, in one shuffle, and no task
    sees the whole order.
    """
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit(k / parts) for k in range(1, parts + 1)])
    tops = docs.agg(F.array_sort(F.array_distinct(F.percentile_approx("doc_id", steps, 100 * parts))).alias("tops"))
    top = tops.first()["tops"] or [0]
    tops = F.lit(top)

    def halve(span: Column, _: Column) -> Column:
        """One step of the search for the first block top that is not below doc_id."""
        middle = F.floor((span.low + span.high) / 2).cast("int")
        below = F.get(tops, middle) < F.col("doc_id")
        return F.struct(F.when(below, middle + 1).otherwise(span.low).alias("low"), F.when(below, span.high).otherwise(middle).alias("high"))

    span = F.struct(F.lit(0).alias("low"), F.lit(len(top) - 1).alias("high"))
    block = F.aggregate(F.sequence(F.lit(1), F.lit(len(top).bit_length())), span, lambda s, k: F.when(s.low < s.high, halve(s, k)).otherwise(s)).low
    placed = docs.select("doc_id", "text", block.alias("own"))
    above = F.pmod(F.col("own") + 1, F.lit(len(top)))
    is_top = F.col("doc_id") == F.get(tops, F.col("own"))
    copies = F.when(is_top, F.array(F.col("own"), above)).otherwise(F.array("own"))
    spread = placed.select("doc_id", "text", F.posexplode(copies).alias("border", "block"))
    return spread.withColumn("next", F.lead("text").over(_down()))


def _down():
    return Window.partitionBy("block").orderBy("border", F.desc("doc_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of edited versions of them.

    The edited text has the last half of its characters replaced by as many from
    the start of the next document's text, in descending doc_id.  Gives doc_id,
    n_chars, the edited text's SHA-256, both fingerprints, and the likeness of the
    fingerprint to the edited text's and to the next document's.

    Null texts count as empty.  Rows without a doc_id are left out, for they have
    no place in the order; repeated ids stand next to each other.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    signed = (
        _with_next_text(texts)
        .select("doc_id", "block", "border", "text", n.cast("long").alias("n_chars"), edited.alias("edited"))
        .select(
            "doc_id", "block", "border", "n_chars",
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            signatures(F.col("text")).alias("own"), signatures(F.col("edited")).alias("other"),
        )
        .withColumn("after", F.lead("own").over(_down()))
        .where("border = 0")
    )
    return signed.select(
        "doc_id", "n_chars", "edited_sha256",
        digest(F.col("own")).alias("fingerprint"), digest(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"),
    )
