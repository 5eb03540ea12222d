"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.storage import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with ``least``: the smallest of node and its others.

    A grouped minimum joined back, so a node with very many edges is combined
    before the shuffle and its edges can be split over tasks.
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("least", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``, both long): the
    smallest node of its component.

    Alternates two steps until nothing changes: each node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are.  Components of
    any length shrink to stars in a logarithmic number of steps.  Every step is
    written to the shared folder; nothing is gathered on the driver.  Empty
    edges give an empty table; loops and repeated edges change nothing.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    seen = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _with_least(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        small = _with_least(large)
        links = materialize(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(small.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("root")).union(
                links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
            )
        seen = state
