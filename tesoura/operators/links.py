"""Groups of rows that are linked directly or through a chain of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tesoura.sources.storage import checkpointed as materialize


def _to_smallest_of_all(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked with the smallest of the node and its neighbours instead."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("first"))
    larger = both.filter("low > high").join(smallest, "high")
    return larger.select(F.col("low").alias("high"), F.col("first").alias("low")).distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, is linked with the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("first"))
    moved = edges.join(smallest, "high").filter("low > first").select(F.col("low").alias("high"), F.col("first").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("first").alias("low"))).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node`` and ``first``, for all nodes that are not it themselves.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats, NULLs
    and links of a node with itself do not matter.  Two kinds of steps take
    turns until every group is a star around its smallest node, which a long
    chain reaches in few turns.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        seen = Observation()
        state = F.count(F.lit(1)).alias("links"), F.bit_xor(F.xxhash64("high", "low")).alias("mix")
        edges = materialize(_to_smallest_below(_to_smallest_of_all(edges)).observe(seen, *state))
        after = seen.get
        if not after.get("links") or after == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("first"))
        before = after
