"""Connected components of a link table, by contracting it round by round."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoura.llm.tasks import map_batches
from tesoura.sources.storage import checkpointed as materialize, checkpointed_counted as materialize_counted


#: So few links are followed to their ends by one task instead of further rounds.
FEW = 10_000


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest vertex that each vertex of all batches can reach."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([root(x) for x in list(parent)], pa.int64())], names=["vertex", "to"])


def _moves(edges: DataFrame, step: int) -> DataFrame:
    """Where each vertex goes in a round: to the neighbour that comes first in the round's order, if that is before it."""
    rank = (lambda c: F.col(c)) if step == 0 else (lambda c: F.xxhash64(F.col(c), F.lit(step)))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("to"), F.min(rank("b")).alias("first"))
    return first.select(F.col("a").alias("vertex"), F.when(F.col("first") < rank("a"), F.col("to")).otherwise(F.col("a")).alias("to"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach: ``id``, ``component_id``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter.  In each round every vertex moves to one
    neighbour (the one that comes first in an order drawn anew per round), so
    long chains shrink by a constant share and stars vanish at once.  Only
    links between different vertices are carried on, and once they are few, one
    task follows them to their ends.
    """
    edges, left = materialize_counted(links.filter("a <> b").select("a", "b").distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("label", F.col("id"))
    step = 0
    while left:
        moves = _moves(edges, step) if left > FEW else map_batches(edges.coalesce(1), _follow, "vertex long, to long")
        labels = labels.join(moves, labels["label"] == moves["vertex"], "left").select("id", F.coalesce("to", "label").alias("label"))
        if left <= FEW:
            break
        from_a = moves.select(F.col("vertex").alias("a"), F.col("to").alias("next_a"))
        from_b = moves.select(F.col("vertex").alias("b"), F.col("to").alias("next_b"))
        edges, left = materialize_counted(
            edges.join(from_a, "a").join(from_b, "b").filter("next_a <> next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).distinct()
        )
        step += 1
    labels = materialize(labels)
    smallest = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return labels.join(smallest, "label").select("id", "component_id")
