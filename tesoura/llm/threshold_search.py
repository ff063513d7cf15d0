"""Exact nearest vectors by inner product: the threshold algorithm over sorted per-dimension lists.

Every dimension keeps its vectors sorted by value.  Reading all lists from
their ends inwards, a vector's full score is worked out when it is first seen.
No unseen vector can score more than the values at the current depth allow,
so a query stops when that bound is below its k-th best score.

Queries and vectors are dealt into blocks, each pair of blocks is searched in
a task of its own, and the best of all blocks are ranked at the end.  Queries
of a block read the lists together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoura.llm.tasks import send_package
from tesoura.sources.tables import read_table

FIRST_DEPTH = 64
HITS = "query_id long, vec_id long, score long"
SLICE = 1 << 21


def top_scores(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best vector ids, ties to smaller ones: ``(query id, vector id, score)`` columns.

    ``queries`` and ``vectors`` hold whole numbers as doubles.  A vector with
    the query's id is left out.  An id with several vectors is one candidate,
    with the best of their scores.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Where the vectors of an id begin: this place stands for all of them.
    lead = np.searchsorted(ids, ids)
    repeated = bool((lead != np.arange(n)).any())
    lists = np.argsort(vectors, axis=0, kind="stable")
    # The depth at which a vector is first met: its best place from either end of any list.
    met = np.full(n, n)
    from_end = np.minimum(np.arange(n), np.arange(n)[::-1])
    for column in lists.T:
        met[column] = np.minimum(met[column], from_end)
    seen = np.argsort(met, kind="stable")
    values = np.take_along_axis(vectors, lists, axis=0)
    active = np.arange(len(queries))
    best = np.zeros((len(queries), 0))
    where = np.zeros((len(queries), 0), np.int64)
    start, depth = 0, FIRST_DEPTH
    while start < n and len(active):
        stop = int(np.searchsorted(met[seen], depth, "left"))
        width = max(1, SLICE // len(active))
        for at in range(start, stop, width):
            new = np.sort(seen[at : min(stop, at + width)])
            score = queries[active] @ vectors[new].T
            first, last = (np.searchsorted(ids[new], query_ids[active], side) for side in ("left", "right"))
            for row in np.flatnonzero(last > first):
                score[row, first[row] : last[row]] = -np.inf
            if repeated:
                new, edge = np.unique(lead[new], return_index=True)
                score = np.maximum.reduceat(score, edge, axis=1)
                _move_repeated(best, where, score, new)
            place = np.broadcast_to(new, (len(active), len(new)))
            best, where = _best(np.concatenate((best, score), 1), np.concatenate((where, place), 1), k)
        # What the next unseen vector could reach at most, from the values where the lists stand.
        low, high = values[min(depth, n - 1)], values[max(n - 1 - depth, 0)]
        bound = np.maximum(queries[active] * low, queries[active] * high).sum(1)
        done = (best[:, -1] > bound) if best.shape[1] == k else np.zeros(len(active), bool)
        done |= stop >= n
        if done.any():
            row, column = np.nonzero(np.isfinite(best) & done[:, None])
            yield query_ids[active[row]], ids[where[row, column]], best[row, column].astype(np.int64)
            active, best, where = active[~done], best[~done], where[~done]
        start, depth = stop, depth * 2


def _move_repeated(best: np.ndarray, where: np.ndarray, score: np.ndarray, new: np.ndarray) -> None:
    """Take places that are among the ``new`` ones out of ``best``; their better score stays in ``score``."""
    at = np.minimum(np.searchsorted(new, where), len(new) - 1)
    row, column = np.nonzero(new[at] == where)
    np.maximum.at(score, (row, at[row, column]), best[row, column])
    best[row, column] = -np.inf


def _best(score: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row in falling order, ties to smaller places."""
    if score.shape[1] > k:
        least = np.partition(score, score.shape[1] - k, axis=1)[:, -k]
        row, column = np.nonzero(score >= least[:, None])
    else:
        row, column = (x.ravel() for x in np.indices(score.shape))
    order = np.lexsort((place[row, column], -score[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    width = min(k, score.shape[1])
    kept = rank < width
    return score[row[kept], column[kept]].reshape(-1, width), place[row[kept], column[kept]].reshape(-1, width)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 64, block_rows: int = 16384, query_rows: int = 2048,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row of ``queries``.

    Components become ``floor(scale * x)``, so scores are whole numbers and
    ties are real; they go to the smaller id.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score`` (exact below 2**53); fewer rows where
    there are fewer vectors.  Rows whose vector is null, empty or holds a null or non-finite
    component, or that have no id, take no part.  Vectors meet only those of
    their own length, and never one with the same id.  A repeated query row
    counts once; a vector that is repeated under one id is one candidate.
    Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("x") > 0) & F.forall(
        "x", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))
    )

    def prepared(df: DataFrame) -> DataFrame:
        read = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("x"))
        whole = F.transform("x", lambda v: F.floor(v * F.lit(float(scale))).cast("double"))
        return read.filter(usable).select("vec_id", F.size("x").alias("width"), whole.alias("vector"))

    all_rows, asked = prepared(vectors), prepared(queries)
    counts = [max(1, -(-df.select(id_col).count() // n)) for df, n in ((queries, query_rows), (vectors, block_rows))]
    deal = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in counts]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in counts]
    left = asked.withColumn("q_block", deal[0]).withColumn("v_block", every[1])
    right = all_rows.withColumn("v_block", deal[1]).withColumn("q_block", every[0])
    send_package(vectors.sparkSession)

    def search(asked_part: pa.Table, part: pa.Table) -> pa.Table:
        found = []
        if len(asked_part) and len(part):
            found = list(top_scores(*_matrix(asked_part), *_matrix(part), k))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ("width", "q_block", "v_block")
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, HITS)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
