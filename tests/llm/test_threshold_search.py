"""Exact vector search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tesoura.llm import threshold_search
from tesoura.llm.threshold_search import nearest, top_scores

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, asked, k):
    usable = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in sorted(asked & usable.keys()):
        scores = [(-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items()
                  if i != q and len(v) == len(usable[q])]
        found += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_against_brute_force(spark, block_rows):
    rng = random.Random(5)
    rows = [(i * 2, [rng.gauss(0, 1) for _ in range(8)], None) for i in range(300)]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(60)]
    rows += [(1, None, None), (3, [], None), (5, [1.0, None] * 4, None), (7, [math.nan] * 8, None), (9, [math.inf] * 8, None),
             (None, rows[0][1], None), (11, [1.0, 2.0], None), (13, [2.0, 1.0], None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    asked = {r[0] for r in rows if r[0] is not None and (r[0] % 20 == 0 or r[0] in (11, 1, 7))}
    got = nearest(table, table.filter("vec_id % 20 = 0 or vec_id in (1, 7, 11)"), k=20, block_rows=block_rows, query_rows=7)
    assert sorted(map(tuple, got.collect())) == expected(rows, asked, 20)


@pytest.mark.parametrize("apart", [0, 1])
def test_repeated_id(spark, apart):
    """An id with more than ``k`` high-scoring rows, equal ones or different ones, is one neighbour."""
    rows = [(0, [1.0, 1.0])] + [(1, [9.0 + apart * i, 9.0]) for i in range(50)] + [(i, [8.0 - i / 64, 1.0]) for i in range(2, 300)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, table.filter("vec_id = 0"), k=20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 21))
    assert got[0].score == 64 * 64 * (18 + apart * 49)


def test_repeated_ids_in_several_steps(monkeypatch):
    monkeypatch.setattr(threshold_search, "SLICE", 70)
    rng = np.random.default_rng(4)
    vectors, ids = np.floor(rng.normal(size=(3000, 3)) * 64), rng.integers(0, 20, 3000)
    queries = np.floor(rng.normal(size=(10, 3)) * 64)
    got = [np.concatenate(x) for x in zip(*top_scores(np.arange(10), queries, ids, vectors, 5), strict=True)]
    for q in range(10):
        scores = np.full(20, -np.inf)
        np.maximum.at(scores, ids, vectors @ queries[q])
        scores[q] = -np.inf
        best = np.lexsort((np.arange(20), -scores))[:5]
        assert got[1][got[0] == q].tolist() == best.tolist()
        assert got[2][got[0] == q].tolist() == scores[best].tolist()


def test_stops_early():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(5000, 2)) * 64)
    queries = vectors[:10]
    ids = np.arange(5000)
    got = [np.concatenate(x) for x in zip(*top_scores(ids[:10], queries, ids, vectors, 5), strict=True)]
    for q in range(10):
        scores = vectors @ queries[q]
        scores[q] = -np.inf
        best = np.lexsort((ids, -scores))[:5]
        assert got[1][got[0] == q].tolist() == best.tolist()


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert nearest(table, table).collect() == []
