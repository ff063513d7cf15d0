"""Exact duplicates against a brute-force grouping, with one text on a third of all rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb

from tests.llm.made_texts import SCHEMA, made_documents
from tesoura.llm.exact_dedup import EXACT_COPIES_SQL, copies, exact_copies, without_copies


def test_against_brute_force(spark):
    rows = made_documents(seed=11)
    rows += [(5000 + i, "the same text everywhere", "en", "s0", 0) for i in range(70)]
    rows += [(9000, "Long é " * 200_000, "en", "s0", 0), (9001, "Long é " * 200_000, "en", "s0", 0), (9002, "Long e " * 200_000, "en", "s0", 0)]
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {tuple(r) for r in copies(docs).collect()}
    assert got == {
        (doc, max(ids), len(ids), doc == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc in ids
    }
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "", "y"), (3, "a", None), (3, "a", "z"), (None, "a", "z"), (None, "b", None), (None, "b", None), (7, "A", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = copies(docs)
    assert got.filter("kept").count() == 4
    assert sorted(r.group_size for r in got.collect()) == [1, 2, 2, 2, 2, 3, 3, 3]
    assert {r.keep_id for r in got.filter("group_size = 3").collect()} == {3}
    left = without_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "b"), (1, None), (3, "a"), (7, "A")]
    assert copies(docs.limit(0)).count() == without_copies(docs.limit(0)).count() == 0


def test_given_tables(spark, small_tables):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_tables}/documents.parquet')")
        expected = db.sql(EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies(spark, small_tables).collect())) == sorted(expected)
