"""The corpus pipeline on small tables: every stage's decisions reach the next one."""

from __future__ import annotations

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    counts = []
    for name, stage in pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert before > counts[0] > counts[1] == counts[2] == counts[3]
    assert docs.select("doc_id").distinct().count() == counts[3]
    mixed = [r.source for r in spark.read.parquet(f"{tmp_path}/source_mix").select("source").take(400)]
    assert len(set(mixed)) >= 10


def test_packing_keeps_the_mixing_order(spark, tmp_path, monkeypatch):
    """Made-up texts: stretches of 100 neighbouring documents lie in sequences one after another."""
    monkeypatch.setattr(pipeline, "STRETCH", 100)
    docs = spark.range(1000).selectExpr("999 - id as doc_id", "repeat('some words ', cast(id % 90 as int)) as text", "id as place")
    docs.orderBy("place").drop("place").coalesce(1).write.parquet(f"{tmp_path}/docs")
    got = pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert sorted(r.doc_id for r in got) == list(range(1000))
    held = {}
    for r in got:
        held.setdefault(r.sequence_id, set()).add((999 - r.doc_id) // 100)
    assert sorted(held) == list(range(len(held)))
    assert [held[s] for s in sorted(held)] == sorted([{s} for s in range(10) for h in held.values() if h == {s}], key=min)


def test_odd_tables(spark, odd_tables):
    assert pipeline.run(spark, odd_tables).count() > 0
