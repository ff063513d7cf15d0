"""Fingerprints: likeness against exact similarity, edited texts, order and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.made_texts import SCHEMA, made_documents, words
from tesoura.llm.fingerprints import edit_fingerprints, fingerprints, likeness, text_signatures


def weighted(text: str) -> Counter:
    found = text.split()
    return Counter(tuple(found[max(0, i - 4) : i + 1]) for i in range(len(found)))


def test_likeness_follows_generalised_jaccard():
    rng = random.Random(2)
    errors = []
    for n in (4, 30, 400):
        for share in (0.0, 0.3, 0.7, 0.95, 1.0):
            for _ in range(10):
                a = words(rng, n, 50) + ["again"] * (n // 3)
                b = a[: int(len(a) * share)] + words(rng, n - int(n * share), 50)
                x, y = weighted(" ".join(a)), weighted(" ".join(b))
                exact = sum((x & y).values()) / sum((x | y).values())
                prints = text_signatures(pa.array([" ".join(a), " ".join(b)]))
                errors.append(float(likeness(prints[0], prints[1])) - exact)
    assert abs(sum(errors) / len(errors)) < 0.01
    assert max(map(abs, errors)) < 0.25


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_edited_texts(spark, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = made_documents(seed=9)
    got = {r.doc_id: r for r in edit_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    ids = sorted(texts)
    prints = {}
    for doc, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, half = texts[doc], len(texts[doc]) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        assert got[doc].n_chars == len(text)
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), doc
        assert prints.setdefault(text, got[doc].fingerprint) == got[doc].fingerprint
        if text == texts[after]:
            assert got[doc].near_next == 1


def test_odd_rows(spark):
    rows = [(None, "a b", 1), (5, "x y", 1), (5, "x y", 1), (5, None, None), (5, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    assert sorted(r.n_chars for r in edit_fingerprints(docs).collect()) == [0, 1, 3, 3, 3]
    assert len({r.fingerprint for r in fingerprints(docs).collect()}) == 4
    empty = docs.limit(0)
    assert edit_fingerprints(empty).count() == fingerprints(empty).count() == 0
