"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.made_texts import SCHEMA, made_documents, words
from tesoura.llm import parity_join
from tesoura.llm.parity_join import may_link, near_duplicates, one_of_each_group, parity_sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, size, percent):
    sets = {}
    for doc, text, *_ in rows:
        found = WORD.findall(lowered(text or ""))
        sets[doc] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def family(rng, n, length, edits):
    """Made-up near copies of one text, of which many pairs lie just beyond the threshold."""
    base = words(rng, length)
    texts = []
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(length)] = f"e{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_against_all_pairs(spark, size, percent):
    rng = random.Random(size)
    rows = made_documents(seed=size)
    for n, length, edits in ((60, 100, 3), (80, 101, 6), (40, 30, 2), (30, 8, 1), (50, 300, 14)):
        rows += [(1000 * length + 10 * n + i, t, "en", "s0", 0) for i, t in enumerate(family(rng, n, length, edits))]
    assert len({r[0] for r in rows}) == len(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), size=size, percent=percent).collect()}
    wanted = expected(rows, size, percent)
    assert {d: v for d, v in got.items() if wanted[d] != v} == {}
    assert got.keys() == wanted.keys()


def test_link_with_a_document_that_another_one_stands_for(spark):
    """Made-up texts: only the last of many near copies is similar enough to a text of another partition."""
    base = [f"w{i}" for i in range(100)]
    copies = [" ".join([*base[:i], f"own{i}", *base[i + 1 :]]) for i in range(20)]
    rows = list(enumerate([*copies, " ".join(base)]))
    other = [(100, " ".join([*base[:80], *(f"other{i}" for i in range(11)), *base[91:]]))]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([rows, other], 2).flatMap(list), "doc_id long, text string")
    wanted = expected(rows + other, 1, 80)
    assert wanted[100] == (100, 0) and expected(rows[:-1] + other, 1, 80)[100] == (100, 100)
    got = near_duplicates(docs, size=1, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == wanted


def test_sketches_keep_every_link():
    rng = np.random.default_rng(3)
    for n in (1, 5, 33, 400, 3000):
        grams = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
        a, linked, other = grams[:n], grams[n // 9 : n + n // 9], grams[n:]
        assert may_link([parity_sketch(a)], [parity_sketch(linked)], np.array([len(a) + len(linked)]), 80).all()
        assert n < 9 or not may_link([parity_sketch(a)], [parity_sketch(other)], np.array([2 * n]), 80).any()


def test_texts_with_a_common_passage_stay_where_they_are(spark, monkeypatch):
    """Made-up texts that share a passage and nothing else: none of them is moved to be compared."""
    rng, moved, pick = random.Random(8), [], parity_join._pick
    passage = words(rng, 40)
    rows = [(i, " ".join([*passage, *words(rng, 60, 10**6)])) for i in range(200)]

    def watched(rows, ids, *others):
        if "text" in rows.columns:
            moved.append(ids.count())
        return pick(rows, ids, *others)

    monkeypatch.setattr(parity_join, "_pick", watched)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert all(r.component_id == r.doc_id for r in got) and len(got) == 200
    assert moved and not any(moved)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (5, "A  b c", 1), (5, "A  b c", 1), (6, None, 2), (7, "", 2), (8, "a b", 3)], "doc_id long, text string, n int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, 1, 5), (5, 1, 5), (5, 1, 5), (6, 0, 6), (7, 0, 7), (8, 1, 8)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group(spark):
    text = "a b c d e f g h i j k l m n o p"
    rows = [(7, text, 1), (3, text.upper(), 2), (None, text, 3), (9, "other words", 1), (9, "other words", 1), (9, "again", None),
            (None, "no id", 4), (None, "no id either", 5), (11, None, 1), (12, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[1], rows[3], *rows[5:]]))
    assert one_of_each_group(docs.limit(0)).count() == 0
