"""Removal of repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_texts import SCHEMA, made_documents, words
from tesoura.llm import repeats
from tesoura.llm.arrays import Rolling, byte_codes
from tesoura.llm.radix_dedup import remove_repeated_bytes, without_repeats
from tesoura.llm.subtree_dedup import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered_by_earlier(units: dict[int, list], window: int, within: bool) -> dict[int, list[bool]]:
    """Which units lie in a window that also starts earlier, by a dictionary of all windows."""
    first, marks = {}, {}
    for doc in sorted(units):
        mark, found = [False] * len(units[doc]), []
        for i in range(len(units[doc]) - window + 1):
            key = tuple(units[doc][i : i + window])
            if key in first and (within or first[key] < doc):
                mark[i : i + window] = [True] * window
            elif key not in first:
                found.append(key)
                if within:
                    first[key] = doc
        first |= {k: doc for k in found}
        marks[doc] = mark
    return marks


@pytest.fixture(params=["usual", "crowded"])
def crowd(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(repeats, "CROWD", 1)


def test_words(spark, crowd):
    rows = made_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    marks = covered_by_earlier(words, 50, within=False)
    got = {r.doc_id: r for r in remove_repeated_words(docs, digest=True).collect()}
    assert len(got) == len(rows)
    for doc, found in words.items():
        left = " ".join(w for w, gone in zip(found, marks[doc], strict=True) if not gone)
        assert (got[doc].n_words, got[doc].n_removed) == (len(found), sum(marks[doc]))
        assert got[doc].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert sum(map(sum, marks.values())) > 1000


def test_bytes(spark, crowd):
    rows = made_documents(seed=8)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    data = {r[0]: list((r[1] or "").encode()) for r in rows}
    marks = covered_by_earlier(data, 100, within=True)
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, digest=True).collect()}
    assert len(got) == len(rows)
    for doc, found in data.items():
        left = bytes(b for b, gone in zip(found, marks[doc], strict=True) if not gone)
        spans = sum(a and not b for a, b in zip(marks[doc], [False, *marks[doc]], strict=False))
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans) == (len(found), sum(marks[doc]), spans), doc
        assert got[doc].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_shifted_periods(spark, crowd):
    """Texts whose rarest stretch occurs several times in one window."""
    period = [f"p{i}" for i in range(13)]
    texts = [" ".join((period * 20)[i : i + 60 + 7 * i] + [f"end{i}"] * (i % 3)) for i in range(16)]
    texts += [" ".join(made) for made in ([*period, "x", *period, *period, "y", *period * 3], [*period * 2, "y", *period * 3, "z"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    marks = covered_by_earlier({i: t.split() for i, t in enumerate(texts)}, 50, within=False)
    assert {r.doc_id: r.n_removed for r in remove_repeated_words(docs).collect()} == {i: sum(m) for i, m in marks.items()}
    marks = covered_by_earlier({i: list(t.encode()) for i, t in enumerate(texts)}, 100, within=True)
    assert {r.doc_id: r.n_removed for r in remove_repeated_bytes(docs).collect()} == {i: sum(m) for i, m in marks.items()}


def test_rows_keep_their_columns(spark):
    shared = "é" * 120
    rows = [(1, f"one {shared} a", 5, None), (2, f"x{shared} b", None, 2.5), (3, None, 1, 1.0), (None, "", 1, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc int, row double")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert {k: (v.doc, v.row) for k, v in got.items()} == {r[0]: r[2:] for r in rows}
    assert got[1].text.startswith("one é") and got[1].text.endswith(" a") and len(got[1].text) < 80
    assert len(got[2].text) < 10 and got[2].text.startswith("x") and got[2].text.endswith("b")
    assert got[3].text is None and got[None].text == ""


@pytest.mark.parametrize("sent", [repeats.SENT_NUMBERS, 0])
def test_rows_that_share_an_id(spark, crowd, monkeypatch, sent):
    """Made-up texts: a repeated row keeps its text, and different texts under one id or without one keep what is theirs."""
    monkeypatch.setattr(repeats, "SENT_NUMBERS", sent)
    rng = random.Random(4)
    shared, *own = (" ".join(words(rng, n, 10**6)) for n in (80, 60, 90, 70, 120, 200))
    rows = [(1, own[0]), (1, own[0]), (1, own[0]), (2, f"{own[1]} {shared}"), (2, own[2]),
            (None, f"{own[3]} {shared}"), (None, own[4]), (None, own[4]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    wanted = sorted((i or 0, own[3] if t and t.startswith(own[3]) else t or "") for i, t in rows)
    assert sorted((r.doc_id or 0, r.kept_text) for r in remove_repeated_words(docs).collect()) == wanted
    assert sorted((r.doc_id or 0, (r.text or "").strip()) for r in without_repeats(docs).collect()) == wanted
    assert {r.n_removed for r in remove_repeated_bytes(docs).collect()} == {0, len(f" {shared}".encode())}


def test_repeated_row(spark, crowd):
    text = " ".join(words(random.Random(6), 300, 10**6))
    docs = spark.createDataFrame([(5, text)] * 4 + [(7, text)], "doc_id long, text string").repartition(2)
    assert sorted(map(tuple, without_repeats(docs).collect())) == [(5, text)] * 4 + [(7, "")]


def test_many_surroundings_of_one_stretch(spark):
    """Made-up letters: 200,000 different texts around a stretch that all of their windows are ordered by."""
    rng = np.random.default_rng(2)
    letters = rng.integers(97, 123, 1_000_000, dtype=np.uint8)
    at = int(Rolling(byte_codes(False)[letters]).grams(24).argmin())
    texts = rng.integers(97, 123, (200_000, 100), dtype=np.uint8)
    texts[:, 38:62] = letters[at : at + 24]
    table = pa.table({"doc_id": np.arange(len(texts)), "text": [t.tobytes().decode() for t in texts]})
    got = remove_repeated_bytes(spark.createDataFrame(table).coalesce(1), digest=True)
    assert got.filter("n_removed > 0").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_words(docs).count() == 0
    assert remove_repeated_bytes(docs).count() == 0
    assert without_repeats(docs).columns == docs.columns
