"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tesoura.llm.spelling_variants import variants, word_counts


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[x], x) for x in counts if _one_edit(word, x))
        good = near and -near[0][0] >= 5 * n
        forms[word] = near[0][1] if good else None
        rows[word] = (n, len(near), -near[0][0] if good else None)
    out = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, *rows[word]))
    return out


def test_words_against_brute_force(spark):
    rng = random.Random(5)
    words = {"aaaaaa": 900, "aaaaaaa": 100, "aaaaaaaa": 7, "aabaaaa": 12, "ééééééé": 8, "éééééé": 80}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randrange(6, 9)))
        for _ in range(6):
            words[word] = rng.choice([5, 6, 30, 150, 151, 800, 4000])
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abcé") + word[at:], word[:at] + rng.choice("abcé") + word[at + 1 :]])
    got = variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3))
    assert {tuple(r) for r in got.collect()} == _expected(words)


def test_counts_of_whole_texts(spark):
    rng = random.Random(6)
    vocabulary = ["Wörterbuch", "LETTERS", "straße", "x÷yzabc", "plain", "hyphen-ated", "naïveté", "İstanbul", "ÀÉÎÕÜÝ"]
    rows = [(i, rng.choice([" ", "\n", "_"]).join(rng.choices(vocabulary, k=rng.choice([3, 40, 400])))) for i in range(60)]
    rows += [(None, "LETTERS letters"), (70, None), (71, ""), (71, "letters " * 500_000), (72, "é" * 3_000_000)]
    expected: Counter = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run) if len(run) < 1000 else run
            drawn = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if drawn % 7 == 0:
                word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
            expected[word] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.word: r.n for r in word_counts(docs, drop_every=7).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}


def test_nothing(spark):
    docs = spark.createDataFrame([(1, None, 2), (2, "few words", None)], "doc_id long, text string, n int")
    assert variants(word_counts(docs)).count() == variants(word_counts(docs.limit(0))).count() == 0
