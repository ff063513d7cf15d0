"""Small made-up texts for the tests: random words, copies, edits, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    """``n`` made-up words."""
    return [f"w{rng.randrange(vocabulary)}{'é' * (rng.random() < 0.1)}" for _ in range(n)]


def made_documents(seed: int = 7, n: int = 120) -> list[tuple]:
    """Rows of a documents table with copies, near copies, shared passages, periodic and odd texts."""
    rng = random.Random(seed)
    passages = [" ".join(words(rng, k)) for k in (49, 50, 51, 70, 160)]
    texts: list[str | None] = []
    for i in range(n):
        own = words(rng, rng.choice([3, 20, 60, 150, 300]))
        if i % 4 == 1:
            own[len(own) // 2 : len(own) // 2] = rng.choice(passages).split(" ")
        text = rng.choice([" ", "  ", "\n"]).join(own)
        if i % 7 == 3 and texts[-1]:
            text = texts[-1]
        if i % 7 == 5 and texts[-1]:
            edited = texts[-1].split(" ")
            edited[len(edited) // 2] = "Edited"
            text = " ".join(edited)
        texts.append(text)
    texts[:8] = [None, "", " \t\n", "a", "word " * 400, "ab" * 900, "Ünï   x y " * 60, "ab" * 700 + "z"]
    texts += ["word " * 300, "x " * 49, "x " * 50, "x " * 120, passages[-1], passages[-1].upper()]
    return [(i * 3, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
