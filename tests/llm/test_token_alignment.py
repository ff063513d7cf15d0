"""Token alignment against a direct computation that tokenizes whole texts and lists every link."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tests.llm.made_texts import SCHEMA, made_documents
from tesoura.llm import token_alignment
from tesoura.llm.token_alignment import align_tokens, stretches

FOLDER = os.environ["TOKENIZER_DIR"]
#: The same vocabulary as ranks and as a tokenizer of its own.
PATHS = (os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))


def _ends(lengths: list[int]) -> list[int]:
    return list(accumulate(lengths))


def _expected(rows: list[tuple]) -> list[tuple]:
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    assert first.decoder.__class__ is ByteLevel
    found, counts = [], Counter()
    for doc, text, *_ in rows:
        links, groups = [], []
        if text and "▁" not in text:
            # Every character of a byte-level token stands for one byte.
            a = first.encode(f" {text}", add_special_tokens=False)
            b = second.encode(text)
            pieces = [second.id_to_piece(i) for i in b]
            a_ends = _ends([len(t) for t in a.tokens])
            b_ends = _ends([1 if second.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b, pieces, strict=True)])
            assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
            a_spans, b_spans = ([*zip(ids, [0, *ends], ends)] for ids, ends in ((a.ids, a_ends), (b, b_ends)))
            links = [(x, y) for x, a_start, a_end in a_spans for y, b_start, b_end in b_spans if max(a_start, b_start) < min(a_end, b_end)]
            before = 0
            for end in sorted({*a_ends} & {*b_ends}):
                inside = [",".join(str(x) for x, e in zip(ids, ends, strict=True) if before < e <= end) for ids, ends in ((a.ids, a_ends), (b, b_ends))]
                groups.append("|".join(inside))
                before = end
            sizes = (len(a.ids), len(b), len(groups))
        else:
            sizes = (0, 0, 0)
        counts.update(set(links))
        found.append((doc, sizes, links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return sorted(
        ((doc or 0, *sizes, len(links), sum(counts[k] == highest[k[0]] for k in links), sum(counts[k] for k in links), digest) for doc, sizes, links, digest in found)
    )


ROWS = [r for r in made_documents(seed=3, n=70) if len(r[1] or "") < 900] + [
    (None, "No id here, and two  spaces\n\nthen lines \t end ", "en", "s", 0),
    (8001, "<|endoftext|> <s> <0x41> don't it's  ①②ﬁ 漢字かな交じり文 🙂🙂 é", "en", "s", 0),
    (8002, "an underscore ▁ that is no space", "en", "s", 0),
    (8003, "  led by spaces", "en", "s", 0),
    (8003, "  led by spaces", "en", "s", 0),
    (8004, " ", "en", "s", 0),
    (8005, "a\x1cb \x1c c\x85 d", "en", "s", 0),
]


def test_against_whole_texts(spark):
    got = align_tokens(spark.createDataFrame(ROWS, SCHEMA).repartition(4), *PATHS).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in got) == _expected(ROWS)


def test_many_small_runs():
    """The heap merge adds up numbers of pairs however they are dealt over runs."""
    import numpy as np

    rng = np.random.default_rng(2)
    runs, total = [], Counter()
    for _ in range(40):
        pairs = np.unique(rng.integers(0, 500, 60))
        numbers = rng.integers(1, 9, len(pairs))
        runs.append((pairs, numbers))
        total.update(dict(zip(pairs.tolist(), numbers.tolist(), strict=True)))
    pairs, numbers = token_alignment.merge_counts(runs)
    assert list(zip(pairs.tolist(), numbers.tolist(), strict=True)) == sorted(total.items())


def test_stretches_keep_the_text():
    for text in ("a b", "a  b c", " a b ", "\n a b\n c", "a", " ", "x  y z"):
        assert " ".join(stretches(text, 2)) == text


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", None), (None, "word", 3), (4, "word " * 900_000, 0)], "doc_id long, text string, row int")
    got = {r.doc_id: tuple(r)[1:-1] for r in align_tokens(docs, *PATHS).collect()}
    assert got[1] == got[2] == (0, 0, 0, 0, 0, 0)
    assert got[None] == (1, 1, 1, 1, 1, 2)
    assert got[4][:2] == (900_001, 900_001)
    assert align_tokens(docs.limit(0), *PATHS).count() == 0
