"""Packing: an exact round trip of all token ids, and how full the sequences are."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.made_texts import SCHEMA, made_documents
from tesoura.llm.packing import pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    rows = made_documents(seed=4) + [(9001, "long word é " * 3000, "en", "s0", 0), (9002, "Don't <|endoftext|> x y z é Ⅷ!!", "en", "s0", 0)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), PATH, size=512).collect()
    tokenizer = Tokenizer.from_file(PATH)
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    spans, sequences = {}, {}
    for r in got:
        assert r.doc_tokens == len(ids[r.doc_id]), r
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        spans.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert spans.keys() == ids.keys()
    for parts, whole in ((spans, {k: len(v) for k, v in ids.items()}), (sequences, None)):
        for key, found in parts.items():
            at = 0
            for start, length in sorted(found):
                assert start == at and length > 0
                at += length
            assert at == whole[key] if whole else at <= 512
    total = sum(map(len, ids.values()))
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= -(-total // 512) + 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (5, "x y", 1), (5, "x y", None), (6, None, 2)], "doc_id long, text string, length int")
    assert sorted(r.length for r in pack_documents(docs, PATH).collect()) == [1, 3, 3, 3]
    assert pack_documents(docs.limit(0), PATH).count() == 0
