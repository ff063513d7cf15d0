"""Remove long byte strings that already occurred: suffix ordering by radix passes.

The suffixes of all texts are ordered only through the first ``length`` bytes,
one digit per pass, most significant first:

1. a stretch of 24 bytes that the suffix picks by content (neighbouring
   suffixes share it),
2. the bytes of the whole run of neighbours that share it,
3. for suffixes not settled by then, all ``length`` bytes.

A suffix that is alone in its group after a pass leaves the sort.  Groups that
are still together at full depth are exactly the repeated strings.  See
``repeats`` for how a pass is laid out over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.arrays import byte_codes, flat
from tesoura.llm.repeats import Depth, covered, field, with_repeats
from tesoura.llm.tasks import map_batches
from tesoura.sources.tables import read_table


def bytes_of(column: pa.Array):
    """One code per byte of every row."""
    data, offsets = flat(column)
    return byte_codes(False)[data[offsets[0] : offsets[-1]]], offsets - offsets[0]


def _cut(length: int, digest: bool):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256" if digest else "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = field(batch.column(0), 1).to_pylist()
            for text, starts, stops in zip(texts, *(batch.column(i).to_pylist() for i in (1, 2)), strict=True):
                data, kept, at, spans = (text or "").encode(), [], 0, 0
                for a, b in zip(*(x.tolist() for x in covered(starts, stops, length)), strict=True):
                    kept.append(data[at:a])
                    at, spans = b, spans + 1
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest() if digest else left))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).field(0).cast(pa.int64()), *map(pa.array, zip(*rows, strict=True))], names=names)

    return run


def _depth(length: int) -> Depth:
    return Depth(bytes_of, length, min(24, length), within=True)


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, digest: bool = False
) -> DataFrame:
    """Texts without the bytes covered by a ``length``-byte string that also starts earlier.

    Earlier means a smaller id, or the same document at an earlier byte.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed stretches) and the remaining bytes: ``kept`` (binary, as a cut may
    split a character), or with ``digest`` their SHA-256.  A null text is
    empty.  Rows that repeat an id with the same text get the same result, as
    one document.  Different texts that share an id are documents of their own,
    ordered by a hash; so are those without an id, which come after the others.
    Other columns are ignored.
    """
    last = "kept_sha256 string" if digest else "kept binary"
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, {last}"
    return map_batches(with_repeats(docs, [id_col, text_col], id_col, text_col, _depth(length)), _cut(length, digest), schema)


def _whole_characters(length: int, text_at: int):
    def cut(text: str, starts: list[int], stops: list[int]) -> str:
        data, kept, at = text.encode(), [], 0
        inside = (np.frombuffer(data + b" ", np.uint8) & 0xC0) == 0x80
        for a, b in zip(*(x.tolist() for x in covered(starts, stops, length)), strict=True):
            while inside[a]:
                a += 1
            while inside[b]:
                b -= 1
            kept.append(data[at:a])
            at = max(a, b)
        return b"".join((*kept, data[at:])).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = field(batch.column(0), text_at).to_pylist()
            rows = zip(texts, *(batch.column(i).to_pylist() for i in (1, 2)), strict=True)
            texts = [cut(t, a, b) if t and a else t for t, a, b in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """All rows and columns of ``docs``, with repeated byte strings cut from ``text_col``.

    What repeats is the same as in ``remove_repeated_bytes``; a character that
    a cut would split stays.  A null text stays null.
    """
    found = with_repeats(docs, docs.columns, id_col, text_col, _depth(length))
    row = found.schema["row"].dataType.simpleString()
    cut = map_batches(found, _whole_characters(length, docs.columns.index(text_col)), f"row {row}, text string")
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of ``documents`` that repeat an earlier 100-byte string, removed; one row per document."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents"), digest=True)
