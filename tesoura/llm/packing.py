"""Pack tokenized documents into sequences of a fixed length with little padding.

Shortest-pack-first over the length histogram: lengths are placed from the
longest to the shortest, each into the packs with the most room, many packs at
a time.  What is worked out is how many packs have which pattern of lengths;
its size depends on the sequence length alone.  Documents then find their
place by their rank among the pieces of equal length.

Documents that come in an order keep it stretch by stretch: each stretch of
neighbouring documents is packed on its own, and its sequences follow those of
the stretch before it.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoura.llm.ranks import shuffled_rank
from tesoura.llm.tasks import map_batches, remembered
from tesoura.sources.storage import checkpointed as materialize
from tesoura.sources.tables import read_table

REMEMBERED = 800_000
PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, stretch string"


@remembered
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def _encoded(tokenizer, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Words with their token ids.

    One call encodes all words, with a bar of its own between them to tell
    where each ends; words that hold a bar are encoded one by one.
    """

    def ids(texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    barred = [w for w in words if b"|" in w]
    yield from zip(barred, (x.tobytes() for x in ids(barred)), strict=True)
    plain = [w for w in words if b"|" not in w]
    bar, joined = ids([b"|", b" | ".join([*plain, b""])])
    data, start = joined.tobytes(), 0
    for word, end in zip(plain, (4 * np.flatnonzero(joined == bar[0])).tolist(), strict=True):
        yield word, data[start:end]
        start = end + 4


def token_bytes(path: str, texts: list[str | None]) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit integers.

    The tokenizer never joins characters across white space, so words are
    encoded once and remembered.
    """
    tokenizer, known = _tokenizer(path)
    step = 256
    for i in range(0, len(texts), step):
        split = [(t or "").encode().split() for t in texts[i : i + step]]
        if len(known) > REMEMBERED:
            known.clear()
        known.update(_encoded(tokenizer, list(set().union(*split).difference(known))))
        for words in split:
            yield b"".join(map(known.__getitem__, words))


def _cut(path: str, size: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, row = [], []
            for i, (doc, ids) in enumerate(zip(batch.column(0).to_pylist(), token_bytes(path, batch.column(1).to_pylist()), strict=True)):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    part = ids[at : at + 4 * size]
                    row.append(i)
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else []
            if columns:
                stretch = batch.column(2).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*columns, stretch], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "stretch"])

    return run


def pack_patterns(histogram: Mapping[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many packs hold which lengths, from the number of pieces of each length."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    widest = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while widest and not room[widest]:
                widest -= 1
            if widest < length:
                # No open pack has room: new packs take as many of this length as fit.
                each = min(size // length, left)
                count = left // each
                room[size - each * length].append((count, (length,) * each))
                left -= count * each
                widest = max(widest, size - each * length)
                continue
            count, pattern = room[widest].pop()
            used = min(count, left)
            if count > used:
                room[widest].append((count - used, pattern))
            room[widest - length].append((used, (*pattern, length)))
            left -= used
    return [p for packs in room.values() for p in packs]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first rank, end rank, sequence of the first, offset)``."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return rows


def _pack_stretch(size: int):
    """Place the pieces of one stretch in sequences 0, 1, 2, ... of its own."""

    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(c, "ascending") for c in ("length", "doc_id", "start")])
        lengths, begins, counts = np.unique(pieces.column("length").to_numpy(), return_index=True, return_counts=True)
        begin = dict(zip(lengths.tolist(), begins.tolist(), strict=True))
        sequence, offset = np.zeros((2, pieces.num_rows), np.int64)
        for length, lo, hi, first, at in slots(pack_patterns(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), size)):
            rows = slice(begin[length] + lo, begin[length] + hi)
            sequence[rows] = np.arange(first, first + hi - lo)
            offset[rows] = at
        return pieces.append_column("sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def _pack_in_order(pieces: DataFrame, size: int) -> DataFrame:
    """Pieces packed stretch by stretch, with the sequences of all stretches numbered in their order."""
    packed = materialize(pieces.groupBy("stretch").applyInArrow(_pack_stretch(size), f"{PIECES}, sequence long, offset long"))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("sequences"))
    firsts = sizes.select("stretch", F.coalesce(F.sum("sequences").over(before), F.lit(0)).alias("first"))
    return packed.join(F.broadcast(firsts), "stretch").select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset",
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    stretch: Column | None = None,
) -> DataFrame:
    """Pieces of documents and their place in sequences of at most ``size`` tokens.

    Each document is tokenized, closed with ``end_id`` and cut into whole
    sequences and a rest.  Returns ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.  A null or empty text is the closing id
    alone.  Repeated rows and rows without an id are packed like any other.
    Other columns are ignored.

    ``stretch``, a text that sorts as the documents do, keeps their order:
    sequences hold documents of one stretch, and those of earlier ones come
    first.  Some thousand documents per stretch leave little padding.
    """
    named = F.lit("") if stretch is None else F.coalesce(stretch, F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), named.alias("stretch"))
    pieces = map_batches(texts, _cut(tokenizer_path, size, end_id), PIECES)
    if stretch is not None:
        return _pack_in_order(pieces, size)
    pieces = materialize(pieces.drop("stretch"))
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        slots(pack_patterns(histogram, size)), "at_length int, lo long, hi long, first long, offset long"
    )
    ranked = shuffled_rank(pieces, "length", ["doc_id", "start"], "rank")
    return ranked.join(
        F.broadcast(places), (F.col("length") == F.col("at_length")) & (F.col("rank") >= F.col("lo")) & (F.col("rank") < F.col("hi"))
    ).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("first") + F.col("rank") - F.col("lo")).alias("sequence_id"), "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` in sequences of up to 2,048 tokens of the word vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
