"""Align the tokens of two tokenizers over a corpus and weigh each aligned pair by how many documents hold it.

Counting pairs means grouping far more records (pair, document) than there are
tokens to keep in memory, so they are counted the way external sorting counts:

1. A task that tokenizes keeps records until its buffer is full, sorts them by
   first token, second token and document, and splits them by the first token
   into a few radix buckets.  Each part is a *run*, compressed with Zstandard.
2. Runs carry their pairs with numbers of documents apart from the documents
   themselves.  A k-way heap merge adds these numbers up: per bucket and share
   of the runs first, then per bucket.
3. A merged bucket is in the order of its first tokens, so one pass over it also
   gives the highest count of each first token.
4. The runs stream past the counts of their bucket, and what each document gains
   goes back to it.

A first token that is in every document fills one bucket, but its runs are
dealt out over shares, and its counts travel once per run, not per document.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.tasks import map_batches, remembered
from tesoura.sources.storage import checkpointed as materialize
from tesoura.sources.tables import read_table

#: Links held by a task before they are sorted into runs, and characters of a long text that are looked at together.
FLUSH, STRETCH = 2_000_000, 500_000
#: What the byte-level vocabulary takes for words, and where no token of either vocabulary reaches across.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
GAP = re.compile(r"(?<=\S) (?=\S)")
BUCKETS = 8
#: Shares of the runs that are merged apart from each other before the last merge.
SHARES = 32
#: Runs that one task reads beside the counts of their bucket.
RUNS_PER_SHARE = 64
#: Entries merged at once.
MERGED = 500_000
#: A record is a pair (21 bits per token) and a document's place among those of its run.
TOKEN_BITS, PLACE_BITS = 21, 22

DOCUMENTS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUNS = "bucket int, base long, pairs binary, places binary"
FIELDS = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "bucket", "base", "pairs", "places"]
TYPES = [*[pa.int64()] * 6, pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]


def _pack(*arrays: np.ndarray) -> bytes:
    """Equally long or different integer arrays as one compressed value."""
    head = np.array([len(arrays), *map(len, arrays)], np.int64)
    data = b"".join([head.tobytes(), *(np.asarray(a, np.int64).tobytes() for a in arrays)])
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(value: bytes) -> list[np.ndarray]:
    data = np.frombuffer(pa.decompress(value[8:], int.from_bytes(value[:8], "little"), codec="zstd"), np.int64)
    n = int(data[0])
    ends = n + 1 + np.cumsum(data[1 : n + 1])
    return [data[end - size : end] for end, size in zip(ends.tolist(), data[1 : n + 1].tolist(), strict=True)]


class Vocabularies:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, ranks_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=pieces_path)
        first = dict(zip(ranks.values(), ranks, strict=True))
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        second = {i: bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}
        self.spelling = [second[i] for i in range(len(second))]
        self.sizes = [np.array([len(side.get(i, b"")) for i in range(max(side) + 1)]) for side in (first, second)]
        # Ids as text with the mark that follows, padded with zero bytes.
        numbers = np.array([b"%d%c" % (i, mark) for i in range(max(map(len, self.sizes))) for mark in b",|;"])
        self.numbers = numbers.view(np.uint8).reshape(len(numbers), -1)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and ``text`` on both sides; None if the second side's do not spell it (byte-level ones always do)."""
        pieces = self.second.encode(text, num_threads=1)
        if b"".join(map(self.spelling.__getitem__, pieces)) != f" {text}".encode():
            return None
        return np.array(self.first.encode_ordinary(f" {text}")), np.array(pieces)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int, bytes]:
        """Linked pairs, the number of groups, and the groups as text."""
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        twice = ends[1:] == ends[:-1]
        # Between two neighbouring ends, of either side, lies exactly one pair of tokens.
        common, ends = ends[1:][twice], ends[np.append(True, ~twice)]
        links = (a[np.searchsorted(a_ends, ends)] << TOKEN_BITS) | b[np.searchsorted(b_ends, ends)]
        side = np.concatenate((2 * np.searchsorted(common, a_ends), 2 * np.searchsorted(common, b_ends) + 1))
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate((a, b))[order]
        # A comma before a token of the same side, a bar before the other side, a semicolon before the next group.
        mark = np.append(np.where(side[1:] == side[:-1], 0, 1 + (side[:-1] & 1)), 2)
        text = self.numbers[3 * ids + mark].ravel()
        return links, len(common), text[text != 0].tobytes()


@remembered
def _vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    return Vocabularies(ranks_path, pieces_path)


def stretches(text: str, most: int = STRETCH) -> Iterator[str]:
    """A long text in stretches, cut at single spaces between words, which no token of either side reaches across."""
    at = 0
    while len(text) - at > 2 * most:
        gap = GAP.search(text, at + most)
        if not gap:
            break
        yield text[at : gap.start()]
        at = gap.end()
    yield text[at:]


def _runs(codes: np.ndarray, times: np.ndarray, base: int) -> Iterator[tuple]:
    """Sorted records as one run per bucket that has any: pairs with numbers of documents, then places with repeats."""
    bucket = (codes >> (PLACE_BITS + TOKEN_BITS)) % BUCKETS
    for k in np.unique(bucket).tolist():
        own = codes[bucket == k]
        pair, place = own >> PLACE_BITS, own & ((1 << PLACE_BITS) - 1)
        edge = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        yield k, base, _pack(pair[edge], np.diff(np.append(edge, len(pair)))), _pack(place, times[bucket == k])


def _tokenize(ranks_path: str, pieces_path: str):
    """Rows for documents and, in the same columns, for the runs of a task."""

    def squeeze(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(codes)
        codes, times = codes[order], times[order]
        edge = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        return codes[edge], np.add.reduceat(times, edge)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], names=FIELDS)

    def flush(parts, base: int) -> Iterator[pa.RecordBatch]:
        if parts:
            yield table([(*[None] * 7, *run) for run in _runs(*squeeze(parts), base)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _vocabularies(ranks_path, pieces_path)
        parts, held, base = [], 0, 0
        for batch in batches:
            documents = []
            for row, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                if held >= FLUSH or row - base >= 1 << PLACE_BITS:
                    yield from flush(parts, base)
                    parts, held = [], 0
                if not parts:
                    base = row
                sizes, sha, own = np.zeros(4, np.int64), hashlib.sha256(), []
                for stretch in stretches(text.as_py() or ""):
                    tokens = both.tokens(stretch) if stretch else None
                    if tokens is None:
                        own = []
                        break
                    links, n_groups, groups = both.align(*tokens)
                    sizes += (len(tokens[0]), len(tokens[1]), n_groups, len(links))
                    if own:
                        sha.update(b";")
                    sha.update(memoryview(groups)[:-1])
                    own.append(((links << PLACE_BITS) | (row - base), np.ones(len(links), np.int64)))
                    if len(own) > 8:
                        own = [squeeze(own)]
                parts += own
                held += sum(len(codes) for codes, _ in own)
                found = (*sizes.tolist(), sha.hexdigest()) if own else (0, 0, 0, 0, "")
                documents.append((row, doc, *found, *[None] * 4))
            if documents:
                yield table(documents)
        yield from flush(parts, base)

    return run


def merge_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs with their numbers summed, by a heap over the heads of all runs."""
    if len(runs) == 1:
        return runs[0]
    heads = heapq.merge(*(zip(pairs.tolist(), counts.tolist(), strict=True) for pairs, counts in runs), key=itemgetter(0))
    merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(heads, key=itemgetter(0))]
    return tuple(np.array(merged, np.int64).reshape(-1, 2).T.copy())


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run per bucket of a partition; runs are merged whenever enough of them are held."""
    waiting: dict[int, list] = {}
    held: dict[int, int] = {}
    limit: dict[int, int] = {}
    for batch in batches:
        for bucket, pairs in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            run = _unpack(pairs.as_py())
            waiting.setdefault(bucket, []).append((run[0], run[1]))
            held[bucket] = held.get(bucket, 0) + len(run[0])
            if held[bucket] > limit.get(bucket, MERGED):
                waiting[bucket] = [merge_counts(waiting[bucket])]
                held[bucket] = len(waiting[bucket][0][0])
                limit[bucket] = max(MERGED, 2 * held[bucket])
    for bucket, runs in waiting.items():
        yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([_pack(*merge_counts(runs))], pa.binary())], names=["bucket", "pairs"])


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each document gains from a run: links to its first tokens' best partners, and the sum of their counts.

    The counts of a bucket come before its runs.
    """
    for batch in batches:
        for base, pairs, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            if not places.is_valid:
                known, counts = _unpack(pairs.as_py())
                first = known >> TOKEN_BITS
                edge = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                best = counts == np.repeat(np.maximum.reduceat(counts, edge), np.diff(np.append(edge, len(first))))
                continue
            pair, documents = _unpack(pairs.as_py())
            place, times = _unpack(places.as_py())
            at = np.repeat(np.searchsorted(known, pair), documents)
            order = np.argsort(place, kind="stable")
            place, times, at = place[order], times[order], at[order]
            edge = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            sums = [np.add.reduceat(x, edge) for x in (times * best[at], times * counts[at])]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (place[edge] + base, *sums)], names=["row", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary and a piece vocabulary line up in each document.

    The first is a file of token ranks, the second a sentence-piece model.  Both tokenize a space and the text.  Where tokens of both end at the same
    byte, a group ends; tokens whose bytes overlap are linked.  A pair's count
    is the number of documents that hold it linked.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their first token, ties
    included), ``count_sum`` (over all links) and ``groups_sha256`` of the
    groups as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that the pieces do not
    spell, has no tokens: zeros and an empty digest.  A repeated row is a
    document of its own.  Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    tokenized = materialize(map_batches(texts, _tokenize(ranks_path, pieces_path), f"{DOCUMENTS}, {RUNS}"))
    runs = tokenized.filter("bucket is not null").select("bucket", "base", "pairs", "places", F.xxhash64("base").alias("hash"))
    shared = runs.select("bucket", F.pmod("hash", F.lit(SHARES)).alias("share"), "pairs").repartition("bucket", "share").select("bucket", "pairs")
    merged = map_batches(shared, _merge_buckets, "bucket int, pairs binary").repartition("bucket")
    counts = materialize(map_batches(merged, _merge_buckets, "bucket int, pairs binary"))
    shares = 1 + runs.count() // (BUCKETS * RUNS_PER_SHARE)
    share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    columns = ("bucket", "share", "base", "pairs", "places")
    beside = counts.select("bucket", share.alias("share"), F.lit(None).cast("long").alias("base"), "pairs", F.lit(None).cast("binary").alias("places"))
    streams = beside.unionByName(runs.withColumn("share", F.pmod("hash", F.lit(shares)).cast("int")).select(*columns))
    # Nulls sort first: each share begins with its counts.
    in_order = streams.repartition("bucket", "share").sortWithinPartitions("bucket", "share", "base").select("base", "pairs", "places")
    gained = map_batches(in_order, _give_back, "row long, n_best long, count_sum long")
    gains = gained.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    documents = tokenized.filter("bucket is null").select(*FIELDS[:7])
    zero = F.lit(0).cast("long")
    return documents.join(gains, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` in the 50k byte-level and the 32k piece vocabulary of the folder in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
