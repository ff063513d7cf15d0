"""Long passages that repeat anywhere in a corpus, found without sorting every suffix of it.

Both exact deduplicators ask the same question about suffixes cut off at a
fixed depth of ``window`` units (words or bytes): which of them also start
earlier?  Shipping every suffix would move many times the corpus.  Three facts
keep the volume near a few percent of it:

* every window contains its rarest-looking stretch of ``gram`` units (the one
  with the smallest hash).  Equal windows contain equal stretches, so this
  stretch can serve as the first thing to order by; neighbouring suffixes
  share it and travel as one *run*.
* a window holds its stretch and ``window - gram`` more units, so two equal
  windows agree on at least half as many directly before or directly after it.
  Runs that share a stretch but neither side have no window in common, and
  those that share one side can have only windows that reach far into it.
* inside a long repeat whole runs are equal, so one comparison settles all of
  a run's suffixes.  Only the runs at the edges of repeats are *open* and have
  their suffixes ordered one by one.

Each map task settles what it can among its own rows and forwards the first
occurrence only.  A passage found in a third of all documents therefore
reaches the next step once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoura.llm.arrays import PIECE, Rolling, merge_spans, mix, row_groups, sliding_min, slices
from tesoura.llm.tasks import map_batches
from tesoura.sources.storage import checkpointed as materialize, checkpointed_counted as materialize_counted

LAST = (1 << 63) - 1
#: Runs, of 56 bytes each, that a task holds before it passes them on.
FLUSH = 250_000
#: Up to so many document numbers are sent to all tasks; more are joined by a shuffle.
SENT_NUMBERS = 500_000
CROWD = 64
#: Side hashes of a run: not told (could equal anything), and cut off by the text's end (equals nothing).
UNKNOWN, NONE = 0, 1
#: Stands in place of a content hash, after all others, for a stretch whose runs were opened.
CROWDED = 0xFFFFFFFFFFFFFFFF
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)

#: ``place`` holds the start in its upper half and the number of suffixes in its lower one.
RUNS = "key long, doc long, content long, place long, sides long"
SPANS = "doc long, start long, stop long, open boolean"


@dataclass(frozen=True)
class Depth:
    """How far suffixes are ordered and what counts as earlier.

    ``codes`` turns a text column into one 64-bit code per unit with row
    boundaries.  With ``within``, a suffix that starts earlier in the same
    document counts too; otherwise only smaller document ids do.
    """

    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    within: bool


def ordering_id(column: str) -> Column:
    """The id documents are ordered by; rows without one come after all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST))


def _pieces(bounds: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int]]:
    """Row groups, with rows above the piece size cut so that every window lies in exactly one piece."""
    for i, j in row_groups(bounds):
        lo, end = int(bounds[i]), int(bounds[j])
        while True:
            hi = min(end, lo + 2 * PIECE + window - 1)
            yield i, j, lo, hi
            if hi == end:
                break
            lo += 2 * PIECE


def runs(codes: np.ndarray, bounds: np.ndarray, depth: Depth) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring suffixes: row, first start, number of suffixes, shared stretch, content, repeats inside, sides.

    A run can repeat itself only if its shared stretch occurs in it twice, as in periodic text.
    """
    for i, j, lo, hi in _pieces(bounds, depth.window):
        if hi - lo < depth.window:
            continue
        rolling = Rolling(codes[lo:hi])
        grams, width = rolling.grams(depth.gram), depth.window - depth.gram + 1
        low = sliding_min(grams, width)
        rows = np.clip(bounds[i : j + 1] - lo, 0, hi - lo)
        start = np.unique(np.concatenate((rows[:-1], np.flatnonzero(low[1:] != low[:-1]) + 1)))
        start = start[start < len(low)]
        row = np.searchsorted(rows, start, "right") - 1
        stop = np.minimum(np.append(start[1:], len(low)), rows[row + 1] - depth.window + 1)
        kept = stop > start
        row, start, stop = row[kept], start[kept], stop[kept]
        content = rolling.stretches(start, stop + depth.window - 1)
        if not len(start):
            continue
        view = np.lib.stride_tricks.sliding_window_view(grams, width)
        left = start + (view[start] == low[start, None]).argmax(1)
        right = stop + width - 2 - (view[stop - 1, ::-1] == low[start, None]).argmax(1)
        twice = right > left
        half = width // 2
        # In the upper 32 bits: how far into the run the shared stretch begins.
        sides = (left - start).astype(np.uint64)
        for at, cut_off in ((left - half, lo > bounds[i]), (left + depth.gram, hi < bounds[j])):
            inside = (at >= rows[row]) & (at + half <= rows[row + 1])
            side = np.full(len(start), NONE, np.uint64)
            side[inside] = (rolling.stretches(at[inside], at[inside] + half) >> np.uint64(48)) | np.uint64(2)
            if cut_off:
                side[~inside] = UNKNOWN
            side[twice] = UNKNOWN
            sides = (sides << np.uint64(16)) | side
        yield row + i, start + (lo - bounds[row + i]), stop - start, low[start], content, twice & depth.within, sides


def _later(key: np.ndarray, sub: np.ndarray, doc: np.ndarray, start: np.ndarray, within: bool):
    """Sort suffixes (or runs) by digits and mark those that repeat an earlier one; returns order, repeats, group heads.

    The same place of the same document, as a repeated row gives it, is no repeat of itself: the order has it once.
    """
    order = np.lexsort((start, doc, sub, key))
    k, s, d, at = key[order], sub[order], doc[order], start[order]
    head = np.ones(len(order), bool)
    head[1:] = (k[1:] != k[:-1]) | (s[1:] != s[:-1])
    once = head.copy()
    once[1:] |= (d[1:] != d[:-1]) | (at[1:] != at[:-1])
    order, head, d = order[once], head[once], d[once]
    if within:
        return order, ~head, head
    first = d[np.flatnonzero(head)][np.cumsum(head) - 1] if len(order) else d
    return order, d > first, head


def _table(schema: list[tuple[str, pa.DataType]], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, (_, t) in zip(columns, schema, strict=True)], names=[n for n, _ in schema]
    )


_RUN_FIELDS = [("key", pa.int64()), ("doc", pa.int64()), ("content", pa.int64()), ("place", pa.int64()), ("sides", pa.int64())]
_SPAN_FIELDS = [("doc", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("open", pa.bool_())]


def _run_rows(key, doc, sub, start, n, sides=None) -> pa.RecordBatch:
    place = (start.astype(np.uint64) << HALF) | (n.astype(np.int64).view(np.uint64) & LOW)
    sides = np.zeros(len(doc), np.int64) if sides is None else sides.view(np.int64)
    return _table(_RUN_FIELDS, key.view(np.int64), doc, sub.astype(np.uint64).view(np.int64), place.view(np.int64), sides)


def _start_and_number(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = place.view(np.uint64)
    return (place >> HALF).astype(np.int64), (place & LOW).astype(np.uint32).view(np.int32).astype(np.int64)


def _settle(parts: list[tuple[np.ndarray, ...]], within: bool) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate one task's runs: repeats become spans, crowded stretches are opened here, the rest is forwarded."""
    doc, start, n, key, sub, twice, sides = (np.concatenate(x) for x in zip(*parts, strict=True))
    order, later, head = _later(key, sub, doc, start, within)
    doc, start, n, key, sub, twice = doc[order], start[order], n[order], key[order], sub[order], twice[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    group = np.cumsum(new) - 1
    crowded = ((np.bincount(group, head & ~later) > CROWD) | (np.bincount(group, twice) > 0))[group]
    # Rows that need no partner travel by their document, so a frequent passage spreads over all tasks.
    if later.any():
        d, s, e = merge_spans(doc[later], start[later], start[later] + n[later])
        yield _run_rows(mix(d.view(np.uint64) ^ s.view(np.uint64)), d, np.zeros(len(d)), s, -(e - s))
    opened = crowded & ~later
    if opened.any():
        d, s = doc[opened], start[opened]
        yield _run_rows(mix(d.view(np.uint64) ^ s.view(np.uint64)), d, np.full(len(d), CROWDED), s, -n[opened])
        lead = opened & new
        yield _run_rows(key[lead], doc[lead], np.full(lead.sum(), CROWDED), start[lead], n[lead])
    left = ~later & ~crowded
    yield _run_rows(key[left], doc[left], sub[left], start[left], n[left], sides[order][left])


def _first_pass(depth: Depth):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches, lambda b: b.column(1)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            codes, bounds = depth.codes(batch.column(1))
            for row, start, n, key, content, twice, sides in runs(codes, bounds, depth):
                parts.append((ids[row], start, n, key, np.minimum(content, np.uint64(CROWDED - 1)), twice, sides))
                held += len(row)
                if held >= FLUSH:
                    yield from _settle(parts, depth.within)
                    parts, held = [], 0
        if held:
            yield from _settle(parts, depth.within)

    return run


def _gather(batches: Iterator[pa.RecordBatch], width: int) -> list[np.ndarray]:
    parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * width


def _in_common(key: np.ndarray, start: np.ndarray, stop: np.ndarray, sides: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each run that can have windows in common with other runs of its stretch; empty where there is none."""
    shared = []
    anything = np.zeros(len(key), bool)
    for shift in (16, 0):
        side = (sides >> np.uint64(shift)) & np.uint64(0xFFFF)
        anything |= np.isin(key, key[side == UNKNOWN])
        both = mix(key.view(np.uint64) ^ mix(side))
        order = np.argsort(both)
        same = np.append(False, both[order][1:] == both[order][:-1])[: len(key)]
        same[:-1] |= same[1:].copy()
        found = np.zeros(len(key), bool)
        found[order] = same
        shared.append(found & (side != NONE))
    before, after = shared
    stretch, half = start + (sides >> HALF).astype(np.int64), width // 2
    start = np.where(anything | before, start, np.maximum(start, stretch - half + 1))
    stop = np.where(anything | after, stop, np.minimum(stop, stretch - (width - half) + 1))
    return start, np.where(anything | before | after, stop, start)


def _second_pass(depth: Depth):
    """Order the runs of a partition by shared stretch, then content: spans for repeats, open runs where contents differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, content, place, sides = _gather(batches, 5)
        sub, sides = content.view(np.uint64), sides.view(np.uint64)
        start, n = _start_and_number(place)
        settled = (n < 0) & (sub != CROWDED)
        opened = (n < 0) & (sub == CROWDED)
        spans = [(doc[settled], start[settled], start[settled] - n[settled])]
        opens = [(doc[opened], start[opened], start[opened] - n[opened])]
        rest = n > 0
        key, sub, doc, start, n, sides = key[rest], sub[rest], doc[rest], start[rest], n[rest], sides[rest]
        order, later, _ = _later(key, sub, doc, start, depth.within)
        key, sub, doc, start, n, sides = key[order], sub[order], doc[order], start[order], n[order], sides[order]
        later &= sub != CROWDED
        spans.append((doc[later], start[later], start[later] + n[later]))
        if len(key):
            edge = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            size = np.diff(np.append(edge, len(key)))
            last = sub[np.append(edge[1:], len(key)) - 1]
            keep = np.repeat((sub[edge] != last) | (last == CROWDED), size) & ~later & (sub != CROWDED)
            whole = keep & np.repeat(last == CROWDED, size)
            opens.append((doc[whole], start[whole], start[whole] + n[whole]))
            keep &= ~whole
            first, end = _in_common(key[keep], start[keep], start[keep] + n[keep], sides[keep], depth.window - depth.gram + 1)
            some = end > first
            opens.append((doc[keep][some], first[some], end[some]))
        for parts, is_open in ((spans, False), (opens, True)):
            d, s, e = merge_spans(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            yield _table(_SPAN_FIELDS, d, s, e, np.full(len(d), is_open))

    return run


def _open_suffixes(depth: Depth, text_at: int):
    """Hash every suffix of the open runs down to full depth; settle repeats within the task."""

    def flush(parts) -> Iterator[pa.RecordBatch]:
        doc, start, key = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, later, _ = _later(key, np.zeros(len(key), np.int8), doc, start, depth.within)
        doc, start, key = doc[order], start[order], key[order]
        d, s, e = merge_spans(doc[later], start[later], start[later] + 1)
        zero = np.zeros(len(d))
        yield _run_rows(mix(d.view(np.uint64) ^ s.view(np.uint64)), d, zero, s, -(e - s))
        yield _run_rows(key[~later], doc[~later], np.zeros((~later).sum()), start[~later], np.ones((~later).sum()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches, lambda b: field(b.column(1), text_at)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            codes, bounds = depth.codes(field(batch.column(1), text_at))
            for row, (starts, stops) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
                lo, hi = int(bounds[row]), int(bounds[row + 1])
                _, a, b = merge_spans(np.zeros(len(starts), np.int64), np.array(starts), np.array(stops))
                for x, y in zip(a.tolist(), np.minimum(b, hi - lo - depth.window + 1).tolist(), strict=True):
                    while x < y:
                        z = min(y, x + PIECE)
                        grams = Rolling(codes[lo + x : lo + z + depth.window - 1]).grams(depth.window)
                        parts.append((np.full(z - x, ids[row]), np.arange(x, z), grams))
                        held, x = held + z - x, z
                        if held >= FLUSH:
                            yield from flush(parts)
                            parts, held = [], 0
        if held:
            yield from flush(parts)

    return run


def _full_depth(depth: Depth):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, _, place, _ = _gather(batches, 5)
        start, n = _start_and_number(place)
        done, rest = n < 0, n > 0
        order, later, _ = _later(key[rest], np.zeros(rest.sum(), np.int8), doc[rest], start[rest], depth.within)
        d, s = doc[rest][order][later], start[rest][order][later]
        d, s, e = merge_spans(
            np.concatenate((doc[done], d)), np.concatenate((start[done], s)), np.concatenate((start[done] - n[done], s + 1))
        )
        yield _table(_SPAN_FIELDS, d, s, e, np.zeros(len(d), bool))

    return run


def _by_document(docs: DataFrame, id_col: str, text_col: str) -> Callable[[Column], DataFrame]:
    """A function that selects a column of ``docs`` together with ``doc``, which tells documents apart and orders them.

    That is the id, unless rows with different texts share one (or have none).
    Then all documents are numbered in the order of id and text hash.
    """
    own, digest = ordering_id(id_col), F.xxhash64(F.col(text_col).cast("string"))
    keys = docs.select(own.alias("own_id"), digest.alias("digest"))
    if not keys.groupBy("own_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low <> high").count():
        return lambda column: docs.select(column, own.alias("doc"))
    in_order = keys.distinct().orderBy("own_id", "digest")
    numbers, count = materialize_counted(in_order.withColumn("doc", F.monotonically_increasing_id()))
    numbers = F.broadcast(numbers) if count <= SENT_NUMBERS else numbers.hint("merge")

    def select(column: Column) -> DataFrame:
        keyed = docs.select(column, own.alias("own_id"), digest.alias("digest"))
        return keyed.join(numbers, ["own_id", "digest"]).drop("own_id", "digest")

    return select


def with_repeats(docs: DataFrame, columns: list[str], id_col: str, text_col: str, depth: Depth) -> DataFrame:
    """Every row of ``docs`` with where windows start in it that also start earlier.

    Returns ``row`` (a struct of ``columns``, which must hold ``text_col``),
    ``starts`` and ``stops`` (arrays of half-open ranges; null: none).
    What is found are positions only; their number follows the number of
    repeated passages, not their length.
    """
    by_document = _by_document(docs, id_col, text_col)
    texts = by_document(F.col(text_col).cast("string").alias("text")).select("doc", "text")
    first = map_batches(texts, _first_pass(depth), RUNS).repartition("key")
    found = materialize(map_batches(first, _second_pass(depth), SPANS))

    def ranges(spans: DataFrame) -> DataFrame:
        by_doc = spans.groupBy(F.col("doc").alias("found_doc"))
        return by_doc.agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")).hint("merge")

    # Texts are needed for the open suffixes and for the result.  Both take them as the same struct, so they are shuffled once.
    rows = by_document(F.struct(*columns).alias("row"))
    at_doc = F.col("doc") == F.col("found_doc")
    suffixes = rows.join(ranges(found.filter("open")), at_doc).select("doc", "row", "starts", "stops")
    ordered = map_batches(suffixes, _open_suffixes(depth, columns.index(text_col)), RUNS).repartition("key")
    edges = map_batches(ordered, _full_depth(depth), SPANS)
    return rows.join(ranges(found.filter("not open").unionByName(edges)), at_doc, "left").select("row", "starts", "stops")


def field(rows: pa.StructArray, at: int) -> pa.Array:
    """A text column inside a struct column."""
    return rows.field(at).cast(pa.string())


def covered(starts, stops, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches covered by windows that start in the given ranges."""
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin, end = np.array(starts, np.int64), np.array(stops, np.int64) + window - 1
    _, begin, end = merge_spans(np.zeros(len(begin), np.int64), begin, end)
    return begin, end
