"""Text columns as flat arrays: word boundaries and rolling hashes for whole Arrow batches.

Everything here works on the bytes of many documents at once, in pieces of about a
megabyte, so that memory stays bounded however long a text is.
Hashes are polynomials over the ring of 64-bit integers followed by a mixing
step; they are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 19
U = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


@lru_cache(maxsize=4)
def byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit code per byte value; with ``lower``, A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * U(2) + U(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, ``n`` of each."""
    up, down = np.full(n, BASE % 2**64, U), np.full(n, pow(BASE, -1, 2**64), U)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 2 * PIECE
    while size < n:
        size *= 2
    return powers(size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(29))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(32))


class Rolling:
    """Hashes of arbitrary stretches of one code array, from its running sum."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        up, self.down = _powers(self.n + 1)
        self.sums = np.zeros(self.n + 1, U)
        np.cumsum(codes * up[: self.n], out=self.sums[1:])

    def grams(self, k: int) -> np.ndarray:
        """Hash of every ``k`` consecutive codes."""
        if self.n < k:
            return np.zeros(0, U)
        return mix((self.sums[k:] - self.sums[:-k]) * self.down[: self.n - k + 1])

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the codes in ``[start, end)``, length included."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(U) * U(0x632BE59BD9B4E019))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the row boundaries in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_groups(bounds: np.ndarray, most: int = PIECE) -> Iterator[tuple[int, int]]:
    """Consecutive rows ``[i, j)`` that hold at most ``most`` units together, or one longer row."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def slices(batches: Iterator[pa.RecordBatch], texts: Callable[[pa.RecordBatch], pa.Array], most: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``most`` bytes of text each, or one longer row."""
    for batch in batches:
        for i, j in row_groups(flat(texts(batch))[1], most):
            yield batch.slice(i, j - i)


def _words(data: np.ndarray, starts: np.ndarray, lower: bool, heads: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and start positions of the words in ``data``; a word also ends where a row starts."""
    dark = ~SPACE[data]
    first = dark.copy()
    first[1:] &= ~dark[:-1]
    row = starts[starts < len(data)]
    first[row] = dark[row]
    last = dark.copy()
    last[:-1] &= ~dark[1:] | first[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    rolling = Rolling(byte_codes(lower)[data])
    codes = [rolling.stretches(begin, np.minimum(begin + n, end) if n else end) for n in heads]
    return codes[0] if len(heads) == 1 else np.stack(codes, 1), begin


def word_codes(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False, heads: tuple[int, ...] = (0,)
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code per word (runs of bytes other than ASCII white space) and row boundaries among the words.

    ``heads`` asks for codes of the first so many bytes of each word instead
    (0: all of it); several make a column each.  A text of many megabytes is read in pieces that are cut at white space.
    """
    codes, counts = [], np.zeros(len(offsets) - 1, np.int64)
    for i, j in row_groups(offsets):
        a, b = int(offsets[i]), int(offsets[j])
        while b - a > 2 * PIECE:
            gaps = np.flatnonzero(SPACE[data[a + PIECE : b]][: 8 * PIECE])
            if not len(gaps):
                break
            cut = a + PIECE + int(gaps[0])
            part, _ = _words(data[a:cut], np.zeros(1, np.int64), lower, heads)
            codes.append(part)
            counts[i] += len(part)
            a = cut
        part, at = _words(data[a:b], np.maximum(offsets[i:j] - a, 0), lower, heads)
        codes.append(part)
        counts[i:j] += np.diff(np.searchsorted(at, np.append(np.maximum(offsets[i:j] - a, 0), b - a)))
    if not codes:
        codes = [np.zeros(0, U) if len(heads) == 1 else np.zeros((0, len(heads)), U)]
    return np.concatenate(codes), np.concatenate(([0], np.cumsum(counts)))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    if len(x) < width:
        return x[:0]
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def merge_spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping or touching stretches of the same row."""
    if not len(row):
        return row, start, end
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    fresh = np.ones(len(row), bool)
    group = np.concatenate(([0], np.cumsum(row[1:] != row[:-1])))
    # Running maximum of the ends within each row: rows are shifted apart so that one pass serves all.
    gap = int(end.max()) + 2
    reach = np.maximum.accumulate(end + group * gap)
    fresh[1:] = (start + group * gap)[1:] > reach[:-1]
    at = np.flatnonzero(fresh)
    return row[at], start[at], (reach - group * gap)[np.append(at[1:], len(row)) - 1]
