"""Put documents in an order in which every stretch holds the sources at their target weights.

Proportionate-fair scheduling: the documents of a source are cut into blocks.
Block ``i`` of a source with share ``w`` may start at ``i / w`` and is due at
``(i + 1) / w``, counted in blocks of the whole mix.  Giving each place to the
startable block that is due first keeps every source within one block of its
share at any point.

The schedule repeats after some thousand places, in which every source has a
whole number of blocks.  What a share has beyond or below that number goes
into the size of its blocks, which need not hold a whole number of documents
on average, so that no error adds up.  Only this pattern is worked out on the
driver; documents find their places by arithmetic and one join with it.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.ranks import fresh, shuffled_rank
from tesoura.sources.tables import read_table

PERIOD = 4096
#: A new pattern starts once sources with this part of the weight have run out; until then their places stay empty.
GONE = 0.1
#: Places in all patterns up to which they are broadcast (8 bytes each).
BROADCAST_PLACES = 4_000_000


def block_pattern(weights: Mapping[str, int]) -> dict[str, list[int]]:
    """The places of each source in one period, earliest deadline first among blocks that may start."""
    period = sum(weights.values())
    waiting = [(0, source, 0) for source in sorted(weights)]
    ready: list[tuple[int, str, int]] = []
    places = defaultdict(list)
    for place in range(period):
        while waiting and waiting[0][0] <= place:
            _, source, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * period // weights[source]), source, i))
        _, source, i = heapq.heappop(ready)
        places[source].append(place)
        if i + 1 < weights[source]:
            heapq.heappush(waiting, ((i + 1) * period // weights[source], source, i + 1))
    return places


def rows_before(block: int, size: float) -> int:
    """How many rows come before a block, where row ``r`` is in block ``floor(r / size)``."""
    row = math.ceil(block * size)
    while row and math.floor((row - 1) / size) >= block:
        row -= 1
    while math.floor(row / size) < block:
        row += 1
    return row


def schedule(shares: Mapping[str, float], sizes: Mapping[str, int], block_rows: int) -> list[tuple]:
    """Where the rows of each source go, phase by phase.

    Returns ``(source, first row, end row, rows per block, start, period, places)``:
    the phase begins at place ``start``, and the source's blocks take ``places`` of each period.
    """
    left, done = {s: n for s, n in sizes.items() if n}, dict.fromkeys(sizes, 0)
    # One row less than a full block makes up for counting in whole rows.
    full = max(block_rows - 1, 1)
    found, start = [], 0
    while left:
        total = math.fsum(shares[s] for s in left)
        exact = {s: PERIOD * shares[s] / total for s in left}
        blocks = {s: max(1, math.ceil(w)) for s, w in exact.items()}
        rows = {s: full * exact[s] / blocks[s] for s in left}
        places, period = block_pattern(blocks), sum(blocks.values())
        ends = []
        for s, n in left.items():
            cycle, turn = divmod(math.floor((n - 1) / rows[s]), blocks[s])
            ends.append((cycle * period + places[s][turn] + 1, s))
        gone = 0.0
        for end, s in sorted(ends):
            gone += shares[s] / total
            if gone >= GONE:
                break
        for s in list(left):
            turns = end // period * blocks[s] + bisect_left(places[s], end % period)
            taken = min(left[s], rows_before(turns, rows[s]))
            if taken:
                found.append((s, done[s], done[s] + taken, rows[s], start, period, places[s]))
            done[s] += taken
            left[s] -= taken
            if not left[s]:
                del left[s]
        start += end
    return found


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_rows: int = 16,
    position_col: str = "position",
) -> DataFrame:
    """All rows with their place in the mix, a long that orders them, as ``position_col`` (replaced where it exists).

    ``weights`` gives the wanted share of documents per source; sources it
    does not name, and all sources without it, weigh the square root of their
    size, scaled to the named ones' mean, so that small sources are seen early
    and often.  When a source runs out, the others go on at their relative
    weights; they may then be some blocks off until the next pattern starts.

    Within a source, documents come in a fixed pseudo-random order.  A null
    source is a source of its own; repeated rows take a place each.  Any number
    of sources will do; the driver holds the name and size of each.
    """
    docs = docs.drop(position_col)
    name, rank = fresh(docs, "mix_source", "mix_rank")
    # A leading letter keeps a missing source apart from an empty name.
    named = docs.withColumn(name, F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit("")))
    sizes = {r[0]: r[1] for r in named.groupBy(name).count().collect()}
    given = {f"s{s}": float(w) for s, w in (weights or {}).items() if f"s{s}" in sizes and w > 0}
    roots = {s: n**0.5 for s, n in sizes.items() if s not in given}
    scale = (sum(given.values()) / len(given)) / (sum(roots.values()) / len(roots)) if given and roots else 1.0
    phases = schedule(given | {s: w * scale for s, w in roots.items()}, sizes, block_rows)
    table = docs.sparkSession.createDataFrame(
        phases, "p_source string, lo long, hi long, rows double, start long, period long, places array<long>"
    )
    if sum(len(p[-1]) for p in phases) <= BROADCAST_PLACES:
        table = F.broadcast(table)
    ranked = shuffled_rank(named, name, [id_col], rank)
    columns, = fresh(docs, "mix_row")
    packed = ranked.select(F.struct(*docs.columns).alias(columns), F.col(name).alias("r_source"), F.col(rank).alias("r_rank"))
    block = F.floor((F.col("r_rank") - F.col("lo")) / F.col("rows"))
    turns = F.size("places")
    place = F.col("start") + F.floor(block / turns) * F.col("period") + F.get("places", (block % turns).cast("int"))
    # A block holds neighbouring ranks, fewer than the factor, so that no two of its rows share a position.
    return packed.join(
        table, (F.col("r_source") == F.col("p_source")) & (F.col("r_rank") >= F.col("lo")) & (F.col("r_rank") < F.col("hi"))
    ).select(f"{columns}.*", (place * (block_rows + 1) + F.col("r_rank") % (block_rows + 1)).alias(position_col))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` by source in mixing order: ``doc_id``, ``source``, ``position``; one row per document."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
