"""Near-duplicate documents by n-gram Jaccard similarity: a join on parity sketches.

A document is its set of distinct word n-grams.  Two sets with similarity of
at least ``t`` differ in at most ``d = (1-t)/(1+t) * (|A|+|B|)`` n-grams.

* Sketch: n-grams are dealt into ``d + 1`` blocks by hash, and the hashes in a
  block are XORed into one word.  A differing n-gram can change one block
  only, so the number of differing blocks never exceeds the symmetric
  difference, and a similar pair agrees in at least one block (pigeonhole).
* Size bands: ``d`` depends on the sizes, so sketches are made per band of
  set sizes, and a document near the top of its band is also sketched for the
  next one.
* Join: documents that agree in a block are candidates.  Small sets, whose
  agreeing block may be empty, are dealt several times over.
* Filter: a parity sketch of the whole set, a small part of the text's size,
  differs in no more bits than the sets do in n-grams.  Pairs that are too far
  apart by it are no links, and their texts stay where they are.
* Verify: the n-gram sets of the other candidate pairs are compared exactly.

A block shared by up to eight documents gives all pairs; in a larger one each
document is paired with the first and the next, which connects most groups of
copies without listing their pairs.  Where a document of a large block does
not end up linked with the block's first one, it is compared with all others
of its family, in chunks of bounded size (see ``_family_links``), so no link
is lost.  Equal sets are merged before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.arrays import Rolling, flat, mix, slices, word_codes
from tesoura.llm.components import components
from tesoura.llm.ranks import fresh
from tesoura.llm.repeats import LAST, ordering_id
from tesoura.llm.tasks import map_batches
from tesoura.sources.storage import checkpointed as materialize, checkpointed_counted as materialize_counted
from tesoura.sources.tables import read_table

#: Sketch blocks, of 32 bytes each, that a task holds before it passes them on.
FLUSH = 600_000
ALL_PAIRS = 8
SHARES = 32
#: Up to so many ids (8 bytes each) are sent to all tasks to pick rows by; more are joined by a shuffle.
SENT_IDS = 1_000_000
#: Documents and n-grams of a chunk.  A family's texts travel once per chunk of it, so larger chunks move less.
CHUNK_ROWS = 3_000
CHUNK_GRAMS = 2_000_000
SKETCH_BITS = 2048
DOC, KEY, PAIR = 0, 1, 2
#: How a candidate pair was found: in a small block, or in a large one, with sizes that allow a link or not.
SMALL, LARGE, UNFIT = 0, 1, 2
ROWS = "kind int, key long, a long, b long, n int, sketch binary"
#: A document in a task that compares two chunks of its family.
TASK_ROWS = "family struct<family: long, window: long>, x long, y long, left boolean, right boolean, group long, doc long"
U = np.uint64


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram, one without words has none."""
    codes, bounds = word_codes(*flat(column), lower=True)
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sets.append(np.unique(Rolling(codes[lo:hi]).grams(min(size, hi - lo))) if hi > lo else codes[:0])
    return sets


def _blocks(grams: np.ndarray, percent: int) -> list[np.ndarray]:
    """Join keys of one document: its non-empty sketch blocks in its own size band and, near the top, in the next."""
    n, ratio = len(grams), max(1.5, 101 / percent)
    band = int(np.log(n) / np.log(ratio) + 1e-9)
    keys = []
    for k in (band, band + 1):
        if k > band and n * 100 < percent * ratio**k * (1 - 1e-9):
            break
        differ = int((100 - percent) * 2 * ratio ** (k + 1) / (100 + percent) + 1e-6)
        blocks = differ + 1
        if blocks == 1:
            continue
        for deal in range(1 if blocks >= 24 else 1 + 24 // blocks):
            dealt = np.sort(mix(grams ^ U(deal * 0x9E3779B9))) if deal else grams
            block = ((dealt >> U(32)) * U(blocks)) >> U(32)
            edge = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            salt = block[edge] + U((k << 40) + (deal << 34))
            keys.append(mix(np.bitwise_xor.reduceat(dealt, edge) ^ mix(salt + U(1))))
    return keys


def _pairs(key: np.ndarray, doc: np.ndarray, n: np.ndarray, stands: np.ndarray, percent: int, least: int = 2):
    """Candidate pairs of the documents that share a key and how they were found; which rows of keys with ``least`` rows are done.

    A row that ``stands`` for others makes its block a large one, however few rows are left of it.  The last result
    says which rows stand for the done ones of their key.
    """
    order = np.lexsort((doc, key))
    key, doc, n = key[order], doc[order], n[order]
    edge = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    size = np.diff(np.append(edge, len(key)))
    large = np.repeat(size, size)
    crowded = (large > ALL_PAIRS) | np.repeat(np.add.reduceat(stands[order], edge) > 0, size)
    first = np.repeat(edge, size)
    at = np.arange(len(key))
    found = [(first[large >= least], at[large >= least])]
    for gap in range(1, ALL_PAIRS):
        near = at[gap:][(key[gap:] == key[:-gap]) & (large[gap:] >= least) & ((large[gap:] <= ALL_PAIRS) | (gap == 1))]
        found.append((near - gap, near))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    fits = np.minimum(n[a], n[b]) * 100 >= percent * np.maximum(n[a], n[b])
    how = np.where(crowded[b], np.where(fits, LARGE, UNFIT), SMALL)
    kept = (doc[a] != doc[b]) & (fits | ((how == UNFIT) & (a == first[b])))
    pairs = np.unique(np.stack((doc[a][kept], doc[b][kept], how[kept]), 1), axis=0)
    return pairs.T, order, (large >= least) & (at != first), (large >= least) & (at == first)


def parity_sketch(grams: np.ndarray) -> bytes:
    """The parity of the n-grams in each of two to four times as many bits as there are n-grams."""
    bits = max(64, 1 << (2 * len(grams) - 1).bit_length())
    parity = np.bincount((grams & U(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(parity).tobytes()


def _folded(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches as rows of ``width`` bytes: the parts of a longer one add up to the shorter one of the same set."""
    parts = [np.bitwise_xor.reduce(np.frombuffer(s, U).reshape(-1, width // 8), 0) for s in sketches]
    return np.stack(parts)


def may_link(a: list[bytes], b: list[bytes], n: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches leave it open that two sets are linked, pair by pair; ``n`` is the sum of their sizes."""
    width = np.minimum([len(x) for x in a], [len(x) for x in b])
    found = np.zeros(len(a), bool)
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        apart = np.bitwise_count(_folded([a[i] for i in at], w) ^ _folded([b[i] for i in at], w)).sum(1, dtype=np.int64)
        found[at] = apart * (100 + percent) <= (100 - percent) * n[at]
    return found


def _rows(kind: int, key, a, b, n, sketch: list[bytes] | None = None) -> pa.RecordBatch:
    fields = [
        ("kind", pa.int32()), ("key", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int32()), ("sketch", pa.binary())
    ]
    columns = (np.full(len(a), kind), np.asarray(key).view(np.int64), a, b, n, sketch or [None] * len(a))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], names=[f for f, _ in fields])


def _pair_rows(a, b, how) -> pa.RecordBatch:
    a, b = np.ascontiguousarray(a), np.ascontiguousarray(b)
    return _rows(PAIR, mix(a.view(U) ^ mix(b.view(U))), a, b, how)


def _sketch(size: int, percent: int):
    def flush(parts, docs) -> Iterator[pa.RecordBatch]:
        if docs:
            *numbers, sketches = zip(*docs, strict=True)
            doc, code, n = map(np.array, numbers)
            yield _rows(DOC, mix(doc.astype(np.int64).view(U)), doc, code.astype(U).view(np.int64), n, sketches)
        if parts:
            key = np.concatenate([k for k, _, _ in parts])
            doc = np.repeat([d for _, d, _ in parts], [len(k) for k, _, _ in parts])
            n = np.repeat([m for _, _, m in parts], [len(k) for k, _, _ in parts])
            stands = np.zeros(len(key), np.int64)
            pairs, order, paired, leads = _pairs(key, doc, n, stands, percent, ALL_PAIRS + 1)
            yield _pair_rows(*pairs)
            stands[order[leads]] = 1
            left = np.sort(order[~paired])
            yield _rows(KEY, key[left], doc[left], stands[left], n[left])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, docs, held, seen = [], [], 0, set()
        for batch in slices(batches, lambda b: b.column(1)):
            ids = batch.column(0).to_pylist()
            for doc, grams in zip(ids, shingle_sets(batch.column(1), size), strict=True):
                # An empty set is like no other: its own id serves as its code.
                code = int(mix(grams.sum(keepdims=True) * U(3) ^ np.bitwise_xor.reduce(grams))[0]) if len(grams) else doc % 2**64
                docs.append((doc, code, len(grams), parity_sketch(grams) if len(grams) else None))
                if not len(grams) or code in seen:
                    continue
                seen.add(code)
                for keys in _blocks(grams, percent):
                    parts.append((keys, doc, len(grams)))
                    held += len(keys)
                if held >= FLUSH:
                    yield from flush(parts, docs)
                    parts, docs, held, seen = [], [], 0, set()
        yield from flush(parts, docs)

    return run


def _match(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = []
        for batch in batches:
            kind = batch.column(0).to_numpy()
            yield batch.filter(pa.array(kind != KEY))
            keys.append([batch.column(i).to_numpy()[kind == KEY] for i in (1, 2, 4, 3)])
        if keys:
            pairs, *_ = _pairs(*(np.concatenate(x) for x in zip(*keys, strict=True)), percent)
            yield _pair_rows(*pairs)

    return run


def _judge(percent: int):
    """Mark the candidate pairs that may be links by their sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n = batch.column(3).to_numpy() + batch.column(4).to_numpy()
                near = may_link(batch.column(5).to_pylist(), batch.column(6).to_pylist(), n, percent)
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(near)], names=["a", "b", "how", "near"])

    return run


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.concatenate((x, y))
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common > 0 and 100 * common >= percent * (len(both) - common)


def _verify(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, lambda b: b.column(3)):
            sets = zip(shingle_sets(batch.column(3), size), shingle_sets(batch.column(4), size), strict=True)
            linked = pa.array([_linked(x, y, percent) for x, y in sets], pa.bool_())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), linked], names=["a", "b", "how", "linked"])

    return run


def _near_rows(percent: int):
    """The documents of a chunk pair that may be linked with one of another group there."""

    def run(rows: pa.Table) -> pa.Table:
        group, left, right, n = (rows.column(c).to_numpy() for c in ("group", "left", "right", "n"))
        sketches = rows.column("sketch").to_pylist()
        sketch = _folded(sketches, min(map(len, sketches)))
        others, kept = np.flatnonzero(right), np.zeros(len(group), bool)
        for i in np.flatnonzero(left):
            apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(1, dtype=np.int64)
            near = (apart * (100 + percent) <= (100 - percent) * (n[others] + n[i])) & (group[others] != group[i])
            kept[others[near]] = True
            kept[i] |= near.any()
        return rows.filter(pa.array(kept)).select(["family", "x", "y", "left", "right", "group", "doc"])

    return run


def _compare_chunks(size: int, percent: int):
    """Links between the groups of a chunk pair: left rows against right ones, nearest sketches first."""

    def run(rows: pa.Table) -> pa.Table:
        group, left, right = (rows.column(c).to_numpy() for c in ("group", "left", "right"))
        sets = shingle_sets(rows.column("text"), size)
        n = np.array([len(x) for x in sets])
        parity = [np.bincount((x % U(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1 for x in sets]
        sketch = np.packbits(np.stack(parity), axis=1).view(U)
        merged = {g: g for g in group.tolist()}

        def root(g: int) -> int:
            while merged[g] != g:
                merged[g] = g = merged[merged[g]]
            return g

        links = []
        others = np.flatnonzero(right)
        for i in np.flatnonzero(left):
            apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(1, dtype=np.int64)
            near = (apart * (100 + percent) <= (100 - percent) * (n[others] + n[i])) & (group[others] != group[i])
            for j in others[near][np.argsort(apart[near], kind="stable")]:
                a, b = root(int(group[i])), root(int(group[j]))
                if a != b and _linked(sets[i], sets[j], percent):
                    merged[a] = b
                    links.append((int(group[i]), int(group[j])))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _family_links(texts: DataFrame, sketches: DataFrame, grouped: DataFrame, unsettled: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between groups that share a large block but are not connected yet: ``a``, ``b`` (groups).

    ``grouped``: ``doc``, ``n``, ``group``; ``unsettled``: pairs of groups.
    Groups connected by such pairs are a family, seen through windows of two
    neighbouring size classes, as sets of very different sizes are never
    linked.  The largest group of a window is its core; documents outside it are compared with all of the window.  Both
    sides are dealt into chunks, and each task takes a pair of chunks: first their
    sketches, then the texts of those documents that may be linked there.
    """
    families = components(unsettled).select(F.col("id").alias("group"), F.col("component_id").alias("family"))
    size_class = F.floor(F.log("n") / np.log(100 / (percent - 0.5)))
    windows = F.explode(F.array(size_class, size_class - 1))
    rows, count = materialize_counted(
        grouped.join(families, "group").select("doc", "n", "group", "family", windows.alias("window"))
        .select("doc", "n", "group", F.struct("family", "window").alias("family"))
    )
    sizes = rows.groupBy("family", "group").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("grams"))
    core = F.max_by(F.struct("group", "rows", "grams"), F.struct("rows", "group"))
    chunks = lambda rows, grams: F.ceil(rows / CHUNK_ROWS + grams / CHUNK_GRAMS)
    # Documents of one family are spread over shares, so that a large family is not joined by one task.
    shared = (
        sizes.groupBy("family").agg(core.alias("core"), F.sum("rows").alias("rows"), F.sum("grams").alias("grams"))
        .select(
            "family", F.col("core.group").alias("core"), chunks(F.col("core.rows"), F.col("core.grams")).alias("n_core"),
            chunks(F.col("rows") - F.col("core.rows"), F.col("grams") - F.col("core.grams")).alias("n_outside"),
            F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"),
        )
        .filter("n_outside > 0")
    )
    rows = rows.withColumn("share", F.pmod(F.hash("doc"), F.lit(SHARES))).join(shared, ["family", "share"])
    dealt = rows.withColumn("outside", F.col("group") != F.col("core")).withColumn(
        "chunk", F.pmod(F.xxhash64("doc"), F.when(F.col("outside"), F.col("n_outside")).otherwise(F.col("n_core")))
    )
    # Chunks outside are numbered from 0, those of the core from n_outside on; a task is (outside chunk, any chunk not before it).
    own = F.col("chunk")
    place = lambda x, y, left, right: F.struct(x.alias("x"), y.alias("y"), F.lit(left).alias("left"), F.lit(right).alias("right"))
    later = F.sequence(F.lit(0), F.col("n_outside") + F.col("n_core") - 1)
    outside = F.concat(
        F.transform(F.filter(later, lambda y: y > own), lambda y: place(own, y, True, False)),
        F.transform(F.filter(later, lambda x: x < own), lambda x: place(x, own, False, True)),
        F.array(place(own, own, True, True)),
    )
    core = F.transform(F.sequence(F.lit(0), F.col("n_outside") - 1), lambda x: place(x, own + F.col("n_outside"), False, True))
    tasks = dealt.select("family", "group", "doc", F.explode(F.when(F.col("outside"), outside).otherwise(core)).alias("at"))
    sketched = tasks.join(_pick(sketches, rows.select("doc").distinct(), count, "doc"), "doc")
    near, n_near = materialize_counted(
        sketched.select("family", "at.*", "group", "doc", "n", "sketch").groupBy("family", "x", "y").applyInArrow(_near_rows(percent), TASK_ROWS).distinct()
    )
    needed = _pick(texts, near.select("doc").distinct(), n_near, "doc")
    compared = near.join(needed, "doc").select("family", "x", "y", "left", "right", "group", "text")
    return compared.groupBy("family", "x", "y").applyInArrow(_compare_chunks(size, percent), "a long, b long")


def _pick(rows: DataFrame, ids: DataFrame, count: int, column: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is (``left_anti``: is not) among ``count`` ids; few ids spare long texts a shuffle."""
    return rows.join(F.broadcast(ids) if count <= SENT_IDS else ids.hint("merge"), column, how)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; ``size`` of them make an n-gram, and a shorter text is a
    single one.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links.  A null text, or one without words, has
    no n-grams and is linked with nothing.  Rows that repeat an id count as
    one document and come back once per row; all rows without an id count as
    one whose id comes back null.  Other columns are ignored.
    """
    texts = docs.select(ordering_id(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    sketches = map_batches(texts, _sketch(size, percent), ROWS).repartition("key")
    found = materialize(map_batches(sketches, _match(percent), ROWS))
    sets = found.filter(f"kind = {DOC}").select(F.col("a").alias("doc"), F.col("b").alias("code"), "n")
    heads = sets.groupBy("code", "n").agg(F.min("doc").alias("head"))
    members = materialize(sets.join(heads, ["code", "n"]).select("doc", "n", "head"))
    moved = members.filter("doc <> head").select("doc", "head").distinct()
    pairs = found.filter(f"kind = {PAIR}").groupBy("a", "b").agg(F.max("n").alias("how"))
    for end in ("a", "b"):
        pairs = pairs.join(moved, pairs[end] == moved["doc"], "left").withColumn(end, F.coalesce("head", end)).select("a", "b", "how")
    pairs = materialize(
        pairs.filter("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("how").alias("how"))
    )
    sketched = found.filter(f"kind = {DOC}").select(F.col("a").alias("doc"), "n", "sketch")
    ends = pairs.filter(F.col("how") != UNFIT).hint("merge")
    for end in ("b", "a"):
        ends = ends.join(sketched.select(F.col("doc").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    ends = ends.select("a", "b", "how", "n_a", "n_b", "sketch_a", "sketch_b")
    judged = materialize(map_batches(ends, _judge(percent), "a long, b long, how int, near boolean"))
    fit, n_fit = materialize_counted(judged.filter("near").select("a", "b", "how").distinct())
    paired = _pick(texts, fit.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), 2 * n_fit, "doc")
    right = paired.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    left = paired.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    compared = fit.hint("merge").join(right, "b").join(left, "a").select("a", "b", "how", "text_a", "text_b")
    verified = materialize(map_batches(compared, _verify(size, percent), "a long, b long, how int, linked boolean"))
    groups = components(verified.filter("linked"))
    grouped = members.filter("doc = head").select("doc", "n").distinct().join(groups, F.col("doc") == F.col("id"), "left").select(
        "doc", "n", F.coalesce("component_id", "doc").alias("group")
    )
    # A document of a large block whose pair with the block's first one is no link may be linked with others of the block.
    ends = groups.withColumnRenamed("component_id", "to")
    apart = verified.filter(f"how = {LARGE} and not linked").select("a", "b")
    for others in (judged.filter(f"how = {LARGE} and not near"), pairs.filter(f"how = {UNFIT}")):
        apart = apart.unionByName(others.select("a", "b"))
    for end in ("a", "b"):
        apart = apart.join(ends, apart[end] == ends["id"], "left").withColumn(end, F.coalesce("to", end)).select("a", "b")
    unsettled, left_apart = materialize_counted(apart.filter("a <> b").distinct())
    if left_apart:
        more = components(_family_links(texts, sketched, grouped, unsettled, size, percent))
        grouped = grouped.join(more, grouped["group"] == more["id"], "left").select("doc", "n", F.coalesce("component_id", "group").alias("group"))
    final = grouped.select(F.col("doc").alias("id"), "group")
    return (
        members.join(final, members["head"] == final["id"], "left")
        .select(
            F.nullif(F.col("doc"), F.lit(LAST)).alias("doc_id"),
            F.col("n").cast("long").alias("n_shingles"),
            F.nullif(F.col("group"), F.lit(LAST)).alias("component_id"),
        )
    )


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays, unchanged.

    Groups are those of ``near_duplicates``.  Rows are told apart by id and
    text, so rows that share an id or have none are judged by their texts;
    of equal rows one stays.  Rows without an id give way to others.
    """
    key, = fresh(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    groups = near_duplicates(keyed, key, text_col, size, percent).select(F.col("doc_id").alias("member"), "component_id").distinct()
    ids = keyed.select(F.col(key).alias("member"), ordering_id(id_col).alias("id")).distinct()
    named = groups.join(ids, "member")
    first = named.groupBy("component_id").agg(F.min_by("member", F.struct("id", "member")).alias("kept"))
    gone, n_gone = materialize_counted(named.join(first, "component_id").filter("member <> kept").select(F.col("member").alias(key)))
    equal, n_equal = materialize_counted(keyed.groupBy(key).count().filter("count > 1").select(key))
    kept = _pick(keyed, gone, n_gone, key, "left_anti")
    once = _pick(kept, equal, n_equal, key, "left_anti")
    return once.unionByName(_pick(kept, equal, n_equal, key).dropDuplicates([key])).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their four-word sequences."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=85)
