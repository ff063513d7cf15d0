"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: each word with up to four words before it,
weighted by how often that occurs.  For every sample, a term draws two gamma
variables and a uniform one from its own hash, which give it a level that its
weight reaches and a score.  The term with the lowest score is the sample.
Two texts draw the same sample with a chance equal to their generalised
Jaccard similarity (sum of smaller weights over sum of larger weights).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.arrays import PIECE, Rolling, flat, mix, row_groups, word_codes
from tesoura.llm.repeats import LAST
from tesoura.llm.tasks import map_batches, remembered
from tesoura.sources.tables import read_table

SAMPLES = 64
WORDS = 5
BLOCK = 1 << 15
FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
U = np.uint64


@remembered
def _draws() -> tuple[np.ndarray, ...]:
    """65,536 draws of (gamma, gamma, uniform), and the scores they give a term of weight one.

    Scores are logarithms in steps of 1/2000, so that they fit 16 bits.
    """
    rng = np.random.default_rng(1)
    r, c, b = rng.gamma(2, 1, 1 << 16), rng.gamma(2, 1, 1 << 16), rng.random(1 << 16)
    return r, c, b, _score(r, c, b, np.zeros(1 << 16))


def _score(r: np.ndarray, c: np.ndarray, b: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
    level = np.floor(log_weight / r + b)
    log_score = np.log(c) - r * (level - b) - r
    return np.clip((log_score + 25) * 2000, 0, 65535).astype(np.uint32) << np.uint32(16)


def signatures(terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of samples, a byte each, per text; ``terms`` may repeat within a text.  Without terms all are zero."""
    n, size = len(bounds) - 1, np.diff(bounds)
    row = np.repeat(np.arange(n, dtype=U), size)
    keys = np.sort((row << U(44)) | (terms >> U(20)))
    head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    weight = np.diff(np.append(head, len(keys)))
    keys = keys[head]
    row = (keys >> U(44)).astype(np.int64)
    terms = mix(keys & U((1 << 44) - 1))
    tail = (terms & U(0xFFFF)).astype(np.uint32)
    r, c, b, single = _draws()
    heavy = np.flatnonzero(weight > 1)
    log_weight = np.log(weight[heavy])
    out = np.zeros((n, SAMPLES), np.uint8)
    filled = np.flatnonzero(size)
    edges = np.searchsorted(row, filled)
    groups = list(row_groups(np.append(edges, len(row)), BLOCK))
    spans = [(i, j, edges[i], edges[j] if j < len(edges) else len(row)) for i, j in groups]
    for i, j, lo, hi in spans:
        some = slice(*np.searchsorted(heavy, (lo, hi)))
        for k in range(0, SAMPLES, 4):
            hashed = (terms[lo:hi] ^ U(0x9E3779B97F4A7C15 * (k + 1) % 2**64)) * U(0xD6E8FEB86659FD93)
            hashed = (hashed ^ (hashed >> U(32))) * U(0xBF58476D1CE4E5B9)
            four = (hashed ^ (hashed >> U(29))).view(np.uint16).reshape(-1, 4)
            for part in range(4):
                draw = four[:, part]
                score = single[draw]
                if some.start < some.stop:
                    at = heavy[some] - lo
                    own = draw[at]
                    score[at] = _score(r[own], c[own], b[own], log_weight[some])
                score |= tail[lo:hi]
                least = np.minimum.reduceat(score, edges[i:j] - lo)
                out[filled[i:j], k + part] = (least * np.uint32(2654435761)) >> np.uint32(24)
    return out


def text_signatures(column: pa.Array) -> np.ndarray:
    """Signatures of whole texts; a null is an empty text."""
    data, offsets = flat(column)
    parts = [np.zeros((0, SAMPLES), np.uint8)]
    for i, j in row_groups(offsets, PIECE):
        codes, bounds = word_codes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        end = np.arange(1, len(codes) + 1)
        start = np.maximum(end - WORDS, np.repeat(bounds[:-1], np.diff(bounds)))
        parts.append(signatures(Rolling(codes).stretches(start, end), bounds))
    return np.concatenate(parts)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of texts from their signatures, 0 to 1, without the 1 in 256 samples that agree by chance."""
    return np.maximum(0.0, ((a == b).mean(-1) * 256 - 1) / 255)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (hexadecimal, two digits a sample) of every row.

    Equal texts have equal fingerprints.  A null or empty text has only
    zeros.  Repeated rows come back once each.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [s.tobytes().hex() for s in text_signatures(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], names=[id_col, "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, run, f"`{id_col}` long, fingerprint string")


def _in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts in parts of neighbouring ids; each part ends with the first row of the next one (``guest``).

    Columns: ``part``, ``guest``, ``doc``, ``text``.  Only the bounds of the
    parts, one id each, reach Spark's driver.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-LAST))
    shares = [i / n for i in range(1, n)] or [0.5]
    bounds = docs.select(doc.alias("doc")).agg(F.percentile_approx("doc", shares, 10 * n)).first()[0] or []
    edges = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<long>")
    part = F.size(F.filter(edges, lambda x: x < F.col("doc")))
    heads = docs.select(doc.alias("doc")).select("doc", part.alias("part")).groupBy("part").agg(F.min("doc")).orderBy("part").collect()
    before = {head: heads[i - 1]["part"] for i, (_, head) in enumerate(heads)}
    guest_of = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.lit(None).cast("map<long,int>")
    rows = docs.select(doc.alias("doc"), F.col(text_col).cast("string").alias("text")).withColumn("part", part)
    host = guest_of[F.col("doc")]
    places = F.filter(F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(host.alias("part"), F.lit(True).alias("guest"))), lambda x: x["part"].isNotNull())
    return (
        rows.select(F.explode(places).alias("at"), "doc", "text").select("at.part", "at.guest", "doc", "text")
        .repartition(n, "part").sortWithinPartitions("part", "guest", "doc", "text")
    )


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, its edited text and how near they and the next text are; the last row waits for its next."""
    held = None
    for batch in batches:
        step = 512
        for at in range(0, batch.num_rows, step):
            piece = batch.slice(at, step)
            parts, guests, ids = (piece.column(i).to_pylist() for i in range(3))
            texts, prints = [t or "" for t in piece.column(3).to_pylist()], text_signatures(piece.column(3))
            if held:
                parts, guests, ids, texts = ([h, *x] for h, x in zip(held[:4], (parts, guests, ids, texts), strict=True))
                prints = np.concatenate((held[4], prints))
            held = parts[-1], guests[-1], ids[-1], texts[-1], prints[-1:]
            own = [i for i in range(len(ids) - 1) if not guests[i] and parts[i] == parts[i + 1]]
            if not own:
                continue
            edited = [_edited(texts[i], texts[i + 1]) for i in own]
            after = text_signatures(pa.array(edited, pa.string()))
            at_own = np.array(own)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None if ids[i] == -LAST else ids[i] for i in own], pa.int64()),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array([prints[i].tobytes().hex() for i in own]),
                    pa.array([s.tobytes().hex() for s in after]),
                    pa.array(likeness(prints[at_own], after)),
                    pa.array(likeness(prints[at_own], prints[at_own + 1])),
                ],
                names=[c.split()[0] for c in FINGERPRINTS.split(", ")],
            )


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints respond to an edit: each text against itself with its second half exchanged, and the next text.

    The last half of the characters is replaced by the first as many of the
    next document by id (after the last: the first).  Rows that share an id
    are in order of their texts; rows without an id come first.  A null text
    is empty.  Other columns are ignored.
    """
    return map_batches(_in_order(docs, id_col, text_col), _compare, FINGERPRINTS)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts, with the likeness of both."""
    return edit_fingerprints(read_table(spark, tables_dir, "documents"))
