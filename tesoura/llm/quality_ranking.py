"""Document quality by pairwise ranking (Bradley-Terry).

In a pair of a good and a poor document, the good one should score higher.
The chance of that is modelled as the logistic function of the difference of
their scores, and a score is linear in measures of the text: how much of it is
repeated, symbols, capitals, digits, and how words and lines are shaped.  The
pairs give an order; a quantile of the training scores turns it into a yes or no.
Every labelled document takes part in pairs, in the knots and in the quantile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.arrays import Rolling, byte_codes, flat, row_groups, word_codes
from tesoura.llm.ranks import shuffled_rank
from tesoura.llm.samples import fold, known_labels
from tesoura.llm.tasks import map_batches
from tesoura.sources.storage import materialize
from tesoura.sources.tables import read_table

KNOTS = 8
MEASURES = 12
#: Partners that each document of the more frequent label is paired with.
PARTNERS = 4
STEPS = 60
#: Rank error of quantiles, as one part in so many of the rows.
ACCURACY = 10_000
U = np.uint64

_KINDS = np.zeros((5, 256), np.int64)
_KINDS[0, 65:91] = 1
_KINDS[1, 48:58] = 1
_KINDS[2, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"]] = 1
_KINDS[3, [44, 46]] = 1
_KINDS[4, 128:192] = 1


def _repeated(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each row's codes that another code in the row equals already."""
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size), dtype=U), size)
    keys = np.sort((row << U(44)) | (codes >> U(20)))
    fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    distinct = np.bincount((keys[fresh] >> U(44)).astype(np.int64), minlength=len(size))
    return 1 - distinct / np.maximum(size, 1)


def measures(column: pa.Array) -> np.ndarray:
    """One row of measures per text; a null is an empty text."""
    data, offsets = flat(column)
    parts = [_measures(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in row_groups(offsets)]
    return np.concatenate(parts) if parts else np.zeros((0, MEASURES))


def _measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    size = np.diff(offsets)
    kinds = []
    for table in _KINDS:
        total = np.concatenate(([0], np.cumsum(table[data])))
        kinds.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
    words, bounds = word_codes(data, offsets)
    n_words = np.diff(bounds)
    same = np.concatenate(([0], np.cumsum(np.append(False, words[1:] == words[:-1])[: len(words)])))
    beside = (same[bounds[1:]] - same[np.minimum(bounds[:-1] + 1, bounds[1:])]) / np.maximum(n_words, 1)
    pairs = words.copy()
    pairs[1:] = words[1:] ^ (words[:-1] * U(3))
    ends = np.unique(np.concatenate((np.flatnonzero(data == 10) + 1, offsets)))
    lines = Rolling(byte_codes(False)[data]).stretches(ends[:-1], ends[1:])
    line_bounds = np.searchsorted(ends, offsets)
    columns = [
        *kinds, beside, _repeated(words, bounds), _repeated(pairs, bounds), _repeated(lines, line_bounds),
        np.log1p(n_words), size / np.maximum(n_words, 1), np.log1p(np.diff(line_bounds)),
    ]
    return np.stack(columns, 1)


class Ranking:
    """A trained ranking: measures become piecewise-linear features, whose weighted sum is the score."""

    def __init__(self, knots: np.ndarray, weights: np.ndarray | None = None, cut: float = 0.0):
        self.knots, self.weights, self.cut = knots, weights, cut

    def features(self, rows: np.ndarray) -> np.ndarray:
        low, high = self.knots[:-1], self.knots[1:]
        steps = np.clip((rows[:, None] - low) / np.maximum(high - low, 1e-9), 0, 1)
        return np.concatenate((rows, steps.reshape(len(rows), -1)), 1)

    def order(self, rows: np.ndarray) -> np.ndarray:
        """The weighted sums, by which documents are ranked."""
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; at least 0.5 from the cut on."""
        return 1 / (1 + np.exp(np.clip(self.cut - self.order(rows), -50, 50)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = measures(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], names=["id", "row"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, MEASURES)


def _differences(ranking: Ranking):
    """How the features of a pair's first document differ from those of its second."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ahead = ranking.features(_matrix(batch.column(1))) - ranking.features(_matrix(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(ahead), pa.list_(pa.float64()))], names=["label", "ahead"])

    return run


def _orders(ranking: Ranking):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ranking.order(_matrix(batch.column(0))))], names=["at"])

    return run


def _pairs(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Pairs of a good and a poor document, ``label`` telling whether ``first`` is the good one.

    Each document of the more frequent label meets ``PARTNERS`` of the other,
    which take turns, so that all documents are in pairs.
    """
    many = max(counts, key=counts.get)
    few = counts[1 - many]
    ranked = shuffled_rank(rows, "label", ["id"], "rank")
    met = F.explode(F.sequence(F.lit(0), F.lit(min(PARTNERS, few) - 1)))
    one = ranked.filter(F.col("label") == many).select("row", "rank", met.alias("turn")).select(
        F.col("row").alias("one"), ((F.col("rank") + F.col("turn") * (few // min(PARTNERS, few))) % few).alias("rank"),
        ((F.col("rank") + F.col("turn")) % 2).alias("swapped"),
    )
    other = ranked.filter(F.col("label") == 1 - many).select(F.col("row").alias("other"), "rank")
    swapped = F.col("swapped") == 1
    return one.join(other, "rank").select(
        F.when(swapped, 1 - many).otherwise(many).cast("double").alias("label"),
        F.when(swapped, F.col("other")).otherwise(F.col("one")).alias("first"),
        F.when(swapped, F.col("one")).otherwise(F.col("other")).alias("second"),
    )


def train_ranking(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Ranking:
    """Learn from all labelled documents; their measures stay in Spark, the driver holds knots and weights."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # Measures are a small part of a text, so they are what a join with many labels moves.
    measured = map_batches(texts.filter("id is not null"), _measured, "id long, row array<double>")
    rows = materialize(measured.join(known_labels(labels, id_col, label_col), "id"))
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        raise ValueError("quality needs labelled documents of both kinds")
    steps = [float(x) for x in np.linspace(0, 1, KNOTS)]
    knots = rows.agg(*[F.percentile_approx(F.col("row")[i], steps, ACCURACY) for i in range(MEASURES)]).first()
    ranking = Ranking(np.array(knots).T)
    ahead = map_batches(_pairs(rows, counts), _differences(ranking), "label double, ahead array<double>")
    model = LogisticRegression(featuresCol="ahead", fitIntercept=False, regParam=1e-3, maxIter=STEPS).fit(
        ahead.select("label", array_to_vector("ahead").alias("ahead"))
    )
    ranking.weights = model.coefficients.toArray()
    # Half-way between the quantile that leaves as large a share up to it as was poor, and the next document.
    orders = map_batches(rows.select("row"), _orders(ranking), "at double")
    last = orders.agg(F.percentile_approx("at", counts[0] / (counts[0] + counts[1]), ACCURACY)).first()[0]
    following = orders.filter(F.col("at") > last).agg(F.min("at")).first()[0]
    ranking.cut = last if following is None else (last + following) / 2
    return ranking


def rank_quality(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    Whole texts are measured; a null text scores as an empty one.  Repeated
    rows are scored each.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = ranking.scores(measures(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=[id_col, "score", "predicted"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, run, f"`{id_col}` long, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from two thirds of their ``labels``; the rest is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    ranking = train_ranking(docs, labels.filter(~held_out))
    scored = rank_quality(docs, ranking)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
