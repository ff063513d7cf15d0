"""Toxic documents, learned from confirmed toxic examples and unlabelled text only.

Non-negative positive-unlabelled learning: unlabelled text is a mix of toxic
and clean documents in a known proportion (the class prior).  The risk on
clean text is therefore the risk on unlabelled text minus the toxic part of
it, estimated from the examples; where the estimate falls below zero, the
model has begun to learn single documents by heart, and the step is undone.

A text is seen as the set of its words and their beginnings, of which only
those count that are more frequent in toxic examples than elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.arrays import flat, row_groups, word_codes
from tesoura.llm.ranks import fresh
from tesoura.llm.samples import fold, known_labels, pick, texts_of
from tesoura.llm.tasks import map_batches
from tesoura.sources.storage import checkpointed as materialize
from tesoura.sources.tables import read_table

HEADS = (0, 4, 6)
LIFT = 0.7
STEPS = 1500
U = np.uint64


def terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and term codes of whole texts, group of rows by group of rows; terms may repeat."""
    data, offsets = flat(column)
    for i, j in row_groups(offsets):
        codes, bounds = word_codes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], True, HEADS)
        row = np.repeat(np.arange(i, j), np.diff(bounds))
        yield np.tile(row, len(HEADS)), codes.T.ravel()


class ToxicModel:
    """Weights of the telling terms and the resulting chance that a text is toxic."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.sort(codes.astype(U))
        self.weights = np.zeros(len(codes))
        self.offset = 0.0
        # Most words of most texts are ruled out by their low bits alone.
        self.telling = np.zeros(1 << 16, bool)
        self.telling[(self.codes & U(0xFFFF)).astype(np.int64)] = True

    def found(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which telling terms each text has: rows and term numbers, once each."""
        pairs = [np.zeros(0, np.int64)]
        for row, code in terms(column):
            maybe = self.telling[(code & U(0xFFFF)).astype(np.int64)]
            row, code = row[maybe], code[maybe]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            hit = self.codes[at] == code if len(self.codes) else np.zeros(len(code), bool)
            pairs.append(np.unique(row[hit] * len(self.codes) + at[hit]))
        both = np.concatenate(pairs)
        return both // max(len(self.codes), 1), both % max(len(self.codes), 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance of being toxic for each text; an empty text has the smallest."""
        row, term = self.found(column)
        linear = self.offset + np.bincount(row, self.weights[term], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(linear, -50, 50)))

    def fit(self, toxic: tuple[np.ndarray, np.ndarray, int], other: tuple[np.ndarray, np.ndarray, int], prior: float) -> None:
        """Minimise the non-negative risk.  ``toxic`` and ``other`` (unlabelled): rows, terms and number of texts."""
        parameters = np.zeros(len(self.codes) + 1)
        first, second = np.zeros_like(parameters), np.zeros_like(parameters)

        def part(data, weight, sign):
            """Mean sigmoid loss of taking all texts for toxic (1) or clean (-1), with its gradient.

            It has a bound, so that a few texts far on their side do not turn the estimated risk of clean text negative.
            """
            row, term, n = data
            linear = sign * (parameters[-1] + np.bincount(row, parameters[:-1][term], minlength=n))
            loss = 1 / (1 + np.exp(np.clip(linear, -50, 50)))
            slope = -sign * weight / n * loss * (1 - loss)
            gradient = np.append(np.bincount(term, slope[row], minlength=len(self.codes)), slope.sum())
            return weight * loss.mean(), gradient

        for step in range(1, STEPS + 1):
            _, found = part(toxic, prior, 1)
            mixed, mixed_slope = part(other, 1.0, -1)
            excess, excess_slope = part(toxic, prior, -1)
            clean_slope = mixed_slope - excess_slope
            slope = found + clean_slope if mixed >= excess else -clean_slope
            slope[:-1] += 1e-5 * parameters[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            parameters -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            # A telling term never speaks for a clean text, so that long texts are not excused by their length.
            np.maximum(parameters[:-1], 0, out=parameters[:-1])
        self.weights, self.offset = parameters[:-1], parameters[-1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task each term occurs."""
    for batch in batches:
        for row, code in terms(batch.column(0)):
            order = np.lexsort((row, code))
            row, code = row[order], code[order]
            once = np.append(True, (code[1:] != code[:-1]) | (row[1:] != row[:-1]))[: len(code)]
            found, counts = np.unique(code[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["code", "toxic"])


def _recounted(model: ToxicModel):
    """In how many texts of a task each of the model's terms occurs; code 0 stands for the texts themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(len(model.codes), np.int64), 0
        for batch in batches:
            counts += np.bincount(model.found(batch.column(0))[1], minlength=len(counts))
            texts += batch.num_rows
        seen = counts > 0
        codes = np.append(model.codes[seen].view(np.int64), 0)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.append(counts[seen], texts))], names=["code", "anywhere"])

    return run


def _marked(model: ToxicModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term = model.found(batch.column(1))
            found = np.split(term, np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["label", "terms"])

    return run


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    examples: int = 10_000,
) -> ToxicModel:
    """Learn from at most ``examples`` confirmed toxic documents and from ``docs``, whose labels are not used.

    The class prior is the share of toxic rows in ``labels``.  Terms are chosen
    by how often they occur in the toxic examples and in all of ``docs``; the
    weights are then fitted on the examples and a sample of ``docs`` of the same
    size.  Only terms and where they occur reach Spark's driver, never texts.
    """
    known = known_labels(labels, id_col, label_col)
    prior = known.agg(F.avg("label")).first()[0]
    if not prior:
        raise ValueError("toxicity needs confirmed examples")
    anything = docs.select(F.col(id_col).cast("long").alias("id"), F.lit(0).alias("label")).filter("id is not null")
    chosen = pick(known.filter("label = 1"), examples).unionByName(pick(anything, examples))
    sample = materialize(texts_of(docs, chosen, id_col, text_col))
    toxic_texts = sample.filter("label = 1").select("text")
    n_toxic = toxic_texts.count()

    # How much more frequent a term is in toxic examples (as a logarithm), less three standard errors:
    # among a million terms, chance alone lifts hardly any above the line.
    def lift(toxic: np.ndarray, anywhere: np.ndarray, texts: int) -> np.ndarray:
        seen = toxic + 0.5, anywhere + 0.5
        return np.log(seen[0] / (n_toxic + 1)) - np.log(seen[1] / (texts + 1)) - 3 * np.sqrt(1 / seen[0] + 1 / seen[1])

    # A term that toxic examples hold only once or twice can never pass, so it need not be looked for elsewhere.
    counts = map_batches(toxic_texts, _counted, "code long, toxic long").groupBy("code").agg(F.sum("toxic").alias("toxic"))
    often = counts.filter("toxic > 2").collect()
    toxic_count = {r[0]: r[1] for r in often}
    candidates = ToxicModel(np.array(list(toxic_count), np.int64).view(U))
    whole = docs.select(F.col(text_col).cast("string").alias("text"))
    found = map_batches(whole, _recounted(candidates), "code long, anywhere long").groupBy("code").agg(F.sum("anywhere")).collect()
    anywhere = {r[0]: r[1] for r in found}
    texts = anywhere.pop(0, 0)
    codes = np.array([c for c in anywhere if c in toxic_count], np.int64)
    both = np.array([(toxic_count[c], anywhere[c]) for c in codes.tolist()], float).reshape(-1, 2)
    model = ToxicModel(codes[lift(both[:, 0], both[:, 1], texts) >= LIFT].view(U))
    groups: dict[int, list[list[int]]] = {0: [], 1: []}
    for label, found in map_batches(sample, _marked(model), "label int, terms array<long>").collect():
        groups[label].append(found)
    toxic, other = (
        (np.repeat(np.arange(len(g)), [len(x) for x in g]), np.concatenate([np.zeros(0, np.int64), *map(np.array, g)]).astype(np.int64), len(g))
        for g in (groups[1], groups[0])
    )
    model.fit(toxic, other, prior)
    return model


def score_toxicity(docs: DataFrame, model: ToxicModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on) for every row.

    Whole texts are read; a null text scores as an empty one.  Repeated rows
    are scored each.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=[id_col, "score", "predicted"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, run, f"`{id_col}` long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicModel, text_col: str = "text", most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``most``, unchanged."""
    mark, columns = fresh(docs, "toxic_score", "toxic_row")
    own = docs.select(F.struct(*docs.columns).alias(columns), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[columns, mark])

    row = own.schema[columns].dataType.simpleString()
    scored = map_batches(own, run, f"`{columns}` {row}, `{mark}` double")
    return scored.filter(F.col(mark) < most).select(f"{columns}.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from four fifths of their ``labels``; the rest is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
