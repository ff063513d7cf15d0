"""Bounded, repeatable samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` equal parts an id falls into, by the CRC-32 of its decimal text (null: none)."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def pick(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``ids``, picked by a hash of column ``id``."""
    return ids.orderBy(F.xxhash64("id"), "id").limit(rows)


def texts_of(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``label`` and ``text`` of the documents in ``chosen`` (``id``, ``label``), which must be a bounded sample."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc") == F.col("id")).select("label", "text")


def known_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """``id`` and ``label`` where that is 0 or 1; an id with several labels has the highest."""
    return (
        labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
        .filter("id is not null and label in (0, 1)")
        .groupBy("id").agg(F.max("label").alias("label"))
    )
