"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs,
tables_dir)``; its result is written as Parquet and read as the next one's
``docs``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.packing import pack_documents
from tesoura.llm.parity_join import one_of_each_group
from tesoura.llm.radix_dedup import without_repeats
from tesoura.llm.source_mixing import mix_sources
from tesoura.llm.toxicity import train_toxicity, without_toxic
from tesoura.sources.storage import fresh_dir
from tesoura.sources.tables import read_table

#: Neighbouring documents that are packed together.
STRETCH = 8192


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table of labels takes for toxic go."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents that share 80 % of their five-word sequences, the one with the smallest id stays."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Strings of 100 bytes or more that occurred earlier are cut; a text keeps what is its own."""
    kept = without_repeats(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in mixing order: every stretch of the files holds the sources at their target weights."""
    return mix_sources(docs, position_col="mix_position").orderBy("mix_position").drop("mix_position")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens, which follow the mixing order of the files."""
    stretch = F.format_string("%s %012d", F.col("_metadata.file_path"), F.floor(F.col("_metadata.row_index") / STRETCH))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), stretch=stretch)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each one returns stays in the session's checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
