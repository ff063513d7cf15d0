"""Exact duplicates, with frequent texts removed before any shuffle.

A text is known by its SHA-256 digest.  Heavy hitters are split off: a
Misra-Gries style summary (Spark's ``approx_top_k`` functions keep a fixed
number of counters and lower them all when they run out) finds digests that may
be frequent, their groups are counted exactly, and the verified winners, at
most ``HEAVY`` of them, are broadcast.  Copies of those texts are then decided
where they are read.  Only the remaining digests are shuffled, and no group
among them can hold more than about a thousandth of all rows.

All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoura.llm.ranks import fresh
from tesoura.sources.storage import checkpointed as materialize
from tesoura.sources.tables import read_table

#: Most digests that are broadcast, about 100 bytes each.
HEAVY = 1_000
#: Counters of the summary.  A digest on more than about 1/2,300 of all rows always keeps one.
COUNTERS = 8_192
#: The summaries of all tasks are merged in so many groups first, so that no task merges them all.
MERGES = 64


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text's UTF-8 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256))


def frequent_copies(digests: DataFrame, winner: Column) -> DataFrame:
    """Frequent digests with their exact number of rows and the largest ``winner``: ``digest``, ``size``, ``top``.

    ``digests`` (read twice) has a column ``digest``.  The result has at most
    ``HEAVY`` rows, apart from digests that share a 64-bit hash.
    """
    coded = digests.withColumn("code", F.xxhash64("digest"))
    found = (
        coded.groupBy((F.spark_partition_id() % MERGES).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(code, {COUNTERS})").alias("counters"))
        # Grouped by a constant: without any rows there is no group, and nothing to merge.
        .groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(counters, {COUNTERS})").alias("counters"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(counters, {HEAVY})")).alias("found"))
        .select(F.col("found.item").alias("code"))
    )
    verified = coded.join(F.broadcast(found), "code").groupBy("digest").agg(F.count(F.lit(1)).alias("size"), F.max(winner).alias("top"))
    return materialize(verified.filter("size > 1"))


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which rows have exactly the same text, and which one of them stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256``.  The largest id
    stays; rows without an id give way to others, and of rows that repeat both
    id and text one stays.  A null text equals an empty one.  Other columns are
    ignored.
    """
    digests = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(text_col).alias("digest"), F.monotonically_increasing_id().alias("row"))
    )
    own = F.struct("doc_id", "row")
    frequent = F.broadcast(frequent_copies(digests, own))
    same = Window.partitionBy("digest")
    rest = digests.join(frequent, "digest", "left_anti").select(
        "*", F.count(F.lit(1)).over(same).alias("size"), F.max(own).over(same).alias("top")
    )
    return digests.join(frequent, "digest").unionByName(rest).select(
        "doc_id",
        F.col("top.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("top.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``copies`` keeps, with all their columns."""
    digest, own, top, size, rank = fresh(docs, "digest", "own_id", "top", "size", "copy_rank")
    keyed = docs.withColumn(digest, text_digest(text_col)).withColumn(own, F.col(id_col).cast("long"))
    keys = keyed.select(F.col(digest).alias("digest"), F.col(own).alias("own"))
    frequent = frequent_copies(keys, F.col("own")).select(F.col("digest").alias(digest), F.col("size").alias(size), F.col("top").alias(top))
    left = keyed.join(F.broadcast(frequent), digest, "left").filter(F.col(size).isNull() | F.col(own).eqNullSafe(F.col(top)))
    latest = Window.partitionBy(digest).orderBy(F.col(own).desc())
    return left.withColumn(rank, F.row_number().over(latest)).filter(F.col(rank) == 1).select(*docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` with identical texts and the row of each that stays."""
    return copies(read_table(spark, tables_dir, "documents"))


# The same answer in DuckDB SQL.
EXACT_COPIES_SQL = """SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
