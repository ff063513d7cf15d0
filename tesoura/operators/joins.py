"""Join helpers: broadcast a lookup side only after proving it small, and dense ids for small tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup side (rows) that is broadcast to every executor.  Dimension
# rows here are well under 200 bytes, so this bounds a broadcast near 50 MB.
MAX_BROADCAST_ROWS = 250_000


def input_order(lines: DataFrame) -> str:
    """The column that orders input lines: ``line_order`` where rows came from files, else ``line_id``."""
    return "line_order" if "line_order" in lines.columns else "line_id"


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """Join a large table to a lookup side.

    The lookup is broadcast when it is proven small: ``small`` says so when
    the caller already knows its size (a stored dimension's bytes, a counted
    materialization); otherwise its row count is checked against
    ``max_rows``.  A side that is not small is left to a shuffle join, where
    adaptive execution splits skewed keys (one professional may hold a large
    share of all sales lines).
    """
    if small is None:
        small = fits_broadcast(lookup, max_rows)
    side = F.broadcast(lookup) if small else lookup
    return facts.join(side, on, how)


def anti_join(df: DataFrame, seen: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``seen``.  The key side is de-duplicated map-side first."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(seen.select(*keys).dropna().distinct(), keys, "left_anti")


def mark_ids(ids: DataFrame, col: str) -> DataFrame:
    """The long ids in ``col`` as bitmaps, one bit per id: a row for each stretch of 32,768 ids that holds any."""
    place = F.bitmap_bit_position(F.col(col)).alias("_bit")
    return ids.select(F.bitmap_bucket_number(F.col(col)).alias("_stretch"), place).groupBy("_stretch").agg(
        F.bitmap_construct_agg("_bit").alias("_bits")
    )


def marked_rows(df: DataFrame, marks: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose id in ``col`` is among ``marks``.

    The rows stay where they are.  Ids that were given out task by task lie
    close together, so the marks of 100 million rows take some 12 MB and are
    broadcast.
    """
    bit = F.bitmap_bit_position(F.col(col))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    placed = df.withColumn("_stretch", F.bitmap_bucket_number(F.col(col))).join(F.broadcast(marks), "_stretch")
    return placed.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*df.columns)


def dense_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str | Column], start_after: Column | int = 0
) -> DataFrame:
    """Number rows 1..n in ``order_by`` order, offset by ``start_after``, as an int id.

    Meant for dimension-sized tables (thousands of rows): the numbering runs
    in a single ordered window.  Large tables use ``spread_ids`` instead.
    """
    w = Window.orderBy(*order_by)
    offset = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return df.withColumn(id_col, (F.row_number().over(w) + offset).cast("int"))


def spread_ids(df: DataFrame, id_col: str, start_after: Column | int = 0) -> DataFrame:
    """Unique positive long ids above ``start_after`` without a global ordering.

    Each partition numbers its own rows in a disjoint range, so ids are unique
    however a task is retried; gaps are expected.
    """
    offset = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return df.withColumn(id_col, F.monotonically_increasing_id() + offset.cast("long") + F.lit(1))


def consecutive_ids(df: DataFrame, id_col: str, start_after: int = 0) -> DataFrame:
    """Gap-free long ids ``start_after + 1 .. start_after + n`` without a global sort.

    One small job counts the rows of each partition (one row per partition
    reaches the driver); each row's id is then its partition's offset plus its
    position within the partition.  ``df`` must be materialized with its
    partitions, so that they are the same in both passes.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], start_after
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        return df.withColumn(id_col, F.lit(None).cast("long"))
    table = spark.createDataFrame(offsets, "_pid int, _offset long")
    within = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(table), "_pid")
        .withColumn(id_col, F.col("_offset") + within + F.lit(1))
        .drop("_pid", "_mono", "_offset")
    )
