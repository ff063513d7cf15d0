"""Rank rows within groups of any size without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLIT_BITS = 12


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names that ``df`` does not use yet."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def shuffled_rank(df: DataFrame, group: str, ids: list[str], out: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in a fixed pseudo-random order, as column ``out``.

    The order is that of a hash of ``ids``.  Its leading bits split every group
    into up to 4,096 parts that are numbered on their own and shifted by the
    sizes of the parts before them, so that a group with a third of all rows
    is spread over as many tasks.  ``group`` must not hold nulls.  ``df`` is
    read twice.
    """
    order, part, ahead, size = fresh(df, "rank_hash", "rank_part", "rank_ahead", "rank_size")
    hashed = df.withColumn(order, F.xxhash64(*ids)).withColumn(part, F.shiftrightunsigned(order, 64 - SPLIT_BITS))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        hashed.groupBy(group, part)
        .agg(F.count(F.lit(1)).alias(size))
        .select(group, part, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(ahead))
    )
    own = Window.partitionBy(group, part).orderBy(order, *ids)
    return (
        hashed.withColumn(out, F.row_number().over(own) - F.lit(1))
        .join(shifts, [group, part])
        .withColumn(out, F.col(out) + F.col(ahead))
        .select(*df.columns, out)
    )
