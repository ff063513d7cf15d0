"""Cleaning of service catalog lines into service dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoura.functions.numbers import MONEY, PERCENT, fits, parse_brl_wide
from tesoura.functions.temporal import parse_duration_seconds
from tesoura.functions.text import blank_if_null, catalog_key

# Catalog amount fields and the dimension type each must fit.
BRL_TARGETS = (("price", MONEY), ("cost", MONEY), ("commission", PERCENT))


def type_brl_amounts(df: DataFrame) -> DataFrame:
    """Read price, cost and commission in Brazilian style; unreadable is 0.

    A value too large for its target type becomes NULL and ``overflow`` names
    the first such column (price, cost, commission).
    """
    cols, overflow = {}, None
    for name, target in BRL_TARGETS:
        wide = parse_brl_wide(F.col(name))
        ok = fits(wide, target)
        cols[name] = wide.try_cast(target)
        flag = F.when(~ok, F.lit(name))
        overflow = flag if overflow is None else F.coalesce(overflow, flag)
    return df.withColumns({**cols, "overflow": overflow})


def type_durations(df: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and ``duration_valid`` from the duration text."""
    secs, ok = parse_duration_seconds(F.col("duration"))
    return df.withColumns({"duration_seconds": secs, "duration_valid": ok})


CLEAN_CATALOG_COLUMNS = (
    "line_id",
    "service_name",
    "base_category",
    "base_price",
    "avg_cost",
    "duration_seconds",
    "default_commission_percentage",
    "duration_valid",
    "overflow",
)


def clean_catalog(df: DataFrame) -> DataFrame:
    """Catalog lines as dimension attributes: normalized name and category, money, duration, rate."""
    typed = type_durations(type_brl_amounts(df))
    return typed.select(
        "line_id",
        catalog_key(blank_if_null(F.col("service_name"))).alias("service_name"),
        catalog_key(blank_if_null(F.col("category"))).alias("base_category"),
        F.col("price").alias("base_price"),
        F.col("cost").alias("avg_cost"),
        "duration_seconds",
        F.col("commission").alias("default_commission_percentage"),
        "duration_valid",
        "overflow",
        *(["line_order"] if "line_order" in df.columns else []),
    )
