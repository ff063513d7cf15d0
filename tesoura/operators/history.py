"""Terms as they were known at a moment: versions of services and commission rules, and sales joined with them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesoura.functions.numbers import PERCENT
from tesoura.functions.text import catalog_key
from tesoura.operators.dimensions import SERVICE_ATTRIBUTES, screen_catalog
from tesoura.operators.facts import attach_professional, fact_columns, price_sales
from tesoura.operators.staging import add_calendar, normalize_keys, normalize_payments, repair_encoding


def with_spans(versions: DataFrame, keys: Sequence[str], since: Column, order: Sequence[Column]) -> DataFrame:
    """Add ``known_from`` and ``known_until``: each version holds until the next one of its keys, the last one for good.

    Of versions that began at the same moment, the last in ``order`` holds.
    """
    w = Window.partitionBy(*keys).orderBy("known_from", *order)
    return versions.withColumn("known_from", since).withColumn("known_until", F.lead("known_from").over(w))


def service_history(catalog: DataFrame, services: DataFrame) -> DataFrame:
    """Every readable catalog line as a version of its service, under the ids of ``services``.

    ``catalog`` has ``line_order``, a struct of ``exported_at`` and ``line_id``.
    """
    good = screen_catalog(catalog).filter("reason IS NULL")
    spans = with_spans(good, ["service_name"], F.col("line_order.exported_at"), [F.col("line_order.line_id")])
    return spans.join(services.select("service_name", "service_id"), "service_name").select(
        "service_name", "service_id", *SERVICE_ATTRIBUTES, "known_from", "known_until"
    )


def exception_history(overrides: DataFrame, professionals: DataFrame, services: DataFrame) -> DataFrame:
    """Every override with a rate as a version of the rule for its professional and service; unknown names are left out."""
    rated = overrides.filter("commission_percentage IS NOT NULL").withColumn("service_name", catalog_key(F.col("service_name")))
    known = rated.join(professionals.select("professional_name", "professional_id"), "professional_name").join(
        services.select("service_name", "service_id"), "service_name"
    )
    keys = ["professional_id", "service_id"]
    return with_spans(known, keys, F.col("created_at"), [F.col("entry_id")]).select(
        *keys, F.col("commission_percentage").cast(PERCENT).alias("exception_percentage"), "known_from", "known_until"
    )


def join_as_of(sales: DataFrame, history: DataFrame, keys: Sequence[str], at: str, small: bool) -> DataFrame:
    """Left join with the version of ``history`` that held at the moment ``at``; at most one does."""
    side = history.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys])
    held = (F.col("known_from") <= F.col(at)) & (F.col("known_until").isNull() | (F.col(at) < F.col("known_until")))
    return sales.join(F.broadcast(side) if small else side, same & held, "left").drop(
        *[f"_{k}" for k in keys], "known_from", "known_until"
    )


def build_past_facts(
    raw: DataFrame, professionals: DataFrame, services: DataFrame, exceptions: DataFrame,
    at: str = "extracted_at", extra: tuple[str, ...] = (), small: tuple[bool, bool, bool] = (False, False, False),
) -> DataFrame:
    """Fact rows with the costs and rates known when each raw row was loaded (``at``).

    ``services`` and ``exceptions`` are histories; the professionals' own terms
    have no dates and always apply.  A sale loaded before its service's first
    version has an unknown service, and so no rule either.
    """
    staged = add_calendar(normalize_payments(repair_encoding(normalize_keys(raw))))
    s = attach_professional(staged, professionals, small=small[0])
    s = join_as_of(s, services, ["service_name"], at, small[1])
    s = join_as_of(s, exceptions, ["professional_id", "service_id"], at, small[2])
    return fact_columns(price_sales(s), extra)
