"""Sales facts: dimension lookups, the commission waterfall, commission and contribution margin.

Money is computed exactly in decimal arithmetic and rounded once, half away
from zero, to cents.  Commission and margin are rounded separately, so 10.05
at 50% gives commission 5.03 and margin 5.03.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoura.functions.numbers import MONEY, PERCENT
from tesoura.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from tesoura.operators.staging import add_calendar, stage_sales

FACT_COLUMNS = (
    "source_id",
    "service_date",
    "service_month",
    "weekday_number",
    "order_code",
    "professional_id",
    "professional_name",
    "service_id",
    "service_name",
    "category",
    "gross_revenue",
    "commission_percent",
    "commission_value",
    "service_avg_cost",
    "service_duration_seconds",
    "contribution_margin",
    "payment_method",
    "client_name",
    "client_phone",
    "unique_hash",
)

# Column limits of the stored fact table (characters; trailing spaces not counted).
FACT_TEXT_LIMITS = (
    ("order_code", 50),
    ("professional_name", 100),
    ("service_name", 100),
    ("category", 50),
    ("payment_method", 50),
    ("client_name", 100),
    ("client_phone", 50),
)


def attach_professional(
    staged: DataFrame, professionals: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, small: bool | None = None
) -> DataFrame:
    """Add ``professional_id`` and ``fixed_commission_rate`` by exact professional name."""
    dim = professionals.select("professional_name", "professional_id", "fixed_commission_rate")
    return lookup_join(staged, dim, "professional_name", "left", max_rows, small)


def attach_service(
    staged: DataFrame, services: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, small: bool | None = None
) -> DataFrame:
    """Add the service's id, category, cost, duration and default rate by normalized name."""
    dim = services.select(
        "service_name",
        "service_id",
        "base_category",
        "avg_cost",
        "duration_seconds",
        "default_commission_percentage",
    )
    return lookup_join(staged, dim, "service_name", "left", max_rows, small)


def attach_exception(
    sales: DataFrame, exceptions: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, small: bool | None = None
) -> DataFrame:
    """Add ``exception_percentage`` for the (professional_id, service_id) pair; NULL ids never match."""
    rules = exceptions.select(
        "professional_id", "service_id", F.col("commission_percentage").alias("exception_percentage")
    )
    return lookup_join(sales, rules, ["professional_id", "service_id"], "left", max_rows, small)


def resolve_commission_rate(df: DataFrame) -> DataFrame:
    """Add ``commission_percent`` (exception, fixed rate, service default, else 0) and its ``level``."""
    exc, fixed, default = (
        F.col("exception_percentage"),
        F.col("fixed_commission_rate"),
        F.col("default_commission_percentage"),
    )
    rate = F.coalesce(exc, fixed, default, F.lit(0)).cast(PERCENT)
    level = (
        F.when(exc.isNotNull(), F.lit("exception"))
        .when(fixed.isNotNull(), F.lit("fixed"))
        .when(default.isNotNull(), F.lit("service"))
        .otherwise(F.lit("zero"))
    )
    return df.withColumns({"commission_percent": rate, "level": level})


def _exact_commission(total: str = "total_amount"):
    return F.col(total) * F.col("commission_percent") / F.lit(100)


def add_commission(df: DataFrame, total: str = "total_amount") -> DataFrame:
    """Add ``commission_value`` = total x rate / 100, rounded once to cents."""
    return df.withColumn("commission_value", F.round(_exact_commission(total), 2).try_cast(MONEY))


def add_margin(df: DataFrame, total: str = "total_amount") -> DataFrame:
    """Add ``service_avg_cost`` (0 when unknown) and ``contribution_margin``.

    Margin = total - unrounded commission - cost, rounded once; cost counts
    once per line whatever the quantity.
    """
    cost = F.coalesce(F.col("avg_cost"), F.lit(0)).cast(MONEY)
    margin = F.col(total) - _exact_commission(total) - cost
    return df.withColumns(
        {"service_avg_cost": cost, "contribution_margin": F.round(margin, 2).try_cast(MONEY)}
    )


def price_sales(sales: DataFrame) -> DataFrame:
    """Commission rate, commission and margin of sales whose lookups are attached."""
    return add_margin(add_commission(resolve_commission_rate(sales)))


def enrich_sales(
    staged: DataFrame,
    professionals: DataFrame,
    services: DataFrame,
    exceptions: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    small: tuple[bool | None, bool | None, bool | None] = (None, None, None),
) -> DataFrame:
    """Staged sales with every lookup, the rate waterfall, commission and margin.

    ``small`` tells, per dimension (professionals, services, exceptions),
    whether it is already known to be small enough to broadcast.
    """
    s = attach_professional(staged, professionals, max_rows, small[0])
    s = attach_service(s, services, max_rows, small[1])
    s = attach_exception(s, exceptions, max_rows, small[2])
    return price_sales(s)


def fact_columns(priced: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Priced sales in the columns of the fact table, and the working columns named in ``extra``."""
    cols = [
        F.col("unique_hash").alias("source_id"),
        "service_date",
        "service_month",
        "weekday_number",
        "order_code",
        "professional_id",
        "professional_name",
        "service_id",
        "service_name",
        F.col("base_category").alias("category"),
        F.col("total_amount").alias("gross_revenue"),
        "commission_percent",
        "commission_value",
        "service_avg_cost",
        F.col("duration_seconds").alias("service_duration_seconds"),
        "contribution_margin",
        "payment_method",
        "client_name",
        "client_phone",
        "unique_hash",
    ]
    return priced.select(*cols, *extra)


def build_fact_sales(
    raw: DataFrame,
    professionals: DataFrame,
    services: DataFrame,
    exceptions: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    extra: tuple[str, ...] = (),
    small: tuple[bool | None, bool | None, bool | None] = (None, None, None),
) -> DataFrame:
    """One fact row per raw sales row, as the warehouse stores it.

    The category is the catalog's (NULL for an unknown service), names come
    from the sale, and ``source_id`` repeats the fingerprint.  ``extra`` names
    working columns to carry along (``level``, ``line_id``).
    """
    staged = add_calendar(stage_sales(raw))
    return fact_columns(enrich_sales(staged, professionals, services, exceptions, max_rows, small), extra)


def fact_bounds_violation(facts: DataFrame) -> DataFrame:
    """Add ``bounds_rule``: 'bounds:<column>' for the first text too long for the fact table, else NULL."""
    rule = None
    for name, limit in FACT_TEXT_LIMITS:
        hit = F.when(F.length(F.rtrim(F.col(name))) > limit, F.lit(f"bounds:{name}"))
        rule = hit if rule is None else F.coalesce(rule, hit)
    return facts.withColumn("bounds_rule", rule)
