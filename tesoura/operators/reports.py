"""Business reports over the sales facts: margin, productivity, payment mix, categories, rankings.

All reports aggregate with partial (map-side) aggregation first, so a
professional or month holding a large share of the lines costs one partial
row per task before the shuffle.  Shares and ranks are then computed over the
small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesoura.functions.numbers import SUM_MONEY
from tesoura.functions.text import strip_ws

SHARE = "decimal(7,2)"


def _sum(col: str) -> Column:
    return F.sum(col).cast(SUM_MONEY)


def margin_report(facts: DataFrame, by=("service_month",)) -> DataFrame:
    """Lines and summed revenue, commission, cost and margin per group (margin never recomputed)."""
    return facts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("gross_revenue").alias("gross_revenue"),
        _sum("commission_value").alias("commission_value"),
        _sum("service_avg_cost").alias("service_avg_cost"),
        _sum("contribution_margin").alias("contribution_margin"),
    )


def margin_by_month_professional(facts: DataFrame) -> DataFrame:
    """Lines, revenue, commission and margin per month and professional (names as stored)."""
    return facts.groupBy("service_month", "professional_name").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("gross_revenue").alias("gross_revenue"),
        _sum("commission_value").alias("commission_value"),
        _sum("contribution_margin").alias("contribution_margin"),
    )


def productivity_report(facts: DataFrame, by=("professional_name",)) -> DataFrame:
    """Revenue per hour of service time over lines with revenue and a positive duration."""
    q = facts.filter(F.col("gross_revenue").isNotNull() & (F.col("service_duration_seconds") > 0))
    agg = q.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("gross_revenue").alias("revenue"),
        F.sum("service_duration_seconds").cast("bigint").alias("service_seconds"),
    )
    per_hour = F.round(F.col("revenue") * F.lit(3600) / F.col("service_seconds"), 2).cast(SUM_MONEY)
    return agg.withColumn("revenue_per_hour", per_hour)


def _share(part: Column, whole: Column) -> Column:
    """100 x part / whole to two places; NULL when either is NULL or the whole is 0."""
    return F.when(whole != 0, F.round(part * F.lit(100) / whole, 2)).cast(SHARE)


def share_within(agg: DataFrame, group: str, value: str = "revenue") -> DataFrame:
    """Add ``share_percent`` of ``value`` within ``group`` (over aggregated rows only)."""
    total = F.sum(value).over(Window.partitionBy(group))
    return agg.withColumn("share_percent", _share(F.col(value), total))


def payment_split(facts: DataFrame) -> DataFrame:
    """Revenue by payment method within each month, with its percent share of the month."""
    agg = facts.groupBy("service_month", "payment_method").agg(
        F.count(F.lit(1)).alias("lines"), _sum("gross_revenue").alias("revenue")
    )
    return share_within(agg, "service_month")


def category_mix(facts: DataFrame) -> DataFrame:
    """Revenue per catalog category within each month and its share of the month."""
    agg = facts.groupBy("service_month", "category").agg(
        F.count(F.lit(1)).alias("lines"), _sum("gross_revenue").alias("revenue")
    )
    return share_within(agg, "service_month")


def commission_by_level(facts_with_level: DataFrame) -> DataFrame:
    """Lines, revenue and commission per month and the waterfall level that set the rate."""
    return facts_with_level.groupBy("service_month", "level").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("gross_revenue").alias("gross_revenue"),
        _sum("commission_value").alias("commission_value"),
    )


def revenue_by_weekday(facts: DataFrame) -> DataFrame:
    """Lines, revenue and margin per weekday, Sunday 0 to Saturday 6."""
    return facts.groupBy("weekday_number").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("gross_revenue").alias("gross_revenue"),
        _sum("contribution_margin").alias("contribution_margin"),
    )


def top_services_by_revenue(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` services by revenue per month; ties go to the smaller name."""
    agg = (
        facts.groupBy("service_month", "service_name")
        .agg(_sum("gross_revenue").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("service_month").orderBy(F.col("revenue").desc(), F.col("service_name").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("service_month", F.col("rank").cast("int"), "service_name", "revenue")


def monthly_result(facts: DataFrame, expenses: DataFrame) -> DataFrame:
    """Contribution margin minus expenses per month; a missing or all-NULL side counts 0."""
    margin = facts.groupBy(F.col("service_month").alias("month")).agg(
        _sum("contribution_margin").alias("contribution_margin")
    )
    spent = expenses.groupBy(F.col("reference_month").alias("month")).agg(_sum("amount").alias("expenses"))
    both = margin.join(spent, "month", "full_outer")
    m = F.coalesce(F.col("contribution_margin"), F.lit(0)).cast(SUM_MONEY)
    e = F.coalesce(F.col("expenses"), F.lit(0)).cast(SUM_MONEY)
    return both.select(
        "month",
        m.alias("contribution_margin"),
        e.alias("expenses"),
        (m - e).cast("decimal(21,2)").alias("net_result"),
    )


def approx_distinct_clients_by_month(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate (HyperLogLog++) of distinct clients per month; '' is not a client."""
    client = F.upper(strip_ws(F.col("client_name")))
    return facts.groupBy("service_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.when(client != "", client), rsd).alias("distinct_clients"),
    )


def approx_ticket_percentiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Lines and approximate median and 90th percentile of line revenue per professional."""
    q = facts.filter(F.col("gross_revenue").isNotNull())
    pct = F.percentile_approx("gross_revenue", [0.5, 0.9], accuracy)
    return (
        q.groupBy("professional_name")
        .agg(F.count(F.lit(1)).alias("lines"), pct.alias("_p"))
        .select(
            "professional_name",
            "lines",
            F.col("_p")[0].cast("double").alias("p50"),
            F.col("_p")[1].cast("double").alias("p90"),
        )
    )


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Lines, revenue and margin per service day."""
    return facts.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("gross_revenue").alias("gross_revenue"),
        _sum("contribution_margin").alias("contribution_margin"),
    )


def client_retention(facts: DataFrame) -> DataFrame:
    """How many clients come back: those first served in a month, followed month by month.

    Clients are told apart by name without case and outer white space; '' is
    none.  Counts are exact: facts are first summed to one row per client and month.
    """
    client = F.upper(strip_ws(F.col("client_name")))
    served = facts.filter(client != "").groupBy(client.alias("client"), "service_month").agg(F.sum("gross_revenue").alias("revenue"))
    first = F.min("service_month").over(Window.partitionBy("client"))
    after = F.months_between("service_month", "cohort_month").cast("int")
    months = served.withColumn("cohort_month", first).groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_clients"), _sum("revenue").alias("gross_revenue")
    )
    # In its first month every client of a cohort is active.
    cohort = F.first("active_clients").over(Window.partitionBy("cohort_month").orderBy("months_after"))
    return months.withColumn("cohort_clients", cohort).select(
        "cohort_month", "months_after", "cohort_clients", "active_clients",
        _share(F.col("active_clients").cast("decimal(20,0)"), F.col("cohort_clients").cast("decimal(20,0)")).cast("decimal(5,2)").alias("retention_percent"),
        "gross_revenue",
    )


SALE_TEXTS = ("order_code", "service_name", "professional_name", "client_name", "payment_method")


def double_counted_sales(facts: DataFrame) -> DataFrame:
    """Sales that the facts hold more than once because an export spelled a field differently.

    Texts are compared without case and outer white space; unknown revenues
    count as equal.  ``extra_revenue`` is what the repeats add to the sale.
    """
    texts = [F.upper(strip_ws(F.col(c))).alias(c) for c in SALE_TEXTS]
    repeated = facts.groupBy("service_date", *texts, "gross_revenue").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 1")
    return repeated.withColumn("extra_revenue", (F.col("gross_revenue") * (F.col("lines") - 1)).cast(SUM_MONEY))


def professional_month_commission(facts_with_level: DataFrame, professionals: DataFrame) -> DataFrame:
    """Commission owed to each professional per month, split by the level that set the rate."""
    owed = lambda *levels: F.coalesce(
        F.sum(F.when(F.col("level").isin(*levels), F.col("commission_value")) if levels else F.col("commission_value")), F.lit(0)
    ).cast(SUM_MONEY)
    months = facts_with_level.groupBy("service_month", "professional_name").agg(
        F.count(F.lit(1)).alias("lines"), _sum("gross_revenue").alias("gross_revenue"), owed("exception").alias("exception_commission"),
        owed("fixed").alias("fixed_commission"), owed("service").alias("service_commission"), owed().alias("commission_value"),
    )
    return months.join(professionals.select("professional_name", "contract_model"), "professional_name", "left").select(
        "service_month", "professional_name", "contract_model", "lines", "gross_revenue",
        "exception_commission", "fixed_commission", "service_commission", "commission_value",
    )
