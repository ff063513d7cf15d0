"""Entry points of the fact steps: lookups, the rate waterfall, commission, margin, fact rows.

Each takes ``(spark, tables_dir)``.  The lookup steps work on every staged
line (before deduplication); ``build_fact_sales`` works on raw rows (one per
fingerprint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tesoura.operators import facts as fx
from tesoura.operators.sales_typing import type_sales
from tesoura.operators.staging import stage_sales
from tesoura.plans import duckdb_sql as Q
from tesoura.plans.model import model_from_tables
from tesoura.plans.warehouse import first_line_per_hash
from tesoura.sources import tables as T


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return fx.enrich_sales(stage_sales(m.staged_input), m.professionals, m.services, m.exceptions, small=m.sizes(True))


def attach_professional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged line with the id of its professional (exact name match), staff plus seeded."""
    m = model_from_tables(spark, tables_dir)
    return fx.attach_professional(
        stage_sales(m.staged_input), m.professionals, small=m.small.get("professionals")
    ).select("line_id", "professional_name", "professional_id")


def attach_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged line with its service's id, category, cost, duration and default rate."""
    m = model_from_tables(spark, tables_dir)
    return fx.attach_service(stage_sales(m.staged_input), m.services, small=m.small.get("services")).select(
        "line_id",
        "service_name",
        "service_id",
        "base_category",
        "avg_cost",
        "duration_seconds",
        "default_commission_percentage",
    )


def attach_exception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged line with the commission exception for its (professional, service) pair."""
    m = model_from_tables(spark, tables_dir)
    small = m.sizes(True)
    s = fx.attach_professional(stage_sales(m.staged_input), m.professionals, small=small[0])
    s = fx.attach_service(s, m.services, small=small[1])
    return fx.attach_exception(s, m.exceptions, small=small[2]).select(
        "line_id", "professional_id", "service_id", "exception_percentage"
    )


def resolve_commission_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission percent of each staged line and the waterfall level that set it."""
    return _enriched(spark, tables_dir).select("line_id", "commission_percent", "level")


def add_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission value of each staged line: total times rate over 100, rounded once."""
    return _enriched(spark, tables_dir).select("line_id", "total_amount", "commission_percent", "commission_value")


def add_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contribution margin of each staged line: total minus unrounded commission minus cost."""
    return _enriched(spark, tables_dir).select("line_id", "service_avg_cost", "contribution_margin")


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per raw sale (first valid line per fingerprint), with every lookup and amount."""
    m = model_from_tables(spark, tables_dir)
    return fx.build_fact_sales(m.raw, m.professionals, m.services, m.exceptions, small=m.sizes(True)).select(
        *fx.FACT_COLUMNS
    )


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sales a quarantine refresh of an empty warehouse stores: the first valid line per fingerprint."""
    return first_line_per_hash(type_sales(T.report_lines(spark, tables_dir)).filter("reject_reason IS NULL"))


def fact_rows(spark: SparkSession, tables_dir: str, with_level: bool = False, with_ids: bool = False) -> DataFrame:
    """The facts a quarantine refresh of an empty warehouse stores (over-long rows set aside).

    Reports need no professional ids, so by default professionals first seen
    in sales are not seeded (their id stays NULL; every amount is the same).
    """
    return model_from_tables(spark, tables_dir).facts(with_level, with_ids)


# Reference SQL (DuckDB) of the queries above, over the input tables.
_DIMS = ",\n".join([Q.TYPED, Q.STAGED, Q.RAW, Q.CLEAN_CATALOG, Q.SERVICES, Q.STAFF_SCREENED, Q.STAFF_DIM, Q.PROFESSIONALS, Q.EXCEPTIONS])
_ENRICHED = f"""WITH {_DIMS},
enriched AS (
  SELECT s.line_id, s.total_amount, p.professional_id, v.service_id, v.avg_cost,
    e.commission_percentage AS exception_percentage,
    coalesce(e.commission_percentage, p.fixed_commission_rate, v.default_commission_percentage, 0)::DECIMAL(5,2) AS commission_percent,
    CASE WHEN e.commission_percentage IS NOT NULL THEN 'exception' WHEN p.fixed_commission_rate IS NOT NULL THEN 'fixed'
         WHEN v.default_commission_percentage IS NOT NULL THEN 'service' ELSE 'zero' END AS level
  FROM staged s
  LEFT JOIN professionals p ON p.professional_name = s.professional_name
  LEFT JOIN services v ON v.service_name = s.service_name
  LEFT JOIN exceptions e ON e.professional_id = p.professional_id AND e.service_id = v.service_id)"""

ATTACH_PROFESSIONAL_SQL = f"""WITH {_DIMS}
SELECT s.line_id, s.professional_name, p.professional_id
FROM staged s LEFT JOIN professionals p ON p.professional_name = s.professional_name"""
ATTACH_SERVICE_SQL = f"""WITH {_DIMS}
SELECT s.line_id, s.service_name, v.service_id, v.base_category, v.avg_cost, v.duration_seconds,
  v.default_commission_percentage
FROM staged s LEFT JOIN services v ON v.service_name = s.service_name"""
ATTACH_EXCEPTION_SQL = f"{_ENRICHED} SELECT line_id, professional_id, service_id, exception_percentage FROM enriched"
RESOLVE_COMMISSION_RATE_SQL = f"{_ENRICHED} SELECT line_id, commission_percent, level FROM enriched"
ADD_COMMISSION_SQL = f"""{_ENRICHED} SELECT line_id, total_amount, commission_percent,
  round(total_amount * commission_percent * 0.01, 2)::DECIMAL(10,2) AS commission_value FROM enriched"""
ADD_MARGIN_SQL = f"""{_ENRICHED} SELECT line_id, coalesce(avg_cost, 0)::DECIMAL(10,2) AS service_avg_cost,
  round(total_amount - total_amount * commission_percent * 0.01 - coalesce(avg_cost, 0), 2)::DECIMAL(10,2)
    AS contribution_margin FROM enriched"""
BUILD_FACT_SALES_SQL = f"WITH {Q.WAREHOUSE_CTES} SELECT {Q.FACT_COLUMNS_SQL} FROM facts_all"
