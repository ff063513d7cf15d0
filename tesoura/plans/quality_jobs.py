"""Entry points of the data-quality checks; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.operators import dimensions as dims
from tesoura.operators import quality as q
from tesoura.operators.catalog import clean_catalog
from tesoura.operators.sales_typing import fingerprint_sales, type_sales
from tesoura.operators.staging import stage_sales
from tesoura.plans import duckdb_sql as Q
from tesoura.sources import tables as T
from tesoura.sources.storage import materialize


def _curated(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "staff": T.staff(spark, tables_dir),
        "commission_overrides": T.commission_overrides(spark, tables_dir),
        "expense_entries": T.expense_entries(spark, tables_dir),
    }


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns of the hand-kept tables, one row per value."""
    return q.check_required(_curated(spark, tables_dir))


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract models, expense types and expense payment methods outside their lists."""
    return q.check_domain(T.staff(spark, tables_dir), T.expense_entries(spark, tables_dir))


def check_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses with installment fields under a method other than credit card."""
    return q.check_installments(T.expense_entries(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one row: staff names, override pairs, sales fingerprints."""
    hashed = fingerprint_sales(T.report_lines(spark, tables_dir))
    return q.check_unique(T.staff(spark, tables_dir), T.commission_overrides(spark, tables_dir), hashed)


def _reference_dims(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    professionals = dims.load_professionals(T.staff(spark, tables_dir))[0]
    services = dims.build_services(dims.screen_catalog(T.catalog_lines(spark, tables_dir)))
    return professionals, services


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission overrides naming an unknown professional, service, or both."""
    professionals, services = _reference_dims(spark, tables_dir)
    return q.check_references(T.commission_overrides(spark, tables_dir), professionals, services)


def check_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts too long and amounts too large for their warehouse columns."""
    staged = stage_sales(type_sales(T.report_lines(spark, tables_dir)))
    return q.check_bounds(staged, T.staff(spark, tables_dir), T.expense_entries(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per (table, rule) across all inputs, before a load.

    Report lines are typed once (checkpointed); the reject, uniqueness and
    length checks read that checkpoint.
    """
    typed = materialize(type_sales(T.report_lines(spark, tables_dir)))
    rejects = (
        typed.filter(F.col("reject_reason").isNotNull())
        .groupBy(F.lit("report_lines").alias("table_name"), F.concat(F.lit("reject:"), "reject_reason").alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    clean = clean_catalog(T.catalog_lines(spark, tables_dir))
    catalog_rules = F.filter(
        F.array(
            F.when(~F.col("duration_valid"), F.lit("duration")),
            F.when(F.col("overflow").isNotNull(), F.concat(F.lit("overflow:"), "overflow")),
        ),
        lambda x: x.isNotNull(),
    )
    catalog = (
        clean.select(F.explode(catalog_rules).alias("rule"))
        .groupBy(F.lit("catalog_lines").alias("table_name"), "rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    curated = _curated(spark, tables_dir)
    required = q.count_rules(q.check_required(curated), F.lit("required"))
    domain = q.count_rules(q.check_domain(curated["staff"], curated["expense_entries"]), F.lit("domain"))
    installments = q.check_installments(curated["expense_entries"]).groupBy(
        F.lit("expense_entries").alias("table_name"), F.lit("installments").alias("rule")
    ).agg(F.count(F.lit(1)).alias("violations"))
    hashed = typed.select("line_id", "unique_hash")
    unique = (
        q.check_unique(curated["staff"], curated["commission_overrides"], hashed)
        .groupBy("table_name", F.lit("unique").alias("rule"))
        .agg(F.sum(F.col("rows") - 1).cast("bigint").alias("violations"))
    )
    professionals, services = _reference_dims(spark, tables_dir)
    reference = (
        q.check_references(curated["commission_overrides"], professionals, services)
        .groupBy(F.lit("commission_overrides").alias("table_name"), F.lit("reference").alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    bounds = q.count_rules(
        q.check_bounds(stage_sales(typed), curated["staff"], curated["expense_entries"]),
        F.concat(F.lit("bounds:"), F.col("column_name")),
    )
    out = rejects
    for part in (catalog, required, domain, installments, unique, reference, bounds):
        out = out.unionByName(part)
    return out.select("table_name", "rule", F.col("violations").cast("bigint")).filter(F.col("violations") > 0)


# Reference SQL (DuckDB) of the checks above, over the input tables.
CHECK_REQUIRED_SQL = """
SELECT 'staff' AS table_name, entry_id AS row_id, 'professional_name' AS column_name, 'required' AS rule
  FROM staff WHERE professional_name IS NULL
UNION ALL SELECT 'commission_overrides', entry_id, 'professional_name', 'required' FROM commission_overrides WHERE professional_name IS NULL
UNION ALL SELECT 'commission_overrides', entry_id, 'service_name', 'required' FROM commission_overrides WHERE service_name IS NULL
UNION ALL SELECT 'commission_overrides', entry_id, 'commission_percentage', 'required' FROM commission_overrides WHERE commission_percentage IS NULL
UNION ALL SELECT 'expense_entries', expense_id, 'payment_date', 'required' FROM expense_entries WHERE payment_date IS NULL
UNION ALL SELECT 'expense_entries', expense_id, 'reference_month', 'required' FROM expense_entries WHERE reference_month IS NULL
UNION ALL SELECT 'expense_entries', expense_id, 'amount', 'required' FROM expense_entries WHERE amount IS NULL"""
CHECK_DOMAIN_SQL = """
SELECT 'staff' AS table_name, entry_id AS row_id, 'contract_model' AS column_name, contract_model AS value
  FROM staff WHERE contract_model IS NOT NULL AND contract_model NOT IN ('PJ', 'CLT', 'Sócio')
UNION ALL SELECT 'expense_entries', expense_id, 'expense_type', expense_type FROM expense_entries
  WHERE expense_type IS NOT NULL AND expense_type NOT IN ('Fixo', 'Variável')
UNION ALL SELECT 'expense_entries', expense_id, 'payment_method', payment_method FROM expense_entries
  WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Dinheiro', 'PIX', 'Crédito', 'Débito')"""
CHECK_INSTALLMENTS_SQL = """
SELECT expense_id, payment_method, installments, current_installment FROM expense_entries
WHERE payment_method IS NOT NULL AND payment_method <> 'Crédito'
  AND (installments IS NOT NULL OR current_installment IS NOT NULL)"""
_UNIQUE_CTES = f"""keys AS (
  SELECT 'staff' AS table_name, professional_name AS key_value, entry_id AS row_id FROM staff WHERE professional_name IS NOT NULL
  UNION ALL SELECT 'commission_overrides', professional_name || '|' || {Q.catalog_key('service_name')}, entry_id
    FROM commission_overrides WHERE professional_name IS NOT NULL AND service_name IS NOT NULL
  UNION ALL SELECT 'report_lines', unique_hash, line_id FROM typed),
repeated AS (
  SELECT table_name, key_value, count(*)::BIGINT AS rows, min(row_id)::BIGINT AS first_row_id FROM keys
  GROUP BY table_name, key_value HAVING count(*) > 1)"""
CHECK_UNIQUE_SQL = f"WITH {Q.TYPED}, {_UNIQUE_CTES} SELECT * FROM repeated"
_REFERENCE_CTE = f"""missing_refs AS (
  SELECT o.entry_id, o.professional_name, o.service_name,
    CASE WHEN p.professional_id IS NULL AND s.service_id IS NULL THEN 'both'
         WHEN p.professional_id IS NULL THEN 'professional' WHEN s.service_id IS NULL THEN 'service' END AS missing
  FROM commission_overrides o
  LEFT JOIN staff_dim p ON p.professional_name = o.professional_name
  LEFT JOIN services s ON s.service_name = {Q.catalog_key('o.service_name')})"""
_DIM_CTES = f"{Q.CLEAN_CATALOG}, {Q.SERVICES}, {Q.STAFF_SCREENED}, {Q.STAFF_DIM}"
CHECK_REFERENCES_SQL = f"WITH {_DIM_CTES}, {_REFERENCE_CTE} SELECT * FROM missing_refs WHERE missing IS NOT NULL"
_BOUNDS_CTE = """bounds AS (
  SELECT 'report_lines' AS table_name, line_id AS row_id, c.column_name, c.size FROM staged,
    (SELECT unnest([
      {'column_name': 'order_code', 'size': length(rtrim(order_code)), 'limit': 50},
      {'column_name': 'payment_method', 'size': length(rtrim(payment_method)), 'limit': 50},
      {'column_name': 'client_phone', 'size': length(rtrim(client_phone)), 'limit': 50},
      {'column_name': 'professional_name', 'size': length(rtrim(professional_name)), 'limit': 100},
      {'column_name': 'service_name', 'size': length(rtrim(service_name)), 'limit': 100},
      {'column_name': 'client_name', 'size': length(rtrim(client_name)), 'limit': 100}]) AS c)
    WHERE c.size > c."limit"
  UNION ALL SELECT 'staff', entry_id, 'monthly_fixed_cost', length(split_part(abs(monthly_fixed_cost)::VARCHAR, '.', 1))
    FROM staff WHERE monthly_fixed_cost IS NOT NULL AND try_cast(monthly_fixed_cost AS DECIMAL(10,2)) IS NULL
  UNION ALL SELECT 'expense_entries', expense_id, 'amount', length(split_part(abs(amount)::VARCHAR, '.', 1))
    FROM expense_entries WHERE amount IS NOT NULL AND try_cast(amount AS DECIMAL(10,2)) IS NULL)"""
CHECK_BOUNDS_SQL = f"""WITH {Q.TYPED}, {Q.STAGED}, {_BOUNDS_CTE}
SELECT table_name, row_id, column_name, size::INTEGER AS size FROM bounds"""
DATA_QUALITY_REPORT_SQL = f"""WITH {Q.TYPED}, {Q.STAGED}, {_DIM_CTES}, {_UNIQUE_CTES}, {_REFERENCE_CTE}, {_BOUNDS_CTE},
counts AS (
  SELECT 'report_lines' AS table_name, 'reject:' || reject_reason AS rule, count(*) AS violations FROM typed
    WHERE reject_reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'catalog_lines', 'duration', count(*) FROM clean_catalog WHERE NOT duration_valid
  UNION ALL SELECT 'catalog_lines', 'overflow:' || overflow, count(*) FROM clean_catalog WHERE overflow IS NOT NULL GROUP BY ALL
  UNION ALL SELECT table_name, 'required', count(DISTINCT row_id) FROM ({CHECK_REQUIRED_SQL}) GROUP BY ALL
  UNION ALL SELECT table_name, 'domain', count(DISTINCT row_id) FROM ({CHECK_DOMAIN_SQL}) GROUP BY ALL
  UNION ALL SELECT 'expense_entries', 'installments', count(*) FROM ({CHECK_INSTALLMENTS_SQL})
  UNION ALL SELECT table_name, 'unique', sum(rows - 1) FROM repeated GROUP BY ALL
  UNION ALL SELECT 'commission_overrides', 'reference', count(*) FROM missing_refs WHERE missing IS NOT NULL
  UNION ALL SELECT table_name, 'bounds:' || column_name, count(DISTINCT row_id) FROM bounds GROUP BY ALL)
SELECT table_name, rule, violations::BIGINT AS violations FROM counts WHERE violations > 0"""
