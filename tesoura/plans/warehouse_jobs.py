"""Entry points of the warehouse loads; each takes ``(spark, tables_dir)``.

Every job builds a fresh warehouse under the session's checkpoint folder
(``spark.checkpoint.dir``), runs its load steps there and returns what they
wrote, read back from storage.  ``SalesWarehouse`` is the API for loading a
warehouse that lives somewhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.operators import dimensions as dims
from tesoura.operators.facts import FACT_COLUMNS
from tesoura.operators.sales_typing import RAW_COLUMNS
from tesoura.plans import duckdb_sql as Q
from tesoura.plans.warehouse import QUARANTINE, STRICT, SalesRejected, SalesWarehouse
from tesoura.plans.warehouse import init_warehouse as init_tables
from tesoura.sources import tables as T
from tesoura.sources.storage import fresh_dir, materialize

RAW_OUTPUT = ("id", *[c for c in RAW_COLUMNS if c != "unique_hash"], "source_report", "unique_hash")
PROFESSIONAL_OUTPUT = dims.PROFESSIONAL_COLUMNS
SERVICE_OUTPUT = dims.SERVICE_COLUMNS


def new_warehouse(spark: SparkSession, policy: str = QUARANTINE) -> SalesWarehouse:
    """A warehouse in a fresh folder under the checkpoint root."""
    return SalesWarehouse(spark, fresh_dir(spark, "warehouse"), policy)


def curated(wh: SalesWarehouse, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the hand-kept tables (staff, overrides, expenses) into the warehouse."""
    return wh.load_curated_tables(
        T.staff(spark, tables_dir),
        T.commission_overrides(spark, tables_dir),
        T.catalog_lines(spark, tables_dir),
        T.expense_entries(spark, tables_dir),
    )


def quarantine_refresh(spark: SparkSession, tables_dir: str) -> SalesWarehouse:
    """A fresh warehouse after curated tables and one quarantine refresh of all inputs."""
    wh = new_warehouse(spark)
    curated(wh, spark, tables_dir)
    wh.refresh(T.catalog_lines(spark, tables_dir), T.report_lines(spark, tables_dir))
    return wh


def facts_of(wh: SalesWarehouse) -> DataFrame:
    """The warehouse's stored facts in their published columns."""
    return wh.fact_sales().select(*FACT_COLUMNS)


def refresh_warehouse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole load with bad lines set aside; returns the stored fact table."""
    return facts_of(quarantine_refresh(spark, tables_dir))


def rebuild_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A warehouse rebuilt from all past exports with the terms known at each one's day; returns the stored fact table."""
    wh = new_warehouse(spark)
    wh.rebuild(*[read(spark, tables_dir) for read in (T.staff, T.commission_overrides, T.catalog_lines, T.report_lines)])
    return facts_of(wh)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole load under the strict policy; a sales typing error fails it and nothing of sales is stored.

    Returns the stored fact table, which is empty when the run failed.
    """
    wh = new_warehouse(spark, STRICT)
    curated(wh, spark, tables_dir)
    try:
        wh.refresh(T.catalog_lines(spark, tables_dir), T.report_lines(spark, tables_dir))
    except SalesRejected:
        pass
    return facts_of(wh)


def load_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict raw load into an empty table: all lines or none."""
    wh = new_warehouse(spark, STRICT)
    try:
        wh.load_raw_sales(T.report_lines(spark, tables_dir))
    except SalesRejected:
        pass
    return wh.raw_sales().select(*RAW_OUTPUT)


def load_raw_sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales loaded once per fingerprint, unreadable lines set aside."""
    wh = new_warehouse(spark)
    wh.load_raw_sales(T.report_lines(spark, tables_dir))
    return wh.raw_sales().select(*RAW_OUTPUT)


def load_service_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict catalog load into an empty dimension; skipped (no rows) when any line is unreadable."""
    wh = new_warehouse(spark, STRICT)
    wh.load_service_catalog(T.catalog_lines(spark, tables_dir))
    return wh.store.read("dim_services").select(*SERVICE_OUTPUT)


def load_service_catalog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service dimension from every readable catalog line, last line per name winning."""
    wh = new_warehouse(spark)
    wh.load_service_catalog(T.catalog_lines(spark, tables_dir))
    return wh.store.read("dim_services").select(*SERVICE_OUTPUT)


def load_professionals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Professional dimension from the staff register, invalid rows set aside."""
    wh = new_warehouse(spark)
    wh.load_professionals(T.staff(spark, tables_dir))
    return wh.store.read("dim_professionals").select(*PROFESSIONAL_OUTPUT)


def load_commission_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission exceptions resolved to dimension ids, latest entry per pair winning."""
    wh = new_warehouse(spark)
    wh.load_professionals(T.staff(spark, tables_dir))
    wh.load_service_catalog(T.catalog_lines(spark, tables_dir))
    wh.load_commission_overrides(T.commission_overrides(spark, tables_dir))
    return wh.store.read("dim_commission_exceptions").select(*dims.EXCEPTION_COLUMNS)


def load_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense fact rows that pass the expense rules."""
    wh = new_warehouse(spark)
    wh.load_expenses(T.expense_entries(spark, tables_dir))
    return wh.store.read("fact_expenses")


def load_curated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded and set aside per hand-kept table for one curated load."""
    return curated(new_warehouse(spark), spark, tables_dir)


def seed_professionals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Professionals added from raw sales on top of the staff register."""
    wh = new_warehouse(spark)
    wh.load_professionals(T.staff(spark, tables_dir))
    before = dims.max_id(wh.store.read("dim_professionals"), "professional_id")
    wh.load_raw_sales(T.report_lines(spark, tables_dir))
    wh.seed_professionals()
    return (
        wh.store.read("dim_professionals")
        .filter(F.col("professional_id") > before)
        .select(*PROFESSIONAL_OUTPUT)
    )


def distinct_professionals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct professional names of raw sales after encoding repair."""
    wh = new_warehouse(spark)
    wh.load_raw_sales(T.report_lines(spark, tables_dir))
    return dims.distinct_professionals(wh.raw_sales())


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the defaults the load fills: report code and one load time per run."""
    wh = new_warehouse(spark)
    wh.load_raw_sales(T.report_lines(spark, tables_dir))
    return wh.raw_sales().select("unique_hash", "source_report", "extracted_at")


def warehouse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row a quarantine refresh sets aside: its table, row id and first failing rule."""
    wh = quarantine_refresh(spark, tables_dir)
    return wh.store.read("quarantine").select("table_name", "row_id", "rule")


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files found and rows read, appended and set aside per source for one quarantine refresh."""
    return quarantine_refresh(spark, tables_dir).summary_frame()


def onboard_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-rate rules for professionals seeded from sales, appended to the exception table."""
    wh = new_warehouse(spark)
    curated(wh, spark, tables_dir)
    wh.load_service_catalog(T.catalog_lines(spark, tables_dir))
    before = dims.max_id(wh.store.read("dim_professionals"), "professional_id")
    _, months = wh.load_raw_sales(T.report_lines(spark, tables_dir))
    wh.seed_professionals(months)
    added = wh.onboard_commissions(before)
    return added.select("professional_name", "service_name", "commission_percentage")


def refresh_warehouse_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated tables once, then the refresh twice on the same inputs: nothing is added or changed."""
    wh = new_warehouse(spark)
    curated(wh, spark, tables_dir)
    catalog, report = T.catalog_lines(spark, tables_dir), T.report_lines(spark, tables_dir)
    tables = ("raw_sales", "dim_services", "dim_professionals", "fact_sales")
    clock = {"raw_sales": ("extracted_at",), "fact_sales": ("created_at",)}

    def snapshot() -> dict[str, DataFrame]:
        whole_row = lambda rows: F.unhex(F.sha2(F.to_json(F.struct(*rows.columns)), 256)).alias("row")
        stored = {t: wh.store.read(t).drop(*clock.get(t, ())) for t in tables}
        return {t: rows.select(whole_row(rows)) for t, rows in stored.items()}

    wh.refresh(catalog, report)
    first = {t: materialize(rows) for t, rows in snapshot().items()}
    SalesWarehouse(spark, wh.store.root).refresh(catalog, report)
    second = snapshot()
    rows = []
    for t in tables:
        both = first[t].select("row", F.lit(1).alias("n")).unionByName(second[t].select("row", F.lit(-1).alias("n")))
        changed = both.groupBy("row").agg(F.abs(F.sum("n")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        rows.append((t, first[t].count(), second[t].count(), changed))
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, changed_rows bigint"
    )


def init_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty warehouse (three layers, all tables, the staging view) and list what was made."""
    return init_tables(spark, fresh_dir(spark, "warehouse"))


# Reference SQL (DuckDB) of the loads above whose results are fixed, over the input tables.
_ALL = f"WITH {Q.WAREHOUSE_CTES}, {Q.EXPENSES_KEPT}"
REFRESH_WAREHOUSE_QUARANTINE_SQL = f"{_ALL} SELECT {Q.FACT_COLUMNS_SQL} FROM facts"
REFRESH_WAREHOUSE_SQL = f"""{_ALL}
SELECT {Q.FACT_COLUMNS_SQL} FROM facts_all
WHERE (SELECT count(*) FROM typed WHERE reject_reason IS NOT NULL) = 0
  AND (SELECT count(*) FROM clean_catalog WHERE NOT duration_valid OR overflow IS NOT NULL) = 0"""
LOAD_SERVICE_CATALOG_QUARANTINE_SQL = f"""WITH {Q.CLEAN_CATALOG}, {Q.SERVICES}
SELECT service_id, service_name, base_category, base_price, avg_cost, duration_seconds,
  default_commission_percentage, is_active FROM services"""
LOAD_SERVICE_CATALOG_SQL = f"""{LOAD_SERVICE_CATALOG_QUARANTINE_SQL}
WHERE (SELECT count(*) FROM clean_catalog WHERE NOT duration_valid OR overflow IS NOT NULL) = 0"""
LOAD_PROFESSIONALS_SQL = f"WITH {Q.STAFF_SCREENED}, {Q.STAFF_DIM} SELECT * FROM staff_dim"
LOAD_COMMISSION_OVERRIDES_SQL = f"""{_ALL}
SELECT professional_id, service_id, professional_name, service_name, commission_percentage, created_at FROM exceptions"""
LOAD_EXPENSES_SQL = f"WITH {Q.EXPENSES_KEPT} SELECT * FROM expenses_kept"
LOAD_CURATED_TABLES_SQL = f"""{_ALL}
SELECT 'dim_professionals' AS table_name, (SELECT count(*) FROM staff_dim)::BIGINT AS loaded_rows,
  (SELECT count(*) FROM staff_screened WHERE reason IS NOT NULL)::BIGINT AS set_aside_rows
UNION ALL SELECT 'dim_commission_exceptions', (SELECT count(*) FROM exceptions),
  (SELECT count(*) FROM commission_overrides) - (SELECT count(*) FROM exceptions)
UNION ALL SELECT 'fact_expenses', (SELECT count(*) FROM expenses_kept),
  (SELECT count(*) FROM expense_entries) - (SELECT count(*) FROM expenses_kept)"""
SEED_PROFESSIONALS_SQL = f"""{_ALL}
SELECT professional_id::INTEGER AS professional_id, professional_name, 'PJ' AS contract_model,
  NULL::DECIMAL(10,2) AS monthly_fixed_cost, NULL::DECIMAL(5,2) AS fixed_commission_rate, NULL::DATE AS hire_date,
  true AS is_active FROM seeded"""
DISTINCT_PROFESSIONALS_SQL = f"WITH {Q.TYPED}, {Q.RAW} SELECT DISTINCT {Q.repair('professional_name')} AS professional_name FROM raw"
LOAD_SUMMARY_SQL = f"""{_ALL}
SELECT 'catalog' AS source, (SELECT count(DISTINCT source_file) FROM catalog_lines)::BIGINT AS files_found,
  (SELECT count(*) FROM catalog_lines)::BIGINT AS rows_read, (SELECT count(*) FROM services)::BIGINT AS rows_appended,
  (SELECT count(*) FROM clean_catalog WHERE NOT duration_valid OR overflow IS NOT NULL)::BIGINT AS rows_set_aside,
  false AS skipped
UNION ALL SELECT 'sales', (SELECT count(DISTINCT source_file) FROM report_lines), (SELECT count(*) FROM report_lines),
  (SELECT count(*) FROM raw), (SELECT count(*) FROM typed WHERE reject_reason IS NOT NULL), false
UNION ALL SELECT 'facts', 0, (SELECT count(*) FROM raw), (SELECT count(*) FROM facts),
  (SELECT count(*) FROM facts_all) - (SELECT count(*) FROM facts), false"""
ONBOARD_COMMISSIONS_SQL = f"""{_ALL}
SELECT n.professional_name, s.service_name, s.default_commission_percentage AS commission_percentage
FROM seeded n, services s WHERE s.default_commission_percentage IS NOT NULL"""
REFRESH_WAREHOUSE_RERUN_SQL = f"""{_ALL}
SELECT 'raw_sales' AS table_name, (SELECT count(*) FROM raw)::BIGINT AS rows_after_first,
  (SELECT count(*) FROM raw)::BIGINT AS rows_after_second, 0::BIGINT AS changed_rows
UNION ALL SELECT 'dim_services', (SELECT count(*) FROM services), (SELECT count(*) FROM services), 0
UNION ALL SELECT 'dim_professionals', (SELECT count(*) FROM professionals), (SELECT count(*) FROM professionals), 0
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM facts), (SELECT count(*) FROM facts), 0"""
WAREHOUSE_QUARANTINE_SQL = f"""{_ALL}
SELECT 'staff' AS table_name, entry_id AS row_id, reason AS rule FROM staff_screened WHERE reason IS NOT NULL
UNION ALL SELECT 'commission_overrides', entry_id, coalesce(first_rule, 'unique') FROM (
  SELECT *, row_number() OVER (PARTITION BY professional_id, service_id, first_rule IS NULL
    ORDER BY created_at DESC, entry_id DESC) AS rk FROM overrides_screened)
  WHERE first_rule IS NOT NULL OR rk > 1
UNION ALL SELECT 'expense_entries', expense_id,
  CASE WHEN payment_date IS NULL OR reference_month IS NULL OR amount IS NULL THEN 'required'
       WHEN (expense_type IS NOT NULL AND expense_type NOT IN ('Fixo', 'Variável'))
         OR (payment_method IS NOT NULL AND payment_method NOT IN ('Dinheiro', 'PIX', 'Crédito', 'Débito')) THEN 'domain'
       WHEN payment_method IS NOT NULL AND payment_method <> 'Crédito'
         AND (installments IS NOT NULL OR current_installment IS NOT NULL) THEN 'installments'
       ELSE 'bounds' END
  FROM expense_entries WHERE expense_id NOT IN (SELECT expense_id FROM expenses_kept)
UNION ALL SELECT 'catalog_lines', line_id, CASE WHEN NOT duration_valid THEN 'duration' ELSE overflow END
  FROM clean_catalog WHERE NOT duration_valid OR overflow IS NOT NULL
UNION ALL SELECT 'report_lines', line_id, reject_reason FROM typed WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'raw_sales', r.line_id,
  CASE WHEN length(rtrim(f.order_code)) > 50 THEN 'bounds:order_code'
       WHEN length(rtrim(f.professional_name)) > 100 THEN 'bounds:professional_name'
       WHEN length(rtrim(f.service_name)) > 100 THEN 'bounds:service_name'
       WHEN length(rtrim(coalesce(f.category, ''))) > 50 THEN 'bounds:category'
       WHEN length(rtrim(f.payment_method)) > 50 THEN 'bounds:payment_method'
       WHEN length(rtrim(f.client_name)) > 100 THEN 'bounds:client_name'
       ELSE 'bounds:client_phone' END
  FROM facts_all f JOIN raw r ON r.unique_hash = f.unique_hash
  WHERE f.unique_hash NOT IN (SELECT unique_hash FROM facts)"""
# Each sale with the catalog line and the override that were the latest ones at its first export.
_PAST_RAW = """raw AS (
  SELECT t.*, l.exported_at FROM typed t JOIN (SELECT DISTINCT line_id, exported_at FROM report_lines) l USING (line_id)
  WHERE reject_reason IS NULL QUALIFY row_number() OVER (PARTITION BY unique_hash ORDER BY exported_at, line_id) = 1)"""
_LATEST_SERVICES = """services AS (
  SELECT row_number() OVER (ORDER BY service_name)::INTEGER AS service_id, service_name
  FROM (SELECT DISTINCT service_name FROM clean_catalog WHERE duration_valid AND overflow IS NULL))"""
_PAST_TERMS = f"""past_services AS (
  SELECT r.unique_hash, s.service_id, c.* FROM raw r
  JOIN clean_catalog c ON c.service_name = {Q.upper_key('r.service_name')} AND c.duration_valid AND c.overflow IS NULL
  JOIN (SELECT DISTINCT line_id, exported_at FROM catalog_lines) l ON l.line_id = c.line_id AND l.exported_at <= r.exported_at
  JOIN services s ON s.service_name = c.service_name
  QUALIFY row_number() OVER (PARTITION BY r.unique_hash ORDER BY l.exported_at DESC, c.line_id DESC) = 1),
past_exceptions AS (
  SELECT r.unique_hash, o.commission_percentage FROM raw r JOIN past_services s ON s.unique_hash = r.unique_hash
  JOIN staff_dim p ON p.professional_name = {Q.repair('r.professional_name')}
  JOIN commission_overrides o ON o.professional_name = p.professional_name AND {Q.catalog_key('o.service_name')} = s.service_name
    AND o.commission_percentage IS NOT NULL AND o.created_at <= r.exported_at
  QUALIFY row_number() OVER (PARTITION BY r.unique_hash ORDER BY o.created_at DESC, o.entry_id DESC) = 1)"""
REBUILD_HISTORY_SQL = f"""WITH {Q.TYPED}, {_PAST_RAW}, {Q.CLEAN_CATALOG}, {_LATEST_SERVICES}, {Q.STAFF_SCREENED}, {Q.STAFF_DIM}, {Q.PROFESSIONALS},
{_PAST_TERMS}, {Q.facts('past_services s ON s.unique_hash = r.unique_hash', 'past_exceptions e ON e.unique_hash = r.unique_hash')}
SELECT {Q.FACT_COLUMNS_SQL} FROM facts"""
