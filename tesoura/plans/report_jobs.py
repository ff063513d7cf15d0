"""Entry points of the business reports and export audits; each takes ``(spark, tables_dir)``.

Reports run over the facts that a quarantine refresh of the inputs stores
(``plans.model``); expense reports over the expense rows that pass the
expense rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tesoura.operators import audits
from tesoura.operators import reports as rp
from tesoura.operators.clients import client_directory as clients_of
from tesoura.operators.expenses import expenses_by_month as expenses_by_month_op
from tesoura.operators.expenses import load_expenses
from tesoura.operators.sales_typing import fingerprint_sales
from tesoura.plans import duckdb_sql as Q
from tesoura.plans.fact_jobs import fact_rows, raw_rows
from tesoura.plans.model import model_from_tables
from tesoura.sources import tables as T


def margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue, commission, cost and margin per service month."""
    return rp.margin_report(fact_rows(spark, tables_dir))


def productivity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per hour of service time for each professional."""
    return rp.productivity_report(fact_rows(spark, tables_dir))


def payment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by payment method within each month and its share of the month."""
    return rp.payment_split(fact_rows(spark, tables_dir))


def margin_by_month_professional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is the contribution margin per month and professional? From the raw report rows."""
    return rp.margin_by_month_professional(fact_rows(spark, tables_dir))


def commission_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and commission per month and commission waterfall level."""
    return rp.commission_by_level(fact_rows(spark, tables_dir, with_level=True))


def monthly_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contribution margin minus expenses booked to each month."""
    expenses = load_expenses(T.expense_entries(spark, tables_dir))
    return rp.monthly_result(fact_rows(spark, tables_dir), expenses)


def expenses_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid expenses per reference month, type and category."""
    return expenses_by_month_op(load_expenses(T.expense_entries(spark, tables_dir)))


def revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and margin per weekday (Sunday 0)."""
    return rp.revenue_by_weekday(fact_rows(spark, tables_dir))


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per catalog category within each month and its share of the month."""
    return rp.category_mix(fact_rows(spark, tables_dir))


def top_services_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten services with the most revenue in each month."""
    return rp.top_services_by_revenue(fact_rows(spark, tables_dir))


def approx_distinct_clients_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and an estimate of distinct clients served per month."""
    return rp.approx_distinct_clients_by_month(fact_rows(spark, tables_dir))


def approx_ticket_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per professional."""
    return rp.approx_ticket_percentiles(fact_rows(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and margin per service day: the batch view of the streaming daily table."""
    return rp.daily_revenue(fact_rows(spark, tables_dir))


def client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients of all raw sales, brought together by CPF, phone and e-mail."""
    return clients_of(raw_rows(spark, tables_dir))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients by the month of their first service, and how many of them came in each month since."""
    return rp.client_retention(fact_rows(spark, tables_dir))


def double_counted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that differently spelled exports brought in more than once, and the revenue counted too often."""
    return rp.double_counted_sales(fact_rows(spark, tables_dir))


def professional_month_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payroll view: commission owed per professional and month, by the level that set the rate."""
    model = model_from_tables(spark, tables_dir)
    return rp.professional_month_commission(model.facts(with_level=True, with_ids=False), model.professionals)


def export_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per export month by months between service and export, re-exports apart."""
    return audits.export_lag_profile(T.report_lines(spark, tables_dir))


def duplicate_export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file: lines, lines whose fingerprint appeared earlier, and new lines."""
    hashed = fingerprint_sales(T.report_lines(spark, tables_dir).select(
        "line_id", "source_file", "service_date", "order_code", "service_name",
        "professional_name", "client_name", "total_amount", "payment_method",
    ))
    return audits.duplicate_export_audit(hashed.select("line_id", "source_file", "unique_hash"))


# Reference SQL (DuckDB) of the reports above, over the input tables.
_FACTS = f"WITH {Q.WAREHOUSE_CTES}"
MARGIN_REPORT_SQL = f"""{_FACTS}
SELECT service_month, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS gross_revenue,
  sum(commission_value)::DECIMAL(20,2) AS commission_value, sum(service_avg_cost)::DECIMAL(20,2) AS service_avg_cost,
  sum(contribution_margin)::DECIMAL(20,2) AS contribution_margin
FROM facts GROUP BY service_month"""
PRODUCTIVITY_REPORT_SQL = f"""{_FACTS},
q AS (SELECT professional_name, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS revenue,
        sum(service_duration_seconds)::BIGINT AS service_seconds
      FROM facts WHERE gross_revenue IS NOT NULL AND service_duration_seconds > 0 GROUP BY professional_name)
SELECT professional_name, lines, revenue, service_seconds,
  {Q.exact_ratio('revenue', 'service_seconds', 3600)} AS revenue_per_hour FROM q"""
PAYMENT_SPLIT_SQL = f"""{_FACTS},
a AS (SELECT service_month, payment_method, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS revenue
      FROM facts GROUP BY service_month, payment_method),
b AS (SELECT *, sum(revenue) OVER (PARTITION BY service_month) AS month_revenue FROM a)
SELECT service_month, payment_method, lines, revenue, {Q.exact_share('revenue', 'month_revenue')} AS share_percent FROM b"""
MARGIN_BY_MONTH_PROFESSIONAL_SQL = f"""{_FACTS}
SELECT service_month, professional_name, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS gross_revenue,
  sum(commission_value)::DECIMAL(20,2) AS commission_value, sum(contribution_margin)::DECIMAL(20,2) AS contribution_margin
FROM facts GROUP BY service_month, professional_name"""
COMMISSION_BY_LEVEL_SQL = f"""{_FACTS}
SELECT service_month, level, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS gross_revenue,
  sum(commission_value)::DECIMAL(20,2) AS commission_value
FROM facts GROUP BY service_month, level"""
MONTHLY_RESULT_SQL = f"""{_FACTS}, {Q.EXPENSES_KEPT},
m AS (SELECT service_month AS month, sum(contribution_margin) AS margin FROM facts GROUP BY 1),
x AS (SELECT reference_month AS month, sum(amount) AS spent FROM expenses_kept GROUP BY 1)
SELECT coalesce(m.month, x.month) AS month, coalesce(m.margin, 0)::DECIMAL(20,2) AS contribution_margin,
  coalesce(x.spent, 0)::DECIMAL(20,2) AS expenses,
  (coalesce(m.margin, 0)::DECIMAL(20,2) - coalesce(x.spent, 0)::DECIMAL(20,2))::DECIMAL(21,2) AS net_result
FROM m FULL OUTER JOIN x ON m.month = x.month"""
EXPENSES_BY_MONTH_SQL = f"""WITH {Q.EXPENSES_KEPT}
SELECT reference_month, expense_type, category, count(*)::BIGINT AS entries, sum(amount)::DECIMAL(20,2) AS amount,
  count(installments)::BIGINT AS installment_entries
FROM expenses_kept GROUP BY reference_month, expense_type, category"""
REVENUE_BY_WEEKDAY_SQL = f"""{_FACTS}
SELECT weekday_number, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS gross_revenue,
  sum(contribution_margin)::DECIMAL(20,2) AS contribution_margin
FROM facts GROUP BY weekday_number"""
CATEGORY_MIX_SQL = f"""{_FACTS},
a AS (SELECT service_month, category, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS revenue
      FROM facts GROUP BY service_month, category),
b AS (SELECT *, sum(revenue) OVER (PARTITION BY service_month) AS month_revenue FROM a)
SELECT service_month, category, lines, revenue, {Q.exact_share('revenue', 'month_revenue')} AS share_percent FROM b"""
TOP_SERVICES_BY_REVENUE_SQL = f"""{_FACTS},
a AS (SELECT service_month, service_name, sum(gross_revenue)::DECIMAL(20,2) AS revenue FROM facts
      GROUP BY service_month, service_name HAVING sum(gross_revenue) IS NOT NULL)
SELECT service_month, rank::INTEGER AS rank, service_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY service_month ORDER BY revenue DESC, service_name ASC) AS rank FROM a)
WHERE rank <= 10"""
EXPORT_LAG_PROFILE_SQL = f"""WITH l AS (
  SELECT strptime(regexp_extract(source_file, '(?:^|/)([0-9]{{4}}-[0-9]{{2}})(?:/|$)', 1) || '-01', '%Y-%m-%d')::DATE AS file_month,
    date_trunc('month', {Q.day_first('service_date')})::DATE AS service_month,
    source_file LIKE '%\\_b.csv' ESCAPE '\\' AS reexport
  FROM report_lines)
SELECT file_month, date_diff('month', service_month, file_month)::INTEGER AS lag_months, reexport, count(*)::BIGINT AS lines
FROM l WHERE service_month IS NOT NULL GROUP BY ALL"""
DUPLICATE_EXPORT_AUDIT_SQL = f"""WITH {Q.TYPED},
f AS (SELECT source_file, line_id, min(line_id) OVER (PARTITION BY unique_hash) AS first_line FROM typed)
SELECT source_file, count(*)::BIGINT AS lines, sum((line_id > first_line)::INTEGER)::BIGINT AS repeated_lines,
  (count(*) - sum((line_id > first_line)::INTEGER))::BIGINT AS new_lines
FROM f GROUP BY source_file"""
DAILY_REVENUE_SQL = f"""{_FACTS}
SELECT service_date, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS gross_revenue,
  sum(contribution_margin)::DECIMAL(20,2) AS contribution_margin
FROM facts GROUP BY service_date"""
_CLIENT = Q.catalog_key("client_name")
CLIENT_RETENTION_SQL = f"""{_FACTS},
served AS (SELECT DISTINCT {_CLIENT} AS client, service_month FROM facts WHERE {_CLIENT} <> ''),
cohorts AS (SELECT client, min(service_month) AS cohort_month FROM served GROUP BY client),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_clients FROM cohorts GROUP BY cohort_month),
months AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, f.service_month)::INTEGER AS months_after,
    count(DISTINCT c.client)::BIGINT AS active_clients, sum(f.gross_revenue)::DECIMAL(20,2) AS gross_revenue
  FROM facts f JOIN cohorts c ON c.client = {Q.catalog_key('f.client_name')} GROUP BY 1, 2)
SELECT cohort_month, months_after, cohort_clients, active_clients,
  {Q.exact_share('active_clients', 'cohort_clients')}::DECIMAL(5,2) AS retention_percent, gross_revenue
FROM months JOIN sizes USING (cohort_month)"""
DOUBLE_COUNTED_SALES_SQL = f"""{_FACTS},
sales AS (SELECT service_date, {', '.join(f'{Q.catalog_key(c)} AS {c}' for c in rp.SALE_TEXTS)}, gross_revenue, count(*)::BIGINT AS lines
  FROM facts GROUP BY ALL)
SELECT *, (gross_revenue * (lines - 1))::DECIMAL(20,2) AS extra_revenue FROM sales WHERE lines > 1"""
PROFESSIONAL_MONTH_COMMISSION_SQL = f"""{_FACTS},
owed AS (SELECT service_month, professional_name, count(*)::BIGINT AS lines, sum(gross_revenue)::DECIMAL(20,2) AS gross_revenue,
    coalesce(sum(commission_value) FILTER (level = 'exception'), 0)::DECIMAL(20,2) AS exception_commission,
    coalesce(sum(commission_value) FILTER (level = 'fixed'), 0)::DECIMAL(20,2) AS fixed_commission,
    coalesce(sum(commission_value) FILTER (level = 'service'), 0)::DECIMAL(20,2) AS service_commission,
    coalesce(sum(commission_value), 0)::DECIMAL(20,2) AS commission_value
  FROM facts GROUP BY service_month, professional_name)
SELECT service_month, o.professional_name, CASE WHEN s.professional_name IS NULL THEN 'PJ' ELSE s.contract_model END AS contract_model,
  lines, gross_revenue, exception_commission, fixed_commission, service_commission, commission_value
FROM owed o LEFT JOIN staff_dim s USING (professional_name)"""
