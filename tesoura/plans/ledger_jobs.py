"""Entry points of the ledger export; each takes ``(spark, tables_dir)``.

Jobs that append work on a copy of the given ledger in the session's
checkpoint folder, so the input tables are never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.functions.contacts import format_phone
from tesoura.functions.text import fold_name, map_payment_label
from tesoura.operators import ledger as lg
from tesoura.plans import duckdb_sql as Q
from tesoura.plans.fact_jobs import fact_rows
from tesoura.plans.ledger_sync import ledger_batch
from tesoura.plans.ledger_sync import rekey_ledger as rekey
from tesoura.plans.ledger_sync import sync_ledger as sync_into
from tesoura.sources import tables as T
from tesoura.sources.ledger_store import append_ledger as append_rows
from tesoura.sources.ledger_store import ledger_size, ledger_table, read_ledger as read_keys
from tesoura.sources.storage import fresh_dir, materialize


def keep_numeric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines whose total reads as a number (zero and refunds included)."""
    return lg.keep_numeric_totals(T.report_lines(spark, tables_dir)).select("line_id", "total_amount")


def add_external_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger key of each line with a numeric total: order, service and total text."""
    return lg.add_external_id(lg.keep_numeric_totals(T.report_lines(spark, tables_dir))).select(
        "line_id", "external_id"
    )


def scrub_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client phone and name cleaned for the ledger (float suffix, null words, NULLs)."""
    return lg.scrub_contacts(T.report_lines(spark, tables_dir)).select("line_id", "client_phone", "client_name")


def format_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client phones in the Brazilian (DD) layout where they have 10 or 11 digits."""
    return T.report_lines(spark, tables_dir).select("line_id", format_phone(F.col("client_phone")).alias("client_phone"))


def fold_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client names as plain ASCII: stripped, repaired, accents removed."""
    return T.report_lines(spark, tables_dir).select("line_id", fold_name(F.col("client_name")).alias("client_name"))


def map_payment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment texts with the two exact ledger relabels applied."""
    return T.report_lines(spark, tables_dir).select(
        "line_id", map_payment_label(F.col("payment_method")).alias("payment_method")
    )


def load_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines prepared for the ledger: numeric totals, scrubbed contacts, keys."""
    return lg.load_appointments(T.report_lines(spark, tables_dir)).select(*lg.APPOINTMENT_COLUMNS)


def new_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments whose key the given ledger does not hold yet (repeats in the batch kept)."""
    appointments = lg.load_appointments(T.report_lines(spark, tables_dir))
    ledger = read_keys(spark, T.table_path(tables_dir, T.LEDGER_ROWS))
    return lg.new_appointments(appointments, ledger).select("line_id", "external_id")


def format_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments in the ledger's eleven columns (plus line_id), origin 'Agenda'."""
    return lg.format_ledger(lg.load_appointments(T.report_lines(spark, tables_dir)))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row number and key of every row of the given ledger."""
    return read_keys(spark, T.table_path(tables_dir, T.LEDGER_ROWS))


def ledger_copy(spark: SparkSession, tables_dir: str) -> str:
    """Copy the given ledger to a fresh folder under the checkpoint root and return its path."""
    target = fresh_dir(spark, "ledger")
    T.ledger_rows(spark, tables_dir).write.parquet(target)
    return target


def sync_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export new report lines onto a copy of the ledger; returns the appended rows."""
    target = ledger_copy(spark, tables_dir)
    return sync_into(spark, T.report_lines(spark, tables_dir), target)


def sync_ledger_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync twice with the same report: the second run appends nothing."""
    target = ledger_copy(spark, tables_dir)
    report = T.report_lines(spark, tables_dir)
    before, _ = ledger_size(spark, target)
    first = sync_into(spark, report, target).count()
    second = sync_into(spark, report, target).count()
    after, _ = ledger_size(spark, target)
    return spark.createDataFrame(
        [(before, first, second, after)],
        "ledger_before bigint, first_appended bigint, second_appended bigint, ledger_after bigint",
    )


def rekey_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the keys of a copy of the ledger in today's form; each row's key before and after."""
    return rekey(spark, ledger_copy(spark, tables_dir))


def ledger_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that the ledger, once synced with the report, and the warehouse hold a different number of times."""
    target = ledger_copy(spark, tables_dir)
    sync_into(spark, T.report_lines(spark, tables_dir), target)
    return lg.ledger_differences(ledger_table(spark, target), fact_rows(spark, tables_dir))


def append_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the sync batch onto a copy of the ledger; rows before, appended and after."""
    target = ledger_copy(spark, tables_dir)
    before, _ = ledger_size(spark, target)
    batch = materialize(ledger_batch(spark, T.report_lines(spark, tables_dir), target), keep_partitions=True)
    appended = append_rows(spark, target, batch.drop("line_id"))
    after, _ = ledger_size(spark, target)
    return spark.createDataFrame(
        [(before, appended, after)], "rows_before bigint, rows_appended bigint, rows_after bigint"
    )


# Reference SQL (DuckDB) of the ledger queries above, over the input tables.
KEEP_NUMERIC_TOTALS_SQL = f"""SELECT line_id, {Q.amount('total_amount')} AS total_amount FROM report_lines
WHERE {Q.amount('total_amount')} IS NOT NULL"""
ADD_EXTERNAL_ID_SQL = f"WITH {Q.APPOINTMENTS} SELECT line_id, external_id FROM appointments"
SCRUB_CONTACTS_SQL = f"""SELECT line_id, {Q.scrub_phone('client_phone')} AS client_phone,
  {Q.blank('client_name')} AS client_name FROM report_lines"""
FORMAT_PHONES_SQL = f"SELECT line_id, {Q.format_phone('client_phone')} AS client_phone FROM report_lines"
FOLD_NAMES_SQL = f"SELECT line_id, {Q.fold_name('client_name')} AS client_name FROM report_lines"
MAP_PAYMENT_LABELS_SQL = f"SELECT line_id, {Q.ledger_payment('payment_method')} AS payment_method FROM report_lines"
LOAD_APPOINTMENTS_SQL = f"""WITH {Q.APPOINTMENTS}
SELECT line_id, service_date, order_code, service_name, category, quantity, total_amount, professional_name,
  client_name, client_phone, payment_method, external_id FROM appointments"""
_LEDGER_KEYS = "ledger_keys AS (SELECT DISTINCT external_id FROM ledger_rows WHERE external_id IS NOT NULL)"
NEW_APPOINTMENTS_SQL = f"""WITH {Q.APPOINTMENTS}, {_LEDGER_KEYS}
SELECT line_id, external_id FROM appointments WHERE external_id NOT IN (SELECT external_id FROM ledger_keys)"""
FORMAT_LEDGER_SQL = f"WITH {Q.APPOINTMENTS}, {Q.FORMATTED} SELECT * FROM formatted"
READ_LEDGER_SQL = "SELECT sheet_row, external_id FROM ledger_rows"
SYNC_LEDGER_SQL = f"""WITH {Q.APPOINTMENTS}, {Q.FORMATTED}, {_LEDGER_KEYS}
SELECT * FROM formatted WHERE external_id NOT IN (SELECT external_id FROM ledger_keys)"""
SYNC_LEDGER_RERUN_SQL = f"""WITH {Q.APPOINTMENTS}, {_LEDGER_KEYS},
n AS (SELECT count(*) AS c FROM appointments WHERE external_id NOT IN (SELECT external_id FROM ledger_keys))
SELECT (SELECT count(*) FROM ledger_rows)::BIGINT AS ledger_before, (SELECT c FROM n)::BIGINT AS first_appended,
  0::BIGINT AS second_appended, ((SELECT count(*) FROM ledger_rows) + (SELECT c FROM n))::BIGINT AS ledger_after"""
APPEND_LEDGER_SQL = f"""WITH {Q.APPOINTMENTS}, {_LEDGER_KEYS},
n AS (SELECT count(*) AS c FROM appointments WHERE external_id NOT IN (SELECT external_id FROM ledger_keys))
SELECT (SELECT count(*) FROM ledger_rows)::BIGINT AS rows_before, (SELECT c FROM n)::BIGINT AS rows_appended,
  ((SELECT count(*) FROM ledger_rows) + (SELECT c FROM n))::BIGINT AS rows_after"""
_ORDER, _TOTAL = "split_part(external_id, '|', 1)", "split_part(external_id, '|', -1)"
REKEY_LEDGER_SQL = f"""SELECT sheet_row, external_id AS previous_id,
  CASE WHEN len(string_split(external_id, '|')) >= 3 AND {Q.amount(_TOTAL)} IS NOT NULL
    THEN regexp_replace({_ORDER}, '(\\.0)+$', '') || substr(external_id, length({_ORDER}) + 1, length(external_id) - length({_ORDER}) - length({_TOTAL}))
      || {Q.money_key(Q.amount(_TOTAL))}
    ELSE external_id END AS external_id
FROM ledger_rows"""
LEDGER_DIFFERENCES_SQL = f"""WITH {Q.WAREHOUSE_CTES}, {Q.APPOINTMENTS}, {_LEDGER_KEYS},
ledger AS (
  SELECT service_date, professional_name, service_name, total_amount FROM ledger_rows
  UNION ALL SELECT service_date, professional_name, service_name, total_amount::DOUBLE FROM appointments
  WHERE external_id NOT IN (SELECT external_id FROM ledger_keys)),
both_sides AS (
  SELECT {Q.day_first('service_date')} AS service_date, coalesce({Q.repair('professional_name')}, '') AS professional_name,
    {Q.upper_key('service_name')} AS service_name, try_cast(total_amount::VARCHAR AS DECIMAL(10,2)) AS total, 1 AS side FROM ledger
  UNION ALL SELECT service_date, coalesce(professional_name, ''), coalesce(service_name, ''), gross_revenue, 0 FROM facts
  WHERE gross_revenue IS NOT NULL)
SELECT service_date, professional_name, service_name, total, sum(side)::BIGINT AS ledger_lines, sum(1 - side)::BIGINT AS fact_lines
FROM both_sides GROUP BY ALL HAVING sum(side) <> sum(1 - side)"""
