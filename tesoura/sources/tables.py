"""Input tables: one Parquet dataset per table under a folder.

Report and catalog rows hold every CSV field as the text the file held, plus
their file name, line number and export time.  The hand-kept tables (staff,
commission overrides, expenses) and the previously exported ledger are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_LINES = "report_lines"
CATALOG_LINES = "catalog_lines"
STAFF = "staff"
COMMISSION_OVERRIDES = "commission_overrides"
EXPENSE_ENTRIES = "expense_entries"
LEDGER_ROWS = "ledger_rows"

# The text fields of a sales report row, in the raw table's column order.
REPORT_TEXT_FIELDS = (
    "service_date",
    "order_code",
    "service_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "balance",
    "professional_name",
    "client_name",
    "client_cpf",
    "client_email",
    "client_phone",
    "payment_method",
)

# The text fields of a service catalog row.
CATALOG_TEXT_FIELDS = ("service_name", "category", "price", "cost", "duration", "commission")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer partitions than cores.

    Typing a report line (regular expressions, Unicode case mapping, SHA-256)
    is CPU-heavy; a table stored as a few large files would otherwise be typed
    by a few tasks.  Inputs that already arrive in many partitions (the usual
    case for a large table) are left as they are, so they pay no shuffle.
    Rows are hashed on ``key``, a unique column, so the split is even and
    needs no sort.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales report rows, spread over the cores when stored as few files."""
    return spread(read_table(spark, tables_dir, REPORT_LINES), "line_id")


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service catalog rows."""
    return read_table(spark, tables_dir, CATALOG_LINES)


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept professional register."""
    return read_table(spark, tables_dir, STAFF)


def commission_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-kept professional-by-service commission rates."""
    return read_table(spark, tables_dir, COMMISSION_OVERRIDES)


def expense_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-entered expense payments."""
    return read_table(spark, tables_dir, EXPENSE_ENTRIES)


def ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appointment ledger as exported earlier, spread over the cores when stored as few files."""
    return spread(read_table(spark, tables_dir, LEDGER_ROWS), "sheet_row")
