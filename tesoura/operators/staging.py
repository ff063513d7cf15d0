"""Staging of typed sales: join keys, repaired names, unified payments, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoura.functions.temporal import month_start, weekday_number
from tesoura.functions.text import blank_if_null, normalize_payment, repair_utf8, upper_key

STAGED_COLUMNS = (
    "line_id",
    "service_date",
    "order_code",
    "service_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "professional_name",
    "client_name",
    "client_phone",
    "payment_method",
    "unique_hash",
)


def normalize_keys(df: DataFrame, cols=("service_name", "category")) -> DataFrame:
    """Service and category join keys: spaces trimmed, upper-cased (garbled text stays garbled)."""
    return df.withColumns({c: upper_key(blank_if_null(F.col(c))) for c in cols})


def repair_encoding(df: DataFrame, cols=("professional_name", "client_name")) -> DataFrame:
    """Repair names whose UTF-8 bytes were read as Latin-1; everything else unchanged."""
    return df.withColumns({c: repair_utf8(F.col(c)) for c in cols})


def normalize_payments(df: DataFrame, col: str = "payment_method") -> DataFrame:
    """Unify payment labels by case-insensitive prefix ('pix...', '*credito pacote...')."""
    return df.withColumn(col, normalize_payment(F.col(col)))


def stage_sales(typed: DataFrame) -> DataFrame:
    """The staging view over typed sales (valid lines only when a reject reason is present).

    Balance, CPF and e-mail are dropped; no deduplication happens here.
    """
    if "reject_reason" in typed.columns:
        typed = typed.filter(F.col("reject_reason").isNull())
    staged = normalize_payments(repair_encoding(normalize_keys(typed)))
    keep = [c for c in STAGED_COLUMNS if c in staged.columns]
    return staged.select(*keep)


def add_calendar(df: DataFrame, date_col: str = "service_date") -> DataFrame:
    """Add ``service_month`` (first of month) and ``weekday_number`` (Sunday 0 .. Saturday 6)."""
    d = F.col(date_col)
    return df.withColumns({"service_month": month_start(d), "weekday_number": weekday_number(d)})
