"""Typing of sales report lines: fingerprint, dates, quantities, amounts, and the raw-table row.

All steps are narrow projections over the report rows (no shuffle), so they
run in the scan's stage and scale with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoura.functions.fingerprint import sales_fingerprint
from tesoura.functions.numbers import parse_amount, parse_quantity
from tesoura.functions.temporal import parse_day_first
from tesoura.functions.text import blank_if_null
from tesoura.sources.tables import REPORT_TEXT_FIELDS

# Text fields kept as written in the raw table ('' for NULL, no trimming).
KEPT_TEXT = (
    "order_code",
    "service_name",
    "category",
    "professional_name",
    "client_name",
    "client_cpf",
    "client_email",
    "client_phone",
    "payment_method",
)

AMOUNT_FIELDS = ("unit_price", "total_amount", "balance")

# Typed raw-sales columns in table order (before the load adds id, source_report, load time).
RAW_COLUMNS = (
    "line_id",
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
    "unique_hash",
)


def fingerprint_column(df: DataFrame) -> Column:
    """The fingerprint expression over the report text columns of ``df``."""
    return sales_fingerprint(
        F.col("service_date"),
        F.col("order_code"),
        F.col("service_name"),
        F.col("professional_name"),
        F.col("client_name"),
        F.col("total_amount"),
        F.col("payment_method"),
    )


def fingerprint_sales(df: DataFrame) -> DataFrame:
    """Add ``unique_hash``, the SHA-256 deduplication key over seven source fields."""
    return df.withColumn("unique_hash", fingerprint_column(df))


def type_dates(df: DataFrame) -> DataFrame:
    """Replace the service date text by a date and add ``date_valid``."""
    d = parse_day_first(F.col("service_date"))
    return df.withColumns({"service_date": d, "date_valid": d.isNotNull()})


def type_quantities(df: DataFrame) -> DataFrame:
    """Replace the quantity text by an int and add ``quantity_valid``."""
    q, ok = parse_quantity(F.col("quantity"))
    return df.withColumns({"quantity": q, "quantity_valid": ok})


def type_amounts(df: DataFrame) -> DataFrame:
    """Replace unit price, total and balance by money values and add ``bad_amounts`` (0 to 3)."""
    values, flags = {}, []
    for name in AMOUNT_FIELDS:
        v, ok = parse_amount(F.col(name))
        values[name] = v
        flags.append(F.when(ok, 0).otherwise(1))
    bad = flags[0] + flags[1] + flags[2]
    return df.withColumns({**values, "bad_amounts": bad})


def type_sales(df: DataFrame) -> DataFrame:
    """Type report lines into raw-table columns with a ``reject_reason``.

    ``reject_reason`` names the first unreadable field in the order
    service_date, quantity, unit_price, total_amount, balance; an unreadable
    field itself becomes NULL.  The nine text fields are kept as written.
    Rows read from files keep ``line_order``, and rejected ones their fields as
    written in ``fields``.
    """
    date = parse_day_first(F.col("service_date"))
    qty, qty_ok = parse_quantity(F.col("quantity"))
    amounts = {name: parse_amount(F.col(name)) for name in AMOUNT_FIELDS}
    reason = F.when(date.isNull(), F.lit("service_date")).when(~qty_ok, F.lit("quantity"))
    for name in AMOUNT_FIELDS:
        reason = reason.when(~amounts[name][1], F.lit(name))
    cols = {
        "line_id": F.col("line_id"),
        "service_date": date,
        "quantity": qty,
        **{name: amounts[name][0] for name in AMOUNT_FIELDS},
        **{name: blank_if_null(F.col(name)) for name in KEPT_TEXT},
        "unique_hash": fingerprint_column(df),
        "reject_reason": reason,
    }
    order = [*RAW_COLUMNS, "reject_reason"]
    if "line_order" in df.columns:
        written = F.to_csv(F.struct(*REPORT_TEXT_FIELDS), {"escape": '"', "emptyValue": ""})
        cols |= {"line_order": F.col("line_order"), "fields": F.when(reason.isNotNull(), written)}
        order += ["line_order", "fields"]
    return df.select(*[cols[c].alias(c) for c in order])
