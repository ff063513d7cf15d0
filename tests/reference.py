"""Comparison of a Spark result with reference SQL run by DuckDB over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = (
    "report_lines",
    "catalog_lines",
    "staff",
    "commission_overrides",
    "expense_entries",
    "ledger_rows",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """(equal, message): same columns and the same multiset of rows."""
    cols, ref = duckdb_rows(sql, tables_dir)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} reference {cols}"
    got = as_multiset(tuple(r) for r in spark_df.collect())
    exp = as_multiset(ref)
    if got == exp:
        return True, f"{sum(got.values())} rows equal"
    missing = exp - got
    extra = got - exp
    return False, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )
