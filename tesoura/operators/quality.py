"""Data-quality checks: the rules a relational warehouse would enforce, run before a load.

Parquet enforces no constraint, so each rule is a job that returns the
offending rows.  Checks of one table evaluate every rule in a single pass
(an array of possible violations per row, exploded), and key checks aggregate
map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoura.functions.numbers import MONEY, integer_digits
from tesoura.functions.text import catalog_key
from tesoura.operators.dimensions import CONTRACT_MODELS
from tesoura.operators.expenses import EXPENSE_PAYMENT_METHODS, EXPENSE_TYPES, installments_misused
from tesoura.operators.joins import lookup_join

# Columns that may not be NULL, per input table (row id column first).
REQUIRED = {
    "staff": ("entry_id", ("professional_name",)),
    "commission_overrides": ("entry_id", ("professional_name", "service_name", "commission_percentage")),
    "expense_entries": ("expense_id", ("payment_date", "reference_month", "amount")),
}

# Text limits of staged sales lines (characters, trailing spaces not counted).
STAGED_TEXT_LIMITS = (
    ("order_code", 50),
    ("payment_method", 50),
    ("client_phone", 50),
    ("professional_name", 100),
    ("service_name", 100),
    ("client_name", 100),
)

# Money columns of the curated tables that must fit decimal(10,2).
MONEY_LIMITS = {"staff": ("entry_id", "monthly_fixed_cost"), "expense_entries": ("expense_id", "amount")}


def _explode_checks(df: DataFrame, table: str, id_col: str, checks: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """One row per (row, check) that fires: table_name, row_id, column_name, value."""
    found = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")))
            for name, cond, value in checks
        ]
    )
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(id_col).cast("long").alias("row_id"),
        F.inline(F.filter(found, lambda x: x.isNotNull())),
    )


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns; '' passes.  ``tables`` maps table name to its rows."""
    parts = []
    for table, (id_col, cols) in REQUIRED.items():
        if table in tables:
            checks = [(c, F.col(c).isNull(), F.lit(None)) for c in cols]
            parts.append(_explode_checks(tables[table], table, id_col, checks).drop("value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rule", F.lit("required"))


def check_domain(staff: DataFrame, expenses: DataFrame) -> DataFrame:
    """Values outside the fixed lists (exact comparison); NULL passes, '' fails."""

    def outside(c: str, allowed) -> tuple[str, Column, Column]:
        return (c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.col(c))

    s = _explode_checks(staff, "staff", "entry_id", [outside("contract_model", CONTRACT_MODELS)])
    e = _explode_checks(
        expenses,
        "expense_entries",
        "expense_id",
        [outside("expense_type", EXPENSE_TYPES), outside("payment_method", EXPENSE_PAYMENT_METHODS)],
    )
    return s.unionByName(e)


def check_installments(expenses: DataFrame) -> DataFrame:
    """Expenses with installment fields under a known method other than credit card."""
    return expenses.filter(installments_misused(expenses)).select(
        "expense_id", "payment_method", "installments", "current_installment"
    )


def _repeated(df: DataFrame, table: str, key: Column, id_col: str) -> DataFrame:
    keyed = df.select(key.alias("key_value"), F.col(id_col).cast("long").alias("_id")).filter(
        F.col("key_value").isNotNull()
    )
    return (
        keyed.groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("_id").alias("first_row_id"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "rows", "first_row_id")
    )


def check_unique(staff: DataFrame, overrides: DataFrame, hashed_report: DataFrame) -> DataFrame:
    """Keys held by more than one row: staff names, override pairs, report fingerprints."""
    pair = F.when(
        F.col("professional_name").isNotNull() & F.col("service_name").isNotNull(),
        F.concat_ws("|", F.col("professional_name"), catalog_key(F.col("service_name"))),
    )
    return (
        _repeated(staff, "staff", F.col("professional_name"), "entry_id")
        .unionByName(_repeated(overrides, "commission_overrides", pair, "entry_id"))
        .unionByName(_repeated(hashed_report, "report_lines", F.col("unique_hash"), "line_id"))
    )


def check_references(overrides: DataFrame, professionals: DataFrame, services: DataFrame) -> DataFrame:
    """Override rows naming an unknown professional, an unknown service, or both."""
    prof = professionals.select("professional_name", F.lit(True).alias("_prof"))
    serv = services.select(F.col("service_name").alias("_key"), F.lit(True).alias("_serv"))
    keyed = overrides.withColumn("_key", catalog_key(F.col("service_name")))
    joined = lookup_join(lookup_join(keyed, prof, "professional_name"), serv, "_key")
    no_prof, no_serv = F.col("_prof").isNull(), F.col("_serv").isNull()
    missing = (
        F.when(no_prof & no_serv, F.lit("both"))
        .when(no_prof, F.lit("professional"))
        .when(no_serv, F.lit("service"))
    )
    return joined.select("entry_id", "professional_name", "service_name", missing.alias("missing")).filter(
        F.col("missing").isNotNull()
    )


def check_bounds(staged: DataFrame, staff: DataFrame, expenses: DataFrame) -> DataFrame:
    """Text too long for fact columns (staged sales) and money too large for decimal(10,2)."""

    def too_long(c: str, limit: int) -> tuple[str, Column, Column]:
        n = F.length(F.rtrim(F.col(c)))
        return (c, n > limit, n)

    text = _explode_checks(
        staged, "report_lines", "line_id", [too_long(c, n) for c, n in STAGED_TEXT_LIMITS]
    )
    parts = [text]
    for table, df in (("staff", staff), ("expense_entries", expenses)):
        id_col, c = MONEY_LIMITS[table]
        v = F.col(c)
        parts.append(
            _explode_checks(df, table, id_col, [(c, v.isNotNull() & v.try_cast(MONEY).isNull(), integer_digits(v))])
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "row_id", "column_name", F.col("value").cast("int").alias("size"))


def count_rules(violations: DataFrame, rule: Column) -> DataFrame:
    """Distinct offending rows per (table_name, rule)."""
    return violations.groupBy("table_name", rule.alias("rule")).agg(
        F.countDistinct("row_id").alias("violations")
    )
