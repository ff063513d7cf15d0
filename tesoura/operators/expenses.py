"""Expense payments: validation rules of the expense fact and monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoura.functions.numbers import MONEY, SUM_MONEY

# Allowed values (case and accents count).
EXPENSE_TYPES = ("Fixo", "Variável")
EXPENSE_PAYMENT_METHODS = ("Dinheiro", "PIX", "Crédito", "Débito")
# The one method under which installment fields may be filled.
INSTALLMENT_METHOD = "Crédito"

EXPENSE_COLUMNS = (
    "expense_id",
    "payment_date",
    "reference_month",
    "description",
    "category",
    "expense_type",
    "payment_method",
    "installments",
    "current_installment",
    "amount",
)


def installments_misused(df: DataFrame) -> F.Column:
    """Installment fields set under a known method other than credit card (NULL method passes)."""
    method = F.col("payment_method")
    return (
        method.isNotNull()
        & (method != INSTALLMENT_METHOD)
        & (F.col("installments").isNotNull() | F.col("current_installment").isNotNull())
    )


def screen_expenses(entries: DataFrame) -> DataFrame:
    """Expense rows with ``reason``: NULL when valid, else the first failing rule.

    Rules in order: 'required', 'domain', 'installments', 'bounds' (amount too
    large for money).  Valid rows carry the amount as money.
    """
    etype, method, amount = F.col("expense_type"), F.col("payment_method"), F.col("amount")
    reason = (
        F.when(
            F.col("payment_date").isNull() | F.col("reference_month").isNull() | amount.isNull(),
            F.lit("required"),
        )
        .when(
            (etype.isNotNull() & ~etype.isin(*EXPENSE_TYPES))
            | (method.isNotNull() & ~method.isin(*EXPENSE_PAYMENT_METHODS)),
            F.lit("domain"),
        )
        .when(installments_misused(entries), F.lit("installments"))
        .when(amount.try_cast(MONEY).isNull(), F.lit("bounds"))
    )
    return entries.select(
        *[c for c in EXPENSE_COLUMNS if c != "amount"],
        amount.try_cast(MONEY).alias("amount"),
        reason.alias("reason"),
    )


def load_expenses(entries: DataFrame) -> DataFrame:
    """The expense rows the expense fact keeps, columns unchanged, amount as money."""
    return screen_expenses(entries).filter(F.col("reason").isNull()).select(*EXPENSE_COLUMNS)


def expenses_by_month(expenses: DataFrame) -> DataFrame:
    """Entries, amount and installment entries per (reference month, type, category)."""
    return expenses.groupBy("reference_month", "expense_type", "category").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").cast(SUM_MONEY).alias("amount"),
        F.count("installments").alias("installment_entries"),
    )
