"""Number parsing for report and catalog exports, exact in decimal arithmetic.

Report amounts are strict dot-decimal text; catalog amounts are Brazilian style
(``R$ 1.234,56``) and read leniently.  Values are parsed straight from text to
decimal: no detour through floating point, so rounding is exact and half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tesoura.functions.text import strip_ws

# Optional sign, digits with at most one dot (digits on at least one side),
# optional exponent.  ASCII digits only.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

MONEY = "decimal(10,2)"
PERCENT = "decimal(5,2)"
WIDE = "decimal(38,2)"
SUM_MONEY = "decimal(20,2)"


def parse_amount(c: Column) -> tuple[Column, Column]:
    """Strict money text to ``decimal(10,2)``.

    Returns ``(value, valid)``: '' and NULL give (NULL, true); text that is not
    a decimal number or has more than 8 integer digits after rounding gives
    (NULL, false).
    """
    s = strip_ws(c)
    empty = c.isNull() | (c == "")
    value = F.when(s.rlike(DECIMAL_TEXT), s.try_cast(MONEY))
    return F.when(~empty, value), empty | value.isNotNull()


def parse_quantity(c: Column) -> tuple[Column, Column]:
    """Integer text to ``int``: '' and NULL give (NULL, true); anything else not an integer is invalid."""
    s = strip_ws(c)
    empty = c.isNull() | (c == "")
    value = F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))
    return F.when(~empty, value), empty | value.isNotNull()


def brl_text(c: Column) -> Column:
    """Brazilian money text rewritten as dot-decimal: drop 'R$' and thousands dots, comma to dot."""
    s = F.replace(F.coalesce(c, F.lit("")), F.lit("R$"), F.lit(""))
    s = F.replace(s, F.lit("."), F.lit(""))
    s = F.replace(s, F.lit(","), F.lit("."))
    return strip_ws(s)


def parse_brl_wide(c: Column) -> Column:
    """Lenient Brazilian amount as a wide decimal: unreadable text is 0, a number too wide even for 38 digits is NULL."""
    s = brl_text(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(WIDE)).otherwise(F.lit(0).cast(WIDE))


def fits(value: Column, target: str) -> Column:
    """True when a non-NULL wide value fits ``target`` without overflow."""
    return value.try_cast(target).isNotNull()


def money_key_text(c: Column) -> Column:
    """Text of a money value as the ledger key writes it: two decimals less one trailing zero.

    80.00 -> '80.0', 50.50 -> '50.5', 10.05 -> '10.05', 0 -> '0.0'.
    """
    return F.regexp_replace(c.cast(MONEY).cast("string"), r"0\z", "")


def integer_digits(c: Column) -> Column:
    """Number of digits before the decimal point of a decimal value."""
    return F.length(F.split(F.abs(c).cast("string"), r"\.").getItem(0))
