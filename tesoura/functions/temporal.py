"""Dates and durations as the exports write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tesoura.functions.text import strip_ws

# Day and month of one or two digits, a four-digit year, '/' separators.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first(c: Column) -> Column:
    """'d/M/yyyy' text to a date; other layouts and impossible dates give NULL."""
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "d/M/yyyy"))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def weekday_number(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(d) - 1


# Accepted duration layouts (lower-cased, white space allowed between parts).
# Each is (pattern, seconds expression over the captured groups).
_H = r"^([0-9]+)\s*h$"
_MIN = r"^([0-9]+)\s*min$"
_H_MIN = r"^([0-9]+)\s*h\s*([0-9]+)\s*min$"
_H_SEC = r"^([0-9]+)\s*h\s*([0-9]+)$"
_DEC_H = r"^([0-9]+\.[0-9]+)\s*h$"
_CLOCK = r"^([0-9]+):([0-5][0-9])$"


def parse_duration_seconds(c: Column) -> tuple[Column, Column]:
    """Catalog duration text to whole seconds.

    Returns ``(seconds, valid)``.  NULL and '' give (NULL, true).  Accepted
    forms: '2h', '90min', '2h30min', '2h 30min', '1h30' (a trailing bare number
    is seconds), '1.5h' and '01:30'; upper case is accepted.  Anything else
    gives (NULL, false).
    """
    s = F.lower(strip_ws(c))

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i).try_cast("bigint")

    def total(count: Column, unit: int, rest: Column | None = None) -> Column:
        """``count * unit + rest``; NULL, and so not valid, beyond the range of a long."""
        product = F.try_multiply(count, F.lit(unit).cast("bigint"))
        return product if rest is None else F.try_add(product, rest)

    seconds = (
        F.when(s.rlike(_H), total(grp(_H, 1), 3600))
        .when(s.rlike(_MIN), total(grp(_MIN, 1), 60))
        .when(s.rlike(_H_MIN), total(grp(_H_MIN, 1), 3600, total(grp(_H_MIN, 2), 60)))
        .when(s.rlike(_H_SEC), total(grp(_H_SEC, 1), 3600, grp(_H_SEC, 2)))
        .when(
            s.rlike(_DEC_H),
            F.round(F.regexp_extract(s, _DEC_H, 1).try_cast("decimal(20,6)") * 3600, 0).try_cast("bigint"),
        )
        .when(s.rlike(_CLOCK), total(grp(_CLOCK, 1), 3600, total(grp(_CLOCK, 2), 60)))
    )
    empty = c.isNull() | (c == "")
    return F.when(~empty, seconds), empty | seconds.isNotNull()
