"""Edge cases of the cleansing expressions, on small rows built here (including odd ones)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tesoura.functions.numbers import money_key_text, parse_amount, parse_brl_wide, parse_quantity
from tesoura.functions.temporal import parse_day_first, parse_duration_seconds, weekday_number
from tesoura.functions.text import fold_name, map_payment_label, normalize_payment, repair_utf8, strip_ws


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_day_first_dates(spark):
    got = one_col(spark, ["1/2/2026", "31/02/2026", "01/02/26", "", None, "2026-02-01", " 1/2/2026", "29/02/2024"], parse_day_first)
    import datetime as dt

    assert got == [dt.date(2026, 2, 1), None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_quantities(spark):
    values = ["2", "", "1.0", " 3 ", "-1", "2 un", "   ", None, "99999999999"]
    got = one_col(spark, values, lambda c: parse_quantity(c)[0])
    ok = one_col(spark, values, lambda c: parse_quantity(c)[1])
    assert got == [2, None, None, 3, -1, None, None, None, None]
    assert ok == [True, True, False, True, True, False, False, True, False]


def test_strict_amounts(spark):
    values = ["2.675", "1e2", "", "1,50", "   ", "nan", "1_0", "80.00.00", "-10.05", "123456789", ".5"]
    got = one_col(spark, values, lambda c: parse_amount(c)[0])
    ok = one_col(spark, values, lambda c: parse_amount(c)[1])
    assert got == [Decimal("2.68"), Decimal("100.00"), None, None, None, None, None, None, Decimal("-10.05"), None, Decimal("0.50")]
    assert ok == [True, True, True, False, False, False, False, False, True, False, True]


def test_brazilian_amounts(spark):
    values = ["R$ 1.234,56", "12.50", "R$ -5,00", "-R$ 5,00", "40%", "", None, "grátis", "30,5"]
    got = one_col(spark, values, parse_brl_wide)
    assert got == [Decimal("1234.56"), Decimal("1250"), Decimal("-5"), 0, 0, 0, 0, 0, Decimal("30.5")]


def test_durations(spark):
    values = ["2h30min", "1H", "90min", "1.5h", "01:30", "1h30", "", None, "1 hora", "   ", "2h 30min", "2H30MIN"]
    secs = one_col(spark, values, lambda c: parse_duration_seconds(c)[0])
    ok = one_col(spark, values, lambda c: parse_duration_seconds(c)[1])
    assert secs == [9000, 3600, 5400, 5400, 5400, 3630, None, None, None, None, 9000, 9000]
    assert ok == [True, True, True, True, True, True, True, True, False, False, True, True]


def test_encoding_repair(spark):
    # Names below are made up for the test; two are deliberately garbled.
    values = ["JoÃ£o", "João", "JOÃO", "Ã‰rica", "Łukasz JoÃ£o", None, "plain", "straße"]
    got = one_col(spark, values, repair_utf8)
    assert got == ["João", "João", "JOÃO", "Ã‰rica", "Łukasz JoÃ£o", None, "plain", "straße"]


def test_payment_prefix_rules(spark):
    values = ["pix qr", "*CREDITO PACOTE 5", "Credito Pacote", "*Crédito Pacote", None, " pix", "PIX (Externo)"]
    got = one_col(spark, values, normalize_payment)
    assert got == ["Pix", "Crédito Pacote", "Credito Pacote", "*Crédito Pacote", None, " pix", "Pix"]


def test_ledger_payment_labels_are_exact(spark):
    values = ["PIX (Externo)", "*Credito Pacote", "pix qr", "*CREDITO PACOTE 5", " PIX (Externo)", None]
    got = one_col(spark, values, map_payment_label)
    assert got == ["Pix", "Crédito Pacote", "pix qr", "*CREDITO PACOTE 5", " PIX (Externo)", ""]


def test_name_folding(spark):
    # Names are made up for the test.
    values = ["JoÃ£o", "JOÃO", "Ângela", None, "  Łukasz Øster ", "Straße", "Æsa", "José"]
    got = one_col(spark, values, fold_name)
    assert got == ["Joao", "JOAO", "Angela", "", "Lukasz Oster", "Strasse", "AEsa", "Jose"]


def test_fold_is_idempotent(spark):
    values = ["JoÃ£o", "Ângela Brandão", "Łódź", "ñandú"]
    once = one_col(spark, values, fold_name)
    twice = one_col(spark, once, fold_name)
    assert once == twice


def test_unicode_strip(spark):
    values = [" a b　", "\x1c x \x1f", "\tq\n", None]
    assert one_col(spark, values, strip_ws) == ["a b", "x", "q", None]


def test_ledger_key_total_text(spark):
    df = spark.createDataFrame([(Decimal("80.00"),), (Decimal("50.50"),), (Decimal("10.05"),), (Decimal("-10.00"),), (Decimal("0"),)], "t decimal(10,2)")
    got = [r[0] for r in df.select(money_key_text(F.col("t"))).collect()]
    assert got == ["80.0", "50.5", "10.05", "-10.0", "0.0"]


@pytest.mark.parametrize("day,expected", [("2026-02-01", 0), ("2026-02-02", 1), ("2026-02-07", 6)])
def test_weekday_sunday_zero(spark, day, expected):
    df = spark.createDataFrame([(day,)], "d string")
    assert df.select(weekday_number(F.to_date("d"))).first()[0] == expected


def test_long_durations_and_separate_accents(spark):
    from tesoura.functions.temporal import parse_duration_seconds
    from tesoura.functions.text import fold_name

    rows = spark.createDataFrame([("9999999999999999h", "João"), ("2h30min", "ǽon")], "duration string, name string")
    seconds, valid = parse_duration_seconds(rows["duration"])
    got = [tuple(r) for r in rows.select(seconds, valid, fold_name(rows["name"])).collect()]
    assert got == [(None, False, "Joao"), (9000, True, "aeon")]
