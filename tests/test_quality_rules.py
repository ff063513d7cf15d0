"""Quality checks with stated results, defaults of raw rows, and a second load of the hand-kept tables.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tesoura.operators import quality as q
from tesoura.plans.warehouse import SalesWarehouse
from tests.test_multi_run import OVERRIDE_SCHEMA, STAFF_SCHEMA, catalog_rows, line, report

EXPENSE_SCHEMA = (
    "expense_id bigint, payment_date date, reference_month date, description string, category string, expense_type string, "
    "payment_method string, installments int, current_installment int, amount decimal(12,2)"
)
DAY = dt.date(2026, 1, 5)


def _staff(spark, *rows):
    return spark.createDataFrame([(i, name, model, cost, None, None, True) for i, (name, model, cost) in enumerate(rows, 1)], STAFF_SCHEMA)


def _expenses(spark, *rows):
    """(type, method, installments, current, amount) each."""
    return spark.createDataFrame([(i, DAY, DAY, "x", "y", *r) for i, r in enumerate(rows, 1)], EXPENSE_SCHEMA)


def _overrides(spark, *rows):
    """(professional, service, rate, day of entry) each."""
    return spark.createDataFrame([(i, p, s, r, dt.datetime(2026, 1, d)) for i, (p, s, r, d) in enumerate(rows, 1)], OVERRIDE_SCHEMA)


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_required(spark):
    staff = _staff(spark, ("", "PJ", None), (None, "PJ", None))
    expenses = _expenses(spark, ("Fixo", "PIX", None, None, None), ("Fixo", "PIX", None, None, D("1")))
    got = q.check_required({"staff": staff, "expense_entries": expenses})
    assert _rows(got, "table_name", "row_id", "column_name") == [("expense_entries", 1, "amount"), ("staff", 2, "professional_name")]


def test_domain(spark):
    staff = _staff(spark, ("A", "Sócio", None), ("B", "Socio", None), ("C", "", None), ("D", None, None))
    expenses = _expenses(spark, ("Fixo", "Pix", None, None, D("1")), ("variável", None, None, None, D("1")), (None, "Dinheiro", None, None, D("1")))
    assert _rows(q.check_domain(staff, expenses), "table_name", "row_id", "column_name", "value") == [
        ("expense_entries", 1, "payment_method", "Pix"), ("expense_entries", 2, "expense_type", "variável"),
        ("staff", 2, "contract_model", "Socio"), ("staff", 3, "contract_model", ""),
    ]


def test_installments(spark):
    expenses = _expenses(
        spark, ("Fixo", "Crédito", 3, 1, D("1")), ("Fixo", "PIX", 3, None, D("1")), ("Fixo", "Débito", None, 1, D("1")),
        ("Fixo", None, 3, 1, D("1")), ("Fixo", "PIX", None, None, D("1")),
    )
    assert _rows(q.check_installments(expenses), "expense_id") == [(2,), (3,)]


def test_unique(spark):
    staff = _staff(spark, ("Ana", "PJ", None), ("Ana", "CLT", None), ("ana", "PJ", None), (None, "PJ", None), (None, "PJ", None))
    overrides = _overrides(spark, ("Ana", "Corte", D("1"), 1), ("Ana", " CORTE", D("2"), 2), ("Bia", "Corte", D("1"), 1))
    hashed = spark.createDataFrame([(7, "h1"), (3, "h1"), (9, "h2")], "line_id long, unique_hash string")
    assert _rows(q.check_unique(staff, overrides, hashed), "table_name", "key_value", "rows", "first_row_id") == [
        ("commission_overrides", "Ana|CORTE", 2, 1), ("report_lines", "h1", 2, 3), ("staff", "Ana", 2, 1),
    ]


def test_references(spark):
    professionals = spark.createDataFrame([("Ana",)], "professional_name string")
    services = spark.createDataFrame([("CORTE",)], "service_name string")
    overrides = _overrides(spark, ("Ana", " corte ", D("1"), 1), ("ana", "Corte", D("1"), 1), ("Ana", "Escova", D("1"), 1), ("Z", "Z", D("1"), 1))
    assert _rows(q.check_references(overrides, professionals, services), "entry_id", "missing") == [
        (2, "professional"), (3, "service"), (4, "both"),
    ]


def test_bounds(spark):
    texts = {c: "ok" for c, _ in q.STAGED_TEXT_LIMITS}
    column, limit = q.STAGED_TEXT_LIMITS[0]
    staged = spark.createDataFrame([{"line_id": 1, **texts, column: "x" * limit + "  "}, {"line_id": 2, **texts, column: "x" * (limit + 1)}])
    staff = _staff(spark, ("A", "PJ", D("99999999.99")), ("B", "PJ", D("100000000.00")))
    expenses = _expenses(spark, ("Fixo", "PIX", None, None, D("-1234567890.00")))
    assert _rows(q.check_bounds(staged, staff, expenses), "table_name", "row_id", "size") == [
        ("expense_entries", 1, 10), ("report_lines", 2, limit + 1), ("staff", 2, 9),
    ]


def test_raw_rows_take_the_defaults_of_their_run(spark, tmp_path):
    wh = SalesWarehouse(spark, str(tmp_path / "wh"))
    wh.load_raw_sales(report(spark, [line(1, "01/02/2026", "1", "Corte", "1"), line(2, "01/02/2026", "2", "Corte", "")]))
    later = SalesWarehouse(spark, wh.store.root)
    later.started = wh.started + dt.timedelta(hours=1)
    later.load_raw_sales(report(spark, [line(3, "01/02/2026", "3", "Corte", "1")]))
    got = {r.order_code: (r.source_report, r.extracted_at, r.total_amount) for r in wh.raw_sales().collect()}
    assert got == {"1": ("304", wh.started, D("1.00")), "2": ("304", wh.started, None), "3": ("304", later.started, D("1.00"))}
    ids = {r.order_code: r.id for r in wh.raw_sales().collect()}
    assert len(set(ids.values())) == 3 and ids["3"] > max(ids["1"], ids["2"])


def test_second_load_of_hand_kept_tables_after_a_new_catalog(spark, tmp_path):
    wh = SalesWarehouse(spark, str(tmp_path / "wh"))
    catalog = catalog_rows(spark, [("Corte", "Cabelo", "R$ 80,00", "R$ 5,00", "45min", "40")])
    wh.load_service_catalog(catalog)
    expenses = _expenses(spark, ("Fixo", "PIX", None, None, D("1")))
    first = wh.load_curated_tables(_staff(spark, ("Ana", "PJ", None)), _overrides(spark, ("Ana", "Corte", D("10"), 1)), catalog, expenses)
    assert _rows(first, "loaded_rows", "set_aside_rows") == [(1, 0)] * 3
    # The new service sorts before the known one, whose id must stay the one that rules refer to.
    wh.load_service_catalog(catalog_rows(spark, [("Barba", "Cabelo", "1", "1", "1h", "5")]))
    rules = _overrides(spark, ("Ana", "Barba", D("20"), 2), ("Ana", "Corte", D("30"), 2))
    second = wh.load_curated_tables(_staff(spark, ("Ana", "CLT", None)), rules, catalog, expenses)
    assert _rows(second, "table_name", "loaded_rows") == [("dim_commission_exceptions", 2), ("dim_professionals", 1), ("fact_expenses", 0)]
    ids = {r.service_name: r.service_id for r in wh.store.read("dim_services").collect()}
    stored = {(r.service_id, r.commission_percentage) for r in wh.store.read("dim_commission_exceptions").collect()}
    assert stored == {(ids["BARBA"], D("20.00")), (ids["CORTE"], D("30.00"))}
