"""A warehouse rebuilt from past exports with the terms of each day; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tesoura.plans.warehouse import SalesWarehouse
from tests.test_multi_run import CATALOG_SCHEMA, OVERRIDE_SCHEMA, REPORT_SCHEMA, STAFF_SCHEMA, line


def day(month, hour=0):
    return dt.datetime(2026, month, 1, hour)


def test_facts_have_the_terms_of_their_first_export(spark, tmp_path):
    dated = lambda rows, schema: spark.createDataFrame([(*row, at) for at, row in rows], f"{schema}, exported_at timestamp_ntz")
    catalog = dated(
        [
            (day(2), (1, "c", 1, "Corte", "Cabelo", "80", "5", "45min", "40")),
            # The same moment twice: the larger line counts.
            (day(4), (2, "c", 2, "Corte", "Cabelo", "90", "6", "45min", "41")),
            (day(4), (3, "c", 3, "Corte", "Novo", "90", "7", "45min", "42")),
            (day(5), (4, "c", 4, "Corte", "Ruim", "90", "8", "soon", "43")),
        ],
        CATALOG_SCHEMA,
    )
    report = dated(
        [
            (day(1), line(1, "01/01/2026", "1", "Corte", "100")),
            (day(2), line(2, "01/01/2026", "2", "corte ", "100")),
            (day(6), line(3, "01/01/2026", "3", "Corte", "100")),
            # Exported again later under a smaller line number: the earlier export counts.
            (day(4), line(5, "01/01/2026", "4", "Corte", "100")),
            (day(6), line(4, "01/01/2026", "4", "Corte", "100")),
            (day(6), line(6, "01/01/2026", "5", "Corte", "100", prof="Eva")),
            (day(6), line(7, "not a date", "6", "Corte", "100")),
        ],
        REPORT_SCHEMA,
    )
    staff = spark.createDataFrame([(1, "Ana", "PJ", None, None, None, True)], STAFF_SCHEMA)
    overrides = spark.createDataFrame(
        [
            (1, "Ana", "CORTE", D("50.00"), day(5)),
            (2, "Ana", "Corte", D("55.00"), day(7)),
            (3, "Ana", "Corte", None, day(6)),
            (4, "Eva", "Corte", D("60.00"), day(1)),
        ],
        OVERRIDE_SCHEMA,
    )
    wh = SalesWarehouse(spark, str(tmp_path / "wh"))
    wh.rebuild(staff, overrides, catalog, report)
    facts = {r.order_code: (r.category, r.commission_percent, r.service_avg_cost) for r in wh.fact_sales().collect()}
    assert facts == {
        "1": (None, D("0.00"), D("0.00")),
        "2": ("CABELO", D("40.00"), D("5.00")),
        "3": ("NOVO", D("50.00"), D("7.00")),
        "4": ("NOVO", D("42.00"), D("7.00")),
        "5": ("NOVO", D("42.00"), D("7.00")),
    }
    assert {r.order_code: (r.line_id, r.extracted_at) for r in wh.raw_sales().collect()}["4"] == (5, day(4))
    # Stored dimensions hold the latest terms.
    assert [(r.avg_cost, r.base_category) for r in wh.store.read("dim_services").collect()] == [(D("7.00"), "NOVO")]
    assert [r.commission_percentage for r in wh.store.read("dim_commission_exceptions").collect()] == [D("55.00")]
    aside = wh.store.read("quarantine").select("table_name", "row_id", "rule").filter(F.col("table_name") != "commission_overrides")
    assert sorted(map(tuple, aside.collect())) == [("catalog_lines", 4, "duration"), ("report_lines", 7, "service_date")]

    again = SalesWarehouse(spark, str(tmp_path / "wh"))
    again.refresh(catalog, report)
    assert (again.summaries["sales"].rows_appended, again.summaries["facts"].rows_appended) == (0, 0)
    assert again.fact_sales().count() == 5
