"""Loads run more than once: reruns, re-exports, rate changes, failures and interruptions.

All rows are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tesoura.plans.warehouse import STRICT, SalesRejected, SalesWarehouse
from tesoura.sources.csv_files import read_sales_csv, with_line_ids

REPORT_SCHEMA = (
    "line_id bigint, source_file string, line_no int, service_date string, order_code string, service_name string, "
    "category string, quantity string, unit_price string, total_amount string, balance string, "
    "professional_name string, client_name string, client_cpf string, client_email string, client_phone string, "
    "payment_method string"
)
CATALOG_SCHEMA = (
    "line_id bigint, source_file string, line_no int, service_name string, category string, price string, "
    "cost string, duration string, commission string"
)
STAFF_SCHEMA = (
    "entry_id bigint, professional_name string, contract_model string, monthly_fixed_cost decimal(12,2), "
    "fixed_commission_rate decimal(5,2), hire_date date, is_active boolean"
)
OVERRIDE_SCHEMA = (
    "entry_id bigint, professional_name string, service_name string, commission_percentage decimal(5,2), "
    "created_at timestamp_ntz"
)


def line(i, date, order, service, total, prof="Ana", client="Bia", payment="Pix", file="r/2026-02/a.csv"):
    return (i, file, i + 1, date, order, service, "Cabelo", "1", total, total, "0", prof, client, "", "", "", payment)


def catalog_rows(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "c/a.csv", i + 2, *r) for i, r in enumerate(rows)], CATALOG_SCHEMA
    )


@pytest.fixture()
def base(spark, tmp_path):
    catalog = catalog_rows(spark, [("Corte", "Cabelo", "R$ 80,00", "R$ 5,00", "45min", "40")])
    staff = spark.createDataFrame([(1, "Ana", "PJ", None, None, None, True)], STAFF_SCHEMA)
    wh = SalesWarehouse(spark, str(tmp_path / "wh"))
    wh.load_professionals(staff)
    wh.load_service_catalog(catalog)
    return wh, catalog


def report(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_reexport_with_other_total_text_is_a_new_sale(spark, base):
    wh, catalog = base
    wh.refresh(catalog, report(spark, [line(1, "01/02/2026", "101", "Corte", "80.00")]))
    again = SalesWarehouse(spark, wh.store.root)
    again.refresh(catalog, report(spark, [line(5, "01/02/2026", "101", "Corte", "80", file="r/2026-03/b.csv")]))
    assert wh.raw_sales().count() == 2
    assert wh.fact_sales().count() == 2


def test_rate_change_leaves_old_facts_frozen(spark, base):
    wh, catalog = base
    wh.refresh(catalog, report(spark, [line(1, "01/02/2026", "101", "Corte", "100.00")]))
    cheaper = catalog_rows(spark, [("Corte", "Cabelo", "R$ 80,00", "R$ 5,00", "45min", "10")])
    run2 = SalesWarehouse(spark, wh.store.root)
    run2.refresh(cheaper, report(spark, [line(2, "02/02/2026", "102", "Corte", "100.00")]))
    rates = {r[0]: r[1] for r in wh.fact_sales().select("order_code", "commission_percent").collect()}
    assert rates == {"101": D("40.00"), "102": D("10.00")}


def test_staff_terms_reach_a_professional_first_seen_in_sales(spark, base):
    wh, catalog = base
    wh.refresh(catalog, report(spark, [line(1, "01/02/2026", "101", "Corte", "100.00", prof="Caio")]))
    ids = {r[0]: r[1] for r in wh.store.read("dim_professionals").select("professional_name", "professional_id").collect()}
    staff = [
        (1, "Caio", "CLT", D("1500.00"), D("25.00"), None, True),
        (2, "Duda", "PJ", None, None, None, True),
        (3, "Caio", "PJ", None, None, None, True),
    ]
    run2 = SalesWarehouse(spark, wh.store.root)
    assert run2.load_professionals(spark.createDataFrame(staff, STAFF_SCHEMA)) == (2, 1)
    stored = {r["professional_name"]: r for r in wh.store.read("dim_professionals").collect()}
    assert stored.keys() == {"Ana", "Caio", "Duda"}
    assert {name: stored[name]["professional_id"] for name in ids} == ids
    assert len({r["professional_id"] for r in stored.values()}) == 3
    assert (stored["Caio"]["contract_model"], stored["Caio"]["fixed_commission_rate"]) == ("CLT", D("25.00"))
    run2.refresh(catalog, report(spark, [line(2, "02/02/2026", "102", "Corte", "100.00", prof="Caio")]))
    rates = {r[0]: r[1] for r in wh.fact_sales().select("order_code", "commission_percent").collect()}
    assert rates == {"101": D("40.00"), "102": D("25.00")}


def test_reloaded_inactive_service_keeps_id_and_state(spark, base):
    wh, _ = base
    dim = wh.store.read("dim_services")
    old_id = dim.first()["service_id"]
    wh.store.write_version("dim_services", dim.withColumn("is_active", F.lit(False)))
    blank_duration = catalog_rows(spark, [("Corte", "Cabelo", "R$ 80,00", "R$ 5,00", "", "40")])
    SalesWarehouse(spark, wh.store.root).load_service_catalog(blank_duration)
    row = wh.store.read("dim_services").first()
    assert (row["service_id"], row["is_active"], row["duration_seconds"]) == (old_id, False, None)


def test_strict_catalog_with_a_bad_duration_is_skipped(spark, base):
    wh, _ = base
    bad = catalog_rows(spark, [("Corte", "Cabelo", "R$ 90,00", "R$ 5,00", "1 hora", "40"), ("Escova", "Cabelo", "1", "1", "1h", "1")])
    summary = SalesWarehouse(spark, wh.store.root, STRICT).load_service_catalog(bad)
    assert summary.skipped
    assert [r["service_name"] for r in wh.store.read("dim_services").collect()] == ["CORTE"]


def test_strict_sales_with_a_bad_date_load_nothing(spark, base):
    wh, catalog = base
    rows = [line(1, "01/02/2026", "101", "Corte", "80.00"), line(2, "31/02/2026", "102", "Corte", "80.00")]
    strict = SalesWarehouse(spark, wh.store.root, STRICT)
    with pytest.raises(SalesRejected):
        strict.refresh(catalog, report(spark, rows))
    assert wh.raw_sales().count() == 0 and wh.fact_sales().count() == 0


def test_identical_lines_collapse_in_raw(spark, base):
    wh, catalog = base
    rows = [line(1, "01/02/2026", "101", "Corte", "80.00"), line(2, "01/02/2026", "101", "Corte", "80.00")]
    wh.refresh(catalog, report(spark, rows))
    assert wh.raw_sales().count() == 1
    assert wh.raw_sales().first()["line_id"] == 1


def test_reordered_csv_headers_bind_by_name(spark, tmp_path):
    a = "Data,Cód. Comanda,Serviço,Categoria,Qts,Preço Uni.,Total,Saldo,Colaborador,Cliente,CPF,Email,Telefone,Forma Pagto\n"
    a += "01/02/2026,101,Corte,Cabelo,1,80.00,80.00,0,Ana,Bia,,,,Pix\n"
    b = "Forma Pagto,Telefone,Email,CPF,Cliente,Colaborador,Saldo,Total,Preço Uni.,Qts,Categoria,Serviço,Cód. Comanda,Data\n"
    b += "Pix,,,,Bia,Ana,0,80.00,80.00,1,Cabelo,Corte,102,02/02/2026\n"
    b += "Pix,,,,Bia\n"
    (tmp_path / "x").mkdir()
    (tmp_path / "x" / "a.csv").write_text(a, encoding="utf-8")
    (tmp_path / "x" / "b.csv").write_text(b, encoding="utf-8")
    rows, rejected = read_sales_csv(spark, str(tmp_path / "x"))
    got = sorted((r["order_code"], r["service_date"], r["service_name"], r["total_amount"]) for r in rows.collect())
    assert got == [("101", "01/02/2026", "Corte", "80.00"), ("102", "02/02/2026", "Corte", "80.00")]
    assert [(r["source_file"], r["line_no"]) for r in rejected.collect()] == [("b.csv", 3)]
    ids = with_line_ids(rows).orderBy("line_order").select("source_file").collect()
    assert [r[0] for r in ids] == ["a.csv", "b.csv"]


def test_interrupted_refresh_completes_without_duplicates(spark, base, tmp_path):
    wh, catalog = base
    rows = [line(i, f"0{1 + i % 3}/02/2026", str(100 + i), "Corte", f"{50 + i}.00") for i in range(1, 13)]
    full = report(spark, rows)
    partial = full.filter(F.col("line_id") <= 5)
    wh.load_raw_sales(partial)
    half = f"{wh.store.path('dim_services')}/{wh.store.next_version('dim_services')}"
    wh.store.read("dim_services").write.parquet(half)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{half}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    SalesWarehouse(spark, wh.store.root).refresh(catalog, full)
    facts = wh.fact_sales()
    assert facts.count() == 12
    assert facts.select("unique_hash").distinct().count() == 12
    assert wh.raw_sales().select("id").distinct().count() == 12


def test_result_does_not_depend_on_partitioning(spark, small_tables):
    from tesoura.plans.fact_jobs import build_fact_sales
    from tests.reference import as_multiset

    default = as_multiset(tuple(r) for r in build_fact_sales(spark, small_tables).drop("professional_id").collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = as_multiset(tuple(r) for r in build_fact_sales(spark, small_tables).drop("professional_id").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert default == other


def test_csv_with_an_extra_and_a_missing_column(spark, tmp_path):
    from tesoura.sources.csv_files import SALES_HEADERS, read_sales_csv

    names = list(SALES_HEADERS)
    wide = [*names[:-1], "Extra", names[-1]]
    (tmp_path / "wide.csv").write_text(",".join(wide) + "\n" + ",".join(f"v{i}" for i in range(len(wide))) + "\n", encoding="utf-8")
    lacking = ["Valor" if n == "Total" else n for n in names]
    (tmp_path / "lacking.csv").write_text(",".join(lacking) + "\n" + ",".join(["x"] * len(names)) + "\n", encoding="utf-8")
    rows, rejected = read_sales_csv(spark, str(tmp_path))
    assert [(r.source_file, r.payment_method, r.client_phone) for r in rows.collect()] == [("wide.csv", "v14", "v12")]
    assert [tuple(r) for r in rejected.collect()] == [("lacking.csv", 2, "missing_column", ",".join(["x"] * len(names)))]


def test_months_of_a_stopped_run_are_taken_up_again(spark, tmp_path):
    import datetime as dt

    from tesoura.plans.warehouse import SalesWarehouse

    stopped = SalesWarehouse(spark, str(tmp_path))
    first, second = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert stopped.note_unfinished([first]) == [first]
    later = SalesWarehouse(spark, str(tmp_path))
    assert later.note_unfinished([second]) == [first, second]
    later.note_finished([second])
    assert later.note_unfinished([]) == [first, second]
    later.note_finished([first, second])
    assert later.note_unfinished([]) == []


def test_reloaded_months_take_the_rates_of_today(spark, base):
    import datetime as dt

    wh, catalog = base
    rows = [line(m, f"05/0{m}/2026", f"10{m}", "Corte", "100.00") for m in (1, 2, 3)]
    wh.refresh(catalog, report(spark, rows))
    cheaper = catalog_rows(spark, [("Corte", "Cabelo", "R$ 80,00", "R$ 5,00", "45min", "10")])
    SalesWarehouse(spark, wh.store.root).load_service_catalog(cheaper)
    for _ in range(2):
        summary = SalesWarehouse(spark, wh.store.root).reload_facts([dt.date(2026, 2, 1)])
        assert summary.rows_appended == 1
        rates = sorted((r[0], r[1]) for r in wh.fact_sales().select("order_code", "commission_percent").collect())
        assert rates == [("101", D("40.00")), ("102", D("10.00")), ("103", D("40.00"))]
    assert wh.raw_sales().count() == 3


def test_clients_who_come_back_and_sales_counted_twice(spark):
    import datetime as dt

    from tesoura.operators.reports import client_retention, double_counted_sales

    day = lambda m: dt.date(2026, m, 5)
    visits = [(" Bia ", 1, "10.00"), ("BIA", 1, "5.00"), ("Caio", 1, "1.00"), ("bia", 3, None), ("Duda", 3, "-2.00"), ("", 3, "7.00")]
    facts = spark.createDataFrame(
        [(n, day(m), day(m).replace(day=1), D(v) if v else None, "1", "CORTE", "Ana", "Pix") for n, m, v in visits],
        "client_name string, service_date date, service_month date, gross_revenue decimal(10,2), order_code string, "
        "service_name string, professional_name string, payment_method string",
    )
    got = {(r.cohort_month.month, r.months_after): tuple(r)[2:] for r in client_retention(facts).collect()}
    assert got == {
        (1, 0): (2, 2, D("100.00"), D("16.00")), (1, 2): (2, 1, D("50.00"), None), (3, 0): (1, 1, D("100.00"), D("-2.00")),
    }
    again = facts.filter("client_name = 'BIA'").withColumn("client_name", F.lit(" bia")).unionByName(facts)
    assert [(r.client_name, r.lines, r.extra_revenue) for r in double_counted_sales(again).collect()] == [("BIA", 2, D("5.00"))]
    assert double_counted_sales(facts).isEmpty()
