"""From CSV bytes to facts, reports and ledger rows, on a small hand-made batch.

The sales and catalog files below are made up for the test; some names are
deliberately garbled (UTF-8 read as Latin-1) and one total is missing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tesoura.operators import reports
from tesoura.plans.warehouse import SalesWarehouse
from tesoura.sources.csv_files import read_catalog_csv, read_sales_csv, with_line_ids

SALES = """Data,Cód. Comanda,Serviço,Categoria,Qts,Preço Uni.,Total,Saldo,Colaborador,Cliente,CPF,Email,Telefone,Forma Pagto
01/02/2026,101,Corte,Cabelo,1,80.00,80.00,0,Ana,JoÃ£o,,,11900000001,PIX (Externo)
01/02/2026,101, corte ,Outra,2,40.00,80.00,0,ANA,JoÃ£o,,,,pix (externo)
02/02/2026,102,Coloração,Cabelo,1,1234.56,1234.56,0,Ana,Lúcia,,,1130000002,*Credito Pacote
03/02/2026,103,Esmalte,Unhas,1,10.05,10.05,0,JosÃ©,Bia,,,,Dinheiro
7/2/2026,104,Brinde,Loja,,,25.00,,José,,,,123,Pix QR
02/03/2026,105,Corte,Cabelo,2,80.00,160.00,0,Caio,Bia,,,,Débito
03/03/2026,106,Corte,Cabelo,1,80.00,,0,JosÃ©,Bia,,,,Crédito
04/03/2026,107,Esmalte,Unhas,1,-10.05,-10.05,0,JosÃ©,Bia,,,,Dinheiro
"""

CATALOG = """Nome;Categoria;Preço;Custo;Tempo;Comissão
Corte;Cabelo;R$ 70,00;R$ 4,00;30min;30
corte ;Cabelo;R$ 80,00;R$ 5,00;45min;40
Coloração;Química;R$ 1.234,56;R$ 200,00;2h30min;30,5
Esmalte;Unhas;R$ 10,05;;;50
Escova;Cabelo;12.50;grátis;1h;40%
"""

STAFF_SCHEMA = (
    "entry_id bigint, professional_name string, contract_model string, monthly_fixed_cost decimal(12,2), "
    "fixed_commission_rate decimal(5,2), hire_date date, is_active boolean"
)
OVERRIDE_SCHEMA = (
    "entry_id bigint, professional_name string, service_name string, commission_percentage decimal(5,2), "
    "created_at timestamp_ntz"
)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    (root / "sales" / "2026-03").mkdir(parents=True)
    (root / "sales" / "2026-03" / "export_a.csv").write_bytes(SALES.encode("utf-8"))
    (root / "catalog").mkdir()
    (root / "catalog" / "servicos.csv").write_bytes(CATALOG.encode("latin-1"))
    sales_rows, rejected = read_sales_csv(spark, str(root / "sales"))
    catalog_rows, _ = read_catalog_csv(spark, str(root / "catalog"))
    report, catalog = with_line_ids(sales_rows), with_line_ids(catalog_rows)
    staff = spark.createDataFrame(
        [(1, "Ana", "PJ", None, D("35"), None, True), (2, "Caio", "PJ", None, D("0"), None, True)], STAFF_SCHEMA
    )
    overrides = spark.createDataFrame([(1, "Ana", "CORTE", D("60"), dt.datetime(2026, 1, 1))], OVERRIDE_SCHEMA)
    wh = SalesWarehouse(spark, str(root / "warehouse"))
    wh.load_service_catalog(catalog)
    wh.load_professionals(staff)
    wh.load_commission_overrides(overrides)
    wh.refresh(catalog, report)
    return {"wh": wh, "report": report, "rejected": rejected, "root": root}


def test_dimensions_and_raw(golden):
    wh = golden["wh"]
    assert wh.store.read("dim_services").count() == 4
    names = {r[0] for r in wh.store.read("dim_professionals").select("professional_name").collect()}
    assert names == {"Ana", "Caio", "José"}
    assert wh.raw_sales().count() == 7
    assert golden["rejected"].count() == 0


def test_facts(golden):
    facts = golden["wh"].fact_sales()
    got = {
        r["order_code"]: (
            r["weekday_number"], r["category"], r["gross_revenue"], r["commission_percent"], r["commission_value"],
            r["service_avg_cost"], r["contribution_margin"], r["payment_method"],
        )
        for r in facts.collect()
    }
    assert got == {
        "101": (0, "CABELO", D("80.00"), D("60.00"), D("48.00"), D("5.00"), D("27.00"), "Pix"),
        "102": (1, "QUÍMICA", D("1234.56"), D("35.00"), D("432.10"), D("200.00"), D("602.46"), "Crédito Pacote"),
        "103": (2, "UNHAS", D("10.05"), D("50.00"), D("5.03"), D("0.00"), D("5.03"), "Dinheiro"),
        "104": (6, None, D("25.00"), D("0.00"), D("0.00"), D("0.00"), D("25.00"), "Pix"),
        "105": (1, "CABELO", D("160.00"), D("0.00"), D("0.00"), D("5.00"), D("155.00"), "Débito"),
        "106": (2, "CABELO", None, D("40.00"), None, D("5.00"), None, "Crédito"),
        "107": (3, "UNHAS", D("-10.05"), D("50.00"), D("-5.03"), D("0.00"), D("-5.03"), "Dinheiro"),
    }


def test_reports(golden):
    facts = golden["wh"].fact_sales()
    margin = {r[0].month: (r["contribution_margin"], r["gross_revenue"]) for r in reports.margin_report(facts).collect()}
    assert margin == {2: (D("659.49"), D("1349.61")), 3: (D("149.97"), D("149.95"))}
    per_hour = {r["professional_name"]: r["revenue_per_hour"] for r in reports.productivity_report(facts).collect()}
    assert per_hour == {"Ana": D("404.48"), "Caio": D("213.33")}
    overall = reports.share_within(
        facts.groupBy("payment_method").agg(F.sum("gross_revenue").alias("revenue")).withColumn("all", F.lit(1)), "all"
    )
    shares = {r["payment_method"]: r["share_percent"] for r in overall.collect()}
    assert shares == {
        "Crédito Pacote": D("82.33"), "Débito": D("10.67"), "Pix": D("7.00"), "Dinheiro": D("0.00"), "Crédito": None,
    }


def test_rerun_adds_nothing(spark, golden):
    wh = golden["wh"]
    before = (wh.raw_sales().count(), wh.fact_sales().count())
    again = SalesWarehouse(spark, wh.store.root)
    catalog_rows, _ = read_catalog_csv(spark, str(golden["root"] / "catalog"))
    summaries = again.refresh(with_line_ids(catalog_rows), golden["report"])
    assert [s.rows_appended for s in summaries[1:]] == [0, 0]
    assert (wh.raw_sales().count(), wh.fact_sales().count()) == before


def test_load_from_export_folders(spark, golden, tmp_path):
    from tesoura.plans.warehouse import refresh_from_exports

    root = golden["root"]
    wh = refresh_from_exports(spark, str(tmp_path / "wh"), str(root / "catalog"), str(root / "sales"))
    assert wh.store.read("dim_services").count() == 4
    assert wh.raw_sales().count() == 7 and wh.fact_sales().count() == 7
    again = refresh_from_exports(spark, str(tmp_path / "wh"), str(root / "no-catalog-here"), str(root / "sales"))
    assert again.summaries["sales"].rows_appended == 0 and again.summaries["facts"].rows_appended == 0
