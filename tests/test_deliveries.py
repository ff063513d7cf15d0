"""CSV deliveries loaded folder by folder, with one lasting list of rows set aside; all rows are made up for the test."""

from __future__ import annotations

from tesoura.plans.warehouse import SalesWarehouse, load_deliveries
from tesoura.sources.csv_files import SALES_HEADERS


def sale(order, date="01/02/2026", fields=15):
    return ",".join(['"two\nlines"', date, order, "Corte", "Cabelo", "1", "80", "80", "0", "Ana", "Bia", "", "", "", "Pix"][:fields])


def test_rows_set_aside_are_listed_once_and_sales_loaded_once(spark, tmp_path):
    head = ",".join(["Obs", *SALES_HEADERS])
    files = {
        "history/all.csv": [sale("1"), sale("2", "bad"), sale("2", "bad"), sale("3", fields=9), sale("4")],
        "monthly/2026-02/a.csv": [sale("2", "bad"), sale("1"), sale("5")],
    }
    for name, rows in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True)
        path.write_text("\n".join([head, *rows]) + "\n", encoding="utf-8")
    expected = [
        ("history/all.csv", 3, "service_date"), ("history/all.csv", 4, "service_date"), ("history/all.csv", 5, "short"),
        ("monthly/2026-02/a.csv", 2, "service_date"),
    ]
    wh = SalesWarehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):
        aside = load_deliveries(wh, str(tmp_path / "in"), ["history", "monthly"])
        assert sorted(map(tuple, aside.collect())) == expected
        assert sorted(r.order_code for r in wh.raw_sales().collect()) == ["1", "4", "5"]
    kept = wh.store.read("quarantine").filter("rule = 'short_row'").first().fields
    assert kept == sale("3", fields=9)
