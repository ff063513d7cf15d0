"""Reading CSV exports: large files in byte ranges, line breaks in quotes, short rows, lasting row ids.

All rows are made up for the test.
"""

from __future__ import annotations

import csv
import random

import pytest

from tesoura.plans.warehouse import refresh_from_exports
from tesoura.sources import csv_files
from tesoura.sources.csv_files import CATALOG_HEADERS, SALES_HEADERS, read_catalog_csv, read_sales_csv, with_line_ids

HEAD = ",".join(SALES_HEADERS)


def _texts(rng):
    """A field with commas, quotes and line breaks in all places."""
    return "".join(rng.choices(["a", "é", ",", '"', "\n", "\r\n", "\n\n", ' "', '",', "x y", "1.50"], k=rng.randrange(6)))


@pytest.mark.parametrize("size", ["64b", "1k", "1m"])
def test_file_in_many_ranges(spark, tmp_path, size):
    rng = random.Random(3)
    rows = [[f"{i}", *(_texts(rng) if rng.random() < 0.4 else f"v{i}" for _ in range(13))] for i in range(400)]
    with (tmp_path / "one.csv").open("w", encoding="utf-8", newline="") as out:
        out.write("﻿")
        writer = csv.writer(out, lineterminator="\r\n" if size == "1k" else "\n")
        writer.writerow(SALES_HEADERS)
        writer.writerows(rows[:200])
        out.write("\n")
        writer.writerows(rows[200:])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got, rejected = read_sales_csv(spark, str(tmp_path))
        found = sorted(got.collect(), key=lambda r: r.line_no)
        assert rejected.isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r.line_no for r in found] == list(range(2, 402))
    assert [list(r[2:]) for r in found] == rows


def test_a_lone_quote_in_a_field_is_text(spark, tmp_path):
    body = '01/02/2026,1,5" tubo,,,,,,,,,,,Pix\n02/02/2026,2,"a ""b""\nc",,,,,,,,,,,Pix\n03/02/2026,3,6" tubo,,,,,,,,,,,Pix\n'
    (tmp_path / "a.csv").write_text(f"{HEAD}\n{body}", encoding="utf-8")
    rows, _ = read_sales_csv(spark, str(tmp_path))
    assert sorted((r.line_no, r.service_name) for r in rows.collect()) == [(2, '5" tubo'), (3, 'a "b"\nc'), (4, '6" tubo')]


def test_short_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEAD}\n01/02/2026,1,Corte\n", encoding="utf-8")
    rows, rejected = read_sales_csv(spark, str(tmp_path))
    assert rows.isEmpty() and [tuple(r) for r in rejected.collect()] == [("a.csv", 2, "short_row", "01/02/2026,1,Corte")]
    kept, none = read_sales_csv(spark, str(tmp_path), keep_short=True)
    assert none.isEmpty() and [(r.service_name, r.total_amount) for r in kept.collect()] == [("Corte", "")]
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "b.csv").write_bytes(f"{';'.join(CATALOG_HEADERS)}\nUnha é;Mãos\n".encode("latin-1"))
    rows, _ = read_catalog_csv(spark, str(tmp_path / "c"))
    assert [tuple(r) for r in rows.collect()] == [("b.csv", 2, "Unha é", "Mãos", "", "", "", "")]


def test_empty_folder_gives_no_rows(spark, tmp_path):
    rows, rejected = read_sales_csv(spark, str(tmp_path))
    assert rows.isEmpty() and rejected.isEmpty()
    assert with_line_ids(rows).isEmpty()


def test_bad_rows_of_different_folders_are_listed_once_each(spark, tmp_path):
    good = "01/02/2026,{0},Corte,Cabelo,1,80.00,80.00,0,Ana,Bia,,,,Pix\n"
    bad = "31/02/2026,9,Corte,Cabelo,1,80.00,80.00,0,Ana,Bia,,,,Pix\n"
    for name in ("jan", "feb"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text(f"{HEAD}\n{good.format(name)}{bad}short,row\n", encoding="utf-8")
    (tmp_path / "catalog").mkdir()
    (tmp_path / "catalog" / "c.csv").write_bytes("Nome;Preço\nCorte;1\n".encode("latin-1"))
    for name in ("jan", "feb", "jan"):
        wh = refresh_from_exports(spark, str(tmp_path / "wh"), str(tmp_path / "catalog"), str(tmp_path / name))
    assert wh.fact_sales().count() == 2
    listed = sorted((r.table_name, r.source_file, r.row_no, r.rule, r.fields) for r in wh.store.read("quarantine").collect())
    assert listed == [
        ("catalog_csv", "c.csv", 2, "missing_column", "Corte;1"),
        *[("report_lines", "export.csv", 3, "service_date", bad.strip())] * 2,
        *[("sales_csv", "export.csv", 4, "short_row", "short,row")] * 2,
    ]


def test_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEAD}\n{'x,' * 13}x\nshort\n", encoding="utf-8")
    rows, rejected = read_sales_csv(spark, str(tmp_path))
    assert (rows.count(), rejected.count()) == (1, 1)
    assert not [f for r in (rows, rejected) for f in r.inputFiles() if f.endswith(".csv")]


def test_fields_without_quotes_are_kept_as_written(spark, tmp_path):
    names = list(SALES_HEADERS)
    written = [" 01/02/2026", "a\\", "b\rc", "", "\t", "'x'", "#", " ", *"hijklm"]
    lines = [",".join(["Obs", *names]), ",".join(["x", *written]), ",".join(["x", *written, "more", "and more"]), ",".join(["x", *written[:-1]])]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text(",".join(names[::-1]) + "\n" + ",".join(written[::-1]) + '\n"q",' + ",".join(written[-2::-1]) + "\n", encoding="utf-8", newline="")
    rows, rejected = read_sales_csv(spark, str(tmp_path))
    found = sorted(rows.collect(), key=lambda r: (r.source_file, r.line_no))
    assert [list(r[2:]) for r in found] == [written, written, written, [*written[:-1], "q"]]
    assert [(r.source_file, r.line_no, r.reason) for r in rejected.collect()] == [("a.csv", 4, "short_row")]


def test_lines_are_placed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n1,"two\nlines"\n\n3,4\n', encoding="utf-8")
    records, _ = csv_files._records(spark, str(tmp_path), ",", "UTF-8", lambda header, width: header, 2)
    assert sorted((r["line_no"], r["record"]) for r in records.collect()) == [(1, "x,y"), (2, '1,"two\nlines"'), (3, "3,4")]
    assert not [f for f in records.inputFiles() if f.endswith(".csv")]
