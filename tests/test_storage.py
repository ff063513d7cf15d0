"""Rows stored between steps, and new sales found month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tesoura.operators.joins import mark_ids, marked_rows
from tesoura.plans import warehouse
from tesoura.sources import tables as T
from tesoura.sources.storage import checkpoint_root, fresh_dir, materialize, materialize_counted, size_bytes
from tesoura.sources.warehouse_store import WarehouseStore


def test_stored_rows_are_compact(spark):
    rows = spark.range(20_000).withColumn("text", F.repeat(F.lit("corte e escova "), 20))
    before = size_bytes(spark, checkpoint_root(spark))
    stored, n = materialize_counted(rows)
    assert size_bytes(spark, checkpoint_root(spark)) - before < 20_000 * 300 / 10
    assert n == 20_000 and stored.schema.simpleString() == rows.schema.simpleString()
    assert stored.agg(F.sum("id"), F.min("text"), F.max("text")).first() == rows.agg(F.sum("id"), F.min("text"), F.max("text")).first()
    assert materialize(rows.limit(0)).count() == 0


def test_first_new_lines(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MONTH_SHARE", 2)
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    rows = [(5, may, "a"), (2, may, "a"), (3, may, "b"), (4, may, "c"), (1, june, "d"), (6, june, "d"), (7, may, "e")]
    lines = spark.createDataFrame(rows, "line_id long, service_month date, unique_hash string")
    stored = spark.createDataFrame([(may, "b"), (june, "x"), (None, None)], "service_month date, unique_hash string")
    months = {may: 5, june: 2}
    found = lambda seen: sorted(r["line_id"] for r in warehouse.first_new_lines(lines, seen, months).collect())
    assert found(None) == [1, 2, 3, 4, 7]
    assert found(stored) == [1, 2, 4, 7]
    # The rows come out as they are stored: each share of a month in one task.
    places = warehouse.first_new_lines(lines, stored, {may: 1, june: 1}).select("service_month", F.spark_partition_id().alias("task"))
    assert places.groupBy("service_month").agg(F.countDistinct("task").alias("n")).filter("n > 1").isEmpty()


def test_large_loads_stay_in_place(spark, small_tables, monkeypatch):
    report = T.report_lines(spark, small_tables)
    early = F.col("line_id") % 3 > 0

    def load() -> tuple[list, list]:
        root = fresh_dir(spark, "warehouse")
        for lines in (report.filter(early), report):
            wh = warehouse.SalesWarehouse(spark, root)
            _, months = wh.load_raw_sales(lines)
            wh.seed_professionals(months)
            wh.refresh_facts(months)
        stored = wh.raw_sales().drop("id", "extracted_at"), wh.fact_sales().drop("created_at", "professional_id")
        assert wh.raw_sales().select("id").distinct().count() == wh.raw_sales().count()
        return tuple(sorted(map(str, rows.collect())) for rows in stored)

    moved = load()
    monkeypatch.setattr(warehouse, "MAX_MOVED_LINES", 0)
    monkeypatch.setattr(warehouse, "first_new_lines", None)
    assert load() == moved and moved[1]


def test_marked_rows(spark):
    ids = [0, 1, 7, 8, 32_767, 32_768, 32_769, 65_536, (3 << 33) - 1, 3 << 33, (3 << 33) + 5]
    rows = spark.createDataFrame([(i + n,) for i in ids for n in (0, 2)], "id long").distinct()
    marks = mark_ids(spark.createDataFrame([(i,) for i in ids], "id long"), "id")
    assert sorted(r["id"] for r in marked_rows(rows, marks, "id").collect()) == ids
    assert marked_rows(rows, marks.limit(0), "id").isEmpty()


def test_appended_rows_are_told_by_their_files(spark):
    store = WarehouseStore(spark, fresh_dir(spark, "warehouse"))
    row = lambda i, month: (i, month, f"sale {i}")
    sales = lambda *rows: store.empty("raw_sales").unionByName(
        spark.createDataFrame(rows, "id long, service_month date, unique_hash string"), allowMissingColumns=True
    )
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    none = store.files("raw_sales")
    store.append("raw_sales", sales(row(1, may), row(2, june), row(3, None)), "service_month")
    first = store.files("raw_sales")
    store.append("raw_sales", sales(row(4, may), row(5, None)), "service_month")
    aged = store.with_age("raw_sales", first)
    assert {r["id"]: r["old"] for r in aged.collect()} == {1: True, 2: True, 3: True, 4: False, 5: False}
    assert aged.columns == [*store.columns("raw_sales"), "old"]
    assert store.with_age("raw_sales", none).filter("old").isEmpty()
