"""Approximate reports against exact answers computed by brute force over the same facts."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tesoura.functions.text import strip_ws
from tesoura.operators import reports
from tesoura.plans.fact_jobs import fact_rows


def test_distinct_clients_within_five_percent(spark, small_tables):
    facts = fact_rows(spark, small_tables)
    approx = {r["service_month"]: (r["lines"], r["distinct_clients"]) for r in reports.approx_distinct_clients_by_month(facts).collect()}
    client = F.upper(strip_ws(F.col("client_name")))
    exact = {
        r[0]: (r[1], r[2])
        for r in facts.groupBy("service_month")
        .agg(F.count(F.lit(1)), F.countDistinct(F.when(client != "", client)))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for month, (lines, clients) in exact.items():
        got_lines, got_clients = approx[month]
        assert got_lines == lines
        assert (got_clients == 0) if clients == 0 else abs(got_clients - clients) <= 0.05 * clients


def test_ticket_percentiles_within_one_percent_of_rank(spark, small_tables):
    facts = fact_rows(spark, small_tables)
    got = {r["professional_name"]: r for r in reports.approx_ticket_percentiles(facts).collect()}
    values = defaultdict(list)
    for r in facts.filter(F.col("gross_revenue").isNotNull()).select("professional_name", "gross_revenue").collect():
        values[r[0]].append(float(r[1]))
    assert got.keys() == values.keys()
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name]["lines"] == n
        slack = max(1, math.floor(0.01 * n))
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(p * n)  # 1-based rank of the smallest value with >= p*n values at or below it
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[name][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (name, col)
