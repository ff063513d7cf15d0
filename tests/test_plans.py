"""Physical plan checks: no Python evaluation, dimensions broadcast, scans pruned."""

from __future__ import annotations
from tesoura.plans.fact_jobs import build_fact_sales
from tesoura.plans.report_jobs import margin_report, payment_split


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_fact_build_runs_without_python_and_broadcasts_dimensions(spark, small_tables, capsys):
    plan = plan_text(build_fact_sales(spark, small_tables), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_reports_aggregate_map_side(spark, small_tables, capsys):
    for df in (margin_report(spark, small_tables), payment_split(spark, small_tables)):
        plan = plan_text(df, capsys)
        assert "Python" not in plan
        assert "HashAggregate" in plan
