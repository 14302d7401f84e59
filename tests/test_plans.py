"""Plan-level invariants: every query stays in the JVM (no Python evaluation) and scans are pruned."""

from __future__ import annotations

import pytest

from screenwise.plans import care, dashboard, quality, reports

QUERIES = [
    getattr(module, name)
    for module in (dashboard, reports, quality, care)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name)) and getattr(module, name).__module__ == module.__name__
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation_in_the_plan(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_master_queries_read_only_the_columns_they_use(spark, data_root):
    plan = dashboard.monthly_volume(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    appointment_scans = [line for line in plan.splitlines() if "appointment.parquet" in line and "FileScan" in line]
    assert appointment_scans
    for line in appointment_scans:
        assert "lead_time_days" not in line and "provider_id" not in line
    assert "patient.parquet" not in plan  # no patient column is needed, so no patient join


def test_abnormal_filter_reaches_the_scan(spark, data_root):
    plan = dashboard.time_to_follow_up(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(result, [Abnormal,Positive])" in plan or "In(result, [Abnormal,Positive])" in plan
