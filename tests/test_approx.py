"""Approximate queries against brute force over the whole table."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from screenwise.operators import funnel as FN
from screenwise.operators import kpis as K
from screenwise.operators.master import build_master
from screenwise.sources.tables import load_tables


def test_sketched_patients_per_state_stay_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = load_tables(spark, f"{data_root}/{folder}")
        master = build_master(tables, ["state", "patient_id", "no_show"])
        exact = {r[0]: r for r in K.appointments_by_state(master).collect()}
        approx = K.approx_patients_by_state(master).collect()
        assert [r[0] for r in approx] == list(exact)
        for r in approx:
            e = exact[r["state"]]
            assert r["appointments"] == e["appointments"] and r["no_show_rate"] == e["no_show_rate"]
            assert abs(r["patients"] - e["patients"]) <= 0.05 * e["patients"]
            assert r["patients"] <= r["appointments"]
        assert K.approx_patients_by_state(master).collect() == approx  # identical input, identical output


def test_delay_quantiles_lie_within_the_rank_budget(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    values = sorted(
        r[0] for r in K.time_to_follow_up(tables).where(F.col("days_to_follow_up").isNotNull())
        .select("days_to_follow_up").collect()
    )
    n = len(values)
    got = FN.approx_follow_up_delay_quantiles(tables).collect()
    assert [r["q"] for r in got] == list(FN.QUANTILE_PROBABILITIES)
    assert [r["days"] for r in got] == sorted(r["days"] for r in got)
    for r in got:
        target = math.ceil(r["q"] * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["days"]]
        assert min(abs(p - target) for p in positions) <= 0.01 * n
