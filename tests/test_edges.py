"""Edge cases of the semantic rules: dates, ages, rounding, nulls, duplicates, histograms, ranking.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screenwise.functions.dates import age_group, completed_years, parse_date
from screenwise.functions.histogram import equal_width_histogram
from screenwise.functions.ranking import ranking_metrics
from screenwise.functions.ratios import rounded_mean, rounded_ratio
from screenwise.operators.current import current_appointments, merge_into
from screenwise.operators.master import build_master
from screenwise.operators.risk import risk_tier
from screenwise.plans import jobs
from screenwise.sources import buckets, store


def test_parse_date_accepts_only_trimmed_real_iso_days(spark):
    texts = [" 2023-01-05 ", "2023-01-05\n", "2023-02-30", "12/31/2022", "unknown", "", None, "2023-1-5", "2024-02-29"]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [dt.date(2023, 1, 5), None, None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_completed_years_counts_29_february_birthdays_from_1_march(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
         (dt.date(1990, 6, 15), dt.date(2023, 6, 14)), (None, dt.date(2023, 1, 1))],
        "b date, a date",
    )
    assert [r[0] for r in df.select(completed_years("b", "a")).collect()] == [22, 23, 32, None]


def test_age_groups_cut_the_rounded_age_right_closed(spark):
    ages = [0.0, 5.0, 29.0, 29.1, 39.0, 64.0, 64.1, 200.0, 200.1, None]
    df = spark.createDataFrame([(a,) for a in ages], "a double")
    got = [r[0] for r in df.select(age_group("a")).collect()]
    assert got == [None, "21–29", "21–29", "30–39", "30–39", "50–64", "65+", "65+", None, None]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (57, 200), (1, 3), (0, 0), (5, 2)], "n long, d long")
    pct = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert pct == [6.3, 28.5, 33.3, None, 250.0]
    two = [r[0] for r in df.select(rounded_ratio("n", "d", scale=1, decimals=2)).collect()]
    assert two == [0.06, 0.29, 0.33, None, 2.5]


def test_rounded_mean_rounds_magnitude(spark):
    df = spark.createDataFrame([(-5, 2), (5, 2), (7, 3), (0, 0)], "s long, c long")
    assert [r[0] for r in df.select(rounded_mean("s", "c")).collect()] == [-3.0, 3.0, 2.0, None]


def test_histogram_puts_the_maximum_in_the_last_bin_and_constant_input_in_bin_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10]], "v double")
    got = sorted(tuple(r) for r in equal_width_histogram(df, "v", 5).collect())
    assert got == [(1, 0.0, 2.0, 2), (2, 2.0, 4.0, 1), (5, 8.0, 10.0, 1)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in equal_width_histogram(const, "v", 5).collect()] == [(1, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([], "v double")
    assert equal_width_histogram(empty, "v", 5).count() == 0


def test_ranking_metrics_on_a_known_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    (r,) = ranking_metrics(df, "s", "y").collect()
    assert (r["n_rows"], r["n_positive"]) == (4, 2)
    assert r["auc"] == pytest.approx(0.75) and r["average_precision"] == pytest.approx(5 / 6)


def test_ranking_metrics_ties_count_half_and_empty_class_is_null(spark):
    ties = spark.createDataFrame([(0.5, 0), (0.5, 1)], "s double, y int")
    assert ranking_metrics(ties, "s", "y").first()["auc"] == pytest.approx(0.5)
    one_class = spark.createDataFrame([(0.5, 0), (0.7, 0)], "s double, y int")
    r = ranking_metrics(one_class, "s", "y").first()
    assert r["auc"] is None and r["average_precision"] is None


def test_ranking_metrics_match_brute_force_over_many_buckets(spark, monkeypatch):
    import random

    import screenwise.functions.ranking as ranking

    rng = random.Random(7)
    data = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(3000)]
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    monkeypatch.setattr(ranking, "SCORES_PER_BUCKET", 7)  # force many range buckets
    df = spark.createDataFrame(data, "s double, y int").repartition(5)
    r = ranking_metrics(df, "s", "y").first()
    assert r["auc"] == pytest.approx(brute, abs=1e-12)
    thresholds = sorted({s for s, _ in data}, reverse=True)
    ap, prev_recall = 0.0, 0.0
    for th in thresholds:
        tp = sum(1 for s, y in data if s >= th and y == 1)
        fp = sum(1 for s, y in data if s >= th and y == 0)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    assert r["average_precision"] == pytest.approx(ap, abs=1e-12)


def test_risk_tier_edges(spark):
    df = spark.createDataFrame([(0.0999,), (0.10,), (0.1999,), (0.20,), (None,)], "p double")
    got = [r[0] for r in df.select(risk_tier(F.col("p"))).collect()]
    assert got == ["Low Risk", "Moderate Risk", "Moderate Risk", "High Risk", None]


def _appointment(aid, status, updated, scheduled="2023-01-01", **kw):
    row = {"appointment_id": aid, "patient_id": 1, "insurance_plan_id": 1, "location_id": 1, "provider_id": 1,
           "screening_type_id": 1, "scheduled_date": scheduled, "status": status, "lead_time_days": 5,
           "created_at": dt.datetime(2023, 1, 1), "updated_at": updated}
    row.update(kw)
    return row


def test_three_batches_merged_in_a_row_keep_every_appointment_once(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.01/appointment.parquet")
    parts = [log.where(F.pmod(F.xxhash64("appointment_id", "updated_at"), F.lit(3)) == i) for i in range(3)]
    expected = sorted(r[0] for r in log.select("appointment_id").distinct().collect())
    chained = merge_into(merge_into(current_appointments(parts[0]), parts[1]), parts[2])
    assert sorted(r[0] for r in chained.select("appointment_id").collect()) == expected
    for part in parts:
        stored = jobs.write_current_appointments(spark, part, str(tmp_path / "table"))
    assert sorted(r[0] for r in stored.select("appointment_id").collect()) == expected
    assert buckets.version_numbers(spark, str(tmp_path / "table")) == [0, 1, 2]


def test_growing_inputs_keep_their_folder_until_a_file_is_replaced(spark, tmp_path):
    source, fixed = tmp_path / "growing", str(tmp_path / "fixed")
    spark.range(3).coalesce(1).write.parquet(str(source))
    spark.range(1).write.parquet(fixed)

    def folder():
        return store.growing_dir(spark, f"job of {tmp_path.name}", [str(source)], [fixed])

    first = folder()
    spark.range(4).coalesce(1).write.mode("append").parquet(str(source))
    assert folder() == first == folder()
    next(iter(sorted(source.glob("part-*.parquet")))).unlink()
    second = folder()
    assert second != first and folder() == second
    spark.range(1).write.mode("append").parquet(fixed)
    assert folder() not in (first, second)


def test_lead_time_bands_are_right_closed(spark):
    from screenwise.operators.kpis import lead_time_band

    df = spark.createDataFrame([(v,) for v in [1, 7, 8, 14, 30, 31, 60, 90, 91, 0, -3, None]], "d int")
    got = [r[0] for r in df.select(lead_time_band("d")).collect()]
    assert got == ["01-07", "01-07", "08-14", "08-14", "15-30", "31-60", "31-60", "61-90", "other", "other", "other",
                   None]
