"""Sequences of tests, months up to date, repaired categories and stored patient summaries on small made-up tables."""

from __future__ import annotations

import pytest

from screenwise.operators import reach
from screenwise.operators.coverage_trend import screening_up_to_date_trend
from screenwise.operators.repair import repair_categories, stray_categories
from screenwise.operators.transitions import care_transitions
from screenwise.plans.jobs import update_patient_summaries

TYPES = [(1, "Smear", 21, 65, 12), (2, "Biopsy", 21, 65, None)]
TYPE_SCHEMA = "screening_type_id long, screening_name string, recommended_age_min int, recommended_age_max int, frequency_guideline int"


def _visits(spark, rows):
    """Tables with one screening per visit: (patient, type, date, result), numbered from 1."""
    rows = [(i, *r) for i, r in enumerate(rows, 1)]
    appointment = spark.createDataFrame([(i, p, t, i) for i, p, t, _, _ in rows], "appointment_id long, patient_id long, screening_type_id long, updated_at long")
    screening = spark.createDataFrame([(i, i, d, r) for i, _, _, d, r in rows], "screening_id long, appointment_id long, screening_date string, result string")
    return {"appointment": appointment, "screening": screening, "screening_type": spark.createDataFrame(TYPES, TYPE_SCHEMA)}


def test_tests_follow_each_other(spark):
    tables = _visits(spark, [
        (1, 1, "2024-01-10", "Abnormal"), (1, 2, "2024-01-10", None), (1, 1, "2024-05-01", "Negative"),  # one day: by id; then over months
        (2, 1, "2023-12-31", "Abnormal"), (2, 2, "2024-01-20", None),
        (3, 1, "unknown", "Abnormal"), (3, 9, "2024-01-01", "Abnormal"), (None, 1, "2024-01-01", "Abnormal"),  # left out
    ])
    assert {tuple(r) for r in care_transitions(tables).collect()} == {
        ("Smear", "Abnormal", "Biopsy", None, 2, 1.0, 10.0), ("Biopsy", None, "Smear", "Negative", 1, 0.5, 112.0),
        ("Biopsy", None, None, None, 1, 0.5, None), ("Smear", "Negative", None, None, 1, 1.0, None),
    }


def test_patients_are_up_to_date_until_due(spark):
    tables = _visits(spark, [(1, 1, "2023-01-31", "Negative"), (1, 1, "2023-03-01", None), (1, 2, "2024-06-01", "Negative"), (2, 1, "2023-02-28", "Negative")])
    # Patient 2 turns 21 on 1 March 2023, patient 3 never has a screening, patient 4 has no date of birth.
    births = [(1, "1980-05-05"), (2, "2002-03-01"), (3, "1990-01-01"), (4, "unknown")]
    tables["patient"] = spark.createDataFrame(births, "patient_id long, date_of_birth string")
    found = {r["month"]: (r["eligible"], r["up_to_date"]) for r in screening_up_to_date_trend(tables, "2022-12", "2024-03").collect()}
    assert len(found) == 16
    assert found["2022-12"] == (2, 0) and found["2023-01"] == found["2023-02"] == (2, 1)
    assert found["2023-03"] == found["2024-01"] == (3, 2) and found["2024-02"] == (3, 1) and found["2024-03"] == (3, 0)


def test_a_leap_day_birthday_completes_its_year_in_march(spark):
    tables = _visits(spark, [(1, 1, "2020-01-31", "Negative")])
    tables["patient"] = spark.createDataFrame([(1, "2004-02-29")], "patient_id long, date_of_birth string")
    found = screening_up_to_date_trend(tables, "2025-02", "2025-03").collect()
    assert [tuple(r) for r in found] == [("2025-02", 0, 0, None), ("2025-03", 1, 0, 0.0)]


def test_repaired_tables_hold_only_unknown_strays(spark):
    tables = {
        "patient": spark.createDataFrame([(1, "f"), (2, "Non Binary"), (3, "U"), (4, None), (5, "F")], "patient_id long, gender string"),
        "appointment": spark.createDataFrame([(1, "no_show "), (1, "no_show "), (2, "Rescheduled")], "appointment_id long, status string"),
        "screening": spark.createDataFrame([(1, "POSITIVE"), (2, "")], "screening_id long, result string"),
        "clinic_location": spark.createDataFrame([(1, "n-y"), (2, "NYC"), (3, "CA")], "location_id long, state string"),
    }
    found = {tuple(r)[2:] for r in stray_categories(tables).collect()}
    unknown = {("U", None, 1), ("Rescheduled", None, 1), ("", None, 1), ("NYC", None, 1)}
    assert found == unknown | {("f", "F", 1), ("Non Binary", "O", 1), ("no_show ", "No-Show", 2), ("POSITIVE", "Positive", 1), ("n-y", "NY", 1)}
    repaired = repair_categories(tables)
    assert {tuple(r)[2:] for r in stray_categories(repaired).collect()} == unknown
    assert [r["gender"] for r in repaired["patient"].orderBy("patient_id").collect()] == ["F", "O", "U", None, "F"]


def _month(spark, month, first, last):
    return spark.range(first, last).selectExpr("'NY' state", f"date'{month}-01' month", "id appointment_id", "id patient_id")


def test_merged_summaries_come_near_the_exact_count(spark):
    visits = _month(spark, "2024-01", 0, 60000).union(_month(spark, "2024-02", 30000, 90000)).union(_month(spark, "2025-06", 0, 7))
    summaries = reach.summarize_patients(visits)
    rolling = {r["month"]: (r["appointments"], r["patients"]) for r in reach.rolling_distinct_patients(summaries).collect()}
    assert len(rolling) == 18 and rolling["2025-02"] == rolling["2025-05"] == (0, 0) and rolling["2025-06"] == (7, 7)
    assert rolling["2024-01"] == (60000, pytest.approx(60000, rel=0.05)) and rolling["2024-12"] == (120000, pytest.approx(90000, rel=0.05))
    assert rolling == {r["month"]: (r["appointments"], r["patients"]) for r in reach.rolling_distinct_patients(reach.summarize_patients(visits.repartition(7))).collect()}
    period = reach.patients_in_period(summaries, "2024-02", "2025-06").first()
    assert tuple(period) == ("NY", 60007, pytest.approx(60007, rel=0.05))


def test_a_new_month_adds_only_its_own_summaries(spark, tmp_path):
    first = _month(spark, "2024-01", 0, 5).union(_month(spark, "2024-02", 0, 9))
    folder = str(tmp_path / "summaries")

    def stored(visits):
        months = {str(r["month"])[:7]: r["appointments"] for r in update_patient_summaries(visits, folder).collect()}
        return months, spark.read.parquet(f"{folder}/summaries").count()

    assert stored(first) == ({"2024-01": 5, "2024-02": 9}, 2)
    assert stored(first) == ({"2024-01": 5, "2024-02": 9}, 2)
    assert stored(first.union(_month(spark, "2024-03", 3, 6))) == ({"2024-01": 5, "2024-02": 9, "2024-03": 3}, 3)
    assert stored(_month(spark, "2024-02", 0, 4)) == ({"2024-02": 4}, 4)
