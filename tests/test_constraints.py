"""Rows that the declared keys allow, with broken chains planted for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from screenwise.operators.constraints import dependency_levels
from screenwise.plans import jobs
from screenwise.sources import store
from screenwise.sources.schema import RAW_SCHEMAS

NOW = dt.datetime(2024, 1, 1)
LATER = dt.datetime(2024, 2, 1)


def _visit(key, patient=1, plan=1, location=1, status="Completed", at=NOW):
    return (key, patient, plan, location, 1, 1, "2024-01-01", status, 5, NOW, at)


def _test(key, visit):
    return (key, visit, "2024-01-01", "Negative", None, NOW, NOW)


def _follow(key, screening):
    return (key, screening, None, None, None, None, NOW, NOW)


ROWS = {
    "insurance_type": [(1, "Basic", "Private", None), (2, "Basic", "Private", None), (3, "Plus", None, None), (4, "Extra", "ACA", None)],
    "hospital": [(1, "North", "Academic", None, None)],
    "screening_type": [(1, "Pap", None, 21, 65, 36, None)],
    "clinic_location": [(1, 1, None, None, "NY", None, None), (2, 9, None, None, None, None, None)],
    "provider": [(1, 1, "A", "B", None, None)],
    # Patient 5 stands three times: two copies and a different row, of which the smallest stays.
    "patient": [(i, plan, name, *[None] * 7) for i, plan, name in [(1, 1, "a"), (2, 2, "b"), (3, 77, "c"), (4, 4, "d"), (5, 1, "y"), (5, 1, "x"), (5, 1, "x"), (None, 1, "z")]],
    "appointment": [
        _visit(10, at=LATER), _visit(10, patient=99), _visit(11, patient=2), _visit(12, patient=3, location=2), _visit(13, status=None), _visit(14, patient=5), _visit(15),
    ],
    "screening": [_test(20, 10), _test(21, 10), _test(22, 11), _test(23, 12), _test(24, 404), _test(25, 14), _test(26, None), _test(27, 11)],
    "follow_up": [_follow(30, 20), _follow(31, 21), _follow(32, 22), _follow(33, 25), _follow(29, 25), _follow(34, 25)],
}
REJECTED = [
    ("insurance_type", 2, ["uq_plan_name"]), ("insurance_type", 3, ["nn_coverage_type"]), ("clinic_location", 2, ["fk_hospital_id"]),
    ("patient", 2, ["fk_insurance_plan_id"]), ("patient", 3, ["fk_insurance_plan_id"]), ("patient", 5, ["pk"]), ("patient", 5, ["pk"]), ("patient", None, ["pk"]),
    ("appointment", 11, ["fk_patient_id"]), ("appointment", 12, ["fk_location_id", "fk_patient_id"]), ("appointment", 13, ["nn_status"]),
    ("screening", 21, ["uq_appointment_id"]), ("screening", 22, ["fk_appointment_id"]), ("screening", 23, ["fk_appointment_id"]),
    ("screening", 24, ["fk_appointment_id"]), ("screening", 26, ["nn_appointment_id"]), ("screening", 27, ["fk_appointment_id", "uq_appointment_id"]),
    ("follow_up", 31, ["fk_screening_id"]), ("follow_up", 32, ["fk_screening_id"]), ("follow_up", 33, ["uq_screening_id"]), ("follow_up", 34, ["uq_screening_id"]),
]


@pytest.fixture
def tables(spark):
    schemas = {t: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) for t, schema in RAW_SCHEMAS.items()}
    return {t: spark.createDataFrame(ROWS[t], schemas[t]) for t in RAW_SCHEMAS}


def test_rejection_follows_the_foreign_keys(spark, tables, tmp_path):
    found = [tuple(r) for r in jobs.split_by_constraints(spark, tables, str(tmp_path / "first")).collect()]
    assert sorted(found, key=str) == sorted(REJECTED, key=str)
    accepted = {t: store.read_latest(spark, f"{tmp_path}/first/accepted/{t}") for t in RAW_SCHEMAS}
    for table, rows in accepted.items():
        rejected = store.read_latest(spark, f"{tmp_path}/first/quarantine/{table}").drop("reasons")
        taken = ROWS[table][:1] + ROWS[table][2:] if table == "appointment" else ROWS[table]  # without the version that was replaced
        assert sorted([tuple(r) for r in rows.union(rejected).collect()], key=str) == sorted(taken, key=str)
    assert [r["first_name"] for r in accepted["patient"].where("patient_id = 5").collect()] == ["x"]
    assert jobs.split_by_constraints(spark, accepted, str(tmp_path / "second")).collect() == []


def test_tables_come_after_those_they_refer_to():
    assert dependency_levels() == [
        ["insurance_type", "hospital", "screening_type"], ["clinic_location", "provider", "patient"], ["appointment"], ["screening"], ["follow_up"],
    ]
