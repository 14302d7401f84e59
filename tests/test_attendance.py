"""Attendance records at booking time, against counting the versions known then."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from screenwise.operators.attendance import attendance_history

START = dt.datetime(2022, 1, 1)
SCHEMA = "appointment_id long, patient_id long, scheduled_date string, status string, created_at timestamp_ntz, updated_at timestamp_ntz"


def _plain(rows):
    current = {}
    for row in rows:
        if row[0] not in current or row[5] > current[row[0]][5]:
            current[row[0]] = row
    by_patient = {}
    for row in rows:
        by_patient.setdefault(row[1], []).append(row)
    for key, patient, _, _, booked, _ in current.values():
        known = {}
        for row in sorted(by_patient[patient] if patient is not None else (), key=lambda r: r[5]):
            if row[0] != key and row[5] < booked:
                known[row[0]] = row
        done = [dt.date.fromisoformat(r[2]) for r in known.values() if r[3] == "Completed" and r[2] not in (None, "unknown")]
        states = [r[3] for r in known.values()]
        yield key, patient, len(states), states.count("Completed"), states.count("No-Show"), max(done, default=None)


def _history(draw, appointments, patients):
    # Made up: visits that are completed, then corrected, withdrawn, moved to another patient or dated before their booking.
    rows = []
    for key in range(appointments):
        booked, patient = START + dt.timedelta(hours=draw.randrange(2000)), draw.choice(patients)
        at = booked + dt.timedelta(hours=draw.choice([0, 0, 1, 30, -400]))
        for _ in range(draw.randrange(1, 5)):
            day = draw.choice([None, "unknown", *[(START + dt.timedelta(days=draw.randrange(90))).date().isoformat() for _ in range(6)]])
            row = (key, patient, day, draw.choice(["Completed", "Completed", "No-Show", "Scheduled", None]), booked, at)
            rows += [row] * draw.choice([1, 1, 1, 2])
            at += dt.timedelta(hours=draw.randrange(1, 500))
            patient = draw.choice(patients) if draw.random() < 0.1 else patient
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize(("appointments", "patients"), [(400, [1, 2, 3, None, *range(10, 60)]), (1500, [1])])
def test_records_equal_a_plain_count(spark, appointments, patients):
    rows = _history(random.Random(appointments), appointments, patients)
    found = attendance_history(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_plain(rows), key=str)


def test_later_updates_change_no_earlier_record(spark):
    rows = _history(random.Random(8), 200, [1, 2, 3, 4])
    cut = START + dt.timedelta(days=40)
    known = [r for r in rows if r[5] < cut]
    before = {r[0]: tuple(r) for r in attendance_history(spark.createDataFrame(known, SCHEMA)).collect()}
    after = {r[0]: tuple(r) for r in attendance_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    settled = [r[0] for r in known if r[4] < cut and all(o[1] == r[1] for o in rows if o[0] == r[0])]
    assert settled and all(before[key] == after[key] for key in settled)
