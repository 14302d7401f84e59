"""Bringing tables to their declared columns and writing them."""

from __future__ import annotations

import datetime as dt
from screenwise.sources.conform import conform_schema, conforming_report
from screenwise.sources.schema import RAW_SCHEMAS

from .conftest import rows_of


def test_conform_schema_casts_and_fills_defaults(spark):
    # Made-up extract rows with a missing status column and a text key.
    df = spark.createDataFrame([("7", "1", "x"), ("8", "oops", "y")], "appointment_id string, patient_id string, junk string")
    stamp = dt.datetime(2024, 1, 1, 12, 0)
    out = conform_schema(df, "appointment", load_time=stamp)
    assert out.columns == RAW_SCHEMAS["appointment"].fieldNames()
    got = {r["appointment_id"]: r for r in out.collect()}
    assert got[7]["patient_id"] == 1 and got[8]["patient_id"] is None
    assert got[7]["status"] == "Scheduled" and got[7]["created_at"] == stamp
    report = {r["column"]: r[2:] for r in conforming_report(df, "appointment").collect()}
    assert report["patient_id"] == (2, False, 1) and report["appointment_id"] == (2, False, 0) and report["status"] == (2, True, 0)
    typed = conform_schema(spark.createDataFrame([(" 2023-01-05 ",)], "scheduled_date string"), "appointment",
                           load_time=stamp, typed=True)
    assert typed.first()["scheduled_date"] == dt.date(2023, 1, 5)
