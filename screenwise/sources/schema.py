"""Declared schemas of the nine raw extracts.

Clinical dates arrive as text exactly as the source database exports them, so
the raw schemas keep them as strings; :mod:`screenwise.sources.ingest` turns
them into dates.  Keys are ``bigint`` so that id ranges never overflow at scale.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


_L, _S, _I, _T = LongType(), StringType(), IntegerType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "insurance_type": _schema(
        ("insurance_plan_id", _L, False),
        ("plan_name", _S, False),
        ("coverage_type", _S, False),
        ("description", _S, True),
    ),
    "hospital": _schema(
        ("hospital_id", _L, False),
        ("hospital_name", _S, False),
        ("type", _S, False),
        ("phone_number", _S, True),
        ("email", _S, True),
    ),
    "screening_type": _schema(
        ("screening_type_id", _L, False),
        ("screening_name", _S, False),
        ("description", _S, True),
        ("recommended_age_min", _I, True),
        ("recommended_age_max", _I, True),
        ("frequency_guideline", _I, True),
        ("screening_modality", _S, True),
    ),
    "clinic_location": _schema(
        ("location_id", _L, False),
        ("hospital_id", _L, False),
        ("address", _S, True),
        ("city", _S, True),
        ("state", _S, True),
        ("zip_code", _S, True),
        ("facility_type", _S, True),
    ),
    "provider": _schema(
        ("provider_id", _L, False),
        ("hospital_id", _L, False),
        ("provider_name", _S, True),
        ("specialty", _S, True),
        ("email", _S, True),
        ("phone_number", _S, True),
    ),
    "patient": _schema(
        ("patient_id", _L, False),
        ("insurance_plan_id", _L, False),
        ("first_name", _S, True),
        ("last_name", _S, True),
        ("date_of_birth", _S, True),
        ("gender", _S, True),
        ("ethnicity", _S, True),
        ("address", _S, True),
        ("zip_code", _S, True),
        ("education_level", _S, True),
    ),
    "appointment": _schema(
        ("appointment_id", _L, False),
        ("patient_id", _L, False),
        ("insurance_plan_id", _L, False),
        ("location_id", _L, False),
        ("provider_id", _L, False),
        ("screening_type_id", _L, False),
        ("scheduled_date", _S, True),
        ("status", _S, True),
        ("lead_time_days", _I, True),
        ("created_at", _T, False),
        ("updated_at", _T, False),
    ),
    "screening": _schema(
        ("screening_id", _L, False),
        ("appointment_id", _L, False),
        ("screening_date", _S, True),
        ("result", _S, True),
        ("notes", _S, True),
        ("created_at", _T, False),
        ("updated_at", _T, False),
    ),
    "follow_up": _schema(
        ("follow_up_id", _L, False),
        ("screening_id", _L, False),
        ("follow_up_date", _S, True),
        ("action_taken", _S, True),
        ("outcome", _S, True),
        ("notes", _S, True),
        ("created_at", _T, False),
        ("updated_at", _T, False),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The text columns that hold calendar dates, per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "patient": ("date_of_birth",),
    "appointment": ("scheduled_date",),
    "screening": ("screening_date",),
    "follow_up": ("follow_up_date",),
}

# Primary key of every table (the appointment table is a change log, so its key
# holds only after merging versions).
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}


def typed_schema(name: str) -> StructType:
    """Schema of a table after ingestion: date text columns become ``date``."""
    from pyspark.sql.types import DateType

    dates = DATE_COLUMNS.get(name, ())
    return StructType(
        [
            StructField(f.name, DateType() if f.name in dates else f.dataType, f.nullable or f.name in dates)
            for f in RAW_SCHEMAS[name].fields
        ]
    )
