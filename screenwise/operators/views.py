"""The five analytical views, as functions returning DataFrames.

Register any of them for SQL users with ``createOrReplaceTempView``.  Views
over appointments read the current version of each appointment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import completed_years, parse_date
from ..functions.ratios import count_where, rounded_ratio
from .current import current_appointments
from .master import NO_SHOW, is_abnormal
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_completed_years, sql_date, sql_rounded_pct

DEFAULT_AS_OF = "2025-06-01"


def full_name(first: str = "first_name", last: str = "last_name") -> F.Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def patient_insurance_view(tables: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient with name, birth date, completed age and the patient's own plan."""
    plans = F.broadcast(
        tables["insurance_type"].select(
            "insurance_plan_id", F.col("plan_name").alias("insurance_name"), "coverage_type"
        )
    )
    dob = parse_date("date_of_birth")
    return (
        tables["patient"]
        .join(plans, "insurance_plan_id", "left")
        .select(
            "patient_id",
            full_name().alias("patient_name"),
            dob.alias("date_of_birth"),
            completed_years(dob, F.lit(as_of).cast("date")).alias("age_years"),
            "gender",
            "ethnicity",
            "zip_code",
            "education_level",
            "insurance_name",
            "coverage_type",
        )
    )


PATIENT_INSURANCE_VIEW_SQL = f"""
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name,
       {sql_date("p.date_of_birth")} AS date_of_birth,
       {sql_completed_years(sql_date("p.date_of_birth"), "DATE '" + DEFAULT_AS_OF + "'")} AS age_years,
       p.gender, p.ethnicity, p.zip_code, p.education_level, i.plan_name AS insurance_name, i.coverage_type
FROM patient p LEFT JOIN insurance_type i ON i.insurance_plan_id = p.insurance_plan_id
"""


def appointment_location_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Current appointments with their clinic location and the location's hospital."""
    appts = current_appointments(
        tables["appointment"], ["location_id", "scheduled_date", "status", "lead_time_days"]
    )
    hospitals = F.broadcast(tables["hospital"].select("hospital_id", "hospital_name"))
    locations = tables["clinic_location"].select(
        "location_id",
        "hospital_id",
        F.col("address").alias("location_address"),
        "city",
        "state",
        F.col("zip_code").alias("facility_zip"),
        "facility_type",
    ).join(hospitals, "hospital_id", "inner")
    return appts.join(locations, "location_id", "inner").select(
        "appointment_id",
        parse_date("scheduled_date").alias("scheduled_date"),
        "status",
        "lead_time_days",
        "location_address",
        "city",
        "state",
        "facility_zip",
        "facility_type",
        "hospital_name",
    )


APPOINTMENT_LOCATION_VIEW_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE}
SELECT a.appointment_id, {sql_date("a.scheduled_date")} AS scheduled_date, a.status, a.lead_time_days,
       l.address AS location_address, l.city, l.state, l.zip_code AS facility_zip, l.facility_type, h.hospital_name
FROM current_appointment a
JOIN clinic_location l ON l.location_id = a.location_id
JOIN hospital h ON h.hospital_id = l.hospital_id
"""


def screening_detail_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each screening with its test type, guideline ages, patient and completed age."""
    appts = current_appointments(tables["appointment"], ["patient_id", "screening_type_id"])
    types = F.broadcast(
        tables["screening_type"].select(
            "screening_type_id", "screening_name", "screening_modality", "recommended_age_min", "recommended_age_max"
        )
    )
    patients = tables["patient"].select("patient_id", "gender", parse_date("date_of_birth").alias("dob"))
    scr = tables["screening"].select(
        "screening_id", "appointment_id", parse_date("screening_date").alias("screening_date"), "result"
    )
    return (
        scr.join(appts, "appointment_id", "inner")
        .join(types, "screening_type_id", "inner")
        .join(patients, "patient_id", "inner")
        .select(
            "screening_id",
            "appointment_id",
            "screening_date",
            "result",
            "screening_name",
            "screening_modality",
            "recommended_age_min",
            "recommended_age_max",
            "patient_id",
            "gender",
            completed_years("dob", "screening_date").alias("age_at_screening"),
        )
    )


SCREENING_DETAIL_VIEW_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE}
SELECT s.screening_id, s.appointment_id, {sql_date("s.screening_date")} AS screening_date, s.result,
       st.screening_name, st.screening_modality, st.recommended_age_min, st.recommended_age_max,
       p.patient_id, p.gender,
       {sql_completed_years(sql_date("p.date_of_birth"), sql_date("s.screening_date"))} AS age_at_screening
FROM screening s
JOIN current_appointment a ON a.appointment_id = s.appointment_id
JOIN screening_type st ON st.screening_type_id = a.screening_type_id
JOIN patient p ON p.patient_id = a.patient_id
"""


def provider_activity_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per provider with appointments: screenings, abnormal results, appointments and no-shows.

    Counts are over appointment-and-screening rows, so an appointment with two
    screenings counts twice.  Screenings are reduced per appointment first and
    the result is reduced per provider before meeting the provider table.
    """
    per_appt = tables["screening"].groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("n_scr"), count_where(is_abnormal("result")).alias("n_ab")
    )
    appts = current_appointments(tables["appointment"], ["provider_id", "status"])
    rows = appts.join(per_appt, "appointment_id", "left").select(
        "provider_id",
        F.coalesce("n_scr", F.lit(0)).alias("n_scr"),
        F.coalesce("n_ab", F.lit(0)).alias("n_ab"),
        # an appointment contributes one joined row per screening, or one row without any
        F.greatest(F.coalesce("n_scr", F.lit(0)), F.lit(1)).alias("n_rows"),
        (F.col("status") == NO_SHOW).alias("is_no_show"),
    )
    per_provider = rows.groupBy("provider_id").agg(
        F.sum("n_scr").alias("total_screenings"),
        F.sum("n_ab").alias("abnormal_screenings"),
        F.sum("n_rows").alias("total_appointments"),
        F.sum(F.when(F.col("is_no_show"), F.col("n_rows")).otherwise(0)).alias("no_shows"),
    )
    providers = tables["provider"].select("provider_id", "provider_name", "specialty")
    return per_provider.join(providers, "provider_id", "inner").select(
        "provider_id",
        "provider_name",
        "specialty",
        F.col("total_screenings").cast("long").alias("total_screenings"),
        F.col("abnormal_screenings").cast("long").alias("abnormal_screenings"),
        rounded_ratio(F.col("abnormal_screenings"), F.col("total_screenings"), decimals=2).alias(
            "abnormal_rate_pct"
        ),
        F.col("total_appointments").cast("long").alias("total_appointments"),
        F.col("no_shows").cast("long").alias("no_shows"),
        rounded_ratio(F.col("no_shows"), F.col("total_appointments"), decimals=2).alias("no_show_rate_pct"),
    )


PROVIDER_ACTIVITY_VIEW_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
g AS (
    SELECT pr.provider_id, pr.provider_name, pr.specialty, count(s.screening_id) AS total_screenings,
           count(*) FILTER (WHERE s.result IN ('Positive', 'Abnormal')) AS abnormal_screenings,
           count(*) AS total_appointments, count(*) FILTER (WHERE a.status = 'No-Show') AS no_shows
    FROM provider pr
    JOIN current_appointment a ON a.provider_id = pr.provider_id
    LEFT JOIN screening s ON s.appointment_id = a.appointment_id
    GROUP BY pr.provider_id, pr.provider_name, pr.specialty
)
SELECT provider_id, provider_name, specialty, total_screenings, abnormal_screenings,
       {sql_rounded_pct("abnormal_screenings", "total_screenings", decimals=2)} AS abnormal_rate_pct,
       total_appointments, no_shows,
       {sql_rounded_pct("no_shows", "total_appointments", decimals=2)} AS no_show_rate_pct
FROM g
"""


def appointment_overview_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flat report of current appointments whose patient, plan, provider and location all exist."""
    appts = current_appointments(
        tables["appointment"],
        ["patient_id", "insurance_plan_id", "provider_id", "location_id", "scheduled_date", "status",
         "lead_time_days"],
    )
    patients = tables["patient"].select(
        "patient_id", full_name().alias("patient_name"), "gender", "ethnicity", "education_level"
    )
    plans = F.broadcast(
        tables["insurance_type"].select("insurance_plan_id", F.col("coverage_type").alias("insurance_type"))
    )
    providers = tables["provider"].select("provider_id", "provider_name", "specialty")
    locations = tables["clinic_location"].select("location_id", "facility_type", "state")
    return (
        appts.join(plans, "insurance_plan_id", "inner")
        .join(locations, "location_id", "inner")
        .join(providers, "provider_id", "inner")
        .join(patients, "patient_id", "inner")
        .select(
            "appointment_id",
            parse_date("scheduled_date").alias("scheduled_date"),
            "status",
            "lead_time_days",
            "patient_name",
            "gender",
            "ethnicity",
            "education_level",
            "insurance_type",
            "provider_name",
            "specialty",
            "facility_type",
            "state",
        )
    )


APPOINTMENT_OVERVIEW_VIEW_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE}
SELECT a.appointment_id, {sql_date("a.scheduled_date")} AS scheduled_date, a.status, a.lead_time_days,
       p.first_name || ' ' || p.last_name AS patient_name, p.gender, p.ethnicity, p.education_level,
       i.coverage_type AS insurance_type, pr.provider_name, pr.specialty, l.facility_type, l.state
FROM current_appointment a
JOIN patient p ON p.patient_id = a.patient_id
JOIN insurance_type i ON i.insurance_plan_id = a.insurance_plan_id
JOIN provider pr ON pr.provider_id = a.provider_id
JOIN clinic_location l ON l.location_id = a.location_id
"""
