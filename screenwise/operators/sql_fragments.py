"""Shared pieces of the reference SQL used to test the operators.

Each operator module carries, next to its DataFrame code, a plain SQL
statement (DuckDB dialect, tables registered as views under their names) that
states what the operator returns.  The test suite runs both and compares them.
These fragments are the parts the statements share: date text parsing, the
current-version merge and the master table.
"""

from __future__ import annotations


def sql_date(expr: str) -> str:
    """Trimmed ``yyyy-mm-dd`` text of a real day as a DATE, otherwise NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_cast(trim({expr}) AS DATE) END)"
    )


def sql_completed_years(birth: str, at: str) -> str:
    """Whole years completed between two DATE expressions (yyyymmdd difference)."""
    def num(d: str) -> str:
        return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))"

    return f"CAST(trunc(({num(at)} - {num(birth)}) / 10000) AS INTEGER)"


def sql_rounded_pct(num: str, den: str, scale: int = 100, decimals: int = 1) -> str:
    """``scale * num / den`` rounded half away from zero, NULL on a zero denominator."""
    m = scale * 10**decimals
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(((2 * {m} * CAST({num} AS BIGINT) + ({den})) // (2 * ({den}))) AS DOUBLE)"
        f" / {float(10**decimals)} END)"
    )


CURRENT_APPOINTMENT_CTE = """current_appointment AS (
    SELECT * FROM appointment
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY updated_at DESC) = 1
)"""

MASTER_CTE = (
    CURRENT_APPOINTMENT_CTE
    + """,
master_base AS (
    SELECT a.appointment_id, a.patient_id, a.insurance_plan_id, a.location_id, a.provider_id,
           a.screening_type_id, """
    + sql_date("a.scheduled_date")
    + """ AS scheduled_date, a.status, a.lead_time_days,
           a.created_at, a.updated_at, """
    + sql_date("p.date_of_birth")
    + """ AS date_of_birth, p.gender, p.ethnicity,
           p.education_level, p.zip_code, i.plan_name, i.coverage_type, l.city, l.state, l.facility_type,
           pr.provider_name, pr.specialty, st.screening_name, st.screening_modality, s.result, """
    + sql_date("s.screening_date")
    + """ AS screening_date
    FROM current_appointment a
    LEFT JOIN screening s ON s.appointment_id = a.appointment_id
    LEFT JOIN patient p ON p.patient_id = a.patient_id
    LEFT JOIN insurance_type i ON i.insurance_plan_id = a.insurance_plan_id
    LEFT JOIN clinic_location l ON l.location_id = a.location_id
    LEFT JOIN provider pr ON pr.provider_id = a.provider_id
    LEFT JOIN screening_type st ON st.screening_type_id = a.screening_type_id
),
master_aged AS (
    SELECT *, round(date_diff('day', date_of_birth, scheduled_date) / 365.25, 1) AS age FROM master_base
),
master AS (
    SELECT *,
           CASE WHEN age > 0 AND age <= 29 THEN '21–29'
                WHEN age > 29 AND age <= 39 THEN '30–39'
                WHEN age > 39 AND age <= 49 THEN '40–49'
                WHEN age > 49 AND age <= 64 THEN '50–64'
                WHEN age > 64 AND age <= 200 THEN '65+' END AS age_group,
           coalesce(strftime(scheduled_date, '%Y-%m'), 'NaT') AS year_month,
           CAST(year(scheduled_date) AS INTEGER) AS year,
           CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END AS no_show,
           CASE WHEN status = 'Completed' THEN 1 ELSE 0 END AS completed,
           CASE WHEN result IN ('Positive', 'Abnormal') THEN 1 ELSE 0 END AS abnormal
    FROM master_aged
)"""
)

# Follow-ups of abnormal screenings with both dates parsed and the delay in days.
TIME_TO_FOLLOW_UP_CTE = (
    """time_to_follow_up AS (
    SELECT s.screening_id, """
    + sql_date("s.screening_date")
    + """ AS screening_date, s.result, """
    + sql_date("f.follow_up_date")
    + """ AS follow_up_date,
           CAST(date_diff('day', """
    + sql_date("s.screening_date")
    + ", "
    + sql_date("f.follow_up_date")
    + """) AS INTEGER) AS days_to_follow_up
    FROM follow_up f JOIN screening s ON s.screening_id = f.screening_id
    WHERE s.result IN ('Positive', 'Abnormal')
)"""
)
