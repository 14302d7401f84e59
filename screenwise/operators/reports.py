"""The twelve analytical reports.

These follow SQL semantics: null group keys form their own group, and
percentages are 0–100 rounded half away from zero, null on a zero denominator.
Joins name the smaller side's key first where it matters for partition reuse,
and filters sit below the joins so that Catalyst pushes them into the scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import completed_years, parse_date
from ..functions.ratios import count_where, rounded_mean, rounded_ratio
from .current import current_appointments
from .kpis import time_to_follow_up
from .master import ABNORMAL_RESULTS, COMPLETED, NO_SHOW, is_abnormal
from .sql_fragments import (
    CURRENT_APPOINTMENT_CTE,
    TIME_TO_FOLLOW_UP_CTE,
    sql_completed_years,
    sql_date,
    sql_rounded_pct,
)


def patient_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct patient ids on file."""
    return tables["patient"].agg(F.count_distinct("patient_id").alias("total_patients"))


PATIENT_CENSUS_SQL = "SELECT count(DISTINCT patient_id) AS total_patients FROM patient"


def _share(grouped: DataFrame, count_col: str) -> DataFrame:
    # The window spans the grouped result (one row per distinct value), not the data.
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn("pct", rounded_ratio(F.col(count_col), total))


def status_share(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count and percentage share of current appointments per raw status (null kept)."""
    grouped = (
        current_appointments(tables["appointment"], ["status"])
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("total_appointments"))
    )
    return _share(grouped, "total_appointments").orderBy(F.col("total_appointments").desc(), "status")


STATUS_SHARE_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
g AS (SELECT status, count(*) AS total_appointments FROM current_appointment GROUP BY status)
SELECT status, total_appointments,
       {sql_rounded_pct("total_appointments", "(SELECT sum(total_appointments) FROM g)")} AS pct
FROM g ORDER BY total_appointments DESC, status
"""


def monthly_trend(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly counts of current appointments with a valid date, in month order."""
    appts = current_appointments(tables["appointment"], ["scheduled_date", "status"])
    dated = appts.select(parse_date("scheduled_date").alias("d"), "status").where(F.col("d").isNotNull())
    return (
        dated.groupBy(F.date_format("d", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            count_where(F.col("status") == NO_SHOW).alias("no_shows"),
            count_where(F.col("status") == COMPLETED).alias("completed"),
        )
        .orderBy("month")
    )


MONTHLY_TREND_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
d AS (SELECT {sql_date("scheduled_date")} AS d, status FROM current_appointment)
SELECT strftime(d, '%Y-%m') AS month, count(*) AS appointments,
       count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
       count(*) FILTER (WHERE status = 'Completed') AS completed
FROM d WHERE d IS NOT NULL GROUP BY month ORDER BY month
"""


def result_share(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count and percentage share of screening rows per raw result (null kept)."""
    grouped = tables["screening"].groupBy("result").agg(F.count(F.lit(1)).alias("n"))
    return _share(grouped, "n").orderBy(F.col("n").desc(), "result")


RESULT_SHARE_SQL = f"""
WITH g AS (SELECT result, count(*) AS n FROM screening GROUP BY result)
SELECT result, n, {sql_rounded_pct("n", "(SELECT sum(n) FROM g)")} AS pct
FROM g ORDER BY n DESC, result
"""


def follow_up_completion(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Share of abnormal screenings with a follow-up, counting only their follow-ups.

    The abnormal screening ids drive a left-semi join, so follow-ups of other
    screenings are dropped before any counting; both distinct counts then come
    out of a single aggregation over a tagged union.
    """
    abnormal = tables["screening"].where(F.col("result").isin(*ABNORMAL_RESULTS)).select("screening_id")
    followed = tables["follow_up"].select("screening_id", "follow_up_id").join(
        abnormal, "screening_id", "left_semi"
    )
    tagged = abnormal.select(F.col("screening_id").alias("sid"), F.lit(None).cast("long").alias("fid")).unionByName(
        followed.select(F.lit(None).cast("long").alias("sid"), F.col("follow_up_id").alias("fid"))
    )
    counts = tagged.agg(
        F.count_distinct("sid").alias("total_abnormal"), F.count_distinct("fid").alias("received_follow_up")
    )
    return counts.withColumn(
        "follow_up_completion_pct", rounded_ratio(F.col("received_follow_up"), F.col("total_abnormal"))
    )


FOLLOW_UP_COMPLETION_SQL = f"""
WITH a AS (SELECT DISTINCT screening_id FROM screening WHERE result IN ('Positive', 'Abnormal')),
c AS (
    SELECT (SELECT count(*) FROM a) AS total_abnormal,
           (SELECT count(DISTINCT f.follow_up_id) FROM follow_up f WHERE f.screening_id IN (SELECT screening_id FROM a))
               AS received_follow_up
)
SELECT total_abnormal, received_follow_up,
       {sql_rounded_pct("received_follow_up", "total_abnormal")} AS follow_up_completion_pct
FROM c
"""


def coverage_no_show_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """No-show percentage per coverage of the appointment's own plan, highest first."""
    appts = current_appointments(tables["appointment"], ["insurance_plan_id", "status"])
    plans = F.broadcast(tables["insurance_type"].select("insurance_plan_id", "coverage_type"))
    return (
        appts.join(plans, "insurance_plan_id", "inner")
        .groupBy("coverage_type")
        .agg(F.count(F.lit(1)).alias("total"), count_where(F.col("status") == NO_SHOW).alias("no_shows"))
        .withColumn("no_show_rate_pct", rounded_ratio(F.col("no_shows"), F.col("total")))
        .orderBy(F.col("no_show_rate_pct").desc(), "coverage_type")
    )


COVERAGE_NO_SHOW_REPORT_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
g AS (
    SELECT i.coverage_type, count(*) AS total, count(*) FILTER (WHERE a.status = 'No-Show') AS no_shows
    FROM current_appointment a JOIN insurance_type i ON i.insurance_plan_id = a.insurance_plan_id
    GROUP BY i.coverage_type
)
SELECT coverage_type, total, no_shows, {sql_rounded_pct("no_shows", "total")} AS no_show_rate_pct
FROM g ORDER BY no_show_rate_pct DESC, coverage_type
"""


def screenings_per_patient(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per education level: patients, completed appointments and their screenings.

    The Completed test filters the appointment side before the join, so
    patients without a completed visit stay in the denominator.  Visits are
    reduced to distinct counts per patient first (an appointment and its
    screenings belong to exactly one patient), so a patient with very many
    visits is combined before the shuffle instead of meeting the patient table
    as raw rows.
    """
    # Hash by patient once: that satisfies both the de-duplication and the join below.
    patients = tables["patient"].select("patient_id", "education_level").repartition("patient_id").distinct()
    completed = (
        current_appointments(tables["appointment"], ["patient_id", "status"])
        .where((F.col("status") == COMPLETED) & F.col("appointment_id").isNotNull())
        .select("appointment_id", "patient_id")
    )
    screened = completed.join(tables["screening"].select("appointment_id", "screening_id"), "appointment_id", "inner")
    per_patient = (
        completed.select("patient_id", "appointment_id", F.lit(None).cast("long").alias("screening_id"))
        .unionByName(screened.select("patient_id", F.lit(None).cast("long").alias("appointment_id"), "screening_id"))
        .groupBy("patient_id")
        .agg(F.count_distinct("appointment_id").alias("n_appts"), F.count_distinct("screening_id").alias("n_scr"))
    )
    return (
        patients.join(per_patient, "patient_id", "left")
        .groupBy("education_level")
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            F.coalesce(F.sum("n_appts"), F.lit(0)).cast("long").alias("appointments"),
            F.coalesce(F.sum("n_scr"), F.lit(0)).cast("long").alias("screenings_completed"),
        )
        .withColumn(
            "screenings_per_patient",
            rounded_ratio(F.col("screenings_completed"), F.col("patients"), scale=1, decimals=2),
        )
        .orderBy(F.col("screenings_per_patient").desc(), "education_level")
    )


SCREENINGS_PER_PATIENT_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
g AS (
    SELECT p.education_level, count(DISTINCT p.patient_id) AS patients,
           count(DISTINCT a.appointment_id) AS appointments, count(DISTINCT s.screening_id) AS screenings_completed
    FROM patient p
    LEFT JOIN current_appointment a ON a.patient_id = p.patient_id AND a.status = 'Completed'
    LEFT JOIN screening s ON s.appointment_id = a.appointment_id
    GROUP BY p.education_level
)
SELECT *, {sql_rounded_pct("screenings_completed", "patients", scale=1, decimals=2)} AS screenings_per_patient
FROM g ORDER BY screenings_per_patient DESC, education_level
"""


def provider_burden(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Load, no-shows and completions per provider id (not output), busiest first."""
    appts = current_appointments(tables["appointment"], ["provider_id", "status"])
    per_provider = appts.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        count_where(F.col("status") == NO_SHOW).alias("no_shows"),
        count_where(F.col("status") == COMPLETED).alias("completed"),
    )
    providers = tables["provider"].select("provider_id", "provider_name", "specialty")
    return (
        per_provider.join(providers, "provider_id", "inner")
        .select(
            "provider_name",
            "specialty",
            "total_appointments",
            "no_shows",
            "completed",
            rounded_ratio(F.col("no_shows"), F.col("total_appointments")).alias("no_show_rate_pct"),
        )
        .orderBy(F.col("total_appointments").desc())
    )


PROVIDER_BURDEN_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
g AS (
    SELECT pr.provider_id, pr.provider_name, pr.specialty, count(*) AS total_appointments,
           count(*) FILTER (WHERE a.status = 'No-Show') AS no_shows,
           count(*) FILTER (WHERE a.status = 'Completed') AS completed
    FROM provider pr JOIN current_appointment a ON a.provider_id = pr.provider_id
    GROUP BY pr.provider_id, pr.provider_name, pr.specialty
)
SELECT provider_name, specialty, total_appointments, no_shows, completed,
       {sql_rounded_pct("no_shows", "total_appointments")} AS no_show_rate_pct
FROM g ORDER BY total_appointments DESC
"""


def abnormal_by_specialty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Abnormal share of screenings per raw specialty (null kept), highest first.

    Screenings are first reduced to per-appointment counts, so the join with
    current appointments carries one row per appointment whatever its
    number of screenings.
    """
    per_appt = tables["screening"].groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("n"), count_where(is_abnormal("result")).alias("ab")
    )
    appts = current_appointments(tables["appointment"], ["provider_id"])
    providers = tables["provider"].select("provider_id", "specialty")
    return (
        per_appt.join(appts, "appointment_id", "inner")
        .join(providers, "provider_id", "inner")
        .groupBy("specialty")
        .agg(F.sum("n").alias("total_screenings"), F.sum("ab").alias("abnormal"))
        .withColumn("abnormal_rate_pct", rounded_ratio(F.col("abnormal"), F.col("total_screenings")))
        .orderBy(F.col("abnormal_rate_pct").desc(), "specialty")
    )


ABNORMAL_BY_SPECIALTY_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
g AS (
    SELECT pr.specialty, count(*) AS total_screenings,
           count(*) FILTER (WHERE s.result IN ('Positive', 'Abnormal')) AS abnormal
    FROM screening s JOIN current_appointment a ON a.appointment_id = s.appointment_id
    JOIN provider pr ON pr.provider_id = a.provider_id
    GROUP BY pr.specialty
)
SELECT specialty, total_screenings, abnormal, {sql_rounded_pct("abnormal", "total_screenings")} AS abnormal_rate_pct
FROM g ORDER BY abnormal_rate_pct DESC, specialty
"""


def geographic_distribution(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct patients and appointments per (state, facility type) for known patients."""
    appts = current_appointments(tables["appointment"], ["location_id", "patient_id"])
    known = appts.join(tables["patient"].select("patient_id"), "patient_id", "left_semi")
    locations = tables["clinic_location"].select("location_id", "state", "facility_type")
    return (
        known.join(locations, "location_id", "inner")
        .groupBy("state", "facility_type")
        .agg(F.count_distinct("patient_id").alias("unique_patients"), F.count(F.lit(1)).alias("appointments"))
        .orderBy("state", F.col("appointments").desc())
    )


GEOGRAPHIC_DISTRIBUTION_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE}
SELECT l.state, l.facility_type, count(DISTINCT a.patient_id) AS unique_patients, count(*) AS appointments
FROM current_appointment a
JOIN clinic_location l ON l.location_id = a.location_id
JOIN patient p ON p.patient_id = a.patient_id
GROUP BY l.state, l.facility_type
ORDER BY l.state, appointments DESC
"""


def guideline_compliance(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per screening type, the share of screenings done at an age inside its guideline range."""
    appts = current_appointments(tables["appointment"], ["patient_id", "screening_type_id"])
    scr = tables["screening"].select("appointment_id", parse_date("screening_date").alias("screening_date"))
    patients = tables["patient"].select("patient_id", parse_date("date_of_birth").alias("dob"))
    types = F.broadcast(
        tables["screening_type"].select(
            "screening_type_id", "screening_name", "recommended_age_min", "recommended_age_max"
        )
    )
    joined = (
        scr.join(appts, "appointment_id", "inner")
        .join(types, "screening_type_id", "inner")
        .join(patients, "patient_id", "inner")
    )
    age = completed_years("dob", "screening_date")
    in_range = age.between(F.col("recommended_age_min"), F.col("recommended_age_max"))
    return (
        joined.groupBy("screening_type_id", "screening_name", "recommended_age_min", "recommended_age_max")
        .agg(F.count(F.lit(1)).alias("total_screenings"), count_where(in_range).alias("in_guideline_range"))
        .select(
            "screening_name",
            "recommended_age_min",
            "recommended_age_max",
            "total_screenings",
            "in_guideline_range",
            rounded_ratio(F.col("in_guideline_range"), F.col("total_screenings")).alias("guideline_compliance_pct"),
        )
    )


GUIDELINE_COMPLIANCE_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
j AS (
    SELECT st.screening_type_id, st.screening_name, st.recommended_age_min, st.recommended_age_max,
           {sql_completed_years(sql_date("p.date_of_birth"), sql_date("s.screening_date"))} AS age
    FROM screening s
    JOIN current_appointment a ON a.appointment_id = s.appointment_id
    JOIN screening_type st ON st.screening_type_id = a.screening_type_id
    JOIN patient p ON p.patient_id = a.patient_id
),
g AS (
    SELECT screening_type_id, screening_name, recommended_age_min, recommended_age_max, count(*) AS total_screenings,
           count(*) FILTER (WHERE age BETWEEN recommended_age_min AND recommended_age_max) AS in_guideline_range
    FROM j GROUP BY screening_type_id, screening_name, recommended_age_min, recommended_age_max
)
SELECT screening_name, recommended_age_min, recommended_age_max, total_screenings, in_guideline_range,
       {sql_rounded_pct("in_guideline_range", "total_screenings")} AS guideline_compliance_pct
FROM g
"""


def follow_up_delay_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Mean (rounded), minimum and maximum delay over follow-ups with both dates known."""
    d = F.col("days_to_follow_up")
    dated = time_to_follow_up(tables).where(d.isNotNull())
    totals = dated.agg(
        F.sum(d).alias("_sum"), F.min(d).alias("min_days"), F.max(d).alias("max_days"),
        F.count(F.lit(1)).alias("follow_ups_with_date"),
    )
    return totals.select(
        rounded_mean(F.col("_sum"), F.col("follow_ups_with_date")).alias("avg_days_to_followup"),
        "min_days",
        "max_days",
        "follow_ups_with_date",
    )


FOLLOW_UP_DELAY_SUMMARY_SQL = f"""
WITH {TIME_TO_FOLLOW_UP_CTE},
t AS (SELECT sum(days_to_follow_up) AS s, min(days_to_follow_up) AS min_days, max(days_to_follow_up) AS max_days,
             count(*) AS n FROM time_to_follow_up WHERE days_to_follow_up IS NOT NULL)
SELECT CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) END AS avg_days_to_followup,
       min_days, max_days, n AS follow_ups_with_date
FROM t
"""
