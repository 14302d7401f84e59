"""Recall list: who is due for a routine screening."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import completed_years, parse_date
from .current import current_appointments
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_completed_years, sql_date

DEFAULT_AS_OF = "2025-06-01"


def screening_recall(tables: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patients of guideline age without a routine screening, or due for the next one by ``as_of``.

    Routine tests are the screening types with a frequency.  A screening of one,
    whatever its result, postpones the patient's due date by that many months.
    """
    today = F.lit(as_of).cast("date")
    routine = tables["screening_type"].where("frequency_guideline is not null")
    visits = current_appointments(tables["appointment"], ["patient_id", "screening_type_id"])
    visits = visits.join(F.broadcast(routine.select("screening_type_id", "frequency_guideline")), "screening_type_id")
    screened = tables["screening"].select("appointment_id", parse_date("screening_date").alias("screened_on"))
    screened = screened.where(F.col("screened_on") <= today).join(visits, "appointment_id")
    latest = screened.groupBy("patient_id").agg(
        F.max("screened_on").alias("last_screening_date"),
        F.max(F.add_months("screened_on", F.col("frequency_guideline"))).alias("due_date"),
    )
    # The guideline ages one by one: a short list to join on.
    low, high = F.col("recommended_age_min"), F.col("recommended_age_max")
    ages = routine.where(low <= high).select(F.explode(F.sequence(low, high)).alias("age_years")).distinct()
    patients = tables["patient"].select("patient_id", completed_years(parse_date("date_of_birth"), today).alias("age_years"))
    due = patients.join(F.broadcast(ages), "age_years", "left_semi").join(latest, "patient_id", "left")
    return due.where(F.col("due_date").isNull() | (F.col("due_date") <= today)).select(
        "patient_id", "age_years", "last_screening_date", "due_date", F.datediff(today, "due_date").alias("days_overdue")
    )


SCREENING_RECALL_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
latest AS (
    SELECT a.patient_id, max({sql_date("s.screening_date")}) AS last_screening_date,
           max(CAST({sql_date("s.screening_date")} + to_months(t.frequency_guideline) AS DATE)) AS due_date
    FROM screening s JOIN current_appointment a USING (appointment_id) JOIN screening_type t USING (screening_type_id)
    WHERE t.frequency_guideline IS NOT NULL AND {sql_date("s.screening_date")} <= DATE '{DEFAULT_AS_OF}'
    GROUP BY a.patient_id
),
aged AS (
    SELECT patient_id, {sql_completed_years(sql_date("date_of_birth"), "DATE '" + DEFAULT_AS_OF + "'")} AS age_years FROM patient
)
SELECT p.patient_id, p.age_years, l.last_screening_date, l.due_date,
       CAST(date_diff('day', l.due_date, DATE '{DEFAULT_AS_OF}') AS INTEGER) AS days_overdue
FROM aged p LEFT JOIN latest l USING (patient_id)
WHERE (l.due_date IS NULL OR l.due_date <= DATE '{DEFAULT_AS_OF}')
  AND EXISTS (SELECT 1 FROM screening_type t WHERE t.frequency_guideline IS NOT NULL
              AND p.age_years BETWEEN t.recommended_age_min AND t.recommended_age_max)
"""
