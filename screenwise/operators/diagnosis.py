"""From abnormal screenings to the diagnostic tests that clear them up."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from .current import current_appointments
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_date


def abnormal_to_diagnosis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each abnormal routine screening with the patient's next diagnostic test, null if there was none.

    Tests without a recommended frequency are diagnostic.  The next one is looked up
    in the same month first, then in the patient's later months, so that no task
    has to order all screenings of a patient and no pairs of screenings are formed.
    """
    types = F.broadcast(tables["screening_type"].select("screening_type_id", "screening_name", "frequency_guideline"))
    visits = current_appointments(tables["appointment"], ["patient_id", "screening_type_id"]).join(types, "screening_type_id")
    tests = tables["screening"].select("screening_id", "appointment_id", parse_date("screening_date").alias("screening_date"), "result")
    diagnostic = F.col("frequency_guideline").isNull()
    tests = tests.join(visits, "appointment_id").where(
        (diagnostic & F.col("screening_date").isNotNull()) | (~diagnostic & F.col("result").isin("Positive", "Abnormal"))
    ).select(
        "patient_id", "screening_id", "screening_date", F.trunc("screening_date", "month").alias("month"),
        F.when(diagnostic, F.struct("screening_date", "screening_id", "screening_name", "result")).alias("diagnosis"),
    )
    backwards = Window.partitionBy("patient_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = tests.where("month is not null").groupBy("patient_id", "month").agg(F.min("diagnosis").alias("first_of_month"))
    later = months.select("patient_id", "month", F.last("first_of_month", ignorenulls=True).over(backwards).alias("later"))
    # From the last day of a month to its first; a day's diagnostic tests come before its routine ones.
    in_month = Window.partitionBy("patient_id", "month").orderBy(F.desc("screening_date"), F.desc_nulls_last("diagnosis"))
    in_month = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    soonest = tests.withColumn("soonest", F.last("diagnosis", ignorenulls=True).over(in_month)).where("diagnosis is null")
    found = soonest.join(later, ["patient_id", "month"], "left").withColumn("next", F.coalesce("soonest", "later"))
    return found.select(
        "screening_id", "patient_id", "screening_date",
        F.col("next.screening_id").alias("diagnostic_screening_id"), F.col("next.screening_name").alias("diagnostic_test"),
        F.col("next.screening_date").alias("diagnostic_date"), F.col("next.result").alias("diagnostic_result"),
        F.datediff("next.screening_date", "screening_date").alias("days_to_diagnosis"),
    )


ABNORMAL_TO_DIAGNOSIS_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
test AS (
    SELECT s.screening_id, a.patient_id, {sql_date("s.screening_date")} AS day, s.result, t.screening_name, t.frequency_guideline
    FROM screening s JOIN current_appointment a USING (appointment_id) JOIN screening_type t USING (screening_type_id)
)
SELECT r.screening_id, r.patient_id, r.day AS screening_date, d.screening_id AS diagnostic_screening_id,
       d.screening_name AS diagnostic_test, d.day AS diagnostic_date, d.result AS diagnostic_result,
       CAST(date_diff('day', r.day, d.day) AS INTEGER) AS days_to_diagnosis
FROM (SELECT *, row_number() OVER () AS n FROM test WHERE frequency_guideline IS NOT NULL AND result IN ('Positive', 'Abnormal')) r
LEFT JOIN test d ON d.frequency_guideline IS NULL AND d.patient_id = r.patient_id AND d.day >= r.day
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY d.day, d.screening_id, d.screening_name, d.result NULLS FIRST) = 1
"""
