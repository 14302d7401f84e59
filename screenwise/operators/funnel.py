"""Care-pathway measures: the screening funnel, the follow-up work list and
approximate follow-up delay quantiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.ratios import count_where
from .current import current_appointments
from .kpis import time_to_follow_up
from .master import ABNORMAL_RESULTS, COMPLETED
from .sql_fragments import CURRENT_APPOINTMENT_CTE, TIME_TO_FOLLOW_UP_CTE, sql_date

DEFAULT_AS_OF = "2025-06-01"


def _screening_stages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per appointment: screened flag, distinct abnormal screenings, and those followed up."""
    followed = tables["follow_up"].select("screening_id").distinct().withColumn("_fu", F.lit(True))
    abnormal = F.col("result").isin(*ABNORMAL_RESULTS)
    scr = tables["screening"].select("appointment_id", "screening_id", "result").join(
        followed, "screening_id", "left"
    )
    return scr.groupBy("appointment_id").agg(
        F.count_distinct(F.when(abnormal, F.col("screening_id"))).alias("n_abnormal"),
        F.count_distinct(F.when(abnormal & F.col("_fu").isNotNull(), F.col("screening_id"))).alias("n_followed"),
    )


def care_funnel_by_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Patients → appointments → screened → abnormal → followed up, per coverage type.

    Screening stages are reduced to one row per appointment first; that
    aggregate and the current-version merge are both keyed by
    ``appointment_id``, so their join needs no further exchange.
    """
    appts = current_appointments(tables["appointment"], ["patient_id", "insurance_plan_id", "status"])
    plans = F.broadcast(tables["insurance_type"].select("insurance_plan_id", "coverage_type"))
    stages = _screening_stages(tables).withColumn("_screened", F.lit(True))
    joined = appts.join(stages, "appointment_id", "left").join(plans, "insurance_plan_id", "inner")
    return joined.groupBy("coverage_type").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count(F.lit(1)).alias("appointments"),
        count_where(F.col("status") == COMPLETED).alias("completed"),
        count_where(F.col("_screened").isNotNull()).alias("screened"),
        F.coalesce(F.sum("n_abnormal"), F.lit(0)).cast("long").alias("abnormal"),
        F.coalesce(F.sum("n_followed"), F.lit(0)).cast("long").alias("followed_up"),
    )


CARE_FUNNEL_BY_COVERAGE_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
a AS (
    SELECT c.*, i.coverage_type FROM current_appointment c
    JOIN insurance_type i ON i.insurance_plan_id = c.insurance_plan_id
),
s AS (
    SELECT a.coverage_type, s.screening_id, s.appointment_id, s.result,
           EXISTS (SELECT 1 FROM follow_up f WHERE f.screening_id = s.screening_id) AS has_fu
    FROM a JOIN screening s ON s.appointment_id = a.appointment_id
),
g1 AS (
    SELECT coverage_type, count(DISTINCT patient_id) AS patients, count(*) AS appointments,
           count(*) FILTER (WHERE status = 'Completed') AS completed
    FROM a GROUP BY coverage_type
),
g2 AS (
    SELECT coverage_type, count(DISTINCT appointment_id) AS screened,
           count(DISTINCT screening_id) FILTER (WHERE result IN ('Positive', 'Abnormal')) AS abnormal,
           count(DISTINCT screening_id) FILTER (WHERE result IN ('Positive', 'Abnormal') AND has_fu) AS followed_up
    FROM s GROUP BY coverage_type
)
SELECT g1.coverage_type, g1.patients, g1.appointments, g1.completed, coalesce(g2.screened, 0) AS screened,
       coalesce(g2.abnormal, 0) AS abnormal, coalesce(g2.followed_up, 0) AS followed_up
FROM g1 LEFT JOIN g2 ON g2.coverage_type = g1.coverage_type
"""


def abnormal_without_follow_up(tables: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Work list: abnormal screenings with no follow-up, with patient, provider and days waited."""
    pending = (
        tables["screening"]
        .where(F.col("result").isin(*ABNORMAL_RESULTS))
        .select("screening_id", F.col("appointment_id").alias("_appt"), "screening_date")
        .join(tables["follow_up"].select("screening_id"), "screening_id", "left_anti")
    )
    appts = current_appointments(tables["appointment"], ["patient_id", "provider_id"])
    screening_date = parse_date("screening_date")
    return pending.join(appts, pending["_appt"] == appts["appointment_id"], "left").select(
        "screening_id",
        appts["appointment_id"],
        "patient_id",
        "provider_id",
        screening_date.alias("screening_date"),
        F.datediff(F.lit(as_of).cast("date"), screening_date).alias("days_waiting"),
    )


ABNORMAL_WITHOUT_FOLLOW_UP_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE}
SELECT s.screening_id, a.appointment_id, a.patient_id, a.provider_id,
       {sql_date("s.screening_date")} AS screening_date,
       CAST(date_diff('day', {sql_date("s.screening_date")}, DATE '{DEFAULT_AS_OF}') AS INTEGER) AS days_waiting
FROM screening s LEFT JOIN current_appointment a ON a.appointment_id = s.appointment_id
WHERE s.result IN ('Positive', 'Abnormal')
  AND NOT EXISTS (SELECT 1 FROM follow_up f WHERE f.screening_id = s.screening_id)
"""

QUANTILE_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_follow_up_delay_quantiles(
    tables: Mapping[str, DataFrame], probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate delay quantiles from Spark's mergeable quantile sketch.

    The sketch's rank error is at most ``n / accuracy`` positions (0.0001·n by
    default, far inside a 0.01·n budget); each partial sketch stays small
    whatever the number of follow-ups.
    """
    d = F.col("days_to_follow_up")
    qs = time_to_follow_up(tables).where(d.isNotNull()).agg(
        F.percentile_approx(d, list(probabilities), accuracy).alias("days")
    )
    return qs.select(
        F.posexplode(F.col("days")).alias("i", "days")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("q"),
        F.col("days").cast("int").alias("days"),
    )


APPROX_DELAY_VALUES_SQL = f"""
WITH {TIME_TO_FOLLOW_UP_CTE}
SELECT days_to_follow_up FROM time_to_follow_up WHERE days_to_follow_up IS NOT NULL
"""
