"""Data behind the dashboard panels: counts, histograms and delay statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.histogram import equal_width_histogram
from .current import current_appointments
from .kpis import time_to_follow_up
from .sql_fragments import CURRENT_APPOINTMENT_CTE, MASTER_CTE, TIME_TO_FOLLOW_UP_CTE


def status_counts(master: DataFrame) -> DataFrame:
    """Master rows per non-null raw status value."""
    return master.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("count"))


STATUS_COUNTS_SQL = f"""
WITH {MASTER_CTE}
SELECT status, count(*) AS count FROM master WHERE status IS NOT NULL GROUP BY status
"""


def result_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Screening rows per non-null raw result, largest first."""
    return (
        tables["screening"]
        .where(F.col("result").isNotNull())
        .groupBy("result")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "result")
    )


RESULT_COUNTS_SQL = """
SELECT result, count(*) AS count FROM screening WHERE result IS NOT NULL
GROUP BY result ORDER BY count DESC, result
"""


def age_histogram_by_gender(master: DataFrame, bins: int = 30) -> DataFrame:
    """Appointment-level ages of genders F and M on one shared equal-width grid."""
    rows = master.where(F.col("age").isNotNull() & F.col("gender").isin("F", "M")).select("gender", "age")
    return equal_width_histogram(rows, "age", bins, by=["gender"])


def _histogram_sql(source_cte: str, values: str, value: str, bins: int, by: str | None) -> str:
    key = f"{by}, " if by else ""
    return f"""
WITH {source_cte},
v AS ({values}),
e AS (SELECT CAST(min({value}) AS DOUBLE) AS lo0,
              (CAST(max({value}) AS DOUBLE) - CAST(min({value}) AS DOUBLE)) / {bins} AS w FROM v),
b AS (
    SELECT {key}CASE WHEN e.w = 0 THEN 1
                ELSE least(CAST(floor((CAST(v.{value} AS DOUBLE) - e.lo0) / e.w) AS INTEGER) + 1, {bins}) END AS bin,
           e.lo0, e.w
    FROM v, e
)
SELECT {key}bin, lo0 + (bin - 1) * w AS lo, lo0 + bin * w AS hi, count(*) AS count
FROM b GROUP BY {key}bin, lo0, w
"""


AGE_HISTOGRAM_BY_GENDER_SQL = _histogram_sql(
    MASTER_CTE,
    "SELECT gender, age FROM master WHERE age IS NOT NULL AND gender IN ('F', 'M')",
    "age",
    30,
    "gender",
)


def patients_by_ethnicity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct patients with at least one current appointment, per non-null ethnicity.

    Patient ids are made distinct before the join, so a patient with many
    visits is shuffled once.
    """
    visiting = current_appointments(tables["appointment"], ["patient_id"]).select("patient_id").distinct()
    patients = tables["patient"].where(F.col("ethnicity").isNotNull()).select("patient_id", "ethnicity")
    return (
        visiting.join(patients, "patient_id", "inner")
        .groupBy("ethnicity")
        .agg(F.count_distinct("patient_id").alias("patients"))
    )


PATIENTS_BY_ETHNICITY_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE}
SELECT p.ethnicity, count(DISTINCT p.patient_id) AS patients
FROM patient p JOIN (SELECT DISTINCT patient_id FROM current_appointment) a ON a.patient_id = p.patient_id
WHERE p.ethnicity IS NOT NULL GROUP BY p.ethnicity
"""


def completed_abnormal_by_specialty(master: DataFrame) -> DataFrame:
    """Abnormal share among completed rows per non-null specialty."""
    return (
        master.where((F.col("completed") == 1) & F.col("specialty").isNotNull())
        .groupBy("specialty")
        .agg(F.count(F.lit(1)).alias("screenings"), F.sum("abnormal").cast("long").alias("abnormal"))
        .withColumn("abnormal_rate", F.col("abnormal") / F.col("screenings"))
    )


COMPLETED_ABNORMAL_BY_SPECIALTY_SQL = f"""
WITH {MASTER_CTE}
SELECT specialty, count(*) AS screenings, CAST(sum(abnormal) AS BIGINT) AS abnormal,
       sum(abnormal) / count(*) AS abnormal_rate
FROM master WHERE completed = 1 AND specialty IS NOT NULL GROUP BY specialty
"""


def follow_up_delay_histogram(tables: Mapping[str, DataFrame], bins: int = 25) -> DataFrame:
    """Non-null follow-up delays, negative ones included, in ``bins`` equal-width bins."""
    delays = time_to_follow_up(tables).where(F.col("days_to_follow_up").isNotNull()).select("days_to_follow_up")
    return equal_width_histogram(delays, "days_to_follow_up", bins)


FOLLOW_UP_DELAY_HISTOGRAM_SQL = _histogram_sql(
    TIME_TO_FOLLOW_UP_CTE,
    "SELECT days_to_follow_up FROM time_to_follow_up WHERE days_to_follow_up IS NOT NULL",
    "days_to_follow_up",
    25,
    None,
)


def follow_up_delay_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact interpolated median, mean, minimum and maximum follow-up delay.

    ``median`` is Spark's exact percentile; its buffer holds one counter per
    distinct value, which for whole-day delays is a few hundred entries.
    """
    d = F.col("days_to_follow_up")
    return time_to_follow_up(tables).agg(
        F.median(d).cast("double").alias("median_days"),
        F.avg(d).alias("mean_days"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
    )


FOLLOW_UP_DELAY_STATS_SQL = f"""
WITH {TIME_TO_FOLLOW_UP_CTE}
SELECT CAST(quantile_cont(days_to_follow_up, 0.5) AS DOUBLE) AS median_days,
       avg(days_to_follow_up) AS mean_days,
       min(days_to_follow_up) AS min_days, max(days_to_follow_up) AS max_days
FROM time_to_follow_up
"""

# Categorical model inputs offered to users scoring a record: (table, column).
CATEGORY_SOURCES: tuple[tuple[str, str], ...] = (
    ("insurance_type", "coverage_type"),
    ("patient", "ethnicity"),
    ("patient", "education_level"),
    ("clinic_location", "facility_type"),
    ("provider", "specialty"),
)


def category_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sorted distinct non-null values of each categorical input, one row per value."""
    parts = [
        tables[table]
        .where(F.col(column).isNotNull())
        .select(F.lit(column).alias("column"), F.col(column).alias("value"))
        .distinct()
        for table, column in CATEGORY_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("column", "value")


CATEGORY_DOMAINS_SQL = (
    "SELECT * FROM ("
    + " UNION ".join(
        f"SELECT DISTINCT '{column}' AS \"column\", {column} AS value FROM {table} WHERE {column} IS NOT NULL"
        for table, column in CATEGORY_SOURCES
    )
    + ') ORDER BY "column", value'
)
