"""Dashboard KPIs over the master table and the raw follow-up data.

Grouped KPIs drop null group keys (a dashboard never shows an "unknown" bar)
and report unrounded fractions.  Every aggregate is a plain ``groupBy().agg``,
so Spark combines partial counts map-side before the shuffle and a hot group
key never lands as raw rows on one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.ratios import count_where, ratio
from .current import current_appointments
from .master import ABNORMAL_RESULTS, COMPLETED, NO_SHOW, is_abnormal
from .sql_fragments import CURRENT_APPOINTMENT_CTE, MASTER_CTE, TIME_TO_FOLLOW_UP_CTE


def summary_kpis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row of headline figures.

    The four source tables are tagged and unioned, then reduced by a single
    aggregation: one pass, no joins between single-row frames.
    """
    null_long = F.lit(None).cast("long")
    null_str = F.lit(None).cast("string")
    patients = tables["patient"].select(
        F.lit("patient").alias("src"), F.col("patient_id").alias("pid"), null_str.alias("status"),
        null_str.alias("result"),
    )
    appts = current_appointments(tables["appointment"], ["status"]).select(
        F.lit("appointment").alias("src"), null_long.alias("pid"), "status", null_str.alias("result")
    )
    screens = tables["screening"].select(
        F.lit("screening").alias("src"), null_long.alias("pid"), null_str.alias("status"), "result"
    )
    follow = tables["follow_up"].select(
        F.lit("follow_up").alias("src"), null_long.alias("pid"), null_str.alias("status"), null_str.alias("result")
    )
    src = F.col("src")
    totals = patients.unionByName(appts).unionByName(screens).unionByName(follow).agg(
        F.count_distinct("pid").alias("total_patients"),
        count_where(src == "appointment").alias("total_appointments"),
        count_where((src == "appointment") & (F.col("status") == COMPLETED)).alias("completed_appts"),
        count_where((src == "appointment") & (F.col("status") == NO_SHOW)).alias("no_shows"),
        count_where(src == "screening").alias("total_screenings"),
        count_where((src == "screening") & is_abnormal("result")).alias("abnormal"),
        count_where(src == "follow_up").alias("follow_ups"),
    )
    return totals.select(
        "total_patients",
        "total_appointments",
        "completed_appts",
        ratio("completed_appts", F.greatest("total_appointments", F.lit(1))).alias("screening_rate"),
        ratio("no_shows", "total_appointments").alias("no_show_rate"),
        "total_screenings",
        ratio("abnormal", F.greatest("total_screenings", F.lit(1))).alias("abnormal_rate"),
        ratio("follow_ups", F.greatest("abnormal", F.lit(1))).alias("follow_up_completion"),
    )


SUMMARY_KPIS_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
p AS (SELECT count(DISTINCT patient_id) AS total_patients FROM patient),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Completed') AS completed,
             count(*) FILTER (WHERE status = 'No-Show') AS no_shows FROM current_appointment),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE result IN ('Positive', 'Abnormal')) AS abnormal FROM screening),
f AS (SELECT count(*) AS n FROM follow_up)
SELECT p.total_patients, a.n AS total_appointments, a.completed AS completed_appts,
       a.completed / greatest(a.n, 1) AS screening_rate,
       CASE WHEN a.n > 0 THEN a.no_shows / a.n END AS no_show_rate,
       s.n AS total_screenings, s.abnormal / greatest(s.n, 1) AS abnormal_rate,
       f.n / greatest(s.abnormal, 1) AS follow_up_completion
FROM p, a, s, f
"""

MONTHLY_VOLUME_COLUMNS = ("year_month", "completed", "no_show")


def monthly_volume(master: DataFrame) -> DataFrame:
    """Rows, completed visits and no-shows per ``year_month``; 'NaT' (undated) sorts last."""
    return (
        master.groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            F.sum("completed").cast("long").alias("completed"),
            F.sum("no_show").cast("long").alias("no_shows"),
        )
        .orderBy("year_month")
    )


MONTHLY_VOLUME_SQL = f"""
WITH {MASTER_CTE}
SELECT year_month, count(*) AS appointments, CAST(sum(completed) AS BIGINT) AS completed,
       CAST(sum(no_show) AS BIGINT) AS no_shows
FROM master GROUP BY year_month ORDER BY year_month
"""


def no_show_by_group(master: DataFrame, group_col: str) -> DataFrame:
    """No-show rate per non-null ``group_col`` value, highest rate first."""
    return (
        master.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("total"), F.sum("no_show").cast("long").alias("no_shows"))
        .withColumn("no_show_rate", ratio("no_shows", "total"))
        .orderBy(F.col("no_show_rate").desc(), F.col(group_col))
    )


def _no_show_by_group_sql(group_col: str) -> str:
    return f"""
WITH {MASTER_CTE}
SELECT {group_col}, count(*) AS total, CAST(sum(no_show) AS BIGINT) AS no_shows,
       sum(no_show) / count(*) AS no_show_rate
FROM master WHERE {group_col} IS NOT NULL GROUP BY {group_col}
ORDER BY no_show_rate DESC, {group_col}
"""


def no_show_by_coverage(master: DataFrame) -> DataFrame:
    """No-show rate per coverage type of the appointment's own plan."""
    return no_show_by_group(master, "coverage_type")


def no_show_by_ethnicity(master: DataFrame) -> DataFrame:
    """No-show rate per patient ethnicity."""
    return no_show_by_group(master, "ethnicity")


def no_show_by_specialty(master: DataFrame) -> DataFrame:
    """No-show rate per provider specialty."""
    return no_show_by_group(master, "specialty")


NO_SHOW_BY_COVERAGE_SQL = _no_show_by_group_sql("coverage_type")
NO_SHOW_BY_ETHNICITY_SQL = _no_show_by_group_sql("ethnicity")
NO_SHOW_BY_SPECIALTY_SQL = _no_show_by_group_sql("specialty")


def screening_rate_by_education(master: DataFrame) -> DataFrame:
    """Completion rate per education level, taken per appointment row."""
    return (
        master.where(F.col("education_level").isNotNull())
        .groupBy("education_level")
        .agg(F.count(F.lit(1)).alias("total_appts"), F.sum("completed").cast("long").alias("completed"))
        .withColumn("completion_rate", ratio("completed", "total_appts"))
        .orderBy(F.col("completion_rate").desc(), F.col("education_level"))
    )


SCREENING_RATE_BY_EDUCATION_SQL = f"""
WITH {MASTER_CTE}
SELECT education_level, count(*) AS total_appts, CAST(sum(completed) AS BIGINT) AS completed,
       sum(completed) / count(*) AS completion_rate
FROM master WHERE education_level IS NOT NULL GROUP BY education_level
ORDER BY completion_rate DESC, education_level
"""


def age_distribution(master: DataFrame) -> DataFrame:
    """Completed rows per age group, in group order."""
    return (
        master.where((F.col("completed") == 1) & F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("screenings"))
        .orderBy("age_group")
    )


AGE_DISTRIBUTION_SQL = f"""
WITH {MASTER_CTE}
SELECT age_group, count(*) AS screenings FROM master
WHERE completed = 1 AND age_group IS NOT NULL GROUP BY age_group ORDER BY age_group
"""


def provider_workload(master: DataFrame) -> DataFrame:
    """Per (provider_name, specialty): load, outcomes and rates, busiest first.

    Namesake providers with equal specialty merge; the abnormal rate is over
    completed visits and null when there are none.
    """
    return (
        master.where(F.col("provider_name").isNotNull() & F.col("specialty").isNotNull())
        .groupBy("provider_name", "specialty")
        .agg(
            F.count(F.lit(1)).alias("total_appointments"),
            F.sum("completed").cast("long").alias("completed"),
            F.sum("no_show").cast("long").alias("no_shows"),
            F.sum("abnormal").cast("long").alias("abnormal_screenings"),
        )
        .withColumn("no_show_rate", ratio("no_shows", "total_appointments"))
        .withColumn("abnormal_rate", ratio("abnormal_screenings", "completed"))
        .orderBy(F.col("total_appointments").desc(), "provider_name", "specialty")
    )


PROVIDER_WORKLOAD_SQL = f"""
WITH {MASTER_CTE}
SELECT provider_name, specialty, count(*) AS total_appointments,
       CAST(sum(completed) AS BIGINT) AS completed, CAST(sum(no_show) AS BIGINT) AS no_shows,
       CAST(sum(abnormal) AS BIGINT) AS abnormal_screenings,
       sum(no_show) / count(*) AS no_show_rate,
       CASE WHEN sum(completed) > 0 THEN sum(abnormal) / sum(completed) END AS abnormal_rate
FROM master WHERE provider_name IS NOT NULL AND specialty IS NOT NULL
GROUP BY provider_name, specialty
ORDER BY total_appointments DESC, provider_name, specialty
"""


def top_providers(master: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest rows of :func:`provider_workload`; ties broken by name, specialty."""
    return provider_workload(master).limit(k)


TOP_PROVIDERS_SQL = PROVIDER_WORKLOAD_SQL.rstrip() + "\nLIMIT 15\n"


def appointments_by_state(master: DataFrame) -> DataFrame:
    """Rows, exact distinct patients and no-show rate per facility state, busiest first."""
    return (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            F.count_distinct("patient_id").alias("patients"),
            F.avg("no_show").alias("no_show_rate"),
        )
        .orderBy(F.col("appointments").desc(), "state")
    )


APPOINTMENTS_BY_STATE_SQL = f"""
WITH {MASTER_CTE}
SELECT state, count(*) AS appointments, count(DISTINCT patient_id) AS patients, avg(no_show) AS no_show_rate
FROM master WHERE state IS NOT NULL GROUP BY state ORDER BY appointments DESC, state
"""


def approx_patients_by_state(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`appointments_by_state` with HyperLogLog++ distinct patients.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps every state
    well inside a 5% error while each partial sketch stays a few kilobytes,
    independent of the number of patients.  The estimate is capped by the row
    count, which is an exact upper bound.
    """
    return (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            F.approx_count_distinct("patient_id", rsd).alias("patients"),
            F.avg("no_show").alias("no_show_rate"),
        )
        .select("state", "appointments", F.least("patients", "appointments").alias("patients"), "no_show_rate")
        .orderBy(F.col("appointments").desc(), "state")
    )


def facility_type_distribution(master: DataFrame) -> DataFrame:
    """Rows and no-show rate per facility type, in facility-type order."""
    return (
        master.where(F.col("facility_type").isNotNull())
        .groupBy("facility_type")
        .agg(F.count(F.lit(1)).alias("appointments"), F.avg("no_show").alias("no_show_rate"))
        .orderBy("facility_type")
    )


FACILITY_TYPE_DISTRIBUTION_SQL = f"""
WITH {MASTER_CTE}
SELECT facility_type, count(*) AS appointments, avg(no_show) AS no_show_rate
FROM master WHERE facility_type IS NOT NULL GROUP BY facility_type ORDER BY facility_type
"""


def time_to_follow_up(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per follow-up of an abnormal screening, with both dates and the delay.

    Null and negative delays are kept.  The abnormal filter is applied to the
    screening side before the join, so only abnormal screenings are shuffled.
    """
    scr = tables["screening"].where(F.col("result").isin(*ABNORMAL_RESULTS)).select(
        "screening_id", parse_date("screening_date").alias("screening_date"), "result"
    )
    fu = tables["follow_up"].select("screening_id", parse_date("follow_up_date").alias("follow_up_date"))
    return fu.join(scr, "screening_id", "inner").select(
        "screening_id",
        "screening_date",
        "result",
        "follow_up_date",
        F.datediff("follow_up_date", "screening_date").alias("days_to_follow_up"),
    )


TIME_TO_FOLLOW_UP_SQL = f"""
WITH {TIME_TO_FOLLOW_UP_CTE}
SELECT * FROM time_to_follow_up
"""


def follow_up_outcomes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Follow-ups per non-null outcome, largest first."""
    return (
        tables["follow_up"]
        .where(F.col("outcome").isNotNull())
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "outcome")
    )


FOLLOW_UP_OUTCOMES_SQL = """
SELECT outcome, count(*) AS count FROM follow_up WHERE outcome IS NOT NULL
GROUP BY outcome ORDER BY count DESC, outcome
"""


def no_show_by_age_group(master: DataFrame) -> DataFrame:
    """No-show rate per age group at the visit, in group order; rows without an age group dropped.

    Shows the age gradient that the rule-based risk assumes (younger patients
    miss more visits).
    """
    return (
        master.where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("total"), F.sum("no_show").cast("long").alias("no_shows"))
        .withColumn("no_show_rate", ratio("no_shows", "total"))
        .orderBy("age_group")
    )


NO_SHOW_BY_AGE_GROUP_SQL = f"""
WITH {MASTER_CTE}
SELECT age_group, count(*) AS total, CAST(sum(no_show) AS BIGINT) AS no_shows, sum(no_show) / count(*) AS no_show_rate
FROM master WHERE age_group IS NOT NULL GROUP BY age_group ORDER BY age_group
"""


def follow_up_delay_by_result(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Follow-up delay per abnormal result value: count, exact median, mean, minimum and maximum.

    Over the non-null delays of :func:`time_to_follow_up`; the exact median's
    buffer holds one counter per distinct whole-day delay.
    """
    d = F.col("days_to_follow_up")
    return (
        time_to_follow_up(tables)
        .where(d.isNotNull())
        .groupBy("result")
        .agg(
            F.count(F.lit(1)).alias("follow_ups"),
            F.median(d).cast("double").alias("median_days"),
            F.avg(d).alias("mean_days"),
            F.min(d).alias("min_days"),
            F.max(d).alias("max_days"),
        )
        .orderBy("result")
    )


FOLLOW_UP_DELAY_BY_RESULT_SQL = f"""
WITH {TIME_TO_FOLLOW_UP_CTE}
SELECT result, count(*) AS follow_ups, CAST(quantile_cont(days_to_follow_up, 0.5) AS DOUBLE) AS median_days,
       avg(days_to_follow_up) AS mean_days, min(days_to_follow_up) AS min_days, max(days_to_follow_up) AS max_days
FROM time_to_follow_up WHERE days_to_follow_up IS NOT NULL GROUP BY result ORDER BY result
"""


# Lead-time bands (booking to visit, days): right-closed upper edges and their labels, zero-padded so the
# labels sort in band order; other known lead times (zero, negative or beyond 90) fall in 'other'.
LEAD_TIME_BANDS = ((7, "01-07"), (14, "08-14"), (30, "15-30"), (60, "31-60"), (90, "61-90"))
OTHER_LEAD_TIME = "other"


def lead_time_band(days: Column | str) -> Column:
    """Band label of a lead time; null when the lead time is null."""
    d = F.col(days) if isinstance(days, str) else days
    expr, lower = None, 0
    for upper, label in LEAD_TIME_BANDS:
        cond = (d > lower) & (d <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        lower = upper
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(OTHER_LEAD_TIME))


def no_show_by_lead_time(master: DataFrame) -> DataFrame:
    """No-show rate per lead-time band over master rows with a known lead time, in band order."""
    return (
        master.where(F.col("lead_time_days").isNotNull())
        .groupBy(lead_time_band("lead_time_days").alias("lead_time_band"))
        .agg(F.count(F.lit(1)).alias("total"), F.sum("no_show").cast("long").alias("no_shows"))
        .withColumn("no_show_rate", ratio("no_shows", "total"))
        .orderBy("lead_time_band")
    )


def _lead_time_band_sql(col: str) -> str:
    cases, lower = [], 0
    for upper, label in LEAD_TIME_BANDS:
        cases.append(f"WHEN {col} > {lower} AND {col} <= {upper} THEN '{label}'")
        lower = upper
    return f"(CASE WHEN {col} IS NULL THEN NULL {' '.join(cases)} ELSE '{OTHER_LEAD_TIME}' END)"


NO_SHOW_BY_LEAD_TIME_SQL = f"""
WITH {MASTER_CTE}
SELECT {_lead_time_band_sql("lead_time_days")} AS lead_time_band, count(*) AS total,
       CAST(sum(no_show) AS BIGINT) AS no_shows, sum(no_show) / count(*) AS no_show_rate
FROM master WHERE lead_time_days IS NOT NULL GROUP BY 1 ORDER BY 1
"""
