"""Share of patients who are up to date with routine screening, month by month.

A screening covers a fixed run of months, so a patient's coverage is a few stretches
of months.  Only where stretches begin and end is counted, per month of birth, because
all patients born in a month have the same age at a month's end.  So the work grows with
the screenings and not with patients times months.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import completed_years, parse_date
from .current import current_appointments
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_completed_years, sql_date

FIRST_MONTH, LAST_MONTH = "2021-01", "2025-05"


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _coverage_changes(tables: Mapping[str, DataFrame], routine: DataFrame) -> DataFrame:
    """Where stretches of months in which a patient is up to date begin (1) and end (-1)."""
    visits = current_appointments(tables["appointment"], ["patient_id", "screening_type_id"])
    visits = visits.join(F.broadcast(routine.select("screening_type_id", "frequency_guideline")), "screening_type_id")
    screened = tables["screening"].select("appointment_id", parse_date("screening_date").alias("day")).where("day is not null")
    screened = screened.join(visits, "appointment_id").groupBy("patient_id", _month_number("day").alias("start"))
    # Due dates keep the day of the month, so the month in which a patient is due no longer counts.
    covered = screened.agg((F.col("start") + F.max("frequency_guideline")).alias("end"))
    before = Window.partitionBy("patient_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = covered.select("patient_id", F.greatest("start", F.max("end").over(before)).alias("start"), "end").where("start < end")
    begins, ends = F.struct(F.col("start").alias("month"), F.lit(1).alias("change")), F.struct(F.col("end").alias("month"), F.lit(-1).alias("change"))
    return added.select("patient_id", F.explode(F.array(begins, ends)).alias("at")).select("patient_id", "at.*")


def screening_up_to_date_trend(tables: Mapping[str, DataFrame], first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Patients of guideline age at each month's end, and how many of them aren't due for a routine screening.

    Who is due follows :func:`screenwise.operators.recall.screening_recall`.  Every month from
    ``first_month`` to ``last_month`` has a row; the rate is null when nobody is of guideline age.
    """
    routine = tables["screening_type"].where("frequency_guideline is not null")
    low, high = F.col("recommended_age_min"), F.col("recommended_age_max")
    ages = routine.where(low <= high).select(F.explode(F.sequence(low, high)).alias("age")).distinct()

    # Those born on 29 February may complete a year only in March, so they are apart.
    leap_day = (F.month("birth") == 2) & (F.dayofmonth("birth") == 29)
    patients = tables["patient"].select("patient_id", parse_date("date_of_birth").alias("birth")).where("birth is not null")
    patients = patients.select("patient_id", F.when(leap_day, F.col("birth")).otherwise(F.trunc("birth", "month")).alias("born"))
    changes = patients.join(_coverage_changes(tables, routine), "patient_id").groupBy("born", "month").agg(F.sum("change").alias("change"))

    # From here on there is one row per month of birth and calendar month.
    spark = routine.sparkSession
    ends = F.expr(f"sequence(date'{first_month}-01', date'{last_month}-01', interval 1 month)")
    judged = patients.groupBy("born").agg(F.count("*").alias("n")).select("born", "n", F.explode(ends).alias("judged"))
    events = changes.select("born", "month", "change", F.lit(None).cast("long").alias("n"), F.lit(None).cast("date").alias("judged"))
    events = events.unionByName(judged.select("born", _month_number("judged").alias("month"), F.lit(0).cast("long").alias("change"), "n", "judged"))
    covered = F.sum("change").over(Window.partitionBy("born").orderBy("month"))
    cohorts = events.withColumn("covered", covered).where("judged is not null")
    cohorts = cohorts.withColumn("age", completed_years("born", F.last_day("judged"))).join(F.broadcast(ages), "age", "left_semi")
    totals = cohorts.groupBy("judged").agg(F.sum("n").alias("eligible"), F.sum("covered").alias("up_to_date"))

    months = spark.range(1).select(F.explode(ends).alias("judged")).join(totals, "judged", "left").na.fill(0)
    rate = F.try_divide("up_to_date", "eligible").alias("up_to_date_rate")
    return months.select(F.date_format("judged", "yyyy-MM").alias("month"), "eligible", "up_to_date", rate).orderBy("month")


SCREENING_UP_TO_DATE_TREND_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
screened AS (
    SELECT a.patient_id, {sql_date("s.screening_date")} AS day, CAST({sql_date("s.screening_date")} + to_months(t.frequency_guideline) AS DATE) AS due
    FROM screening s JOIN current_appointment a USING (appointment_id) JOIN screening_type t USING (screening_type_id)
    WHERE t.frequency_guideline IS NOT NULL
),
month_end AS (SELECT last_day(CAST(m AS DATE)) AS today FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH) AS s(m)),
aged AS (
    SELECT today, patient_id, {sql_completed_years(sql_date("date_of_birth"), "today")} AS age FROM patient, month_end
),
eligible AS (
    SELECT today, patient_id FROM aged
    WHERE EXISTS (SELECT 1 FROM screening_type t WHERE t.frequency_guideline IS NOT NULL AND age BETWEEN t.recommended_age_min AND t.recommended_age_max)
),
up_to_date AS (SELECT DISTINCT today, patient_id FROM screened JOIN month_end ON day <= today AND due > today)
SELECT strftime(m.today, '%Y-%m') AS month, count(e.today) AS eligible, count(u.today) AS up_to_date,
       CASE WHEN count(e.today) > 0 THEN count(u.today) / count(e.today) END AS up_to_date_rate
FROM month_end m LEFT JOIN eligible e ON e.today = m.today LEFT JOIN up_to_date u ON u.today = e.today AND u.patient_id = e.patient_id
GROUP BY m.today
"""
