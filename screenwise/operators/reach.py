"""Distinct patients per state over any period, from stored monthly summaries.

The summary of a state and month holds the smallest hashes of its patients, at most
``SUMMARY_SIZE``.  Summaries merge by keeping the smallest hashes of all.  If fewer are left,
they are counted; else the largest one kept tells how densely hashes lie, and so how
many patients there are, with a standard error under 0.8 %.  The same patients
always give the same summary, whatever the order of rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from .current import current_appointments
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_date

SUMMARY_SIZE = 16384
WINDOW_MONTHS = 12


def visits_by_state(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dated current appointments at locations with a state: ``state``, ``month`` (its first day), ``appointment_id``, ``patient_id``."""
    visits = current_appointments(tables["appointment"], ["patient_id", "location_id", "scheduled_date"])
    visits = visits.withColumn("month", F.trunc(parse_date("scheduled_date"), "month")).where("month is not null")
    places = tables["clinic_location"].where("state is not null").select("location_id", "state")
    return visits.join(places, "location_id").select("state", "month", "appointment_id", "patient_id")


def month_digests(visits: DataFrame) -> DataFrame:
    """A digest of each month's visits, which tells whether its summaries are still right."""
    rows = F.xxhash64("state", "appointment_id", "patient_id")
    return visits.groupBy("month").agg(F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(rows)), F.hex(F.expr("bit_xor(xxhash64(patient_id, state, 1))"))).alias("digest"))


def summarize_patients(visits: DataFrame) -> DataFrame:
    """One summary per state and month: ``appointments`` and ``patients``, the smallest hashes of patient ids in order."""
    totals = visits.groupBy("state", "month").agg(F.count("*").alias("appointments"))
    hashes = visits.where("patient_id is not null").select("state", "month", F.xxhash64("patient_id").alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy("state", "month").orderBy("hash"))
    smallest = hashes.withColumn("place", place).where(F.col("place") <= SUMMARY_SIZE)
    smallest = smallest.groupBy("state", "month").agg(F.sort_array(F.collect_list("hash")).alias("patients"))
    none = F.array().cast("array<bigint>")
    return totals.join(smallest, ["state", "month"], "left").withColumn("patients", F.coalesce("patients", none))


def merged_patients(summaries: str) -> Column:
    """One summary from an array of them."""
    return F.slice(F.array_sort(F.array_distinct(F.flatten(summaries))), 1, SUMMARY_SIZE)


def count_patients(summary: str) -> Column:
    """Number of patients that a summary stands for; exact if they are fewer than ``SUMMARY_SIZE``."""
    density = (F.element_at(summary, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(summary) < SUMMARY_SIZE, F.size(summary)).otherwise(F.round((SUMMARY_SIZE - 1) / density)).cast("long")


def patients_in_period(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Visits and distinct patients per state from one month (``yyyy-MM``) to another, from the summaries alone."""
    within = summaries.where(F.col("month").between(F.lit(f"{first_month}-01").cast("date"), F.lit(f"{last_month}-01").cast("date")))
    # Summaries merge year by year first, so that a long period needs no more memory than a short one.
    years = within.groupBy("state", F.year("month").alias("year")).agg(F.sum("appointments").alias("appointments"), F.collect_list("patients").alias("parts"))
    years = years.select("state", "appointments", merged_patients("parts").alias("patients"))
    merged = years.groupBy("state").agg(F.sum("appointments").alias("appointments"), merged_patients(F.collect_list("patients")).alias("patients"))
    return merged.select("state", "appointments", count_patients("patients").alias("patients"))


def rolling_distinct_patients(summaries: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Visits and distinct patients per state in the ``months`` up to each month, from its first visit to its last."""
    span = summaries.groupBy("state").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = span.select("state", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    counted_in = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda later: F.add_months("month", later)))
    parts = summaries.select("state", counted_in.alias("month"), "appointments", "patients")
    merged = parts.groupBy("state", "month").agg(F.sum("appointments").alias("appointments"), F.collect_list("patients").alias("parts"))
    merged = merged.select("state", "month", "appointments", count_patients(merged_patients("parts")).alias("patients"))
    return grid.join(merged, ["state", "month"], "left").na.fill(0).select("state", F.date_format("month", "yyyy-MM").alias("month"), "appointments", "patients")


# Exact counts, which the summaries meet for fewer patients than they hold.
ROLLING_DISTINCT_PATIENTS_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
visit AS (
    SELECT l.state, date_trunc('month', {sql_date("a.scheduled_date")}) AS month, a.patient_id
    FROM current_appointment a JOIN clinic_location l USING (location_id)
    WHERE l.state IS NOT NULL AND {sql_date("a.scheduled_date")} IS NOT NULL
),
grid AS (SELECT state, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM visit GROUP BY state)
SELECT g.state, strftime(g.month, '%Y-%m') AS month, count(v.state) AS appointments, count(DISTINCT v.patient_id) AS patients
FROM grid g LEFT JOIN visit v ON v.state = g.state AND v.month BETWEEN g.month - INTERVAL {WINDOW_MONTHS - 1} MONTH AND g.month
GROUP BY g.state, g.month
"""
