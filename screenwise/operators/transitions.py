"""How patients move from one test and result to the next."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from .current import current_appointments
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_date


def care_transitions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of each test and result leading to each next one, with its share and the median days between.

    ``to_test`` and ``to_result`` are null for a patient's last screening.  A patient's
    screenings are put in order month by month and the months are then linked, so a
    long history doesn't have to pass through one task.
    """
    types = tables["screening_type"].select("screening_type_id", "screening_name").where("screening_name is not null")
    visits = current_appointments(tables["appointment"], ["patient_id", "screening_type_id"]).where("patient_id is not null")
    visits = visits.join(F.broadcast(types), "screening_type_id").drop("screening_type_id")
    screenings = tables["screening"].select("appointment_id", "screening_id", "result", parse_date("screening_date").alias("day"))
    screenings = screenings.where("day is not null").join(visits, "appointment_id")
    step = F.struct("day", "screening_id", "result", F.col("screening_name").alias("test"))
    steps = screenings.select("patient_id", F.trunc("day", "month").alias("month"), step.alias("step"))

    months = steps.groupBy("patient_id", "month").agg(F.min("step").alias("first"))
    later = F.lead("first").over(Window.partitionBy("patient_id").orderBy("month"))
    months = months.select("patient_id", "month", later.alias("later"))
    within = F.lead("step").over(Window.partitionBy("patient_id", "month").orderBy("step"))
    moves = steps.withColumn("within", within).join(months, ["patient_id", "month"])
    moves = moves.select("step", F.coalesce("within", "later").alias("next"))

    from_keys = [F.col("step.test").alias("from_test"), F.col("step.result").alias("from_result")]
    to_keys = [F.col("next.test").alias("to_test"), F.col("next.result").alias("to_result")]
    # A last screening is told apart from one that leads to a null result by its null test.
    counts = moves.groupBy(*from_keys, *to_keys).agg(
        F.count("*").alias("transitions"), F.median(F.datediff("next.day", "step.day")).alias("median_days")
    )
    all_from = F.sum("transitions").over(Window.partitionBy("from_test", "from_result"))
    return counts.select(
        "from_test", "from_result", "to_test", "to_result", "transitions", (F.col("transitions") / all_from).alias("share"), "median_days"
    )


CARE_TRANSITIONS_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
step AS (
    SELECT a.patient_id, s.screening_id, s.result, t.screening_name AS test, {sql_date("s.screening_date")} AS day
    FROM screening s JOIN current_appointment a USING (appointment_id) JOIN screening_type t USING (screening_type_id)
    WHERE a.patient_id IS NOT NULL AND t.screening_name IS NOT NULL AND {sql_date("s.screening_date")} IS NOT NULL
),
moved AS (
    SELECT test AS from_test, result AS from_result, lead(test) OVER history AS to_test, lead(result) OVER history AS to_result,
           lead(day) OVER history - day AS days
    FROM step
    WINDOW history AS (PARTITION BY patient_id ORDER BY day, screening_id NULLS FIRST, result NULLS FIRST, test)
)
SELECT from_test, from_result, to_test, to_result, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_test, from_result) AS share, CAST(median(days) AS DOUBLE) AS median_days
FROM moved GROUP BY from_test, from_result, to_test, to_result
"""
