"""A patient's attendance record as it was known when each appointment was booked.

Nothing that was entered after the booking may show, so a record counts row
versions, not visits: each version adds what it says and takes back what the
version before it had added.  A booking's counts are then running sums over the
patient's versions up to that moment, without pairing visits.  Long histories are
summed per day first, so that no patient has to fit into one task.

The latest completed visit is a running maximum, from which nothing can be taken
back.  The few completed visits that a later version withdraws are looked up by time
instead: the time in which a version held is cut into stretches whose lengths are
powers of two, and a booking asks for every such stretch around its moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from .current import current_appointments
from .master import COMPLETED, NO_SHOW
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_date

COUNTS = ("prior_appointments", "prior_completed", "prior_no_shows")
# Moments are whole microseconds since 1970 below 2**TIME_BITS, about the year 2112.
TIME_BITS = 52


def _moment(timestamp: str) -> F.Column:
    return F.unix_micros(F.col(timestamp).cast("timestamp"))


def _versions(appointment: DataFrame) -> DataFrame:
    """Each version with what it changes in its patient's counts, and from when ``since`` to when ``until`` it holds."""
    rows = appointment.where("patient_id is not null").select(
        "patient_id", "appointment_id", _moment("updated_at").alias("since"), F.lit(1).alias("prior_appointments"),
        F.when(F.col("status") == COMPLETED, 1).otherwise(0).alias("prior_completed"),
        F.when(F.col("status") == NO_SHOW, 1).otherwise(0).alias("prior_no_shows"),
        F.when(F.col("status") == COMPLETED, parse_date("scheduled_date")).alias("completed_on"),
    ).distinct()
    by_time = Window.partitionBy("patient_id", "appointment_id").orderBy("since")
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    withdrawn = F.min(F.coalesce("completed_on", F.lit("0001-01-01").cast("date"))).over(later) < F.col("completed_on")
    return rows.select(
        "patient_id", "appointment_id", "since", F.lead("since", 1, 2**TIME_BITS - 1).over(by_time).alias("until"), "completed_on",
        F.coalesce(withdrawn, F.lit(False)).alias("withdrawn"), *[F.col(c).alias(f"now_{c}") for c in COUNTS],
        *[(F.col(c) - F.lag(c, 1, 0).over(by_time)).alias(c) for c in COUNTS],
    )


def _stretches(since: str, until: str) -> F.Column:
    """The time between two moments, cut into stretches of ``2**level`` microseconds: an array of (level, place)."""
    start, end = f"shiftright({since} + shiftleft(1L, l) - 1, l)", f"shiftright({until}, l)"
    return F.expr(f"""flatten(transform(sequence(0, {TIME_BITS}), l -> filter(array(
        if({start} < {end} and {start} % 2 = 1, struct(l as level, {start} as place), null),
        if({start} < {end} and {end} % 2 = 1, struct(l as level, {end} - 1 as place), null)), s -> s is not null)))""")


def _looked_up(bookings: DataFrame, versions: DataFrame) -> DataFrame:
    """Per booking the latest date among these versions that held then: ``booked_id``, ``looked_up``.

    A stretch keeps its latest two dates, of different appointments, so that one is left
    if the other is the booking's own.
    """
    held = versions.select("patient_id", "appointment_id", "completed_on", F.explode(_stretches("since", "until")).alias("stretch"))
    held = held.groupBy("patient_id", "stretch", "appointment_id").agg(F.max("completed_on").alias("completed_on"))
    latest = Window.partitionBy("patient_id", "stretch").orderBy(F.desc("completed_on"))
    held = held.withColumn("place", F.row_number().over(latest)).where("place <= 2").withColumnRenamed("appointment_id", "other_id")
    # What stood just before the booking: a version of the same moment neither counts nor withdraws anything.
    around = F.expr(f"transform(sequence(0, {TIME_BITS}), l -> struct(l as level, shiftright(moment - 1, l) as place))")
    asked = bookings.join(versions.select("patient_id").distinct(), "patient_id", "left_semi")
    asked = asked.select("patient_id", F.col("appointment_id").alias("booked_id"), F.explode(around).alias("stretch"))
    found = asked.join(held, ["patient_id", "stretch"]).where("other_id != booked_id")
    return found.groupBy("booked_id").agg(F.max("completed_on").alias("looked_up"))


def attendance_history(appointment: DataFrame) -> DataFrame:
    """For each current appointment, what was known of its patient's other appointments when it was booked.

    ``prior_appointments`` counts them, ``prior_completed`` and ``prior_no_shows`` those that stood
    so by then, and ``last_completed_date`` is the latest day of a completed one.  Versions
    entered at or after the booking's ``created_at`` don't count.
    """
    versions = _versions(appointment)
    current = current_appointments(appointment, ["patient_id", "created_at"])
    bookings = current.select("appointment_id", "patient_id", _moment("created_at").alias("moment"))

    # Versions dated before their own appointment was booked must not count for it.
    own = versions.select(F.col("appointment_id").alias("own_id"), F.col("patient_id").alias("own_patient"), "since", *[f"now_{c}" for c in COUNTS])
    own = own.join(bookings, (F.col("own_id") == F.col("appointment_id")) & (F.col("own_patient") == F.col("patient_id")) & (F.col("since") < F.col("moment")))
    own = own.groupBy("own_id").agg(*[F.max_by(f"now_{c}", "since").alias(f"own_{c}") for c in COUNTS])
    early = versions.join(own.select(F.col("own_id").alias("appointment_id")), "appointment_id", "left_semi")
    apart = versions.where("withdrawn").unionByName(early.where("completed_on is not null and not withdrawn"))
    lasting = F.when(~F.col("withdrawn"), F.col("completed_on"))

    # A booking comes before versions of the same moment.
    events = versions.join(own, F.col("appointment_id") == F.col("own_id"), "left").select(
        "patient_id", F.lit(None).cast("long").alias("appointment_id"), F.col("since").alias("moment"), F.lit(1).alias("is_version"),
        *COUNTS, F.when(F.col("own_id").isNull(), lasting).alias("completed_on"),
    ).unionByName(bookings.select("*", F.lit(0).alias("is_version"), *[F.lit(0).alias(c) for c in COUNTS], F.lit(None).cast("date").alias("completed_on")))
    events = events.withColumn("day", F.expr("moment div 86400000000"))
    before = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("patient_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("completed_on").alias("completed_on"))
    days = days.select(
        F.col("patient_id").alias("of_patient"), F.col("day").alias("of_day"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in COUNTS], F.max("completed_on").over(before).alias("earlier_completed_on"),
    )
    today = Window.partitionBy("patient_id", "day").orderBy("moment", "is_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = events.select(
        "patient_id", "day", "appointment_id", "is_version", *[F.sum(c).over(today).alias(c) for c in COUNTS], F.max("completed_on").over(today).alias("completed_on")
    ).where("is_version = 0")
    known = sums.join(days, F.col("patient_id").eqNullSafe(F.col("of_patient")) & (F.col("day") == F.col("of_day")))
    known = known.join(own, F.col("appointment_id") == F.col("own_id"), "left")
    known = known.join(_looked_up(bookings, apart), F.col("appointment_id") == F.col("booked_id"), "left")
    return known.select(
        "appointment_id", "patient_id", *[(F.col(c) + F.col(f"earlier_{c}") - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in COUNTS],
        F.greatest("completed_on", "earlier_completed_on", "looked_up").alias("last_completed_date"),
    )


ATTENDANCE_HISTORY_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
known AS (
    SELECT a.appointment_id, v.appointment_id AS other_id, v.status, {sql_date("v.scheduled_date")} AS day
    FROM current_appointment a JOIN appointment v
      ON v.patient_id = a.patient_id AND v.appointment_id <> a.appointment_id AND v.updated_at < a.created_at
    QUALIFY row_number() OVER (PARTITION BY a.appointment_id, v.appointment_id ORDER BY v.updated_at DESC) = 1
)
SELECT a.appointment_id, a.patient_id, count(k.other_id) AS prior_appointments,
       count(*) FILTER (WHERE k.status = 'Completed') AS prior_completed, count(*) FILTER (WHERE k.status = 'No-Show') AS prior_no_shows,
       max(k.day) FILTER (WHERE k.status = 'Completed') AS last_completed_date
FROM current_appointment a LEFT JOIN known k USING (appointment_id)
GROUP BY a.appointment_id, a.patient_id
"""
