"""Current state of the appointment change log.

The appointment extract holds every version of an appointment: an earlier
``Scheduled`` row, the final row, exact copies and late deliveries.  The
current appointment is the version with the greatest ``updated_at``; versions
equal in ``(appointment_id, updated_at)`` are identical, so any of them serves.

The merge keeps, per ``appointment_id``, the top row by ``updated_at``: a
``row_number() = 1`` window that Spark plans as a partial top-1 per key before
the shuffle and a final top-1 after it, so at most one row per key and map
task crosses the network.  Keeping the latest version is commutative,
associative and idempotent; that is what makes the result independent of row
order, and lets a stream of batches be upserted in any order and replayed
after a failure without changing the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "appointment_id"
VERSION = "updated_at"


def current_appointments(appointment: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``appointment_id``: its latest version, every column raw.

    ``columns`` restricts the carried columns, so that the merge shuffles only
    what the caller reads.
    """
    if columns is not None:
        wanted = list(dict.fromkeys([KEY, *columns]))
        appointment = appointment.select(*wanted, *([VERSION] if VERSION not in wanted else []))
    latest_first = Window.partitionBy(KEY).orderBy(F.col(VERSION).desc())
    out = appointment.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") == 1).drop("_rank")
    return out if columns is None else out.select(*wanted)


def merge_into(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The current table after upserting ``batch``: a newer version replaces the stored one.

    ``stored`` has one row per key; ``batch`` may hold any versions, which are
    reduced to the latest before they are shuffled.  An older version arriving
    late never overwrites a newer one, and applying the same batch twice changes
    nothing.  One outer join does the merge, so the result can go straight into
    the next merge.
    """
    incoming = current_appointments(batch.select(*stored.columns))
    incoming = incoming.select(*[F.col(c).alias(f"new_{c}") for c in stored.columns])
    newer = stored[KEY].isNull() | (F.col(f"new_{VERSION}") > stored[VERSION])
    merged = stored.join(incoming, stored[KEY] == F.col(f"new_{KEY}"), "full")
    return merged.select(*[F.when(newer, F.col(f"new_{c}")).otherwise(stored[c]).alias(c) for c in stored.columns])


def upsert_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`merge_into` for a table that may still hold several versions of a key."""
    return merge_into(current_appointments(current), batch)


CURRENT_APPOINTMENTS_SQL = """
SELECT * FROM appointment
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY updated_at DESC) = 1
"""
