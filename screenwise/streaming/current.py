"""Keep the current appointment table up to date from a stream of appointment rows.

Each micro-batch is merged into the stored table by ``appointment_id``: a row
replaces the stored one only when its ``updated_at`` is newer, so late rows
never overwrite newer versions and nothing is dropped for lateness.  A batch
rewrites only the buckets of the table that its appointments fall into.  The
merge is idempotent, so a stop and restart from the checkpoint ends in the same
table, and other writers may merge into it at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.current import KEY, merge_into
from ..sources import buckets
from ..sources.schema import RAW_SCHEMAS
from ..sources.tables import table_path
from .sources import FILES_PER_BATCH, stream_dir, stream_table


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, n_buckets: int = 1) -> DataFrame:
    """Upsert one batch of appointment versions into the stored table; returns the new state."""
    version = buckets.merge_rows(spark, table_dir, batch, KEY, merge_into, n_buckets)
    return version.read(spark, batch.schema)


def start_current_appointments(
    spark: SparkSession,
    source_root: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the upsert stream; with ``available_now`` it stops once the source is drained."""
    rows = stream_table(spark, source_root, "appointment", max_files_per_trigger)
    n_buckets = buckets.buckets_for(spark, table_path(source_root, "appointment"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table_dir, batch, n_buckets)

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_appointments_stream(spark: SparkSession, path: str) -> DataFrame:
    """Drain the appointment stream into the current table and return it."""
    base = stream_dir(spark, "current_appointments", path, ("appointment",))
    table_dir = f"{base}/table"
    query = start_current_appointments(spark, path, table_dir, f"{base}/checkpoint")
    query.awaitTermination()
    return buckets.newest_version(spark, table_dir).read(spark, RAW_SCHEMAS["appointment"])
