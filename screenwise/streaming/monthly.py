"""Monthly volume kept current while appointment versions arrive as a stream.

Per micro-batch only the touched appointments are revisited: their previous
current versions are retracted from the monthly counts and their new current
versions added, each expanded to master rows against the static screening
table.  An older version arriving late leaves its appointment unchanged, so
its retraction and addition cancel.  The current table is stored in buckets, of
which a batch rewrites only those that it touches.  The current table and the
monthly counts are written as versions of the batch, starting from the versions
committed before it, so a replayed batch neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.current import KEY, current_appointments, merge_into
from ..operators.kpis import MONTHLY_VOLUME_COLUMNS
from ..operators.master import build_master
from ..sources import buckets, store
from ..sources.schema import RAW_SCHEMAS
from ..sources.tables import load_tables, table_path
from .sources import FILES_PER_BATCH, batch_version, before_batch, stream_dir, stream_table

_APPOINTMENT = RAW_SCHEMAS["appointment"]


def _monthly_contribution(tables: Mapping[str, DataFrame], appointments: DataFrame, sign: int) -> DataFrame:
    master = build_master(tables, MONTHLY_VOLUME_COLUMNS, current=appointments)
    return master.groupBy("year_month").agg(
        (F.count(F.lit(1)) * sign).alias("appointments"),
        (F.sum("completed") * sign).cast("long").alias("completed"),
        (F.sum("no_show") * sign).cast("long").alias("no_shows"),
    )


def apply_batch(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str, batch: DataFrame, batch_id: int, n_buckets: int = 1
) -> None:
    """Fold one micro-batch of appointment rows into the stored current table and monthly counts."""
    incoming = current_appointments(batch.select(*_APPOINTMENT.fieldNames())).persist()
    try:
        before = buckets.newest_version(spark, f"{out_dir}/current", before=batch_id)
        after = buckets.merge_rows(spark, f"{out_dir}/current", incoming, KEY, merge_into, n_buckets, number=batch_id)
        rewritten = after.changed_since(before)
        old, new = (v.read(spark, _APPOINTMENT, rewritten).join(incoming.select(KEY), KEY, "left_semi") for v in (before, after))

        delta = _monthly_contribution(tables, new, 1).unionByName(_monthly_contribution(tables, old, -1))
        monthly_before = store.read_latest(spark, f"{out_dir}/monthly", before=before_batch(batch_id))
        if monthly_before is not None:
            delta = delta.unionByName(monthly_before)
        monthly = (
            delta.groupBy("year_month")
            .agg(
                F.sum("appointments").cast("long").alias("appointments"),
                F.sum("completed").cast("long").alias("completed"),
                F.sum("no_shows").cast("long").alias("no_shows"),
            )
            .where(F.col("appointments") > 0)
        )
        store.write_version(monthly.coalesce(1), f"{out_dir}/monthly", batch_version(batch_id))
    finally:
        incoming.unpersist()


def start_monthly_volume(
    spark: SparkSession,
    source_root: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the stream: appointment rows from ``source_root``, other tables static."""
    tables = load_tables(spark, source_root)
    rows = stream_table(spark, source_root, "appointment", max_files_per_trigger)
    n_buckets = buckets.buckets_for(spark, table_path(source_root, "appointment"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, tables, out_dir, batch, batch_id, n_buckets)

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed monthly counts, in month order ('NaT' last)."""
    monthly = store.read_latest(spark, f"{out_dir}/monthly")
    if monthly is None:
        raise RuntimeError("the monthly volume stream has not committed a batch")
    return monthly.orderBy("year_month")


def monthly_volume_stream(spark: SparkSession, path: str) -> DataFrame:
    """Drain the appointment stream through the incremental monthly counts and return them."""
    base = stream_dir(
        spark, "monthly_volume", path, ("appointment",),
        fixed=("patient", "insurance_type", "clinic_location", "provider", "screening_type", "screening"),
    )
    query = start_monthly_volume(spark, path, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return read_monthly_volume(spark, f"{base}/out")
