"""Row-level QA counts maintained while appointment, screening and follow-up rows stream in.

Every arriving row counts.  Each streamed table has one stream, whose batches add
their defects to the stored totals.  For the duplicate checks a batch's distinct
keys, combined where they are read, are held against the keys stored by earlier
batches; those not seen before are stored with the batch, and all other rows are
duplicates.  Totals and keys are versions of the batch and start from those before
it, so a repeated batch counts once.  The patient table is static.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import quality as Q
from ..sources import store
from ..sources.tables import load_tables
from .sources import batch_version, before_batch, stream_dir, stream_table

STREAMED = ("appointment", "screening", "follow_up")


def count_batch(
    spark: SparkSession, out_dir: str, table: str, batch: DataFrame, batch_id: int, as_of: str = Q.DEFAULT_AS_OF
) -> None:
    """Add the defects of one batch of a table's rows to the totals stored before it."""
    bound = before_batch(batch_id)
    counts = batch.agg(*Q.row_check_counts(table, as_of), F.count(F.lit(1)).alias("rows"))
    if table in Q.DUPLICATE_CHECKS:
        name, key = Q.DUPLICATE_CHECKS[table]
        fresh = batch.select(key).where(F.col(key).isNotNull()).distinct()
        seen = [v for v in store.committed_versions(spark, f"{out_dir}/{table}/keys") if v < bound]
        if seen:
            stored = spark.read.schema(fresh.schema).parquet(*[store.version_path(f"{out_dir}/{table}/keys", v) for v in seen])
            fresh = fresh.join(stored, key, "left_anti")
        added = store.write_version(fresh, f"{out_dir}/{table}/keys", batch_version(batch_id))
        counts = counts.withColumn(name, F.col("rows") - spark.read.parquet(added).count())
    counts = counts.select(*Q.CHECKS[table])
    totals = store.read_latest(spark, f"{out_dir}/{table}/totals", before=bound)
    if totals is not None:
        counts = counts.unionByName(totals).agg(*[F.sum(c).alias(c) for c in Q.CHECKS[table]])
    store.write_version(counts.coalesce(1), f"{out_dir}/{table}/totals", batch_version(batch_id))


def start_validation_streams(
    spark: SparkSession, source_root: str, out_dir: str, checkpoint_dir: str, as_of: str = Q.DEFAULT_AS_OF
) -> list[StreamingQuery]:
    """Start one counting stream per streamed table."""

    def start(table: str) -> StreamingQuery:
        def sink(batch: DataFrame, batch_id: int) -> None:
            count_batch(spark, out_dir, table, batch, batch_id, as_of)

        writer = stream_table(spark, source_root, table).writeStream.foreachBatch(sink)
        return writer.option("checkpointLocation", f"{checkpoint_dir}/{table}/rows").trigger(availableNow=True).start()

    return [start(table) for table in STREAMED]


def read_validation_counts(spark: SparkSession, source_root: str, out_dir: str, as_of: str = Q.DEFAULT_AS_OF) -> DataFrame:
    """The twelve checks: patient from the static table, the rest from the stream outputs."""
    tables = load_tables(spark, source_root)
    out = Q.as_check_rows(Q.table_check_counts(tables["patient"], "patient", as_of), "patient", Q.CHECKS["patient"])
    for table in STREAMED:
        totals = store.read_latest(spark, f"{out_dir}/{table}/totals")
        if totals is None:
            totals = Q.table_check_counts(tables[table].limit(0), table, as_of)
        out = out.unionByName(Q.as_check_rows(totals, table, Q.CHECKS[table]))
    return out


def validation_counts_stream(spark: SparkSession, path: str) -> DataFrame:
    """Drain the three streams and return the twelve QA counts."""
    base = stream_dir(spark, "validation_counts", path, STREAMED)
    for query in start_validation_streams(spark, path, f"{base}/out", f"{base}/checkpoint"):
        query.awaitTermination()
    return read_validation_counts(spark, path, f"{base}/out")
