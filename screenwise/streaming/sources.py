"""Streaming reads of the extracts and exactly-once versioned sinks.

A table folder (``<root>/<name>.parquet/``) is streamed as-is, and files added to it
are picked up in arrival order.  An extract that is a single file is streamed from
its parent folder, filtered to its name.

Sinks write each micro-batch's result as a new version named by the batch id
(see :mod:`screenwise.sources.store`).  A replayed batch (after a driver or
executor loss) recomputes from the versions committed before it and lands in a
fresh folder with the same batch prefix, so nothing is lost, nothing is
applied twice and nothing is ever deleted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..sources import store
from ..sources.schema import RAW_SCHEMAS
from ..sources.tables import table_path

#: So that the first batch of a long history doesn't hold all of it.
FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """A raw extract as a streaming DataFrame with its declared schema, files in arrival order."""
    path = table_path(root, name)
    fs, p = store.hadoop_path(spark, path)
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        rows = reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    else:
        rows = reader.parquet(path)
    # Partition folders would add columns; keep exactly the declared ones.
    return rows.select(*RAW_SCHEMAS[name].fieldNames())


def batch_version(batch_id: int) -> str:
    """A fresh version name sorting by micro-batch id."""
    return store.version_name(batch_id)


def before_batch(batch_id: int) -> str:
    """Upper bound (exclusive) of version names committed by earlier batches."""
    return f"{batch_id:012d}"


def stream_dir(
    spark: SparkSession, job: str, source_root: str, tables: tuple[str, ...], fixed: tuple[str, ...] = ()
) -> str:
    """Work folder of a streaming job over one source, for checkpoints and sinks; kept while ``tables`` only grow."""
    paths = [table_path(source_root, t) for t in tables]
    return store.growing_dir(spark, f"streams/{job}", paths, [table_path(source_root, t) for t in fixed])
