"""Stored tables that are merged into, split into buckets by key.

A merge reads and rewrites only the buckets that its rows fall into.  Files are
never changed: a merge writes new ones under ``<table>/data``, then commits
``<table>/commits/<number>``, which names the folder of every bucket.  The commit is a
rename that fails where the number is taken (atomic on HDFS), so of two writers that
merge at once one wins and the other merges again, into the winner's table.  Readers
see whole versions only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import store

BUCKET_BYTES = 256 << 20
_BUCKET = "_bucket"


@dataclass(frozen=True)
class Version:
    """One state of a table: its number of buckets and the folder of each that holds rows."""

    number: int
    buckets: int
    folders: dict[int, str]

    def read(self, spark: SparkSession, schema: StructType, only: set[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        paths = [path for bucket, path in self.folders.items() if only is None or bucket in only]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def changed_since(self, older: Version) -> set[int]:
        """The buckets that were rewritten since an older version."""
        return {b for b in {*self.folders, *older.folders} if self.folders.get(b) != older.folders.get(b)}


def buckets_for(spark: SparkSession, path: str) -> int:
    """Buckets for a table about as large as the files under ``path``."""
    fs, p = store.hadoop_path(spark, path)
    return 1 + fs.getContentSummary(p).getLength() // BUCKET_BYTES


def version_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the committed versions, ascending."""
    fs, p = store.hadoop_path(spark, f"{table_dir}/commits")
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name) for name in names if name.isdigit())


def newest_version(spark: SparkSession, table_dir: str, before: int | None = None, buckets: int = 1) -> Version:
    """The newest committed version (with a number below ``before``); an empty one of ``buckets`` where there is none."""
    numbers = [n for n in version_numbers(spark, table_dir) if before is None or n < before]
    if not numbers:
        return Version(-1, buckets, {})
    fs, p = store.hadoop_path(spark, f"{table_dir}/commits/{numbers[-1]:012d}")
    stream = fs.open(p)
    content = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    stream.close()
    return Version(numbers[-1], content["buckets"], {int(b): f"{table_dir}/{path}" for b, path in content["folders"].items()})


def _commit(spark: SparkSession, table_dir: str, version: Version) -> bool:
    """Put a version in place; False where another writer took its number."""
    folders = {b: path.removeprefix(f"{table_dir}/") for b, path in version.folders.items()}
    fs, target = store.hadoop_path(spark, f"{table_dir}/commits/{version.number:012d}")
    _, draft = store.hadoop_path(spark, f"{table_dir}/commits/draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(json.dumps({"buckets": version.buckets, "folders": folders}).encode())
    out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(draft, target, no_options)
    except Py4JJavaError:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_rows(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    key: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    buckets: int = 1,
    number: int | None = None,
) -> Version:
    """Merge ``rows`` into the stored table and return the version committed.

    ``merge`` takes the stored rows of the touched buckets and the new rows, and returns
    what these buckets hold from now on.  A new table gets ``buckets`` buckets, a stored
    one keeps its own.  With ``number``, the merge starts from the newest version below
    it, and a version already committed under it is returned as it is, so that a
    repeated batch changes nothing.
    """
    table_dir = table_dir.rstrip("/")
    while True:
        if number is not None and number in version_numbers(spark, table_dir):
            return newest_version(spark, table_dir, before=number + 1)
        base = newest_version(spark, table_dir, number, buckets)
        bucket = _bucket_of(key, base.buckets)
        touched = {0} if base.buckets == 1 else {r[0] for r in rows.select(bucket).distinct().collect()}
        merged = merge(base.read(spark, rows.schema, touched), rows).withColumn(_BUCKET, bucket)
        written = f"{table_dir}/data/{uuid.uuid4().hex}"
        if base.buckets > 1:
            merged = merged.hint("rebalance", _BUCKET)  # a large bucket is shared by several tasks
        merged.write.partitionBy(_BUCKET).parquet(written)
        fs, p = store.hadoop_path(spark, written)
        filled = {s.getPath().getName() for s in fs.listStatus(p)}
        folders = {b: path for b, path in base.folders.items() if b not in touched}
        folders |= {b: f"{written}/{_BUCKET}={b}" for b in touched if f"{_BUCKET}={b}" in filled}
        version = Version(base.number + 1 if number is None else number, base.buckets, folders)
        if _commit(spark, table_dir, version):
            return version
        fs.delete(p, True)  # written above, and no version names it
