"""Versioned table storage on any Hadoop-compatible file system.

A stored table is a folder of immutable versions, ``<table>/v=<version>``, each
a complete Parquet table committed by Spark's ``_SUCCESS`` marker.  Writing
never deletes: a new version is added and readers take the newest committed
one, so replacing a table is atomic for readers, a failed write leaves the
previous version current, and a retried write lands in a fresh folder.
Versions are numbered: a name is a zero-padded number, one above the highest
present, then a unique suffix so that repeated attempts never collide.
"""

from __future__ import annotations

import gc
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed version names of a stored table, oldest first.

    A version counts once ``marker`` (a path inside the version folder) exists.
    """
    fs, p = hadoop_path(spark, table_dir)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)
        ):
            names.append(name[2:])
    return sorted(names)


def latest_version(
    spark: SparkSession, table_dir: str, before: str | None = None, marker: str = "_SUCCESS"
) -> str | None:
    """Newest committed version name, optionally only those sorting before ``before``."""
    versions = [v for v in committed_versions(spark, table_dir, marker) if before is None or v < before]
    return versions[-1] if versions else None


def version_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/v={version}"


def version_name(number: int) -> str:
    """A fresh version name that sorts by ``number``; the suffix keeps repeated attempts apart."""
    return f"{number:012d}-{uuid.uuid4().hex[:12]}"


def next_version(spark: SparkSession, table_dir: str) -> str:
    """A name that sorts behind every version present, committed or not."""
    fs, p = hadoop_path(spark, table_dir)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return version_name(1 + max((int(n[2:].split("-")[0]) for n in names if n.startswith("v=")), default=-1))


def write_version(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write ``df`` as a new committed version of the table; returns its path."""
    path = version_path(table_dir, version or next_version(df.sparkSession, table_dir))
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, before: str | None = None) -> DataFrame | None:
    """The newest committed version of a stored table, or None when there is none."""
    version = latest_version(spark, table_dir, before)
    if version is None:
        return None
    return spark.read.parquet(version_path(table_dir, version))


WORK_DIR_CONF = "screenwise.work.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    It is the session setting ``screenwise.work.dir`` when given (to separate
    workspaces on one cluster), else the cluster's ``spark.checkpoint.dir``, else
    a folder in the user's home on the cluster's default file system.  A local
    session without settings gets a fresh temporary folder.  On a cluster whose
    default file system is each machine's own disk there is no such folder, so the
    call fails and asks for the setting.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext._jsc.sc()
    if not root and context.getCheckpointDir().isDefined():
        root = context.getCheckpointDir().get()
    if not root:
        fs, _ = hadoop_path(spark, ".")
        if fs.getUri().getScheme() != "file":
            root = f"{fs.getHomeDirectory().toString()}/screenwise"
        elif context.isLocal():
            root = tempfile.mkdtemp(prefix="screenwise-run-")
        else:
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(work_root(df.sparkSession))
    stored = df.checkpoint()
    # DataFrames that are no longer used keep their plans on the driver, broadcast tables included, until Python
    # looks for cycles.  It may not do so in many rounds of a loop, as it doesn't see the memory that they take.
    gc.collect()
    return stored


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Path, length and modification time of all files under ``paths``, listed by Spark."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", F.col("modificationTime").cast("string").alias("modified"))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, lengths, modification times).

    It identifies a snapshot of the input, so derived artifacts such as fitted
    models can be reused exactly when their input has not changed.
    """
    digest = F.expr("hex(bit_xor(xxhash64(path, length, modified)))")
    count, total = list_files(spark, paths).agg(F.count("*"), digest).first()
    return f"{count}-{(total or '0').lower()}"


def growing_dir(spark: SparkSession, job: str, growing: list[str], fixed: list[str] | None = None) -> str:
    """The folder in which a job goes on as files are added to its ``growing`` inputs.

    It stays the same while all files seen at earlier calls are there unchanged.
    When one was replaced or removed, or anything about the ``fixed`` inputs
    changed, what the job has stored no longer fits and it starts in a new folder.
    """
    name = hashlib.sha256("\n".join([job, *growing]).encode()).hexdigest()[:16]
    base = f"{work_root(spark)}/screenwise/{job}/{name}"
    now = list_files(spark, growing)
    if fixed:
        key = f"fixed inputs {input_fingerprint(spark, fixed)}"
        now = now.union(spark.range(1).select(F.lit(key), F.lit(0).cast("long"), F.lit("")))
    seen, run = read_latest(spark, f"{base}/inputs"), 0
    if seen is not None:
        run = seen.agg(F.max("run")).first()[0] or 0
        if not seen.join(now, ["path", "length", "modified"], "left_anti").isEmpty():
            run += 1
    write_version(now.withColumn("run", F.lit(run)), f"{base}/inputs")
    return f"{base}/run-{run}"
