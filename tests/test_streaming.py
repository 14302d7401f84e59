"""Streaming jobs: multi-batch runs, stop and restart from checkpoints, replayed batches.

The appointment extract is split into several files (the late-delivered rows
land in the last file) so that the stream sees several micro-batches.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenwise.operators import current as OC
from screenwise.operators import kpis as K
from screenwise.operators import quality as Q
from screenwise.operators.master import build_master
from screenwise.plans import dashboard, jobs, quality
from screenwise.sources import buckets, store
from screenwise.sources.schema import RAW_SCHEMAS
from screenwise.sources.tables import load_tables
from screenwise.streaming import current as SC
from screenwise.streaming import monthly as SM
from screenwise.streaming import validation as SV
from screenwise.streaming.sources import stream_dir

from .conftest import rows_of


def _stage(spark, data_root, tmp_path, keep: int, parts: int = 4):
    src = f"{data_root}/sf0.001"
    dst = str(tmp_path / "source")
    for t in RAW_SCHEMAS:
        if t == "appointment":
            continue
        if not (tmp_path / "source" / f"{t}.parquet").exists():
            spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")
    return src, dst


def _add_slices(spark, src, dst, first: int, last: int, parts: int = 4):
    """Append slices of the appointment rows as new files of the streamed table, in arrival order."""
    import glob
    import os
    import shutil
    import tempfile

    from pyspark.sql.window import Window

    df = spark.read.parquet(f"{src}/appointment.parquet")
    ordered = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(F.monotonically_increasing_id())))
    os.makedirs(f"{dst}/appointment.parquet", exist_ok=True)
    for k in range(first, last + 1):
        scratch = tempfile.mkdtemp(dir=os.path.dirname(dst))
        ordered.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.mode("overwrite").parquet(scratch)
        (part,) = glob.glob(f"{scratch}/part-*.parquet")
        shutil.copy(part, f"{dst}/appointment.parquet/part-{k:05d}.parquet")


def test_current_appointments_stream_survives_a_restart(spark, data_root, tmp_path):
    src, dst = _stage(spark, data_root, tmp_path, keep=0)
    table_dir, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    _add_slices(spark, src, dst, 1, 2)
    SC.start_current_appointments(spark, dst, table_dir, ckpt, max_files_per_trigger=1).awaitTermination()
    assert buckets.version_numbers(spark, table_dir) == [0, 1]
    _add_slices(spark, src, dst, 3, 4)
    SC.start_current_appointments(spark, dst, table_dir, ckpt, max_files_per_trigger=1).awaitTermination()
    got = buckets.newest_version(spark, table_dir).read(spark, RAW_SCHEMAS["appointment"])
    want = OC.current_appointments(spark.read.parquet(f"{src}/appointment.parquet"))
    assert sorted(rows_of(got)) == sorted(rows_of(want.select(*got.columns)))


def test_replaying_a_batch_changes_nothing(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    appt = spark.read.parquet(f"{src}/appointment.parquet")
    a, b = appt.randomSplit([0.5, 0.5], seed=3)
    table_dir = str(tmp_path / "current")
    SC.merge_batch(spark, table_dir, a, 5)
    first = SC.merge_batch(spark, table_dir, b)
    replayed = SC.merge_batch(spark, table_dir, b)
    assert sorted(rows_of(first)) == sorted(rows_of(replayed)) == sorted(rows_of(OC.current_appointments(appt)))


def test_a_repeated_batch_of_monthly_counts_counts_once(spark, data_root, tmp_path):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    a, b = tables["appointment"].randomSplit([0.5, 0.5], seed=4)
    for batch_id, batch in ((0, a), (1, b), (1, b)):
        SM.apply_batch(spark, tables, str(tmp_path), batch, batch_id, 3)
    want = K.monthly_volume(build_master(tables, K.MONTHLY_VOLUME_COLUMNS))
    assert rows_of(SM.read_monthly_volume(spark, str(tmp_path))) == rows_of(want)


def test_defects_of_batches_add_up(spark, tmp_path):
    out = str(tmp_path)

    def batch(*keys):
        return spark.createDataFrame([(key, None) for key in keys], "screening_id long, follow_up_date string")

    # Key 7 repeats within a batch and across batches; the second batch is repeated after a failure.
    parts = [batch(7, 7, 7, 1), batch(7, 2, None), batch(7, 2, None), batch(2, 3)]
    for batch_id, part in zip((0, 1, 1, 2), parts, strict=True):
        SV.count_batch(spark, out, "follow_up", part, batch_id)
    totals = store.read_latest(spark, f"{out}/follow_up/totals")
    assert totals.first().asDict() == {"duplicate_screening_id": 5, "null_follow_up_date": 9}


def test_monthly_volume_stream_equals_the_batch_result_after_restart(spark, data_root, tmp_path):
    src, dst = _stage(spark, data_root, tmp_path, keep=0)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _add_slices(spark, src, dst, 1, 1)
    SM.start_monthly_volume(spark, dst, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _add_slices(spark, src, dst, 2, 4)
    SM.start_monthly_volume(spark, dst, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = SM.read_monthly_volume(spark, out)
    want = K.monthly_volume(build_master(load_tables(spark, src), K.MONTHLY_VOLUME_COLUMNS))
    assert rows_of(got) == rows_of(want)


def test_validation_counts_stream_equals_the_batch_counts(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for q in SV.start_validation_streams(spark, src, out, ckpt):
        q.awaitTermination()
    # A restart with nothing new must not recount.
    for q in SV.start_validation_streams(spark, src, out, ckpt):
        q.awaitTermination()
    got = SV.read_validation_counts(spark, src, out)
    want = Q.validation_counts(load_tables(spark, src))
    assert sorted(rows_of(got)) == sorted(rows_of(want))


@pytest.mark.parametrize("name", ["ingest", "qa", "dashboard"])
def test_jobs_write_and_rerun_identically(spark, data_root, tmp_path, name):
    from screenwise.plans import jobs

    src = f"{data_root}/sf0.001"
    tables = load_tables(spark, src)
    out = str(tmp_path / name)
    if name == "ingest":
        first = rows_of(jobs.ingest_tables(spark, src, out))
        typed = {t: rows_of(jobs.read_typed(spark, out, t)) for t in RAW_SCHEMAS}
        assert rows_of(jobs.ingest_tables(spark, src, out)) == first
        assert all(sorted(rows_of(jobs.read_typed(spark, out, t))) == sorted(typed[t]) for t in RAW_SCHEMAS)
        assert all(r[1] == r[2] for r in first)
        assert dict((r[0], r[1]) for r in first)["appointment"] == tables["appointment"].count()
    elif name == "qa":
        summary = rows_of(jobs.run_quality_audit(spark, tables, out))
        assert len(summary) == 4
        for report in ("missingness", "orphan_keys", "summary"):
            assert store.read_latest(spark, f"{out}/{report}") is not None
    else:
        first = dict(rows_of(jobs.refresh_dashboard(spark, tables, out)))
        assert len(first) == 18 and first["summary_kpis"] == 1
        second = dict(rows_of(jobs.refresh_dashboard(spark, tables, out)))
        assert first == second
        assert len(store.committed_versions(spark, f"{out}/monthly_volume")) == 2


def test_jobs_go_on_when_files_are_added(spark, data_root, tmp_path):
    src, dst = _stage(spark, data_root, tmp_path, keep=0)
    log = spark.read.parquet(f"{src}/appointment.parquet")
    runs = [
        (SC.current_appointments_stream, jobs.current_appointment_table),
        (SM.monthly_volume_stream, dashboard.monthly_volume),
        (SV.validation_counts_stream, quality.validation_counts),
    ]
    for part in (0, 1):
        arrived = log.where(F.pmod(F.xxhash64("appointment_id", "updated_at"), F.lit(2)) == part)
        arrived.coalesce(1).write.mode("append").parquet(f"{dst}/appointment.parquet")
        for stream, batch in runs:
            assert sorted(rows_of(stream(spark, dst)), key=str) == sorted(rows_of(batch(spark, dst)), key=str)
    # The second run took in only the second file, as a batch of its own.
    folder = stream_dir(spark, "current_appointments", dst, ("appointment",))
    assert buckets.version_numbers(spark, f"{folder}/table") == [0, 1]
