"""Tables merged into by key: what a merge rewrites, and writers that merge at once."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from screenwise.sources import buckets


def _rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "k long, v long")


def _largest(stored, new):
    return stored.unionByName(new).groupBy("k").agg(F.max("v").alias("v"))


def _contents(spark, table_dir, schema):
    return sorted(tuple(r) for r in buckets.newest_version(spark, table_dir).read(spark, schema).collect())


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = str(tmp_path / "table")
    first = _rows(spark, *[(k, 0) for k in range(100)])
    old = buckets.merge_rows(spark, table, first, "k", _largest, buckets=8)
    assert len(old.folders) == 8
    new = buckets.merge_rows(spark, table, _rows(spark, (5, 3)), "k", _largest, buckets=2)
    assert new.buckets == 8 and len(new.changed_since(old)) == 1
    assert _contents(spark, table, first.schema) == sorted((k, 3 if k == 5 else 0) for k in range(100))
    # An older version can still be read.
    assert old.read(spark, first.schema).agg(F.max("v")).first()[0] == 0


def test_of_two_writers_at_once_none_loses_its_rows(spark, tmp_path):
    table = str(tmp_path / "table")
    ours, theirs = _rows(spark, (1, 1), (2, 5)), _rows(spark, (2, 4), (3, 1))
    seen = []

    def merge_late(stored, new):
        # The other writer commits after this merge has read the table.
        seen.append(stored.count())
        if len(seen) == 1:
            buckets.merge_rows(spark, table, theirs, "k", _largest)
        return _largest(stored, new)

    version = buckets.merge_rows(spark, table, ours, "k", merge_late)
    assert seen == [0, 2] and version.number == 1
    assert _contents(spark, table, ours.schema) == [(1, 1), (2, 5), (3, 1)]
    assert len(list((tmp_path / "table" / "data").iterdir())) == 2


def test_a_numbered_merge_happens_once(spark, tmp_path):
    table = str(tmp_path / "table")
    for number, row in ((0, (1, 1)), (1, (2, 2)), (1, (2, 2))):
        rows = _rows(spark, row)
        buckets.merge_rows(spark, table, rows, "k", lambda stored, new: stored.unionByName(new), buckets=3, number=number)
    assert _contents(spark, table, rows.schema) == [(1, 1), (2, 2)]
    assert buckets.newest_version(spark, table, before=1).number == 0


def test_merging_no_rows_leaves_an_empty_table(spark, tmp_path):
    none = _rows(spark, (1, 1)).limit(0)
    for n in (1, 4):
        table = str(tmp_path / f"table{n}")
        buckets.merge_rows(spark, table, none, "k", _largest, buckets=n)
        assert _contents(spark, table, none.schema) == []


def test_several_tasks_write_a_large_bucket(spark, tmp_path):
    settings = {"advisoryPartitionSizeInBytes": "20k", "coalescePartitions.enabled": "false"}  # so that few rows are many
    settings = {f"spark.sql.adaptive.{name}": value for name, value in settings.items()}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(20_000).select(F.col("id").alias("k"), F.col("id").alias("v"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        version = buckets.merge_rows(spark, str(tmp_path / "table"), rows, "k", _largest, buckets=2)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert all(len(list(Path(folder).glob("*.parquet"))) > 1 for folder in version.folders.values())
    assert version.read(spark, rows.schema).distinct().count() == 20_000
