"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, without a
table of ranges or ring points.  When one shard is appended, only the documents that
belong there move, and they move nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are numbered in this many buckets per shard, so that no task orders a whole shard.
BUCKETS = 1024
#: A key jumps about ln(shards) times; a million shards need more than this once in 10^30 keys.
MAX_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a stable key.

    The key draws a sequence of growing numbers: from ``b`` it jumps to
    ``floor((b + 1) / r)`` with ``r`` uniform in (0, 1], drawn from key and ``b``.
    Its shard is the last number below ``shards``, hence the same for a larger
    count of shards unless a further number falls below that.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(float(1 << 53))
        further = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / uniform).cast("long").alias("next"))
        return F.when(at["next"] < shards, further).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, jump)["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """A shard and a place in it for every document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (bytes of the text in
    UTF-8 plus 8 for its length), ``text_crc32``, ``shard``, ``slot`` (gapless from 0
    in each shard) and ``grown_shard`` (its shard if there were one more).  Null texts
    count as empty; rows with equal or null ``doc_id`` share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_hash(F.col("doc_id"), shards).alias("shard"), jump_hash(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("bucket"), "doc_id"), F.lit(BUCKETS)).alias("bucket"),
    )
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(
        F.col("shard").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")
    )
    place = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(place) - 1)
    placed = numbered.join(first, (F.col("shard") == F.col("of")) & (F.col("bucket") == F.col("at")))
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Writes ``docs`` to ``path``, which must not exist, one folder ``shard=N`` of Parquet files per shard."""
    placed = docs.withColumn("shard", jump_hash(F.col("doc_id"), shards))
    placed.write.partitionBy("shard").mode("errorifexists").parquet(path)
