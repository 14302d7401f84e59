"""Exact duplicates: documents whose whole texts are identical."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.sources.store import materialize


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` whatever their names are, also those with dots."""
    return [docs[f"`{name.replace('`', '``')}`"] for name in docs.columns]


def _copies(rows: DataFrame, salts: int) -> DataFrame:
    """Per digest that several rows share: ``texts`` (different ones), ``keep_id`` and ``group_size``.

    Copies are combined three times, each time comparing digest and full text:
    within a task, within a salted share of the tasks, and among the shares' winners.
    So a text sends at most one row per task, then one per salt, however often it occurs.
    """
    local = rows.withColumn("salt", F.spark_partition_id() % salts)
    salted = local.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    texts = salted.repartition("digest").groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    digests = texts.groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    return digests.where("group_size > 1")


def exact_copies(docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which documents are copies, and which one of each group of copies stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with the same text), ``group_size`` (rows with that text), ``kept``
    and ``text_sha256``.  Texts are compared as they are; a null text counts as
    empty.  A null ``doc_id`` stays only if no copy has an id.  Rows that repeat both
    text and ``doc_id`` are one document and share its verdict.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    copies = materialize(_copies(rows, salts))
    shared = copies.where("texts = 1").select(F.col("digest").alias("of"), "keep_id", "group_size")
    clashing = copies.where("texts > 1").select(F.col("digest").alias("of"))
    rows = rows.withColumn("text_sha256", sha256(F.col("text")))
    if clashing.isEmpty():
        digests = rows.drop("text")  # so that texts aren't shuffled again
        judged = digests.join(shared, digests["digest"] == shared["of"], "left")
    else:  # different texts with one digest: these few are told apart by their texts alone
        apart = rows.join(clashing, rows["digest"] == clashing["of"], "left_semi")
        by_text = apart.groupBy(F.col("text").alias("same")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        others = rows.join(clashing, rows["digest"] == clashing["of"], "left_anti")
        judged = others.join(shared, others["digest"] == shared["of"], "left").drop("of").union(
            apart.join(by_text, apart["text"] == by_text["same"]).drop("same")
        )
    alone = F.col("group_size").isNull()
    return judged.withColumns({
        "keep_id": F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
    }).select("doc_id", "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def rows_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``kept_id`` and ``kept_text``, the text's SHA-256, each once.

    ``repeats`` says how many rows have both in common.
    """

    def named(kept: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (sha256(F.coalesce(docs["text"], F.lit(""))) == kept["kept_text"])
        return docs.join(kept, same, "left_semi")

    repeated = kept.where("repeats > 1")
    if repeated.isEmpty():
        return named(kept)
    text = F.coalesce("text", F.lit(""))
    others = [F.first(F.struct(*columns_of(docs))).alias("row")]
    once = named(repeated).groupBy(F.col("doc_id").alias("kept_id"), sha256(text).alias("kept_text")).agg(*others).select("row.*")
    return named(kept.where("repeats = 1")).union(once)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per different text, the one with the largest ``doc_id``; all columns are kept."""
    kept = exact_copies(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")).agg(
        F.count("*").alias("repeats")
    )
    return rows_of(docs, materialize(kept))
