"""From raw documents to training tokens.

Each stage takes ``(spark, docs, folder)`` with the documents that the stage before
kept, and returns those that it keeps, with all their columns; the last returns tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm import bpe, exact_dedup, language_id, queries, simhash, source_mix
from screenwise.sources.store import work_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told because they have no letters.

    Rows that share a ``doc_id`` go only if all of them do.  If no document has a
    language label, all texts with letters stay.
    """
    model = language_id.train(docs)
    if not model.languages:  # any one language tells texts with letters from those without
        model = language_id.LanguageModel.of_counts([("any", 0, 1)])
    found = language_id.identify_languages(docs, model)
    known = F.bool_or(F.col("lang_pred") != language_id.UNDETERMINED)
    rejected = found.groupBy(F.col("doc_id").alias("rejected_id")).agg(known.alias("known")).where("not known")
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights."""
    return source_mix.repeat_documents(docs, source_mix.mix_sources(docs, queries.source_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document."""
    return bpe.encode_documents(docs, queries.tokenizer_definition())


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each stored in the shared folder before the next reads it."""
    docs = queries.documents(spark, folder)
    target = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
