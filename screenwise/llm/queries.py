"""The operators applied to the tables of a folder: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.llm import (
    bpe, disclosure, exact_dedup, filter_audit, language_id, lexical_search, multi_index, sharding, simhash, source_mix, url_filter,
)

SHARDS = 24
#: Host, beginning of the path and verdict of the listed URLs.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_definition() -> str:
    """The byte-level BPE tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, how many copies there are, and the text's digest."""
    return exact_dedup.exact_copies(documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many values of each kind of personal data, and all spans as ``kind:start:end``."""
    found = disclosure.find_disclosures(documents(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spelled(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    values = F.filter("spans", lambda s: s["kind"].isin(*disclosure.PATTERNS))
    return found.select(
        "doc_id", *map(count, disclosure.PATTERNS), F.sha2(spelled(values), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens' number and digest, and the digest of the text decoded from them."""
    definition = tokenizer_definition()
    decoded = bpe.decode_documents(bpe.encode_documents(documents(spark, folder), definition), definition)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document of its near-duplicate group."""
    return simhash.near_duplicate_groups(documents(spark, folder), shingle_words=3, max_bits=3)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, learned from three quarters of the labelled documents."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that decides, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # a row per source only
    return docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words and how many of them the weighted mix takes, repeats counted."""
    docs = documents(spark, folder)
    return source_mix.mix_sources(docs, source_weights(docs), max_epochs=3.0)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard, its place there, and its shard if there were one more."""
    placed = sharding.assign_shards(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, at each place in each order."""
    docs = documents(spark, folder)
    failing = filter_audit.failing_ids(docs, filter_audit.text_filters()) | {"E": filter_audit.later_copies(docs)}
    return filter_audit.audit_filters(docs, failing, spark.read.parquet(f"{folder}/labels.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return multi_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)
