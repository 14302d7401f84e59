"""Judging URLs by a list of allowed and blocked canonical URLs.

A listed URL is a host and the beginning of a path; it covers its subdomains and
everything below that path.  So a page's URL has one key for each parent domain and
each listed path length.  Most keys are listed nowhere: a blocked Bloom filter of the
list sorts them out where the page is read, and only possible hits go to an exact
hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A filter never has more blocks (of 64 bits), so it can always be sent to every task.
MOST_BLOCKS = 1 << 21
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def blocks_for(n_keys: int) -> int:
    """Blocks of a filter for so many keys: a power of two, about four keys a block up to the largest size."""
    return min(MOST_BLOCKS, 1 << (n_keys // KEYS_PER_BLOCK).bit_length())


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(F.lit(i), key), F.lit(64))))
    return bits


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the column ``key``: the non-empty ones of its ``blocks``, with their ``bits``."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))


def possible_hits(wanted: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows whose ``wanted`` may be a key of the filter: all that are, and few others.

    The filter goes to every task, so rows are sorted out where they are read.
    """
    bits = _bits(F.col("wanted"))
    return wanted.join(
        F.broadcast(bloom), (_block(F.col("wanted"), blocks) == bloom["block"]) & (bits.bitwiseAND(bloom["bits"]) == bits)
    ).select(*wanted.columns)


def _key(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit(" "), path)


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page's URL.

    ``listed`` has ``host`` (lower case), ``path`` (with its leading slash) and
    ``verdict``.  An entry fits a URL of its host or a subdomain whose path starts with
    the entry's.  Of several, the longest (host and path together) decides, then the
    longer host, then the verdict that sorts last.  Returns one row per row of ``pages``:
    ``page_id``, ``host``, ``path``, ``rule`` (host and path of the deciding entry, else
    null) and ``verdict`` (``default`` where nothing fits).  Null URLs and URLs without
    ``://`` have empty host and path, which no entry fits.
    """
    entries = listed.select("host", "path", "verdict").where("host <> ''").dropna()
    entries = entries.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    entries = entries.withColumn("key", _key(F.col("host"), F.col("path")))
    # No more lengths than the longest listed path has characters.
    counts = {r["length"]: r["count"] for r in entries.groupBy(F.length("path").alias("length")).count().collect()}
    lengths, blocks = sorted(counts) or [0], blocks_for(sum(counts.values()))

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]))
    keys = urls.select("host", "path", F.explode(parents).alias("parent"), starts.alias("starts"))
    keys = keys.select("host", "path", "parent", F.explode("starts").alias("start"))
    keys = keys.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), _key(F.col("parent"), F.col("start")).alias("wanted"))
    # Only possible hits are shuffled, each once.
    possible = possible_hits(keys, bloom_filter(entries, blocks), blocks).distinct()
    hits = possible.join(entries, possible["wanted"] == entries["key"])
    best = F.struct(F.length("key").alias("all"), F.length("host").alias("of"), "verdict", "host", "path")
    decided = hits.groupBy("of_host", "of_path").agg(F.max(best).alias("entry"))
    judged = urls.join(decided, (urls["host"] == decided["of_host"]) & (urls["path"] == decided["of_path"]), "left")
    return judged.select(
        "page_id", urls["host"], urls["path"], F.concat("entry.host", "entry.path").alias("rule"),
        F.coalesce("entry.verdict", F.lit(default)).alias("verdict"),
    )
