"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles; documents link when their fingerprints differ in few bits, and
linked documents form groups.  Differing bits are found without comparing
everything with everything:

1. A fingerprint is embedded as bit counts of its segments.  Flipping one bit
   moves one count by one, so the Manhattan distance of two embeddings is never
   more than the number of differing bits.
2. Of at most three differing bits, one half of the fingerprint holds at most
   one, and of that half's two quarters one is then equal and the other's counts
   are at Manhattan distance zero or one.  So a grid over (equal quarter, counts
   of its sibling) brings every linked pair together in a cell, once a
   fingerprint also visits the neighbouring cells.
3. Pairs that meet in a cell are compared exactly, bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm import exact_dedup
from screenwise.operators.components import connected_components
from screenwise.sources.store import materialize

BLOCK_BYTES = 1 << 20
HASH_SEED = 42
#: Bits whose number is one coordinate of the embedding.  Short segments make small cells but more neighbours:
#: with two bits, N evenly spread fingerprints leave about N * N / 7,000,000 pairs to compare, with four nine times as many.
SEGMENT_BITS = 2
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Row ``256 * i + b``: the bits that byte ``i`` of a hash sets when its value is ``b``.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = (256 * np.arange(8)).astype(np.int64)


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time, cut only at white space."""
    start = 0
    while start < len(text):
        end = start + BLOCK_BYTES
        if end < len(text):
            space = _SPACE.search(text, end)
            end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text as an unsigned integer.

    A-Z count as lower case and words are runs without ASCII white space.  A text
    with fewer words than a shingle has one shingle, all its words; a text without
    words (or null) has fingerprint zero.
    """
    counts = np.zeros(2048, dtype=np.int64)
    total, carried = 0, []
    for words in _word_blocks((text or "").encode().lower()):
        words = carried + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
        total += len(hashes)
        carried = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED) if carried else 0
    votes = np.einsum("ib,bk->ik", counts.reshape(8, 256), _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` (the 64 bits as a signed long) in place of ``text``."""
    kept = [c for c in docs.columns if c != "text"]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(values.view(np.int64))], [*kept, "fingerprint"])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(fingerprints, f"{schema}, fingerprint long")


def _cells(with_neighbours: bool) -> Column:
    """The grid cells of the column ``fingerprint``: an array of (cell, whether it is a neighbour).

    There are four grids, one for each quarter that may be equal.  A cell's number
    holds the grid, the equal quarter and the bit counts of its sibling's
    segments.  A step to a neighbour changes the parity of the summed counts, so it
    is enough that fingerprints with an odd sum visit their neighbours.
    """
    cells = []
    for quarter in range(4):
        equal = F.shiftrightunsigned("fingerprint", 16 * quarter).bitwiseAND(F.lit(0xFFFF))
        sibling = 16 * (quarter ^ 1)
        counts = [
            F.bit_count(F.shiftrightunsigned("fingerprint", sibling + at).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)))
            for at in range(0, 16, SEGMENT_BITS)
        ]
        steps = [(SEGMENT_BITS + 1) ** i for i in range(len(counts) + 1)]
        own = (equal * 4 + quarter) * steps[-1] + sum((n * step for n, step in zip(counts, steps, strict=False)), F.lit(0))
        cells.append(F.struct(own.alias("cell"), F.lit(False).alias("neighbour")))
        if with_neighbours:
            odd = sum(counts, F.lit(0)) % 2 == 1
            for n, step in zip(counts, steps, strict=False):
                cells.append(F.when(odd & (n < SEGMENT_BITS), F.struct((own + step).alias("cell"), F.lit(True).alias("neighbour"))))
                cells.append(F.when(odd & (n > 0), F.struct((own - step).alias("cell"), F.lit(True).alias("neighbour"))))
    return F.array_compact(F.array(*cells))


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints with at most ``max_bits`` (0 to 3) differing bits.

    ``fingerprints`` has distinct values in the long column ``fingerprint``.  A pair
    may repeat.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    # A fingerprint makes some thirty rows, so a small table is worth spreading.  By the fingerprint itself
    # Spark would leave a table grouped by it in the few tasks that it takes for its small size.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = fingerprints.repartition(tasks, F.xxhash64("fingerprint"))
    own = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(_cells(False)).alias("at")).select("a", "at.cell")
    visits = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(_cells(True)).alias("at")).select("b", "at.*")
    once = F.col("neighbour") | (F.col("a") < F.col("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Merged, as Spark would take the cells for no larger than the fingerprints and might broadcast them.
    return own.join(visits.hint("merge"), (own.cell == visits.cell) & once & near).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of :func:`fingerprint_documents` with their group, ``component``, and its smallest ``doc_id``, ``component_id``."""
    prints = materialize(fingerprint_documents(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(components, distinct.fingerprint == components.node, "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(names, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` that can be reached over
    links, the document's own included.  Documents with equal fingerprints are
    linked, also those without words.  Null texts count as empty.  A null ``doc_id``
    never names a group unless all of the group's are null.
    """
    return _grouped(docs.select("doc_id", "text"), shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; all columns are kept.

    It is the row with the smallest ``doc_id``, one without an id only if the whole group
    has none.  Of several with that ``doc_id``, the text's digest decides.
    """
    rows = docs.select("doc_id", exact_dedup.sha256(F.coalesce("text", F.lit(""))).alias("text_sha256"), "text")
    different = _grouped(rows, shingle_words, max_bits).groupBy("component", "doc_id", "text_sha256").agg(F.count("*").alias("repeats"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"), "repeats"))
    kept = different.groupBy("component").agg(first.alias("first")).select("first.kept_id", "first.kept_text", "first.repeats")
    return exact_dedup.rows_of(docs, materialize(kept))
