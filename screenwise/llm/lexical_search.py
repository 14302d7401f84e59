"""Ranked lexical search: the documents that match the words of given items best.

Scores are sums of integer gains per term, as in BM25.  The items are the stated
queries; their terms fit in memory (many items are searched in blocks) and are
looked for in all documents in two passes:

1. Each document is reduced to its length and the counts of the items' terms.
   From these rows come the statistics of the whole collection.
2. Each batch of rows is an index segment.  For an item, terms that few of its
   documents hold are added up term by term into one accumulator per document.
   The accumulators then serve as one more sorted list, with their largest sum as
   bound, beside the lists of frequent terms.  These lists are merged document by
   document: those whose bounds together can't reach the best scores so far are
   not walked through, only looked up at documents that another list brings, and
   only as long as the document can still get among the best.

Each task returns its best documents per item, and Spark picks the best of all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.sources.store import materialize

#: In UTF-8, A-Z become lower case, ASCII letters and digits and all bytes beyond ASCII stay, others separate terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: So many terms of items are looked for at a time.
TERMS_PER_BLOCK = 200_000
#: A term is rare in a segment if at most one document in so many holds it.
RARE = 32
#: Documents merged between two looks at the score that a document must reach.
STRIDE = 1024


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its different ``terms``; items without terms are left out."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(set(terms_of(t.as_py()))) for t in batch.column("text")], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), found], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(terms, f"item_id {kind}, terms array<binary>").where(F.size("terms") > 0)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its ``doc_id``, number of terms ``length``, and ``terms`` of the vocabulary with their ``counts``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "length", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(index, f"doc_id {kind}, length long, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Scoring:
    """What the whole collection says: its number of documents and terms, and a weight per term."""

    documents: int
    length: int
    weights: np.ndarray
    saturation: int
    by_length: int

    def gains(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document of that length that holds it so often."""
        relative = 100 - self.by_length + self.by_length * lengths * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + self.saturation * relative))


class Segment:
    """The postings of a batch of documents: for each term its documents in order, and its gain in each."""

    def __init__(self, batch: pa.RecordBatch, scoring: Scoring):
        lengths, listed = batch.column("length").to_numpy(), batch.column("terms")
        self.size = len(lengths)
        rows = np.repeat(np.arange(self.size), np.diff(listed.offsets.to_numpy()))
        terms = listed.flatten().to_numpy()
        gains = scoring.gains(terms, batch.column("counts").flatten().to_numpy().astype(np.int64), lengths[rows])
        order = np.argsort(terms, kind="stable")
        present, starts = np.unique(terms[order], return_index=True)
        parts = zip(present.tolist(), np.split(rows[order], starts[1:]), np.split(gains[order], starts[1:]), strict=True) if len(present) else ()
        self.lists = {term: (rows, gains, int(gains.max())) for term, rows, gains in parts}


class Best:
    """The ``k`` highest scores so far with their documents, ties by ``doc_id``, unknown ids last."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.zeros(0, np.int64)
        self.unknown = np.zeros(0, bool)

    @property
    def needed(self) -> int:
        """The score that a document must reach to matter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, unknown: np.ndarray) -> None:
        scores, ids, unknown = (np.concatenate(x) for x in ((self.scores, scores), (self.ids, ids), (self.unknown, unknown)))
        first = np.lexsort((ids, unknown, -scores))[: self.k]
        self.scores, self.ids, self.unknown = scores[first], ids[first], unknown[first]


def _accumulate(lists: list[tuple], size: int) -> tuple:
    """Several lists summed term by term into one: its documents, their sums and the largest sum."""
    sums = np.zeros(size, np.int64)
    for rows, gains, _ in lists:
        sums[rows] += gains
    rows = np.flatnonzero(sums)
    return rows, sums[rows], int(sums.max(initial=0))


def search_segment(segment: Segment, terms: list[int], ids: np.ndarray, unknown: np.ndarray, best: Best) -> None:
    """Adds the documents of a segment to the best ones of an item with these terms."""
    lists = [segment.lists[t] for t in terms if t in segment.lists]
    rare = [x for x in lists if len(x[0]) * RARE <= segment.size]
    lists = [x for x in lists if len(x[0]) * RARE > segment.size]
    if rare:
        lists.append(_accumulate(rare, segment.size))
    lists.sort(key=lambda x: x[2])
    bounds = np.cumsum([0, *(x[2] for x in lists)])  # what the first lists can add at most
    for start in range(0, segment.size, STRIDE):
        needed, end = best.needed, min(start + STRIDE, segment.size)
        looked_up = int(np.searchsorted(bounds[1:], needed))  # the lists that can't reach it together
        if looked_up == len(lists):
            return
        scores = np.zeros(end - start, np.int64)
        for rows, gains, _ in lists[looked_up:]:
            a, b = np.searchsorted(rows, (start, end))
            scores[rows[a:b] - start] += gains[a:b]
        found = np.flatnonzero(scores)
        scores = scores[found]
        found += start
        for place in reversed(range(looked_up)):
            able = scores + bounds[place + 1] >= needed
            found, scores = found[able], scores[able]
            rows, gains, _ = lists[place]
            at = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
            scores = scores + np.where(rows[at] == found, gains[at], 0)
        able = scores >= needed
        if able.any():
            best.add(scores[able], ids[found[able]], unknown[found[able]])


def _search_block(docs: DataFrame, items: list, k: int, saturation: int, by_length: int) -> DataFrame:
    """The best documents of each task for each of the items, given as rows of ``item_id`` and ``terms``."""
    vocabulary: dict[bytes, int] = {}
    wanted: dict[int | None, set[int]] = {}
    for item_id, terms in items:
        wanted.setdefault(item_id, set()).update(vocabulary.setdefault(bytes(t), len(vocabulary)) for t in terms)
    index = materialize(count_terms(docs, vocabulary))
    documents, length = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the items
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    scoring = Scoring(documents, max(length, 1), weights, saturation, by_length)
    queries = {item_id: sorted(terms) for item_id, terms in wanted.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item_id: Best(k) for item_id in queries}
        for batch in batches:
            segment, ids = Segment(batch, scoring), batch.column("doc_id")
            known, unknown = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            for item_id, terms in queries.items():
                search_segment(segment, terms, known, unknown, best[item_id])
        for item_id, found in best.items():
            columns = [pa.array([item_id] * len(found.ids), pa.int64()), pa.array(found.ids, mask=found.unknown), pa.array(found.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, saturation: int = 8, by_length: int = 90) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A term weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` where ``df`` of ``N``
    documents hold it.  Its gain grows with its count in the document, up to a limit;
    ``saturation`` (in tenths) says how slowly, and ``by_length`` (in hundredths) how much
    more slowly in long documents.  Each term of an item counts once.

    Equal scores are ranked by ascending ``doc_id``.  Only scores above 0 count, so
    items and documents without terms (null and empty texts too) get no rows, and
    documents without terms don't count in ``N``.  Rows that share an ``item_id`` are one
    item with the terms of all.  Repeated documents are ranked each; one without an id comes
    last among equal scores.  Ids are whole numbers.
    """
    terms = materialize(_item_terms(items))
    blocks = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / TERMS_PER_BLOCK) or 1
    found = None
    for block in range(blocks):  # a block's terms are few enough for each task's memory
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _search_block(docs, rows, k, saturation, by_length)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
