"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into halves and each half is assigned to the nearest of its own
centroids, so few centroids make many cells.  For a query, cells are visited by
the sum of the distances from its halves to the cell's two centroids, smallest
first, until they hold a certain share of all vectors.  The vectors there are
then compared exactly.

How large that share must be depends on the data: little for vectors in clear
clusters, much for noise.  It is learned with the centroids, from a bounded
sample whose true neighbours are known.

The cells that share their first centroid are searched together, in blocks of a
bounded number of vectors and queries, so no task grows with a crowded cell.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.sources.store import materialize

#: Vectors from which centroids and the share to visit are learned, and how many of them serve as queries there.
SAMPLE_ROWS, SAMPLE_QUERIES = 16_384, 256
#: Queries whose cells one task looks for.
QUERIES_PER_TASK = 250
#: Most vectors and queries that are compared in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 50_000, 20_000
_NEAREST = "query_id long, vec_id long, score double"


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, without the part that all centroids share."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _centroids(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Means of ``count`` groups of near vectors, improved from a random choice of vectors."""
    means = vectors[np.random.default_rng(0).choice(len(vectors), count, replace=False)]
    for _ in range(rounds):
        nearest = _distances(vectors, means).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(means)
        np.add.at(sums, nearest, vectors)
        means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], means)
    return means


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of centroids by the sum of their distances, smallest first.

    ``first`` and ``second`` are the distances of a query's halves to their centroids.  The
    heap holds the next pair of each started row of the table of sums.
    """
    rows, columns = np.argsort(first), np.argsort(second)
    a, b = first[rows].tolist(), second[columns].tolist()
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distances of the vectors' halves to their centroids."""
        middle = self.first.shape[1]
        return tuple(
            _distances(half, means) + (half**2).sum(axis=1)[:, None]
            for half, means in ((vectors[:, :middle], self.first), (vectors[:, middle:], self.second))
        )


def fit(vectors: DataFrame, k: int, centroids: int = 128, recall: float = 0.95) -> MultiIndex | None:
    """Learns from at most ``SAMPLE_ROWS`` vectors, always the same ones; None if there is no vector.

    ``share`` is such that of the sample's ``k`` nearest neighbours ``recall`` lie among those visited.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    if not len(sample):
        return None
    known = np.array(sample.to_pylist(), dtype=np.float64)
    count, middle = min(centroids, math.isqrt(len(known))), known.shape[1] // 2
    index = MultiIndex(_centroids(known[:, :middle], count), _centroids(known[:, middle:], count), 1.0)
    first, second = index.halves(known)
    cells = first.argmin(axis=1), second.argmin(axis=1)
    visited = [np.ones(1)]  # also right for a single vector
    for query in range(min(SAMPLE_QUERIES, len(known))):
        near = np.argsort(((known - known[query]) ** 2).sum(axis=1), kind="stable")[1 : k + 1]
        sums = first[query][cells[0]] + second[query][cells[1]]
        visited.append(np.searchsorted(np.sort(sums), sums[near], side="right") / len(known))
    return MultiIndex(index.first, index.second, float(np.quantile(np.concatenate(visited), recall)))


def searchable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part in searches, each ``vec_id`` once.

    Left out are rows without an id and vectors that are null, zero, hold null or a value
    that isn't finite, or whose length is not the most frequent one.  Of different vectors
    with one id, the smallest stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    valid = vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    lengths = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths:
        valid = valid.where(F.size("embedding") == lengths["length"])
    return materialize(valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _assign(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """The vectors with the centroids ``first`` and ``second`` of their cell."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = [pa.array(d.argmin(axis=1), pa.int32()) for d in index.halves(_matrix(batch.column("embedding")))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *nearest], [*batch.schema.names, "first", "second"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id long, embedding {kind}, first int, second int")


def _visits(queries: DataFrame, index: MultiIndex, sizes: np.ndarray, k: int) -> DataFrame:
    """Where each query looks: a row per first centroid with the second ones of the cells it visits."""
    enough = max(k + 1, math.ceil(index.share * sizes.sum()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, seconds = [], [], []
            for row, distances in enumerate(zip(*index.halves(_matrix(batch.column("embedding"))), strict=True)) if batch.num_rows else ():
                seen, cells = 0, {}
                for first, second in cells_by_distance(*distances):
                    if sizes[first, second]:
                        cells.setdefault(first, []).append(second)
                        seen += sizes[first, second]
                        if seen >= enough:
                            break
                rows += [row] * len(cells)
                firsts += cells
                seconds += cells.values()
            columns = [*pa.RecordBatch.take(batch, pa.array(rows, pa.int32())).columns, pa.array(firsts, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "embedding", "first", "seconds"])

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(visit, f"query_id long, embedding {kind}, first int, seconds array<int>")


def _rerank(k: int):
    """Compares the queries of a block exactly with its vectors in the cells that they visit."""

    def rerank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            ids, cells, known = vectors["vec_id"].to_numpy(), vectors["second"].to_numpy(), _matrix(vectors["embedding"])
            visited = np.zeros(cells.max() + 1, bool)
            for query_id, query, seconds in zip(queries["query_id"].to_pylist(), _matrix(queries["embedding"]), queries["seconds"], strict=True):
                wanted = seconds.values.to_numpy()
                wanted = wanted[wanted < len(visited)]
                visited[wanted] = True
                rows = np.flatnonzero(visited[cells] & (ids != query_id))
                visited[wanted] = False
                scores = np.sqrt(((known[rows] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], scores))[:k]
                found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        columns = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        return pa.table([np.concatenate(x) for x in columns], ["query_id", "vec_id", "score"])

    return rerank


def _blocks(of: Column, counts: dict[int, int], limit: int) -> Column:
    """Into how many blocks the rows of a first centroid are dealt; ``counts`` has a row per centroid."""
    several = {first: math.ceil(n / limit) for first, n in counts.items() if n > limit}
    blocks = F.lit(1)
    for first, n in several.items():
        blocks = F.when(of == first, n).otherwise(blocks)
    return blocks


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, centroids: int = 128, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest vectors of each query that the index finds: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` and ``queries`` have the columns ``vec_id`` and ``embedding``.  ``score`` is the
    Euclidean distance in double precision; equal ones are ranked by ``vec_id``, and the
    vector with the query's own id is left out.  :func:`searchable` says which vectors
    take part.  All of them are indexed, but of identical ones only the first ``k + 1`` ids
    can be among the nearest, so no more are compared.
    """
    known = searchable(vectors)
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit(known, k, centroids, recall)
    if index is None:
        return empty
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    different = known.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    cells = materialize(_assign(different, index))
    sizes = np.zeros((len(index.first), len(index.second)), np.int64)
    for first, second, n in cells.groupBy("first", "second").count().collect():  # a row per cell
        sizes[first, second] = n
    asked = searchable(queries)
    width = index.first.shape[1] + index.second.shape[1]
    asked = asked.where(F.size("embedding") == width).repartition(max(1, math.ceil(asked.count() / QUERIES_PER_TASK)))
    visits = materialize(_visits(asked, index, sizes, k))
    visitors = dict(visits.groupBy("first").count().collect())  # a row per centroid

    first = F.col("first")
    own = _blocks(first, dict(enumerate(sizes.sum(axis=1).tolist())), BLOCK_VECTORS)
    theirs = _blocks(first, visitors, BLOCK_QUERIES)
    # Each vector meets all blocks of queries, and each query all blocks of vectors.
    dealt = cells.withColumns({"block": F.pmod(F.xxhash64("vec_id"), own).cast("int"), "asked": F.explode(F.sequence(F.lit(0), theirs - 1))})
    asking = visits.withColumns({"block": F.explode(F.sequence(F.lit(0), own - 1)), "asked": F.pmod(F.xxhash64("query_id"), theirs).cast("int")})
    together = ("first", "block", "asked")
    found = asking.groupBy(*together).cogroup(dealt.groupBy(*together)).applyInArrow(_rerank(k), _NEAREST)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
