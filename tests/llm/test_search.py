"""Ranked text search and nearest neighbours against searches of everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from screenwise.llm import lexical_search, multi_index

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, items, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    number, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(_terms(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, counts in counted:
            m = 10 + 90 * counts.total() * number // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms & counts.keys()
            )
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if unknown else doc_id, -score) for rank, (score, unknown, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def texts():
    # Made up: frequent and rare words, copies, and texts without words.
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(draw.choices(words, [1 / (j + 1) for j in range(300)], k=draw.randrange(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(7, docs[5][1]), (None, docs[5][1]), (None, "w1"), (900, None), (901, ""), (902, "-- !")]
    docs += [(903, "w2 " * 200_000), (904, "Ärger ÄRGER ärger W299"), (905, "日本語 w3_w4")]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)] + [(3, "w7"), (50, None), (51, "?"), (52, "ÄRGER w299 W299"), (None, "w5 日本語")]
    return docs, items


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.mark.parametrize(("stride", "rare", "block"), [(1024, 32, 200_000), (16, 4, 200_000), (64, 10_000, 40)])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, texts, stride, rare, block):
    monkeypatch.setattr(lexical_search, "STRIDE", stride)
    monkeypatch.setattr(lexical_search, "RARE", rare)
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", block)  # the last case searches the items in several blocks
    docs, items = texts
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as length", "2 as `a.b`").repartition(3)
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert _sorted(found.collect()) == _sorted(_ranked(docs, items, 5))


def test_search_without_documents_or_items(spark, texts):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(texts, ("doc_id", "item_id"), strict=True))
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def test_cells_come_by_summed_distance():
    draw = np.random.default_rng(1)
    first, second = draw.random(7), draw.random(9)
    order = list(multi_index.cells_by_distance(first, second))
    sums = [first[i] + second[j] for i, j in order]
    assert sums == sorted(sums) and len(set(order)) == 63


def _nearest(known, query_id, query, k):
    ids = np.array([i for i in known if i != query_id])
    scores = np.sqrt(((np.array([known[i] for i in ids]) - query) ** 2).sum(axis=1))
    order = np.lexsort((ids, scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].tolist(), strict=True))


@pytest.mark.parametrize("limit", [50_000, 30])
def test_nearest_neighbours(spark, monkeypatch, limit):
    monkeypatch.setattr(multi_index, "BLOCK_VECTORS", limit)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", limit)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8)) * 4
    known = {i: (centres[i % 12] + draw.normal(size=8)).astype(np.float32).tolist() for i in range(1500)}
    known |= {2000 + i: known[100] for i in range(300)}  # a vector with many copies
    odd = [(3000, None), (3001, [0.0] * 8), (3002, [1.0] * 7 + [None]), (3003, [1.0] * 7 + [math.nan]), (3004, [math.inf] * 8), (3005, [1.0] * 3), (3006, [])]
    rows = [*known.items(), *odd, (None, known[5]), (7, known[7]), (7, known[7])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as first", "'x' as `a.b`").repartition(4)
    found = {}
    for r in multi_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    queries = [i for i in known if i % 100 == 0]
    assert sorted(found) == queries and all(sorted(ranks) == list(range(1, 11)) for ranks in found.values())
    hits = 0
    for query_id in queries:
        best, mine = _nearest(known, query_id, known[query_id], 10), [found[query_id][rank] for rank in range(1, 11)]
        assert mine == sorted(mine, key=lambda x: (x[1], x[0]))
        hits += len({i for i, _ in best} & {i for i, _ in mine})
    assert hits >= 0.9 * 10 * len(queries)
    assert [i for i, _ in (found[100][rank] for rank in range(1, 11))] == list(range(2000, 2010))


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(vectors, vectors.where("vec_id = 0"), k=10).collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 0.0), (0, 2, 1, math.sqrt(5))]
    assert multi_index.nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert multi_index.nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    assert multi_index.nearest_neighbours(vectors.limit(1), vectors.limit(1)).collect() == []
