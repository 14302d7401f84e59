"""Exact duplicates against groups made by plain comparison."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from screenwise.llm import exact_dedup as D

ROWS = [
    (1, "same"), (7, "same"), (3, "same"), (4, "Same"), (5, "same "), (6, None), (8, ""), (None, "same"), (None, "nameless"),
    (9, "twice"), (9, "twice"), (2, "x" * 200_000), (10, "x" * 200_000), (11, "x" * 199_999 + "y"),
]


@pytest.mark.parametrize("digest", [D.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1), lambda text: F.lit("all clash")])
def test_every_row_gets_its_group(spark, digest):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5).selectExpr("*", "0 as keep_id", "'x' as digest")
    found = D.exact_copies(docs, salts=2, digest=digest)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    expected = []
    for doc_id, text in ROWS:
        group = [i for i, t in ROWS if (t or "") == (text or "")]
        keep = max((i for i in group if i is not None), default=None)
        expected.append((doc_id, keep, len(group), doc_id == keep, sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in ROWS], "doc_id long, text string, kept_id string")
    kept = D.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept.collect()) == sorted(
        [(7, 4), (4, 4), (5, 5), (8, 0), (0, 8), (9, 5), (10, 200_000), (11, 200_000)]
    )
    assert D.drop_exact_copies(docs.limit(0)).collect() == []
