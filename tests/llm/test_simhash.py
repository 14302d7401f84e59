"""Near duplicates by SimHash against a brute-force search."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from screenwise.llm import simhash as S
from screenwise.operators.components import connected_components


def _voted(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch, block):
    monkeypatch.setattr(S, "BLOCK_BYTES", block)
    texts = [None, "", " \t", "one", "One two", "The cat  sat on\tthe mat", "a b c d", "Ä b c D e\n\nf", "x " * 500, "\x00 y z w"]
    assert [S.simhash(t) for t in texts] == [_voted(t) for t in texts]


def test_every_close_pair_is_found(spark):
    draw = random.Random(5)
    values = {0, 1, 7, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        value = draw.getrandbits(64)
        values.add(value)
        for flips in (1, 2, 3, 3, 3, 4, 5):
            near = value
            for bit in draw.sample(range(64), flips):
                near ^= 1 << bit
            values.add(near)
    prints = spark.createDataFrame([(_signed(v),) for v in values], "fingerprint long")
    for most in (1, 3):
        found = {frozenset(r) for r in S.close_fingerprints(prints, most).collect()}
        expected = {frozenset((_signed(a), _signed(b))) for a in values for b in values if a < b and (a ^ b).bit_count() <= most}
        assert found == expected
    with pytest.raises(ValueError):
        S.close_fingerprints(prints, 4)


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(3, 259)]
    links = spark.createDataFrame(path + star + [(1, 1), (5, None), (101, 100)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 3 for i in [3, 7, *range(200, 260)]}
    assert connected_components(links.limit(0)).collect() == []


def test_groups_of_documents(spark):
    # Texts are made up: near copies differ in one word of many.
    words = [f"w{i}" for i in range(400)]
    changed = words[:200] + ["other"] + words[201:]
    rows = [
        (9, " ".join(words)), (4, " ".join(changed)), (6, " ".join(words)), (6, " ".join(words)), (2, "something else entirely here"),
        (8, None), (5, ""), (None, " "), (None, "alone among these"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    groups = S.near_duplicate_groups(docs)
    assert groups.columns == ["doc_id", "fingerprint", "component_id"]
    found = sorted(((r["doc_id"], r["component_id"]) for r in groups.collect()), key=str)
    near = 4 if (_voted(rows[0][1]) ^ _voted(rows[1][1])).bit_count() <= 3 else 6
    expected = [(9, near), (4, 4), (6, near), (6, near), (2, 2), (8, 5), (5, 5), (None, 5), (None, None)]
    assert found == sorted(expected, key=str)
    kept = S.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    stays = [4, 2, 5, None] + ([6] if near == 6 else [])
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(stays, key=str)
    assert S.near_duplicate_groups(docs.limit(0)).collect() == []


def test_one_document_of_each_group_stays(spark):
    # Texts without words form one group, whatever their ids.
    rows = [(None, " "), (None, "\n"), (None, "alone among these"), (3, "\t"), (3, "  "), (3, "  "), (3, "another text"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in S.keep_one_of_each_group(docs).collect()]
    wordless = [r for r in kept if not (r[1] or "").strip()]
    assert len(kept) == 3 and [r[0] for r in wordless] == [3] and {(None, "alone among these"), (3, "another text")} < set(kept)
    without_ids = [tuple(r) for r in S.keep_one_of_each_group(docs.where("doc_id is null")).collect()]
    assert len(without_ids) == 2 and (None, "alone among these") in without_ids


def test_cells_are_never_broadcast(spark):
    # A small table of fingerprints makes many times as many cells.
    pairs = S.close_fingerprints(spark.range(40).select(F.col("id").alias("fingerprint")))
    assert pairs.distinct().count() > 0 and pairs.collect()
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
