"""What filters remove in every order, against applying them one after the other."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from screenwise.llm import filter_audit

# Made up: short and long texts, shouted, repeated, with marks of code, and copies.
LONG = " ".join(f"word{i}" for i in range(120))
ROWS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (4, "same " * 150, "en"), (5, "SHOUTED TEXT", "en"), (6, "a | b", None), (7, None, "en"),
    (8, "", "de"), (9, LONG + " #1", ""), (10, LONG.upper(), "de"), (10, "short", "de"), (None, LONG, "en"), (None, "x", "en"), (11, "\t\n" + LONG, "en"),
    (12, "a b " * 20_000 + "&", "de"), (13, "SHOUTED TEXT", "en"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (5, 0, 0), (5, 1, 1), (13, 1, 0), (None, 1, 1), (99, 1, 1), (8, None, None)]


def _failing():
    first, failed = {}, defaultdict(set)
    for doc_id, text, _ in ROWS:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, _ in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id,
        }
        failed[doc_id] |= {name for name, bad in checks.items() if bad}
    return failed


def test_audit_equals_applying_the_filters(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").selectExpr("*", "1 as part", "2 as `a.b`", "'x' as filter")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    failing = filter_audit.failing_ids(docs, filter_audit.text_filters()) | {"E": filter_audit.later_copies(docs)}
    failed = _failing()
    assert {name: sorted(r["doc_id"] or 0 for r in ids.collect()) for name, ids in failing.items()} == {
        name: sorted(doc_id or 0 for doc_id, names in failed.items() if name in names) for name in "ABCDE"
    }
    good, toxic = ({i for i, *marks in LABELS if marks[at] == 1} for at in (0, 1))
    expected, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for part in ("", "de", "en"):
            left, gone = [i for i, _, lang in ROWS if (lang or "") == part], []
            everyone = list(left)
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in failed[i]]
                redundant = sum(name in failed[i] for i in gone)
                left, gone = [i for i in left if name not in failed[i]], gone + removed
                shapley[part, name] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(failed[i] == {name} for i in everyone), sum(i in good for i in removed), sum(i in toxic for i in removed)
                ]
    found = filter_audit.audit_filters(docs, failing, labels).collect()
    assert len(found) == len(expected) == 1800
    assert {tuple(r[:3]): list(r[3:]) for r in found} == {key: [*row, shapley[key[0], key[1][key[2] - 1]]] for key, row in expected.items()}


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    nothing = {"A": docs.select("doc_id").limit(0), "B": docs.select("doc_id").limit(0)}
    assert filter_audit.audit_filters(docs.limit(0), nothing, labels).collect() == []
    rows = filter_audit.audit_filters(docs, nothing, labels.limit(0)).collect()
    assert len(rows) == 3 * 2 * 2 and sum(r["kept"] for r in rows) == len(ROWS) * 4 and not any(sum(r[4:]) for r in rows)
    with pytest.raises(ValueError):
        filter_audit.audit_filters(docs, {}, labels)
