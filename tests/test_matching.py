"""Matched records against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

from screenwise.operators import matching
from screenwise.operators.matching import match_people

SCHEMA = "record_id string, first_name string, last_name string, date_of_birth string"


def _alike(a: str, b: str) -> bool:
    """Whether two texts differ by at most one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def _plain(rows):
    person = {r[0]: r[0] for r in rows}
    for a, b in combinations(rows, 2):
        names = [(x.strip().lower(), y.strip().lower()) for x, y in zip(a[1:3], b[1:3], strict=True) if (x or "").strip() and (y or "").strip()]
        if a[3] == b[3] and a[3] not in (None, "unknown", "1900-01-01") and len(names) == 2 and all(_alike(*n) for n in names):
            old, new = sorted((person[a[0]], person[b[0]]), reverse=True)
            person = {r: new if p == old else p for r, p in person.items()}
    return {(r, p, list(person.values()).count(p)) for r, p in person.items()}


def test_misspelt_names_are_matched(spark):
    # Names made up for this test: short ones over few letters, so that many are alike and form chains.
    made = random.Random(5)
    births = ["1980-02-03", "1980-02-04", "1900-01-01", "unknown", None]
    rows = [
        (f"A{i}", "".join(made.choices("abC", k=made.randint(1, 4))), "".join(made.choices("xYz ", k=made.randint(3, 6))), made.choices(births, [8, 4, 1, 1, 1])[0])
        for i in range(250)
    ]
    rows += [("B1", None, "xyz", "1980-02-03"), ("B2", " ", "xyz", "1980-02-03"), ("B3", "Ana", "y" * 3000, "1980-02-03"), ("B4", "Anna", "Y" * 2999, "1980-02-03")]
    found = {tuple(r) for r in match_people(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _plain(rows)
    assert ("B4", "B3", 2) in found and len({p for _, p, _ in found}) < 200


def test_no_records(spark):
    assert match_people(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_frequent_identity_is_one_node(spark):
    rows = spark.range(20000).selectExpr("concat('A', id) record_id", "'Ana' first_name", "if(id % 2 = 0, 'Lopez', 'Lopes') last_name", "'1970-01-02' date_of_birth")
    assert match_people(rows).select("person_id", "n_records").distinct().collect() == [("A0", 20000)]


def test_blocks_and_cells_are_never_broadcast(spark, monkeypatch):
    # A small table of people makes many times as many of both.
    seen, components = [], matching.connected_components
    monkeypatch.setattr(matching, "connected_components", lambda links: seen.append(links) or components(links))
    people = [("a", "Ann", "Li", "1990-01-01"), ("b", "Anne", "Li", "1990-01-01")]
    assert {tuple(r) for r in match_people(spark.createDataFrame(people, SCHEMA)).collect()} == {("a", "a", 2), ("b", "a", 2)}
    assert seen[0].collect()
    assert not re.search(r"BroadcastHashJoin \[(block|cell)", seen[0]._jdf.queryExecution().executedPlan().toString())
