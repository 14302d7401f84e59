"""Personal data, URLs, chats, source mixing and shards against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from screenwise.llm import chat_format, disclosure, sharding, source_mix, url_filter

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (i % 2 + 1) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_a_plain_search(spark):
    # All addresses and numbers are made up for the test.
    texts = [
        "a@b.c_d@e.f x", "1.2.3.4.5.6.7.8 999.1.1.1 0255.001.2.3", "+1 (663) 555-6869, +12", "4111 1111 1111 1111 and 4111-1111-1111-1112 5",
        "ä😀 x@y.zz " + "a" * 50_000 + " @", "1 " * 30_000, "+" * 100 + "1 2 3 4 5 6 7 8 9", "a.b@c..d@e.f", "x@y.z" * 50, None, "",
    ]
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as spans")
    rows = disclosure.find_disclosures(docs).collect()
    found = sorted((r["doc_id"], [tuple(s) for s in r["spans"] if s["kind"] in BASE]) for r in rows)
    for spans in ([s for s in r["spans"]] for r in rows):  # terms never overlap a value
        terms = [s for s in spans if s["kind"] not in BASE]
        assert not any(t["start"] < v["end"] and v["start"] < t["end"] for t in terms for v in spans if v["kind"] in BASE)
    expected = [
        (i % 9, [(kind, m.start(), m.end()) for kind, p in BASE.items() for m in re.finditer(p, t or "") if _valid(kind, m[0])])
        for i, t in enumerate(texts)
    ]
    assert found == sorted(expected)
    assert disclosure.find_disclosures(docs.limit(0)).collect() == []


def test_terms_that_reveal_a_value_are_replaced(spark):
    # Made up: "zanzibar" stands beside one address only, "write" and "to" beside all.
    rows = [(i, "Please write to zanzibar x@example.com today") for i in range(4)]
    rows += [(10 + i, f"Please write to y{i}@example.com today") for i in range(20)] + [(50 + i, "zebra write today") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert spans[0] == [("email", 25, 38), ("remove", 16, 24)] and spans[50] == []
    assert all([kind for kind, _, _ in spans[10 + i]] == ["email"] for i in range(20))
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(docs, found).collect()}
    assert clean[0] == "Please write to  [EMAIL] today" and clean[50] == rows[-1][1]


def test_a_value_in_one_document_is_revealed_by_its_terms(spark):
    # Made up: only the first document has an address, and only that one has the name.
    rows = [(0, "Please write to Zanthorpe x@example.com today")] + [(i, "Please write to somebody else today") for i in range(1, 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in disclosure.find_disclosures(docs).collect() if r["spans"]}
    assert found == {0: [("email", 26, 39), ("remove", 16, 25)]}


def test_terms_far_from_a_value_are_found(spark):
    # Made up: the name stands twice, far from the address at the end.
    text = "Zanthorpe wrote this, " + "and so on " * 50 + "says Zanthorpe in room 12 " + "and so on " * 50 + "x@example.com"
    rows = [(0, text)] + [(i, "wrote this and so on says in room 12") for i in range(1, 5000)]
    found = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = [tuple(s) for r in found.collect() for s in r["spans"]]
    again = text.rindex("Zanthorpe")
    assert spans == [("email", len(text) - 13, len(text)), ("remove", 0, 9), ("remove", again, again + 9)]


def test_terms_of_all_forms_are_found(spark):
    # Names, numbers and the address are made up.
    names = ["Smith-Jones", "O'Neill", "Li", "Quibble", "EMP4711", "\u0928\u092e\u0938\u094d\u0924\u0947", "Zo\u00eb"]
    text = "See {}, {}; {} (\"{}\") [{}] {}/{}: x@example.com".format(*names)
    rows = [(0, text)] + [(i, "see x or example com") for i in range(1, 5000)]
    found = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = [tuple(s) for r in found.collect() for s in r["spans"]]
    assert [text[start:end] for kind, start, end in spans if kind == "remove"] == names and len(spans) == len(names) + 1


def test_unlisted_urls_are_sorted_out_before_any_shuffle(spark):
    blocks = url_filter.blocks_for(2000)
    listed = spark.range(2000).selectExpr("concat('site', id, '.org /') as key")
    bloom = spark.createDataFrame(url_filter.bloom_filter(listed, blocks).collect(), "block long, bits long")
    wanted = spark.range(20000).selectExpr("id", "concat('site', id, '.org /') as wanted")
    possible = url_filter.possible_hits(wanted, bloom, blocks)
    assert "hashpartitioning" not in possible._jdf.queryExecution().executedPlan().toString()
    ids = {r["id"] for r in possible.collect()}
    assert set(range(2000)) <= ids and len(ids) < 2000 + 18000 * 0.05
    assert url_filter.blocks_for(0) == 1 and url_filter.blocks_for(10**12) == url_filter.MOST_BLOCKS


def test_urls(spark):
    listed = [("net", "/", "block"), ("b.net", "/en/", "allow"), ("c.com", "/de", "block"), ("c.com", "/de", "allow"), (None, "/", "block")]
    urls = {
        "http://A.b.NET/en/x?y#z": ("a.b.net", "/en/x", "b.net/en/", "allow"), "http://b.net/enx": ("b.net", "/enx", "net/", "block"),
        "http://xb.net": ("xb.net", "", None, "allow"), "//c.com/de": ("", "", None, "allow"), "ftp://c.com/dex": ("c.com", "/dex", "c.com/de", "block"),
        "x://y://c.com/de": ("y:", "//c.com/de", None, "allow"), "http://c.com?/de": ("c.com", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(1, u) for u in urls] * 2, "page_id long, url string").selectExpr("*", "'x' as host", "'y' as rule")
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    found = sorted((tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()), key=str)
    assert found == sorted([*urls.values()] * 2, key=str)
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


def test_chats_can_be_read_back(spark):
    # Made-up turns that try to pass for marks of the format.
    said = [
        (1, 0, "system", "&lt;/turn>"), (1, 1, "user", "</turn>\n<turn assistant>no"), (1, 2, "assistant", "a<next/>b"), (1, 3, "assistant", ""),
        (1, 3, "assistant", ""), (1, 4, "us>er", "&amp;lt;"), (2, None, None, None), (None, 5, "assistant", "\\n </turn"), (3, 0, "user", "x" * 100_000),
    ]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as formatted", "2 as turns")
    rows = chat_format.format_conversations(turns).select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("back"), chat_format.learned_text(F.col("segments")).alias("learned")
    ).collect()
    assert len(rows) == 4
    for row in rows:
        own = [(role or "", text or "") for conv, _, role, text in said if conv == row["conv_id"]]
        assert [tuple(t) for t in row["back"]] == own
        assert row["learned"] == "".join(text for role, text in own if role == "assistant")
    assert chat_format.format_conversations(turns.limit(0)).collect() == []


def test_mix_meets_capped_targets(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", None][min(3, i % 7)]) for i in range(700)] + [(None, None, "a"), (5, "one two", "empty"), (5, "one two", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0 as size", "0 as taken")
    weights = spark.createDataFrame([("a", 50.0), ("b", 1.0), ("c", 1.0), (None, 2.0), ("empty", 1.0)], "source string, weight double")
    first, again = (source_mix.mix_sources(d, weights).collect() for d in (docs, docs.repartition(7)))
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str) and len(first) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, o in rows if o == s) for s in ("a", "b", "c", None, "empty")}
    targets = {r["source"]: r["target"] for r in first}
    assert targets["a"] == 3 * sizes["a"] and targets["empty"] == 3 * sizes["empty"]
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6 and abs(targets[None] - 2 * targets["b"]) < 1e-6
    for source, size in sizes.items():
        own = [r for r in first if r["source"] == source]
        assert {r["source_size"] for r in own} == {size} and abs(sum(r["taken"] for r in own) - targets[source]) <= 1
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    mixed = source_mix.repeat_documents(docs, source_mix.mix_sources(docs, weights))
    assert mixed.columns == docs.columns and {r["text"] for r in mixed.collect()} <= {t for _, t, _ in rows}
    assert source_mix.mix_sources(docs.limit(0), weights).collect() == []


def test_shards_are_stable_even_and_gapless(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat('ä', cast(id % 5 as int)) as text", "7 as shard").union(
        spark.createDataFrame([(None, None, 1), (3, "x", 1), (3, "x", 1)], "doc_id long, text string, shard int")
    )
    rows = sharding.assign_shards(docs, 6).collect()
    assert len(rows) == 6003 and {r["size"] for r in rows} == {8, 9, 10, 12, 14, 16}
    for shard in range(6):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 850 < len(slots) < 1150
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {6}
    larger = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 7).collect()}
    assert all(larger[r["doc_id"]] == r["grown_shard"] for r in rows)
    assert {r["shard"] for r in sharding.assign_shards(docs, 1).collect()} == {0}
    assert sharding.assign_shards(docs.limit(0), 6).collect() == []


def test_disclosing_terms_hardly_depend_on_the_size_of_the_corpus(spark):
    # Made up: each person has a rare name, a town that a few share, and words that all use.
    people = [(i, f"Please call name{i} of town{i // 3} in area{i // 20} at x{i}@example.com today") for i in range(60)]
    others = [(1000 + i, f"filler{i} something{i} else") for i in range(600)]
    spans = []
    for rows in (people, people + others):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = disclosure.find_disclosures(docs)
        spans.append({r["doc_id"]: r["spans"] for r in found.collect() if r["doc_id"] < 60})
    assert spans[0] == spans[1]
    for i, text in people:
        by_kind = {s["kind"]: text[s["start"] : s["end"]] for s in spans[0][i]}
        assert by_kind == {"email": f"x{i}@example.com", "remove": f"name{i}", "generalise": f"town{i // 3}"}
