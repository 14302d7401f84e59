"""Documents keep all their columns, whatever these are called, also where rows repeat."""

from __future__ import annotations

from screenwise.llm import disclosure, exact_dedup, simhash, source_mix

# Made up, with an address that must go.
ROWS = [(1, "one text"), (1, "one text"), (2, "one text"), (2, "one text"), (3, "write to a@example.com"), (3, "write to a@example.com"), (None, None), (4, "")]


def _docs(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "if(doc_id > 2, 'x', 'y') as source")
    return docs.selectExpr("*", "doc_id as `a.b`", "'kept' as `found spans`", "1 as copies", "2 as `row`", "3 as size", "4 as `tick``s`")


def test_all_columns_stay(spark):
    docs = _docs(spark)
    weights = spark.createDataFrame([("x", 1), ("y", 1)], "source string, weight int")
    results = {
        "exact": exact_dedup.drop_exact_copies(docs), "near": simhash.keep_one_of_each_group(docs),
        "mixed": source_mix.repeat_documents(docs, source_mix.mix_sources(docs, weights)),
        "clean": disclosure.sanitise(docs, disclosure.find_disclosures(docs)),
    }
    for name, result in results.items():
        rows = result.collect()
        assert result.columns == docs.columns and rows, name
        assert all(r["a.b"] == r["doc_id"] and r["found spans"] == "kept" and r["tick`s"] == 4 for r in rows), name
    assert sorted(r["doc_id"] for r in results["exact"].collect()) == [2, 3, 4]
    assert not any("@" in (r["text"] or "") for r in results["clean"].collect())
