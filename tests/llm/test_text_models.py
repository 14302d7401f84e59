"""Language identification on held-out texts, Merkle fingerprints, and the whole pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from screenwise.llm import language_id, merkle

# Made-up languages: syllables from which the tests build words.
SYLLABLES = {"aa": "ka to mi ru", "bb": "sch ein ber ung", "cc": "eau oi ment tre", "dd": "ción ado ll que", "ee": "жа ко ми ру", "ff": "tion the ing and"}


def _text(draw, lang, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    for langs in (["aa"], ["aa", "bb"], list(SYLLABLES)[:4], list(SYLLABLES)):
        labelled = spark.createDataFrame([(_text(draw, x), x) for x in langs for _ in range(10)] + [(None, "aa"), ("x", None)], "text string, lang string")
        model = language_id.train(labelled)
        tests = [(i, _text(draw, x), x) for i, x in enumerate(langs * 10)] + [(900, None, "und"), (901, " 12 !", "und"), (901, "", "und")]
        docs = spark.createDataFrame(tests, "doc_id long, text string, score string")
        found = language_id.identify_languages(docs, model).collect()
        assert sorted((r["doc_id"], r["lang_pred"]) for r in found) == sorted((i, x) for i, _, x in tests)
        assert all(0 <= r["score"] <= 1 for r in found)
    mixed = _text(draw, "aa") + " " + _text(draw, "bb")
    assert model.predict(mixed)[1] < model.predict(_text(draw, "aa"))[1]
    unlabelled = language_id.train(labelled.limit(0))
    assert unlabelled.predict("some text") == ("und", 0.0, False)


def test_codewords_differ_in_many_places():
    for n in (2, 3, 4, 5, 6, 12):
        codes = language_id.codewords(n).astype(int)
        least = min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i))
        assert least >= (1 if n == 2 else codes.shape[1] // 4)


def test_fingerprints_locate_edits(spark):
    draw = random.Random(2)
    sentences = [_text(draw, "ff", 6) + "." for _ in range(60)]
    text = "\n".join(sentences)
    edited = "\n".join([*sentences[:30], "Something new.", *sentences[31:]])
    a, b = merkle.merkle_fingerprint(text), merkle.merkle_fingerprint(edited)
    assert a == merkle.merkle_fingerprint(text) and a.split()[0] != b.split()[0]
    assert merkle.likeness(a, a) == 1 and 0.9 < merkle.likeness(a, b) < 1
    places = merkle.edited_paragraphs(a, b)
    assert len(places) == 1 and merkle.edited_paragraphs(a, a) == []
    assert "".join(m[0] for m in merkle.PARAGRAPH.finditer(text + "..\n\n x")) == text + "..\n\n x"
    other = merkle.merkle_fingerprint("\n".join(_text(draw, "bb", 6) + "." for _ in range(60)))
    swapped = merkle.merkle_fingerprint("\n".join(reversed(sentences)) + "\n")
    assert merkle.likeness(a, other) < 0.05 and merkle.likeness(a, swapped) < 1
    assert merkle.likeness(merkle.merkle_fingerprint(""), a) == 0 and merkle.merkle_fingerprint(None) == merkle.merkle_fingerprint("")
    rows = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, None, None)], "doc_id long, text string, fingerprint string")
    prints = merkle.fingerprint_documents(rows)
    assert sorted((r["fingerprint"] for r in prints.collect())) == sorted([a, a, merkle.merkle_fingerprint("")])
    assert prints.select(merkle.fingerprint_likeness("fingerprint", "fingerprint").alias("l")).distinct().collect() == [(1.0,)]


def test_cuts_follow_the_text_behind_an_insertion():
    draw = random.Random(6)
    # Made up: random Chinese characters with and without full stops, words without punctuation, and a run that repeats.
    chinese = ["".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(draw.randint(10, 40))) for _ in range(300)]
    texts = ["\u3002".join(chinese), "".join(chinese), _text(draw, "ff", 1200), "abc" * 2000]
    for text in texts:
        pieces = list(merkle.paragraphs(text))
        assert "".join(pieces) == text and max(map(len, pieces)) <= merkle.MOST_CHARS + 1
        for edited in ("x" + text, "two words " + text, text[:3000] + "y" + text[3000:]):
            assert merkle.likeness(merkle.merkle_fingerprint(text), merkle.merkle_fingerprint(edited)) > 0.8
            assert len(merkle.edited_paragraphs(merkle.merkle_fingerprint(text), merkle.merkle_fingerprint(edited))) < 15


def test_pipeline_stages_keep_clean_documents(spark):
    draw = random.Random(4)
    rows = [(i, _text(draw, "ff" if i % 2 else "bb", 60), "ff" if i % 2 else "bb", f"s{i % 2}", 1, "x") for i in range(30)]
    rows += [(100, rows[3][1], "ff", "s1", 1, None), (100, rows[3][1], "ff", "s1", 1, None), (101, None, None, None, None, None), (102, "12 34", "bb", "s0", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept_id string")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == columns
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    clean = [i for i in range(30) if i != 3]
    assert kept == [[*range(30), 100, 100], [*clean, 100], [*clean, 100]]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []


def test_documents_without_labels_stay(spark):
    rows = [(1, "some text", None), (2, "noch ein Text", None), (3, "12 34 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]
