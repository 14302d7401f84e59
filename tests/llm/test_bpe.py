"""Byte-level BPE against the tokenizers library."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from screenwise.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def own(path):
    return bpe.ByteBpe(bpe.read_definition(path))


def _check(own, library, texts):
    for text, ids in zip(texts, own.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text[:80])
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_odd_texts(own, library):
    _check(own, library, [
        "", " ", "  a", "a  \n\n b ", "I'll we've 'tis don'T", "<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext", "aaaaaaaaaaaaa" * 50,
        "Été 123 ½ ²  \u00a0x\u3000y", "日本語のテキスト", "😀👩‍👩‍👧 e\u0301", "\x00\x01 \x1c\x85 \u200b\u2028", "ab" * 3000, "=" * 777, "\t\t\tif x:\r\n\t\treturn",
    ])


def test_every_character_is_cut_as_the_library_does(own, library):
    signs = [chr(i) for i in range(0x20000) if not 0xD800 <= i < 0xE000 and unicodedata.category(chr(i)) != "Cn"]
    _check(own, library, ["".join(f"a{c}b {c}1{c}'s\n\n{c} {c}" for c in signs[i : i + 500]) for i in range(0, len(signs), 500)])


def test_random_words(own, library):
    draw = random.Random(3)
    texts = []
    for letters in ("etaoin shrdlu", "ab", "aA1 .,'\n", "éèüß ñ", "thentingerre "):
        texts += ["".join(draw.choices(letters, k=draw.randint(1, 200))) for _ in range(300)]
    _check(own, library, texts)


def test_long_texts_are_cut_between_words(own, library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 5)
    monkeypatch.setattr(bpe, "BLOCK_WORDS", 3)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)
    _check(own, library, ["The cat  sat \n\n on the   mat, wasn't it?   ", "a" * 40 + "   b", " \n " * 20 + "x"])


def test_exact_merging_equals_proposals_that_pass(own):
    words = [b" therefore", b"banana", b"mississippi", b" unbelievable", b"aaaaaaa"]
    for word in words:
        assert own._merge_long([own.byte_ids[b] for b in word]) == own.merge(word)
        proposal = np.array(own.propose(word))
        assert (own.merge(word) == proposal.tolist()) == bool(own.stay_apart(proposal[:-1], proposal[1:]).all())


def test_documents(spark, path, library):
    definition = bpe.read_definition(path)
    docs = spark.createDataFrame([(1, "Hello  world"), (1, "Hello  world"), (None, None), (3, "")], "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' as ids", "1 as n_tokens")  # columns that clash are ignored
    encoded = bpe.encode_documents(docs, definition)
    rows = sorted(((r["doc_id"], r["n_tokens"], r["text"]) for r in bpe.decode_documents(encoded, definition).collect()), key=str)
    n = len(library.encode("Hello  world").ids)
    assert rows == sorted([(1, n, "Hello  world"), (1, n, "Hello  world"), (None, 0, ""), (3, 0, "")], key=str)
    assert bpe.encode_documents(docs.limit(0), definition).collect() == []
