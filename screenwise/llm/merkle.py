"""Fingerprints of documents as small Merkle trees.

A text is cut into paragraphs, and runs of paragraphs form sections.  A paragraph's
digest covers its text, a section's digest those of its paragraphs, and the root all
sections.  So equal roots mean equal texts, and where roots differ, the sections and
paragraphs with new digests show what was edited.

A fingerprint spells the tree: the root, then for each section its digest, a colon and
its paragraphs' digests, eight hexadecimal digits each::

    <root> <section>:<paragraph><paragraph>... <section>:<paragraph>...
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: What ends a sentence, in Latin, East Asian, Arabic, Indic, Armenian, Ethiopic, Burmese, Khmer and Tibetan script.
ENDS = ".!?\u3002\uff0e\uff01\uff1f\uff61\u061f\u06d4\u0964\u0965\u0589\u1362\u1367\u104a\u104b\u17d4\u17d5\u0f0d\u0f0e"
#: A paragraph ends at a line break or behind a sentence.  Group 1 is what comes before the end.
PARAGRAPH = re.compile(rf"([^{ENDS}\n]+)[{ENDS}\s]*|[{ENDS}\s]+")
#: Longer paragraphs are cut into parts of at least and at most so many characters.
LEAST_CHARS, MOST_CHARS = 32, 96
BLANK_LINE = re.compile(r"\n\s*\n")
#: Where there are no blank lines, one paragraph in so many ends a section; its own text decides which.
PARAGRAPHS_PER_SECTION = 16


def _cut_ranks(text: str) -> np.ndarray:
    """A number for each character that depends on it and the three before it only."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    ranks = codes * np.uint32(2654435761)
    for back, factor in enumerate((2246822519, 3266489917, 668265263), start=1):
        ranks[back:] += codes[:-back] * np.uint32(factor)
    ranks ^= ranks >> np.uint32(15)
    return ranks * np.uint32(2246822519)


def paragraphs(text: str) -> Iterator[str]:
    """The text in pieces: its paragraphs, long ones in parts.

    A part ends where the characters themselves rank highest, not after a fixed number,
    so behind an insertion the cuts soon fall in the same places as before.
    """
    ranks = None
    for match in PARAGRAPH.finditer(text):
        start = match.start()
        while match.end(1) - start > MOST_CHARS:
            ranks = _cut_ranks(text) if ranks is None else ranks
            end = start + LEAST_CHARS + int(ranks[start + LEAST_CHARS - 1 : start + MOST_CHARS].argmax())
            yield text[start:end]
            start = end
        yield text[start : match.end()]


def merkle_fingerprint(text: str | None) -> str:
    """The fingerprint of a text; null counts as empty."""
    root, sections, digests = sha256(), [], []

    def close_section() -> None:
        digest = sha256(b"".join(digests)).digest()
        root.update(digest)
        sections.append(f" {digest.hex()[:8]}:{''.join(d.hex()[:8] for d in digests)}")
        digests.clear()

    for paragraph in paragraphs(text or ""):
        digests.append(sha256(paragraph.encode()).digest())
        if digests[-1][0] % PARAGRAPHS_PER_SECTION == 0 or BLANK_LINE.search(paragraph):
            close_section()
    if digests:
        close_section()
    return root.hexdigest() + "".join(sections)


def _sections(fingerprint: str) -> list[tuple[str, list[str]]]:
    parts = (s.split(":") for s in fingerprint.split(" ")[1:])
    return [(digest, [paragraphs[i : i + 8] for i in range(0, len(paragraphs), 8)]) for digest, paragraphs in parts]


def likeness(a: str, b: str) -> float:
    """The share of paragraphs that two fingerprints have in common, 0 to 1; 1 if the texts are equal."""
    if a.split(" ", 1)[0] == b.split(" ", 1)[0]:
        return 1.0
    ours, theirs = (Counter(p for _, paragraphs in _sections(f) for p in paragraphs) for f in (a, b))
    total = ours.total() + theirs.total()
    # Texts that differ are never fully alike, even if only the order of paragraphs does.
    return min(2 * (ours & theirs).total() / total, 1 - 1 / (total + 1))


def edited_paragraphs(before: str, after: str) -> list[tuple[int, int]]:
    """Where the second text has something new: (section, paragraph) of each, counted from 0.

    Only sections whose digest the first text lacks are looked into.
    """
    if before.split(" ", 1)[0] == after.split(" ", 1)[0]:
        return []
    known = _sections(before)
    sections, paragraphs = {digest for digest, _ in known}, {p for _, own in known for p in own}
    return [
        (i, j) for i, (digest, own) in enumerate(_sections(after)) if digest not in sections for j, p in enumerate(own) if p not in paragraphs
    ]


def fingerprint_texts(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``rows`` with text columns replaced by their fingerprints; ``columns`` maps a text column to the new name."""
    kept = [c for c in rows.columns if c not in columns]
    fields = [(name, rows.schema[name].dataType.simpleString()) for name in kept]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*fields, *((new, "string") for new in columns.values())])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([merkle_fingerprint(t.as_py()) for t in batch.column(text)], pa.string()) for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *prints], [*kept, *columns.values()])

    return rows.select(*[f"`{c}`" for c in rows.columns]).mapInArrow(replace, schema)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""
    return fingerprint_texts(docs.select("doc_id", "text"), {"text": "fingerprint"})


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`likeness` of two columns; null if one of them is."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")
