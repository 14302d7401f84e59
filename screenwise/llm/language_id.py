"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  For each place of the codewords a binary
classifier tells from letter trigrams on which side a text's language stands; the
language whose codeword fits all answers best wins.  A classifier that is weak for
a language has little say about that language.

Training needs one pass over the labelled texts: Spark counts the trigrams of each
language, and all classifiers follow from these counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Trigrams are hashed into so many buckets; the counts have a row per language and bucket.
BUCKETS = 1 << 15
BLOCK_CHARS = 1 << 20
ENOUGH_TRIGRAMS = 12
AMBIGUOUS_BELOW = 0.75
#: Bytes of UTF-8 as numbers below 64: 0 for ASCII signs, which part words, else letters and what other scripts use.
_LETTERS = bytes(0 if b < 128 and not chr(b).isalpha() else (b | 32) - 96 if b < 128 else 27 + b % 37 for b in range(256))


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the trigrams around every letter, a block at a time."""
    for start in range(0, len(text), BLOCK_CHARS):
        block = f" {text[start : start + BLOCK_CHARS].lower()} ".encode().translate(_LETTERS)
        x = np.frombuffer(block, dtype=np.uint8).astype(np.uint32)
        key = (x[:-2] << 12 | x[1:-1] << 6 | x[2:])[x[1:-1] > 0]
        yield (key * np.uint32(2654435761)) >> np.uint32(17)


def _has_letters(text: str) -> bool:
    return any(map(str.isalpha, text))


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """Trigrams of the column ``text`` per ``lang``: ``lang``, ``bucket`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for buckets in _trigrams(text.as_py()):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], ["lang", "bucket", "n"])

    parts = labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bucket long, n long")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to five languages get every possible way to part them in two; more get ways
    drawn from ``seed``, of which the set with the largest smallest distance is taken.
    """
    if languages <= 5:
        columns = [(1, *signs) for signs in itertools.product((1, -1), repeat=max(0, languages - 1)) if -1 in signs]
        return np.array(columns, dtype=np.int8).reshape(len(columns), languages).T
    draw, length = np.random.default_rng(seed), max(15, int(10 * np.log2(languages)))
    tries = [draw.choice(np.array([1, -1], dtype=np.int8), (languages, length)) for _ in range(50)]
    apart = [(length - (t.astype(int) @ t.T)[~np.eye(languages, dtype=bool)]).min() for t in tries]
    return tries[int(np.argmax(apart))]


@dataclass
class LanguageModel:
    """``weights`` has a column per binary classifier, ``say`` how much each counts for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    say: np.ndarray

    @classmethod
    def of_counts(cls, rows: list[tuple[str, int, int]]) -> LanguageModel:
        """The model that follows from rows of (language, bucket, count)."""
        languages = sorted({lang for lang, _, _ in rows})
        counts = np.full((len(languages), BUCKETS), 0.5)
        for lang, bucket, n in rows:
            counts[languages.index(lang), bucket] += n
        shares = counts / counts.sum(axis=1, keepdims=True)
        codes = codewords(len(languages))
        sides = [[shares[codes[:, k] == side].mean(axis=0) for side in (1, -1)] for k in range(codes.shape[1])]
        weights = np.array([np.log(plus / minus) for plus, minus in sides]).T.reshape(BUCKETS, -1)
        # A classifier's mean answer on a language, as far as it is right, is its say there.
        say = np.maximum(shares @ weights * codes, 1e-6)
        return cls(languages, codes, weights.astype(np.float32), say / np.maximum(say.sum(axis=1, keepdims=True), 1e-12))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the runner-up fits almost as well."""
        if not text or not self.languages or not _has_letters(text):
            return UNDETERMINED, 0.0, False
        answer, n = np.zeros(self.codes.shape[1]), 0
        for buckets in _trigrams(text):
            answer += self.weights[buckets].sum(axis=0)
            n += len(buckets)
        # More trigrams than these say how much of a text is in a language, not that it is.
        answer *= min(1, ENOUGH_TRIGRAMS / n) if n else 0
        loss = (np.logaddexp(0, -self.codes * answer) * self.say).sum(axis=1)
        fit = np.exp(loss.min() - loss)
        score = 1 / fit.sum()
        return self.languages[int(loss.argmin())], float(score), bool(score < AMBIGUOUS_BELOW)


def train(labelled: DataFrame) -> LanguageModel:
    """Learns from all rows with ``text`` and ``lang``; the driver gets one number per language and bucket."""
    return LanguageModel.of_counts([tuple(r) for r in trigram_counts(labelled).collect()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every document.

    Texts that are null or have no letters, and all texts if the model knows no
    language, are ``und`` with score 0.  Equal texts get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few megabytes

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "ambiguous"])

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
