"""Byte-level BPE encoding and decoding with a given tokenizer file.

Words are encoded by speculation.  Taking the longest matching token again and again
proposes an encoding; it is right exactly when merging would keep every two adjacent
tokens apart, which one vectorised check decides for all proposals at once.  Only
words that fail it go through the merges one by one.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are cut into words: English contractions, then runs of letters, digits, other signs and white space.
#: Letters are those of the Unicode version that ``regex`` knows; other libraries may not know its newest ones yet.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
WORD_END = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")
BLOCK_CHARS = 1 << 18
#: Words that are looked up together.
BLOCK_WORDS = 1 << 16
LONG_WORD = 200
#: Words whose encoding a task remembers; when there are more, it starts anew.
REMEMBERED_WORDS = 250_000


def _short_range_word() -> re.Pattern[str]:
    """:data:`WORD` for texts whose characters fit in 16 bits, as a pattern that runs twice as fast.

    The characters are listed because ``re`` knows other letters, and takes some control characters for white space.
    """
    signs = "".join(map(chr, range(1 << 16)))
    letters, digits, space = (re.escape("".join(regex.findall(rf"\p{{{kind}}}", signs))) for kind in ("L", "N", "White_Space"))
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def _byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in the file: printable ones for themselves, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        letters = _byte_letters()
        vocab = {token: i for token, i in data["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_ids = {content: i.to_bytes(4, "little") for content, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        size = max([*vocab.values(), *special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for content, i in special.items():
            self.tokens[i] = content.encode()
        self.byte_ids = [vocab[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]

        # When, and from which two, each token is merged; single bytes exist from the start (-1).
        self.rank, self.left, self.right = (np.full(size, -1, dtype=np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], int] = {}  # rank * size + merged token
        for rank, (a, b) in enumerate(merges):
            merged = vocab[a + b]
            self.merges[vocab[a], vocab[b]] = rank * size + merged
            if self.rank[merged] < 0:
                self.rank[merged], self.left[merged], self.right[merged] = rank, vocab[a], vocab[b]
        pairs = np.array([a * size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_rank = pairs[order], np.array([m // size for m in self.merges.values()], dtype=np.int64)[order]

        # A token that the merges never make out of its own bytes can't be proposed.
        merged = np.flatnonzero(self.rank >= 0)
        made = np.ones(size, dtype=bool)
        made[merged] = self.stay_apart(self.left[merged], self.right[merged], self.rank[merged])
        for i in merged[np.argsort(self.rank[merged])]:
            made[i] &= made[self.left[i]] and made[self.right[i]]
        self.ids = {self.tokens[i]: i for i in vocab.values() if made[i] and self.tokens[i]}
        self.reach: dict[bytes, int] = {}  # the longest token that begins with these three bytes
        for token in self.ids:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.word = _short_range_word()
        self.known = dict(self.special_ids)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = np.iinfo(np.int64).max) -> np.ndarray:
        """For each two adjacent tokens, whether no merge before rank ``until`` crosses the border between them.

        The merges that made the two are undone from the last to the first.  At each point
        in time, the tokens then left and right of the border must not have merged: not
        before the merge that really came next, nor at its rank if they stand further left.
        """
        a, b = a.copy(), b.copy()
        until = np.broadcast_to(until, a.shape).copy()
        apart, open_ = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * len(self.tokens) + y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            crossed = (self.pairs[at] == key) & (self.pair_rank[at] < until[open_])
            apart[open_[crossed]] = False
            undo_left = self.rank[x] > self.rank[y]
            until[open_] = np.where(undo_left, self.rank[x], self.rank[y] + 1)
            going = ~crossed & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            a[open_], b[open_] = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
            open_ = open_[going]
        return apart

    def propose(self, word: bytes) -> list[int]:
        """The longest token that the word begins with, then the same for its rest."""
        ids, start = [], 0
        while start < len(word):
            end = start + self.reach.get(word[start : start + 3], 2)
            while (token := self.ids.get(word[start:end])) is None:
                end -= 1
            ids.append(token)
            start += len(self.tokens[token])
        return ids

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: always the merge of lowest rank, the leftmost first."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        get, never, size = self.merges.get, len(self.merges) * len(self.tokens), len(self.tokens)
        found = list(map(get, itertools.pairwise(ids), itertools.repeat(never)))
        while found and (best := min(found)) < never:
            i = found.index(best)
            ids[i : i + 2] = [best % size]
            del found[i]
            if i < len(found):
                found[i] = get((ids[i], ids[i + 1]), never)
            if i:
                found[i - 1] = get((ids[i - 1], ids[i]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of possible merges, whose time grows little faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def look_at(i: int) -> None:
            if i >= 0 and after[i] < len(ids) and (found := self.merges.get((ids[i], ids[after[i]]))) is not None:
                heapq.heappush(waiting, (found, i, ids[i], ids[after[i]]))

        for i in range(len(ids)):
            look_at(i)
        while waiting:
            merge, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = merge % len(self.tokens), -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            look_at(i)
            look_at(before[i])
        return [i for i in ids if i >= 0]

    def learn(self, words: list[str]) -> None:
        """Encodes words that aren't known yet and remembers them as little-endian 32-bit ids."""
        texts = [w.encode() for w in words]
        proposals = [self.propose(t) for t in texts]
        counts = np.array([len(p) for p in proposals])
        ids = np.fromiter((i for p in proposals for i in p), dtype=np.int64, count=counts.sum())
        word_of = np.repeat(np.arange(len(words)), counts)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        wrong = np.zeros(len(words), dtype=bool)
        wrong[word_of[inside[~self.stay_apart(ids[inside], ids[inside + 1])]]] = True
        for word, text, proposal, failed in zip(words, texts, proposals, wrong, strict=True):
            self.known[word] = np.array(self.merge(text) if failed else proposal, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        encoded: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        words_waiting = 0

        def finish() -> None:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = dict(self.special_ids)
            if new := {w for _, words in waiting for w in words if w not in self.known}:
                self.learn(list(new))
            for i, words in waiting:
                encoded[i].append(b"".join(map(self.known.__getitem__, words)))
            waiting.clear()

        for i, text in enumerate(texts):
            for words in self._blocks(text):
                waiting.append((i, words))
                words_waiting += len(words)
                if words_waiting > BLOCK_WORDS:
                    finish()
                    words_waiting = 0
        finish()
        return [b"".join(parts) for parts in encoded]

    def _blocks(self, text: str) -> Iterator[list[str]]:
        """The words and special tokens of a text, a block at a time."""
        for part in self.specials.split(text) if self.specials and any(s in text for s in self.special_ids) else [text]:
            if part in self.special_ids:
                yield [part]
                continue
            start, word = 0, WORD if BEYOND_16_BITS.search(part) else self.word
            while start < len(part):  # a word never goes on from a sign to white space, so blocks may end there
                cut = WORD_END.search(part, start + BLOCK_CHARS) if start + BLOCK_CHARS < len(part) else None
                end = cut.start() if cut else len(part)
                yield word.findall(part, start, end)
                start = end

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` returns them; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=1)
def _loaded(definition: str) -> ByteBpe:
    """The tokenizer of a Python worker, which serves many tasks."""
    return ByteBpe(definition)


def read_definition(path: str) -> str:
    """The content of a tokenizer file that the driver can read; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` of every document.

    ``definition`` is the content of a ``tokenizers`` file with a byte-level BPE model.
    Special tokens are recognised where a text spells them and never added.  A null text
    counts as empty and has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a file of a few megabytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(shared.value)
        for batch in batches:
            ids = tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), counts], ["doc_id", "ids", "n_tokens"])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(encode, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds the decoded ``text`` to the result of :func:`encode_documents`; null ids have a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(shared.value)
        for batch in batches:
            texts = [None if ids is None else tokenizer.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "n_tokens", "text"])

    narrow = encoded.select("doc_id", "ids", "n_tokens")
    return narrow.mapInArrow(decode, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, ids binary, n_tokens long, text string")
