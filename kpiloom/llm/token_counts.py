"""Token counts of whole texts by byte-pair merging of many words at once in numpy arrays.

A text is cut at white space, and the count of each distinct chunk is remembered. New chunks
are split into pre-tokens, and the bytes of all new pre-tokens lie end to end in one array.
In every step each pre-token merges its pair of lowest rank, all of them at the same time,
until no pre-token has a pair with a rank. What is left of each is its number of tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.arrow import text_slices
from kpiloom.llm.encoding import BYTE_PARTS, read_vocabulary, vocabulary_file
from kpiloom.tables import load

# Unicode White_Space; a chunk is a run of it with the run of other characters that follows.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
_NONE = np.int32(2**31 - 1)
_LONG = 48  # longer chunks hardly repeat and are not remembered

_COUNTERS: dict[str, TokenCounter] = {}


class PairRanks:
    """Rank (the merged token's id) of a pair of token ids, for arrays of pairs."""

    def __init__(self, ids: dict[bytes, int]):
        # Any split of a token into two tokens merges into it: ranks are read off the result.
        pairs = {(ids[t[:i]] << 32) | ids[t[i:]]: r for t, r in ids.items() for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids}
        self.bits = np.uint64(64 - (4 * len(pairs)).bit_length())
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        # Open addressing: a slot's key, or the next slots', holds the pair; an empty slot ends the search.
        size = 1 << (64 - int(self.bits))
        self.keys, self.ranks = np.full(size, 2**64 - 1, np.uint64), np.full(size, _NONE, np.int32)
        slots, self.mask = self._slot(keys), size - 1
        while len(keys):
            free = self.keys[slots] == 2**64 - 1
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = free & first
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            keys, ranks, slots = keys[~put], ranks[~put], (slots[~put] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], _NONE)
        going = np.flatnonzero((found != keys) & (found != 2**64 - 1))
        while len(going):
            slots[going] = (slots[going] + 1) & self.mask
            found = self.keys[slots[going]]
            hit = found == keys[going]
            out[going[hit]] = self.ranks[slots[going[hit]]]
            going = going[~hit & (found != 2**64 - 1)]
        return out


class TokenCounter:
    """Counts tokens under a byte-level vocabulary, remembering up to ``limit`` chunks."""

    def __init__(self, path: str, limit: int = 500_000):
        ids, special = read_vocabulary(path)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.ranks, self.limit, self.known = PairRanks(ids), limit, {}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.split = regex.compile(BYTE_PARTS).findall

    def count(self, texts: list[str]) -> list[int]:
        chunks = [_CHUNKS(t) for t in texts]
        new = set(chain.from_iterable(chunks)).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = set(chain.from_iterable(chunks))
        new = list(new)
        self.known.update(zip(new, self._count_chunks(new)))
        out = [sum(map(self.known.__getitem__, c)) for c in chunks]
        for c in new:
            if len(c) > _LONG:
                del self.known[c]
        return out

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        extra = [0] * len(chunks)
        parts = []
        for i, c in enumerate(chunks):
            if self.special.search(c):  # each special string is one token and parts its text
                plain = self.special.split(c)
                extra[i] = len(plain) - 1
                parts.append([p for t in plain for p in self.split(t)])
            else:
                parts.append(self.split(c))
        where = {p: k for k, p in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        counts = self.merge([p.encode() for p in where]).tolist()
        return [e + sum([counts[where[p]] for p in own]) for e, own in zip(extra, parts)]

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        counts = size.copy()
        symbol = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        rank = np.full(len(symbol), _NONE, np.int32)  # of the pair that begins here
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks.of(symbol[inside], symbol[inside + 1])
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(rank, first)
            alive = lowest < _NONE
            if not alive.all():  # finished words leave the arrays
                counts[word[first[~alive]]] = length[~alive]
                keep = np.repeat(alive, length)
                symbol, word, rank = symbol[keep], word[keep], rank[keep]
                length, lowest = length[alive], lowest[alive]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, length))
            # Of overlapping pairs (as in "aaa") the leftmost merges: every other one of a run.
            run = np.append(True, np.diff(hit) > 1)
            start = np.flatnonzero(run)
            hit = hit[(np.arange(len(hit)) - np.repeat(start, np.diff(np.append(start, len(hit))))) % 2 == 0]
            symbol[hit] = rank[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # places after the second symbols have gone
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            stale = np.concatenate([at, at[at > 0] - 1])
            rank[stale] = _NONE
            stale = stale[stale + 1 < len(word)]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale] = self.ranks.of(symbol[stale], symbol[stale + 1])
        return counts


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs(doc_id, text, ...)``.

    Counts are those of the tokenizers library without added special tokens; special strings
    inside a text are one token each. NULL and empty texts have none. Rows are independent:
    repeated rows and NULL ids are counted like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or vocabulary_file("byte_bpe_50k.json")
        if path not in _COUNTERS:
            _COUNTERS[path] = TokenCounter(path)
        for part in text_slices(batches):
            text = part.column("text")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pc.binary_length(text).cast(pa.int64()), pa.array(_COUNTERS[path].count(text.to_pylist()), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    return count_tokens(load(spark, base, "documents")).withColumn("over_limit", F.col("n_tokens") > limit)
