"""Language of texts from unigram piece probabilities, summed over all segmentations.

A fixed public vocabulary supplies pieces of words. Each language gives every piece a
probability. A word has many segmentations into pieces; its probability in a language is the
sum over all of them, which a forward pass over its letters computes. A text is as likely as
its words together, and the languages' shares of that likelihood are the prediction.

Piece probabilities are learned by expectation maximisation from a documented, bounded sample
of labelled rows: each pass weighs all segmentations of a word by the current probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.llm.arrow import text_slices
from kpiloom.llm.encoding import vocabulary_file
from kpiloom.llm.links import stored
from kpiloom.llm.words import mix, runs
from kpiloom.tables import load

TRAINING_ROWS = 400  # labelled texts per language, chosen by a hash of their ids
PASSES = 2
SHORT = 24  # letters; chances of longer words can be too small for a number and are kept as logarithms
STRETCH = 20_000  # letters of one word that are looked at together
UNKNOWN = 1e-7  # probability of a letter that the vocabulary lacks, and least of any piece
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]+").findall
_START = "▁"  # marks a word's beginning in the vocabulary


class Model(NamedTuple):
    languages: list[str]
    pieces: dict[str, int]
    chances: np.ndarray  # a row per piece and one for unknown letters, a column per language


def vocabulary_pieces(path: str) -> dict[str, int]:
    """Lower-cased pieces of letters, with or without the mark of a word's beginning."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return {t: i for i, t in enumerate(dict.fromkeys(t for t in texts if t == _START or t.removeprefix(_START).isalpha()))}


def words_in(text: str) -> list[str]:
    """Marked, lower-cased runs of letters; digits such as ² and ① are none."""
    out = []
    for run in _LETTERS(text.lower()):
        if run.isalpha():
            out.append(_START + run)
        else:
            out += [_START + part for part in "".join(c if c.isalpha() else " " for c in run).split()]
    return out


def has_letters(text: str) -> Column:
    """Whether a text column has words as ``words_in`` finds them; false for NULL."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


class _PieceIndex:
    """Vocabulary pieces by length and hash, to find those of many words at once."""

    def __init__(self, pieces: dict[str, int]):
        self.unknown = len(pieces)
        self.by_length = {}
        for n in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == n]
            hashes = runs(_characters("".join(own)), n)[::n]
            order = np.argsort(hashes)
            self.by_length[n] = hashes[order], np.array([pieces[p] for p in own])[order]


def _characters(text: str) -> np.ndarray:
    return mix(np.frombuffer(text.encode("utf-32-le"), "<u4"))


class _Lattice:
    """All vocabulary pieces inside each word, ordered by the place where they end, then by word."""

    def __init__(self, words: list[str], index: _PieceIndex):
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        characters = _characters("".join(words))
        word = np.repeat(np.arange(len(words)), self.length)
        place = np.arange(len(word)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        room = self.length[word] - place
        arcs = []
        for n in {1: None} | index.by_length:
            at = np.flatnonzero(room >= n)
            hashes, pieces = index.by_length.get(n, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            wanted = runs(characters, n)[at]
            slot = np.searchsorted(hashes, wanted)
            hit = np.append(hashes, np.uint64(0))[slot] == wanted
            piece = np.where(hit, np.append(pieces, 0)[slot], index.unknown)
            keep = hit | (n == 1)  # a letter that is no piece is still a way on
            arcs.append(np.stack([place[at[keep]] + n, place[at[keep]], word[at[keep]], piece[keep]]))
        arcs = np.concatenate(arcs, axis=1)
        self.end, self.start, self.word, self.piece = arcs[:, np.argsort(arcs[0] * len(words) + arcs[2])]

    def forward(self, logs: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Log chance of each word's first n characters, for every n and language.

        ``before`` has those of the first characters, where they are known already.
        """
        reach = np.full((int(self.length.max(initial=0)) + 1, len(self.length), logs.shape[1]), -np.inf)
        known = np.zeros((1, *reach.shape[1:])) if before is None else before
        reach[: len(known)] = known
        return self._filled(reach, len(known), logs, np.add, np.logaddexp)

    def chances(self, chances: np.ndarray) -> np.ndarray:
        """Chance of each word, none of which is long."""
        reach = np.zeros((int(self.length.max(initial=0)) + 1, len(self.length), chances.shape[1]))
        reach[0] = 1
        return self._filled(reach, 1, chances, np.multiply, np.add)[self.length, np.arange(len(self.length))]

    def _filled(self, reach: np.ndarray, start: int, pieces: np.ndarray, both: np.ufunc, either: np.ufunc) -> np.ndarray:
        cuts = np.searchsorted(self.end, np.arange(len(reach) + 1))
        for j in range(start, len(reach)):
            arcs = slice(cuts[j], cuts[j + 1])
            word = self.word[arcs]
            if len(word):
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                reach[j, word[first]] = either.reduceat(both(reach[self.start[arcs], word], pieces[self.piece[arcs]]), first, axis=0)
        return reach

    def backward(self, logs: np.ndarray) -> np.ndarray:
        """Log chance of each word's characters from n on."""
        rest = np.full((int(self.length.max(initial=0)) + 1, len(self.length), logs.shape[1]), -np.inf)
        rest[self.length, np.arange(len(self.length))] = 0
        order = np.lexsort((self.word, self.start))
        cuts = np.searchsorted(self.start[order], np.arange(len(rest) + 1))
        for i in range(len(rest) - 2, -1, -1):
            arcs = order[cuts[i] : cuts[i + 1]]
            word = self.word[arcs]
            if len(word):
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                rest[i, word[first]] = np.logaddexp.reduceat(rest[self.end[arcs], word] + logs[self.piece[arcs]], first, axis=0)
        return rest


def _batches(words: list[str], letters: int = 100_000) -> Iterator[list[str]]:
    """Words of similar lengths together, so that arrays per word and letter stay small."""
    held: list[str] = []
    for word in sorted(words, key=len):
        if held and len(word) * (len(held) + 1) > letters:
            yield held
            held = []
        held.append(word)
    if held:
        yield held


def log_chances(words: list[str], index: _PieceIndex, chances: np.ndarray) -> dict[str, np.ndarray]:
    """Log probability of each word in every language, summed over all segmentations."""
    out, logs, longest = {}, np.log(chances), max(index.by_length, default=1)
    short = [w for w in words if len(w) <= SHORT]
    for at in range(0, len(short), 5_000):
        part = short[at : at + 5_000]
        out |= zip(part, np.log(_Lattice(part, index).chances(chances)))
    for part in _batches([w for w in words if SHORT < len(w) <= STRETCH]):
        lattice = _Lattice(part, index)
        out |= zip(part, lattice.forward(logs)[lattice.length, np.arange(len(part))])
    for word in (w for w in words if len(w) > STRETCH):
        # Only as many places as the longest piece has letters can still be the start of a piece.
        reach, start = np.zeros((1, 1, logs.shape[1])), 0
        for stop in range(STRETCH, len(word) + STRETCH, STRETCH):
            reach = _Lattice([word[start:stop]], index).forward(logs, reach)[-longest:]
            start = min(stop, len(word)) + 1 - len(reach)
        out[word] = reach[-1, 0]
    return out


def _expected_counts(words: DataFrame, model: Model) -> DataFrame:
    """How often each language uses each piece, over all segmentations of its words."""
    column = {name: i for i, name in enumerate(model.languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, index, logs = np.zeros_like(model.chances), _PieceIndex(model.pieces), np.log(model.chances)
        for batch in batches:
            words, used = batch.column("word").to_pylist(), zip(batch.column("lang").to_pylist(), batch.column("n").to_pylist())
            uses: dict[str, list[tuple[str, int]]] = {}
            for word, use in zip(words, used):
                uses.setdefault(word, []).append(use)
            for part in _batches(list(uses)):
                lattice = _Lattice(part, index)
                before, after = lattice.forward(logs), lattice.backward(logs)
                times = np.zeros((len(part), len(column)))
                for i, word in enumerate(part):
                    for lang, n in uses[word]:
                        times[i, column[lang]] += n
                share = before[lattice.start, lattice.word] + logs[lattice.piece] + after[lattice.end, lattice.word] - after[0, lattice.word]
                np.add.at(total, lattice.piece, times[lattice.word] * np.exp(share))
        piece, lang = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(piece), pa.array(total[piece, lang])], ["lang", "piece", "n"])

    return words.mapInArrow(run, "lang long, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def train(spark: SparkSession, labelled: DataFrame, pieces_file: str | None = None, rows: int = TRAINING_ROWS) -> Model:
    """Piece probabilities of each value of ``lang`` in ``labelled(doc_id, text, lang)``.

    At most about ``rows`` texts per language are used; only counts per language and piece,
    bounded by the vocabulary, come to the driver.
    """
    pieces = vocabulary_pieces(pieces_file or vocabulary_file("piece_bpe_32k.model"))
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = stored(spark, labelled.groupBy("lang").agg(F.count("*").alias("rows")), "languages")  # a small file, which Spark sends to the texts
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(sizes, "lang").where(place * F.col("rows") < rows).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            seen = Counter((lang, w) for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()) for w in words_in(text))
            lang, word = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(seen.values(), pa.int64())], ["lang", "word", "n"])

    words = stored(spark, sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    model = Model(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    for _ in range(PASSES if languages else 0):
        counts = np.full_like(model.chances, 0.01)
        for r in _expected_counts(words, model).toLocalIterator():
            counts[r.piece, r.lang] += r.n
        model = model._replace(chances=np.maximum(counts / counts.sum(0), UNKNOWN))
    return model


class _Scorer:
    """Log probabilities of chunks of text, remembering up to ``limit`` of them."""

    def __init__(self, model: Model, limit: int = 400_000):
        self.model, self.limit = model, limit
        self.index = _PieceIndex(model.pieces)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages) + 1), np.float32)

    def score(self, texts: list[str]) -> np.ndarray:
        """Per text its log probability in each language and, last, its number of words."""
        chunks = [t.split() for t in texts]
        new = set(chain.from_iterable(chunks)).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.clear()
            new = set(chain.from_iterable(chunks))
        self._learn(list(new))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), np.int64)
        ends = np.cumsum([len(c) for c in chunks])
        out = np.zeros((len(texts), self.scores.shape[1]))
        full = np.flatnonzero([len(c) for c in chunks])
        if len(full):
            out[full] = np.add.reduceat(self.scores[at], np.append(0, ends[:-1])[full], axis=0, dtype=np.float64)
        return out

    def _learn(self, chunks: list[str]) -> None:
        words = [words_in(c) for c in chunks]
        found = log_chances(list(dict.fromkeys(chain.from_iterable(words))), self.index, self.model.chances)
        distinct = {w: i for i, w in enumerate(found)}
        logs = np.array([*found.values()]).reshape(len(found), len(self.model.languages))
        base = len(self.known)
        while base + len(chunks) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        owner = np.repeat(np.arange(len(chunks)), [len(w) for w in words])
        rows = np.zeros((len(chunks), self.scores.shape[1]))
        np.add.at(rows[:, :-1], owner, logs[[distinct[w] for own in words for w in own]])
        rows[:, -1] = np.bincount(owner, minlength=len(chunks))
        self.scores[base : base + len(chunks)] = rows
        self.known.update(zip(chunks, range(base, base + len(chunks))))


_SCORERS: dict[int, _Scorer] = {}


def predict(spark: SparkSession, docs: DataFrame, model: Model, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``lang_pred`` and ``score``, the language's
    share of the likelihood. Columns that had these two names before are replaced.

    Only ``text`` is looked at. Texts that are NULL or hold no letter are ``und`` with score 0,
    and so is every text if no language was learned. Equal shares go to the first language in
    alphabetical order. Rows are independent: repeated rows and NULL ids stay as they are.
    """
    shared = spark.sparkContext.broadcast(model)
    key = zlib.crc32(model.chances.tobytes())
    kept = [c for c in columns or docs.columns if c not in ("lang_pred", "score")]
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[key] = _Scorer(shared.value)
        for part in text_slices(batches):
            scores = _SCORERS[key].score(part.column("text").to_pylist())
            logs, some = scores[:, :-1], (scores[:, -1] > 0) & (len(names) > 1)
            best, share = np.full(len(scores), len(names) - 1), np.zeros(len(scores))
            if some.any():
                best[some] = logs[some].argmax(1)
                share[some] = 1 / np.exp(logs[some] - logs[some].max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(names[best], pa.string()), pa.array(share)], [*kept, "lang_pred", "score"])

    schema = StructType([docs.schema[c] for c in kept]).add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a fifth of them takes no part in training."""
    docs = load(spark, base, "documents")
    model = train(spark, docs.where(~held_out()))
    return predict(spark, docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
