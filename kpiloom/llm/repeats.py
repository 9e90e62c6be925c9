"""Long passages that repeat across documents, removed from all but the first document.

A window is ``WINDOW`` consecutive words. Windows are the edges of a de Bruijn graph: each
joins the run of words before its last word to the run after its first. Writing down every
edge of a corpus would take several times its own size, so edges are handled as paths:

1. Each window is anchored at the smallest hash among its runs of ``SEED`` words.
   Neighbouring windows share their anchor, and equal windows have equal anchors, wherever
   they stand. A stretch of windows with one anchor is one path.
2. Anchors found in one document only cannot repeat; a join leaves them out.
3. Where all paths at an anchor are equal, nothing branches off: the stretch is compacted to
   one path, and its first document is known from an aggregate.
4. Where they differ, the texts concerned are read again and their windows at these anchors
   are compared one by one.

The repeated windows' places in their documents then say which words go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.llm.arrow import list_array, lists, text_slices
from kpiloom.llm.links import stored
from kpiloom.llm.words import mix, runs, text_bytes, words_of
from kpiloom.tables import load

WINDOW = 50
SEED = 8
BUSY = 20_000  # paths at one anchor from which each window is a group of its own

PATHS = "anchor long, doc_id long, path long, start long, size long"
WINDOWS = "anchor long, doc_id long, start long, codes array<long>"
SPANS = "doc_id long, start long, stop long"


class _Stretches(NamedTuple):
    """Stretches of windows with one anchor: text row, anchor, first word, and window codes."""

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def _least_of(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of each n consecutive values."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = n - width
    return np.minimum(values[: len(values) - rest], values[rest:])


def _stretches(texts: pa.Array, window: int) -> _Stretches | None:
    words, seed = words_of(texts), min(SEED, window)
    if len(words.row) < window:
        return None
    at = np.flatnonzero(words.row[: len(words.row) - window + 1] == words.row[window - 1 :])
    if not len(at):
        return None
    codes = mix(runs(words.hash, window))[at]
    anchor = _least_of(mix(runs(words.hash, seed)), window - seed + 1)[at]
    row = words.row[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return _Stretches(row[first], anchor[first], at[first] - words.bounds[row[first]], codes, np.append(first, len(at)))


def paths(docs: DataFrame, window: int) -> DataFrame:
    """One row per stretch: its anchor, document, place, and a hash of all its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            if (s := _stretches(part.column("text"), window)) is None:
                continue
            size = np.diff(s.bounds)
            place = np.arange(len(s.codes)) - np.repeat(s.bounds[:-1], size)
            path = np.add.reduceat(mix(s.codes + place.astype(np.uint64)), s.bounds[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(s.anchor.view(np.int64)), part.column("doc_id").take(pa.array(s.row)), pa.array(path.view(np.int64)), pa.array(s.start), pa.array(size)],
                ["anchor", "doc_id", "path", "start", "size"])

    return docs.select("doc_id", "text").mapInArrow(run, PATHS)


def _windows_at(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows of each text at its listed anchors. At busy anchors every window is dealt out
    by its own code, so that no task has to hold all windows of such an anchor."""
    for part in text_slices(batches):
        if (s := _stretches(part.column("text"), window)) is None:
            continue
        size = np.diff(s.bounds)
        wanted = []
        for column in ("quiet", "busy"):
            anchors, bounds = lists(part.column(column))
            owner = np.repeat(np.arange(part.num_rows), np.diff(bounds)).astype(np.uint64)
            wanted.append(np.isin(mix(s.anchor ^ mix(s.row + 1)), mix(anchors.view(np.uint64) ^ mix(owner + np.uint64(1)))))
        quiet, busy = wanted
        ids = part.column("doc_id").to_numpy()
        each = np.repeat(busy, size)
        single = s.codes[each]
        start = (np.repeat(s.start - s.bounds[:-1], size) + np.arange(len(s.codes)))[each]
        for anchor, row, begin, codes, sizes in (
            (s.anchor[quiet], s.row[quiet], s.start[quiet], s.codes[np.repeat(quiet, size)], size[quiet]),
            (single, np.repeat(s.row, size)[each], start, single, np.ones(len(single), np.int64)),
        ):
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(ids[row]), pa.array(begin), list_array(codes.view(np.int64), np.append(0, np.cumsum(sizes)))],
                ["anchor", "doc_id", "start", "codes"])


def _compare_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans covered by windows that a smaller doc_id holds too; input sorted by anchor, doc_id.

    Of the last anchor of a batch, each distinct window is kept with its first document, as the
    next batch may go on with that anchor.
    """
    last, seen, owners = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        if anchors[0] != last:
            seen, owners = seen[:0], owners[:0]
        codes, bounds = lists(batch.column("codes"))
        size = np.diff(bounds)
        row = np.repeat(np.arange(len(size)), size)
        doc = np.concatenate([owners, batch.column("doc_id").to_numpy()[row]])
        key = np.concatenate([seen, codes.view(np.uint64)])
        order = np.argsort(key, kind="stable")
        new = np.append(True, key[order][1:] != key[order][:-1])
        first = np.empty(len(key), np.int64)
        first[order] = np.repeat(doc[order][new], np.diff([*np.flatnonzero(new), len(key)]))
        repeated = np.zeros(len(codes) + 2, bool)
        repeated[1:-1] = (doc > first)[len(seen) :]
        inner = np.zeros(len(codes) + 2, bool)  # windows that go on from the one before
        inner[1:-1] = True
        inner[1 + bounds[:-1]] = False
        begins = np.flatnonzero(repeated[1:-1] & ~(repeated[:-2] & inner[1:-1]))
        ends = np.flatnonzero(repeated[1:-1] & ~(repeated[2:] & inner[2:]))
        start = batch.column("start").to_numpy()[row] + np.arange(len(codes)) - bounds[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[len(seen) :][begins]), pa.array(start[begins]), pa.array(start[ends] + window)], ["doc_id", "start", "stop"])
        going_on = order[new]
        going_on = going_on[(going_on < len(seen)) & (anchors[0] == anchors[-1]) | (going_on >= len(seen)) & (np.append(np.full(len(seen), anchors[0]), anchors[row])[going_on] == anchors[-1])]
        last, seen, owners = anchors[-1], key[going_on], doc[going_on]


def repeated_spans(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, start, stop)``: word positions covered by windows that also start in a
    document with a smaller doc_id. Spans of one document may touch or overlap."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    anchors = (
        paths(docs, window).groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("path").alias("one"), F.max("path").alias("other"), F.count("*").alias("n"))
        .where("first < last")
        .select("anchor", "first", (F.col("one") != F.col("other")).alias("branches"), (F.col("n") > BUSY).alias("busy"))
    )
    found = stored(spark, paths(docs, window).drop("path").join(anchors, "anchor"), "paths")
    compact = found.where("not branches and doc_id > first").select(
        "doc_id", "start", (F.col("start") + F.col("size") + window - 1).alias("stop"))
    branching = found.where("branches").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("busy"), F.col("anchor"))).alias("quiet"), F.collect_set(F.when(F.col("busy"), F.col("anchor"))).alias("busy"))
    windows = docs.join(branching, "doc_id").mapInArrow(lambda batches: _windows_at(batches, window), WINDOWS)
    compared = windows.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        lambda batches: _compare_windows(batches, window), SPANS)
    return compact.unionByName(compared)


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW, respace: bool = False) -> DataFrame:
    """``docs(doc_id, text, ...)`` without repeated passages, with ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``window`` words that also starts in a document with
    a smaller doc_id; windows are judged on the input, so a passage stays in exactly the first
    document that holds it. The words kept are joined by one space; a text that loses none
    stays as it is unless ``respace`` is set. NULL and empty texts have no words and come back
    empty. A row without doc_id keeps all its words and removes none elsewhere. Rows that repeat
    a doc_id lose the words that any of them loses. Other columns pass through; ones already
    named n_words or n_removed are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    spans = repeated_spans(spark, docs, window).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops"))
    whole = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").select(
        *kept, *(F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in ("_starts", "_stops")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            (starts, bounds), (stops, _) = lists(part.column("_starts")), lists(part.column("_stops"))
            counts, removed, texts = [], [], []
            for i, text in enumerate(text_bytes(part.column("text"))):
                words = text.split()
                counts.append(len(words))
                if bounds[i] < bounds[i + 1]:
                    keep = np.ones(len(words), bool)
                    for a, b in zip(starts[bounds[i] : bounds[i + 1]], stops[bounds[i] : bounds[i + 1]]):
                        keep[a:b] = False
                    words = list(compress(words, keep))
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words) if respace or removed[-1] else text)
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_arrays(
                [*(new.get(c, part.column(c)) for c in kept), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*kept, "n_words", "n_removed"])

    return whole.mapInArrow(cut, StructType([docs.schema[c] for c in kept]).add("n_words", "long").add("n_removed", "long"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the words kept."""
    kept = without_repeats(spark, load(spark, base, "documents").select("doc_id", "text"), respace=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
