"""Spelling variants of a corpus vocabulary, found with bit sets over blocks of words.

For a block of words there is one bit set per (position, letter): the words with that letter
there. A word is looked up by going through its letters and keeping, of all words of the block
at once, the set that matches so far without an error and the set that matches with one. A
letter that may be replaced keeps positions aligned; one that may be missing shifts them by
one. Both sets of all words of a block are rows of a bit matrix, so that a step is a few numpy
operations for the whole block.

Two words that differ by one code point have the first or the second half of the shorter one in
common. Words are therefore grouped by their halves, and only groups are searched. Small groups
share a block; a group beyond a fixed size is split into blocks, each pair of which is a task's
work. Each word leaves a task with the number of words near it and the most frequent of them,
never with a list of all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.arrow import group_starts, text_slices, whole_groups
from kpiloom.llm.links import block_of, block_pairs, stored

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10  # a form occurs so many times as often as its variant
GROUP_BLOCK = 30_000  # words of one group from which it is split
INDEX = 2_000  # words of small groups that share a block
MATRIX = 4 << 20  # bytes of a bit matrix

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: runs of letters of all texts with A-Z lower-cased, long and frequent enough."""
    find = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for part in text_slices(batches):
            seen.update(find("\n".join(part.column("text").to_pylist()).translate(LOWER)))
            if len(seen) > 500_000:
                yield counted()
                seen.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _groups(words: DataFrame, least_letters: int) -> DataFrame:
    """Every word under the halves that it can share with a near word.

    ``size`` is the length of the shorter word of the pairs that a group is searched for; a word
    is also listed one letter shorter than it is, for words that lack one of its letters.
    ``late`` is 1 for second halves. ``cell`` and ``own`` are 0 but in groups that are split.
    """
    sizes = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda s: s >= least_letters)
    sized = words.select("word", "n", F.explode(sizes).alias("size")).withColumn("cut", F.floor(F.col("size") / 2).cast("int"))
    halves = F.array(F.expr("left(word, cut)"), F.expr("right(word, size - cut)"))
    listed = sized.select("word", "n", "size", F.posexplode(halves).alias("late", "half")).select(
        "word", "n", F.col("size").cast("long").alias("size"), F.col("late").cast("long").alias("late"), F.xxhash64("size", "late", "half").alias("list"))
    large = listed.groupBy("list").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("many")).where("many > 1")
    dealt = listed.join(large, "list", "left").withColumn("blocks", F.coalesce("many", F.lit(1).cast("long")))
    own, cells = block_of("word", F.col("blocks")), block_pairs("word", F.col("blocks"))
    return dealt.select("word", "n", "size", "late", "list", "blocks", own.alias("own"), F.explode(cells).alias("cell"))


def near_pairs(words: list[str], size: int, late: bool) -> tuple[np.ndarray, np.ndarray]:
    """(a, b): places of words b that differ from word a by one code point.

    Words have ``size`` or one more code points; pairs of two longer ones are not looked for.
    Of the pairs, those with equal first halves are given, or with ``late`` all others.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), size + 1), np.uint32)
    letters[np.arange(size + 1) < length[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    used, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    width = -(-len(words) // 64)

    def bits(sets: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(sets), width * 64), bool)
        padded[:, : len(words)] = sets
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    longer = bits((length > size)[None])
    short = np.flatnonzero(length == size)
    rows = max(1, MATRIX // (8 * width))
    a, b = [], []
    for some in (short[i : i + rows] for i in range(0, len(short), rows)):
        exact = np.full((len(some), width), ~np.uint64(0))  # no error so far
        replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)  # one error so far
        half, here = exact, bits(codes[:, 0] == np.arange(len(used))[:, None])
        for i in range(size):
            after = bits(codes[:, i + 1] == np.arange(len(used))[:, None])
            same = here[codes[some, i]]
            inserted = (inserted | exact) & after[codes[some, i]]
            replaced = replaced & same | exact & ~same
            exact = exact & same
            if i + 1 == size // 2:
                half = exact
            here = after
        found = replaced & ~longer | (inserted | exact) & longer
        found &= ~half if late else half
        row, word = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        one, other = some[row[hit]], word[hit] * 64 + bit
        real = other < len(words)
        one, other = one[real], other[real]
        back = length[other] > size  # longer words are not looked up themselves
        a += [one, other[back]]
        b += [other, one[back]]
    return np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each block the number of words near it and the most frequent one."""
    keys = ["size", "late", "list", "cell"]
    for table in whole_groups(batches, keys):
        starts = group_starts(table, keys)
        several = np.diff([*starts, table.num_rows]) > 1
        kind = table.column("size").to_numpy()[starts] * 2 + table.column("late").to_numpy()[starts]
        # A block is made of the groups of one kind that start within the same INDEX rows.
        block = np.cumsum(np.append(0, (np.diff(starts // INDEX) != 0) | (np.diff(kind) != 0)))
        owner = np.repeat(np.where(several, block, -1), np.diff([*starts, table.num_rows]))
        table = table.filter(pa.array(owner >= 0))
        owner = owner[owner >= 0]
        cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        for first, stop in zip(cuts[:-1], cuts[1:]):
            part = table.slice(first, stop - first)
            words, n = part.column("word").to_pylist(), part.column("n").to_numpy()
            a, b = near_pairs(words, part.column("size")[0].as_py(), bool(part.column("late")[0].as_py()))
            cell, own, blocks = (part.column(c).to_numpy() for c in ("cell", "own", "blocks"))
            # Words of one block of a split group are compared in that block's own cell only.
            apart = (own[a] != own[b]) | (cell[a] // blocks[a] == cell[a] % blocks[a])
            wanted = apart & (cell[a] == cell[b])
            a, b = a[wanted], b[wanted]
            if not len(a):
                continue
            place = np.empty(len(words), np.int64)
            order = np.lexsort((np.array(words), -n))
            place[order] = np.arange(len(words))
            by_word = np.lexsort((place[b], a))
            a, b = a[by_word], b[by_word]
            new = np.flatnonzero(np.diff(a, prepend=-1))
            columns = [pa.array([words[i] for i in a[new]]), pa.array(np.diff([*new, len(a)])), pa.array(n[b[new]]), pa.array([words[i] for i in b[new]])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "most", "near"])


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms ends; each round doubles the steps taken."""
    now = stored(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(spark, now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def variants(spark: SparkSession, words: DataFrame, ratio: int = RATIO, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every row of ``words(word, n)``.

    Words are distinct and have at least ``least_letters`` code points. Near words differ by one
    inserted, deleted or replaced code point. A word's form is its most frequent near word, the
    first in code-point order among equals, if that occurs at least ``ratio`` times as often;
    otherwise form and form_n are NULL. The root is found by following forms to the last one.
    """
    words = stored(spark, words.select("word", "n"), "vocabulary")
    keys = ["size", "late", "list", "cell"]
    found = _groups(words, least_letters).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _near_words, "word string, n_near long, most long, near string")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("most")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    known = stored(spark, words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(spark, known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spelling variants in the texts of ``docs(text, ...)``; NULL and empty texts have no words."""
    return variants(spark, vocabulary(docs))
