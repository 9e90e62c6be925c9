"""Near-duplicate documents: bottom-k sketches find candidates, full shingle sets confirm them.

A document's shingles are the distinct runs of ``n`` consecutive words (A-Z lower-cased).
One hash function orders all shingles; a document's sketch is its ``K`` smallest hashes.

1. Documents with equal shingle sets are one from here on.
2. Inverted lists of retained hashes bring candidates together. Two similar documents share
   most of their sketches, so it is enough to list a document under its rarest hashes: a
   passage that half the corpus quotes makes a list only for documents that are little else.
3. Within a list, the K smallest hashes of two sketches' union estimate their similarity;
   what may be similar falls into one family.
4. Within a family, links are confirmed on the full shingle sets.

Both comparisons run as searches that compare each document only with those not yet
connected, and hand on at most one link per document, never all pairs of a group. Lists and
families beyond a fixed size are split into blocks, and each pair of blocks is a group.

With K = 32 a pair of exactly 0.8 similarity escapes step 2 or 3 less than once in 100,000.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.arrow import group_starts, list_array, lists, text_slices, whole_groups
from kpiloom.llm.links import block_pairs, components, stored
from kpiloom.llm.words import mix, runs, words_of
from kpiloom.tables import load

K = 32
LEAST_SHARED = 0.375  # of the smaller sketch, for any similar pair
MAYBE = 0.45  # estimated similarity from which a pair is looked at in full
LIST_BLOCK = 4_000  # documents
FAMILY_BLOCK = 1_500_000  # shingles

SETS = "doc_id long, shingles array<long>"
SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    words = words_of(texts, lower=True)
    hashes, out = mix(runs(words.hash, n)), []
    for first, stop in zip(words.bounds[:-1], words.bounds[1:]):
        if stop - first >= n or stop == first:
            out.append(np.unique(hashes[first : max(first, stop - n + 1)]))
        else:
            out.append(mix(runs(words.hash[first:stop], int(stop - first))))
    return out


def _joined(sets: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    return list_array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64), bounds)


def sketch(docs: DataFrame, n: int) -> DataFrame:
    """Per document its number of shingles, two checksums of the set, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"), n)
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (mix, lambda s: mix(s + np.uint64(1)))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), _joined([s[:K] for s in sets])],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, SKETCHES)


def connected(values: np.ndarray, bounds: np.ndarray, similar: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component (its first row) of each row of one group.

    Row i holds the set values[bounds[i]:bounds[i+1]]. Each row is compared once with the rows
    that nothing has reached yet; ``similar(row, others, shared)`` says which ones it reaches.
    """
    n = len(bounds) - 1
    root, left = np.arange(n), np.arange(n)
    codes = np.unique(values, return_inverse=True)[1]
    mark = np.zeros(len(values) + 1, bool)
    sizes = np.diff(bounds)
    open_codes, open_first = codes, bounds[:-1]
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        start = waiting[0]
        open_codes, open_first = open_codes[sizes[start] :], open_first[1:] - sizes[start]
        while waiting and len(left):
            row = waiting.pop()
            own = codes[bounds[row] : bounds[row + 1]]
            mark[own] = True
            shared = np.add.reduceat(mark[open_codes], open_first, dtype=np.int64)
            mark[own] = False
            hit = similar(row, left, shared)
            if hit.any():
                root[left[hit]] = start
                waiting.extend(left[hit])
                stay = ~hit
                open_codes = open_codes[np.repeat(stay, sizes[left])]
                left = left[stay]
                open_first = np.cumsum(sizes[left]) - sizes[left]
    return root


def _links(batches: Iterator[pa.RecordBatch], column: str, rule: Callable) -> Iterator[pa.RecordBatch]:
    """Links within each (list, cell) of rows sorted by both."""
    for table in whole_groups(batches, ["list", "cell"]):
        starts = [*group_starts(table, ["list", "cell"]), table.num_rows]
        ids = table.column("doc_id").to_numpy()
        values, bounds = lists(table.column(column))
        a, b = [], []
        for first, stop in zip(starts[:-1], starts[1:]):
            if stop - first > 1:
                own, part = bounds[first : stop + 1] - bounds[first], values[bounds[first] : bounds[stop]]
                root = connected(part, own, rule(part, own))
                moved = np.flatnonzero(root != np.arange(len(root)))
                a.append(ids[first + moved])
                b.append(ids[first + root[moved]])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _maybe_similar(values: np.ndarray, bounds: np.ndarray) -> Callable:
    """Union-sketch estimate: the share of common hashes among the smallest K of both sketches."""
    sizes = np.diff(bounds)
    top = np.uint64(2**64 - 1)
    table = np.full((len(sizes), K), top)
    table[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(bounds[:-1], sizes)] = values.view(np.uint64)

    def similar(row: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
        hit = shared >= LEAST_SHARED * np.minimum(sizes[row], sizes[others])
        near = np.flatnonzero(hit)
        both = np.sort(np.concatenate([np.broadcast_to(table[row], (len(near), K)), table[others[near]]], axis=1), axis=1)
        again = np.zeros(both.shape, bool)
        again[:, 1:] = both[:, 1:] == both[:, :-1]
        real = both != top
        place = np.cumsum(~again & real, axis=1)
        within = real & (place <= K)
        hit[near] = (again & within).sum(1) >= MAYBE * (~again & within).sum(1)
        return hit

    return similar


def _similar(percent: int) -> Callable:
    def rule(values: np.ndarray, bounds: np.ndarray) -> Callable:
        sizes = np.diff(bounds)
        return lambda row, others, shared: 100 * shared >= percent * (sizes[row] + sizes[others] - shared)

    return rule


def _families(spark: SparkSession, sketches: DataFrame) -> DataFrame:
    """Documents that may be similar to others, by family."""
    hashes = sketches.select("doc_id", F.explode("sketch").alias("list"))
    common = hashes.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    repeated = hashes.join(common, "list").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "list"))).alias("common"))
    size = F.size("sketch")
    chosen = size - F.greatest(F.lit(1), F.ceil(size * LEAST_SHARED)).cast("int") + 1 - (size - F.size("common"))
    listed = (
        sketches.join(repeated, "doc_id")
        .where(chosen > 0)
        .select("doc_id", "sketch", F.explode(F.slice("common", F.lit(1), chosen)).alias("at"))
        .select("doc_id", "sketch", "at.list", F.explode(block_pairs("doc_id", F.ceil(F.col("at.n") / LIST_BLOCK))).alias("cell"))
    )
    links = listed.repartition("list", "cell").sortWithinPartitions("list", "cell", "doc_id").mapInArrow(
        lambda batches: _links(batches, "sketch", _maybe_similar), "a long, b long")
    members = components(spark, links)
    return members.unionByName(members.select(F.col("component_id").alias("id"), "component_id").distinct())


def similar_groups(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Returns, per non-NULL doc_id in ``docs(doc_id, text, ...)``, n_shingles and component_id,
    the smallest doc_id it reaches over links. Texts that are NULL or hold no word have no
    shingles and link with nothing. Rows that repeat a doc_id count as one document with the
    links of all of them, and the largest n_shingles. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = stored(spark, sketch(docs, n), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    found = sketches.where("n_shingles > 0")
    first = found.groupBy(*same).agg(F.min("doc_id").alias("b"), F.count("*").alias("copies"))
    copies = found.join(first.where("copies > 1"), same).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    copies = stored(spark, copies, "copies")
    distinct = found.join(copies.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_anti")
    families = stored(spark, _families(spark, distinct), "families")
    sized = families.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    blocks = sized.groupBy("component_id").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"))
    places = families.join(blocks, "component_id").select(F.col("id").alias("doc_id"), F.col("component_id").alias("list"), "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("list"), part.column("blocks"), _joined(shingle_sets(part.column("text"), n))],
                ["doc_id", "list", "blocks", "shingles"])

    whole = docs.join(places, "doc_id").select("doc_id", "list", "blocks", "text").mapInArrow(
        sets, "doc_id long, list long, blocks long, shingles array<long>")
    cells = whole.select("doc_id", "list", "shingles", F.explode(block_pairs("doc_id", F.col("blocks"))).alias("cell"))
    links = cells.repartition("list", "cell").sortWithinPartitions("list", "cell", "doc_id").mapInArrow(
        lambda batches: _links(batches, "shingles", _similar(percent)), "a long, b long")
    groups = components(spark, links.unionByName(copies))
    return (
        sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of similar rows of ``docs``, the one with the smallest doc_id.

    Every row is a document of its own, also where rows repeat a doc_id or have none; the latter
    stay only if no row of their group has one. Rows are told apart by a hash of id and text, so
    that no copy of the texts has to be written; of rows equal in both, one stays.
    """
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text", F.lit("row")))
    groups = similar_groups(spark, rows.select(F.col("_key").alias("doc_id"), "text"), n, percent)
    members = groups.select(F.col("doc_id").alias("_key"), "component_id").join(rows.select("_key", "doc_id"), "_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._key")
    same = Window.partitionBy("_key").orderBy("_key")
    return rows.join(kept, "_key", "left_semi").withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: runs of four words, similarity 0.8 or more."""
    groups = similar_groups(spark, load(spark, base, "documents"), n=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
