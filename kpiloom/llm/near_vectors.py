"""Near-duplicate vectors by the order of their nearest reference points.

A sample of vectors, none of them close to another, serves as pivots. Each vector is described by its ``NEAREST`` nearest
pivots, and is listed under each of them. Vectors pointing almost the same way see the same
pivots near them: a pair is retrieved if it meets in a pivot's list and the two descriptions
share at least ``SHARED`` pivots, and then its cosine decides, in double precision. Were the
pivots as dense as the vectors, members of a large group would each see other pivots of it.

Equal vectors are one from the start and count with their number. A pair that meets in several
lists counts in that of its first shared pivot. Tasks hand on numbers of links and one link per
vector that keeps groups connected, never all pairs. Lists beyond a fixed size are split into
blocks, and every pair of blocks is compared.

The pivots are the only part fitted on a sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.arrow import group_starts, lists, whole_groups
from kpiloom.llm.links import block_of, block_pairs, components, stored
from kpiloom.tables import load

NEAREST = 12
SHARED = 2
PIVOTS = (64, 2048)  # at least and at most; between them twice the root of the number of vectors
SPARE = 4  # vectors drawn for each pivot wanted, as those close to another are passed over
BLOCK = 1_000  # vectors of a list compared at once with as many others

DESCRIBED = "vec_id long, label long, size long, n long, unit array<double>, near array<int>"


def usable(vector: str) -> Column:
    """Whether a vector column has components, all of them finite numbers."""
    x = F.col(vector)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce((F.size(x) > 0) & F.forall(x, finite), F.lit(False))


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors as rows, shorter ones filled up with zeros."""
    values, bounds = lists(column)
    size = np.diff(bounds)
    out = np.zeros((len(size), width))
    out[np.repeat(np.arange(len(size)), size), np.arange(len(values)) - np.repeat(bounds[:-1], size)] = values
    scale = np.abs(out).max(1, keepdims=True, initial=0)
    out /= np.where(scale > 0, scale, 1)
    return out / np.maximum(np.sqrt((out * out).sum(1, keepdims=True)), 1e-300)


def _apart(units: np.ndarray, most: int, least: float) -> np.ndarray:
    """The first ``most`` unit vectors that keep their distance from those before them.

    That is twice the angle of a link, or one such angle where all vectors lie so close together
    that too few would be left to tell them apart.
    """
    for cosine in (2 * least**2 - 1, least):
        kept, n = np.empty((most, units.shape[1])), 0
        for unit in units:
            if n < most and (kept[:n] @ unit < cosine).all():
                kept[n] = unit
                n += 1
        if n >= PIVOTS[0]:
            break
    return kept[:n]


def _describe(distinct: DataFrame, pivots: np.ndarray) -> DataFrame:
    width = pivots.shape[1]
    count = min(NEAREST, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                unit = _units(part.column("v"), width)
                near = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :count].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("vec_id", "label", "size", "n")), pa.array(list(unit), pa.list_(pa.float64())), pa.array(list(near), pa.list_(pa.int32()))],
                    ["vec_id", "label", "size", "n", "unit", "near"])

    return distinct.mapInArrow(run, DESCRIBED)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least row that each of n rows reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(batches: Iterator[pa.RecordBatch], least: float, width: int) -> Iterator[pa.RecordBatch]:
    """Per vector and list: the number of its links counted here, and a vector it reaches."""
    keys = ["label", "size", "pivot", "cell"]
    for table in whole_groups(batches, keys, rows=4_000):
        starts = [*group_starts(table, keys), table.num_rows]
        units = lists(table.column("unit"))[0].reshape(-1, width)
        near = lists(table.column("near"))[0].reshape(table.num_rows, -1)
        ids, n, block, pivot = (table.column(c).to_numpy() for c in ("vec_id", "n", "block", "pivot"))
        for first, stop in zip(starts[:-1], starts[1:]):
            if stop - first < 2:
                continue
            rows = slice(first, stop)
            used, column = np.unique(near[rows], return_inverse=True)
            marks = np.zeros((stop - first, len(used)), np.float32)
            np.put_along_axis(marks, column.reshape(stop - first, -1), 1, axis=1)
            earlier = marks[:, used < pivot[first]]
            pairs = (marks @ marks.T >= min(SHARED, near.shape[1])) & (earlier @ earlier.T == 0)
            if block[rows].min() != block[rows].max():  # pairs within a block meet in its own cell
                pairs &= block[rows][:, None] != block[rows]
            a, b = np.nonzero(np.triu(pairs, 1))
            if len(a):
                cosine = np.concatenate([np.einsum("ij,ij->i", units[first + a[i : i + 50_000]], units[first + b[i : i + 50_000]]) for i in range(0, len(a), 50_000)])
                a, b = a[cosine >= least], b[cosine >= least]
            if len(a):
                links = np.bincount(a, n[first + b], stop - first) + np.bincount(b, n[first + a], stop - first)
                root, some = _roots(stop - first, a, b), np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + some]), pa.array(links[some].astype(np.int64)), pa.array(ids[first + root[some]])], ["vec_id", "links", "reached"])


def similar_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of every row of ``vectors(vec_id, embedding, label, ...)``.

    Vectors are linked if their labels are equal and their cosine is ``least`` or more.
    component_id is the smallest vec_id reached over links. Vectors that are NULL, empty, all
    zero or hold a NULL or non-finite component link with nothing, and neither do vectors
    without label or vec_id, or of different lengths. Rows that repeat a vec_id are vectors of
    their own, linked with each other if equal.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    able = usable("v") & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    key = [F.xxhash64("v").alias("key_a"), F.xxhash64(F.lit("v"), "v").alias("key_b")]
    same = ["label", "key_a", "key_b"]
    good = rows.where(able).select("*", *key)
    distinct = stored(spark, good.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.any_value("v").alias("v")).withColumn("size", F.size("v").cast("long")), "distinct")
    count, width = distinct.agg(F.count("*"), F.max("size")).first()
    wanted = min(PIVOTS[1], max(PIVOTS[0], 2 * int(count**0.5)))
    # The smallest hashes, of which twice as many as wanted lie below this bound.
    place, bound = F.xxhash64("key_a", F.lit("pivot")), int(min(1.0, 2 * SPARE * wanted / max(count, 1)) * (2**64 - 1)) - 2**63
    sample = distinct.where(place <= min(bound, 2**63 - 1)).orderBy(place, "vec_id").select("v").limit(SPARE * wanted).toArrow()
    found = "vec_id long, links long, reached long"
    if count:
        pivots = _apart(_units(sample.column("v").combine_chunks(), width), wanted, least)
        described = stored(spark, _describe(distinct.select("vec_id", "label", "size", "n", "v"), pivots), "described")
        listed = described.withColumn("pivot", F.explode("near")).withColumn("pivot", F.col("pivot").cast("long"))
        group = ["label", "size", "pivot"]
        blocks = listed.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
        cells = listed.join(blocks, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).select(
            *group, "vec_id", "n", "unit", "near", block_of("vec_id", F.col("blocks")).alias("block"), F.explode(block_pairs("vec_id", F.col("blocks"))).alias("cell"))
        links = stored(spark, cells.repartition(*group, "cell").sortWithinPartitions(*group, "cell", "vec_id").mapInArrow(
            lambda batches: _compare(batches, least, width), found), "links")
    else:
        links = spark.createDataFrame([], found)
    groups = components(spark, links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    numbers = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = distinct.select(*same, "n", F.col("vec_id").alias("first")).join(numbers.withColumnRenamed("vec_id", "first"), "first", "left").join(
        groups.withColumnRenamed("id", "first"), "first", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    inside = good.select("vec_id", *same).join(known, same).select("vec_id", "n_links", "component_id")
    return inside.unionByName(rows.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels and a cosine of 0.93 or more."""
    groups = similar_vectors(spark, load(spark, base, "embeddings"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
