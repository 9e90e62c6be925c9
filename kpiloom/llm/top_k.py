"""Exact top-k inner products by block-at-a-time pruning.

Vectors are renumbered so that alike ones are neighbours, and cut into blocks of consecutive
numbers. A block keeps the largest and smallest value of every component (its terms): summed
over a query's components they bound any score in the block. Each query visits the blocks in
order of their bounds, scores the vectors of a block through its forward index, a plain matrix,
and stops when the next bound lies below its k-th best score.

Chunks of vectors meet chunks of queries in separate tasks. Each query brings its best k from
every chunk; the best of those are its result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.links import stored
from kpiloom.llm.near_vectors import usable
from kpiloom.tables import load

BLOCK = 64  # vectors
CHUNK = 4_096  # vectors in a task
QUERIES = 2_048  # queries in a task

FOUND = "query_id long, vec_id long, score long"


def _arranged(vectors: np.ndarray) -> np.ndarray:
    """An order that puts vectors nearest to the same one of a few of them together."""
    some = vectors[:: max(1, len(vectors) // int(len(vectors) ** 0.5 + 1))]
    score = vectors @ some.T - (some * some).sum(1) / 2
    return np.lexsort([-score.max(1), score.argmax(1)])


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[list[np.ndarray], int]:
    """Per query the rows of its k best vectors but itself, ties to smaller ids; and the number
    of scores computed."""
    order = _arranged(vectors)
    cuts = np.arange(0, len(order), BLOCK)
    index = vectors[order]
    most, least = np.maximum.reduceat(index, cuts), np.minimum.reduceat(index, cuts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    out, scored = [], 0
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for b in visits[q]:
            if len(rows) == k and bounds[q, b] < scores[-1]:
                break
            block = slice(cuts[b], cuts[b] + BLOCK)
            new = index[block] @ query
            scored += len(new)
            near = new >= scores[-1] if len(rows) == k else np.ones(len(new), bool)
            near &= ids[order[block]] != own
            if near.any():
                rows, scores = np.append(rows, order[block][near]), np.append(scores, new[near])
                best = np.lexsort([ids[rows], -scores])[:k]
                rows, scores = rows[best], scores[best]
        out.append(rows)
    return out, scored


def top_inner_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries(vec_id, v)`` its k highest
    inner products with rows of ``vectors(vec_id, v)`` under another vec_id.

    ``v`` holds integers as doubles; sums are exact below 2**53. Ties go to the smaller vec_id.
    Queries with fewer than k partners get them all. Vectors of different lengths have no inner
    product, and rows without vec_id take no part. Equal rows are one.
    """
    vectors = stored(spark, vectors.select("vec_id", "v").where("vec_id is not null").distinct(), "vectors")
    queries = stored(spark, queries.select("vec_id", "v").where("vec_id is not null").distinct(), "queries")
    chunks, asked = (max(1, -(-df.count() // size)) for df, size in ((vectors, CHUNK), (queries, QUERIES)))
    part = lambda n, word: F.pmod(F.xxhash64("vec_id", F.lit(word)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cell = ["chunk", "asked", "size"]
    left = vectors.select("vec_id", "v", F.size("v").alias("size"), part(chunks, "chunk").alias("chunk"), every(asked).alias("asked"))
    right = queries.select("vec_id", "v", F.size("v").alias("size"), part(asked, "query").alias("asked"), every(chunks).alias("chunk"))

    def best(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, asking = rows["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        matrix, queries = np.stack(rows["v"].to_numpy()), np.stack(wanted["v"].to_numpy())
        found, _ = search(ids, matrix, asking, queries, k)
        at, by = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
        return pd.DataFrame({"query_id": asking[by], "vec_id": ids[at], "score": np.einsum("ij,ij->i", matrix[at], queries[by]).astype("int64")})

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(best, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings, by integer inner product, of every hundredth embedding."""
    rows = load(spark, base, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    whole = rows.where(usable("v")).select("vec_id", F.transform("v", lambda x: F.floor(x * 1024).cast("double")).alias("v"))
    return top_inner_products(spark, whole, whole.where("vec_id % 100 = 0"))
