"""Connected components of a link table, found by Spark joins.

Each round links every node's larger neighbours to its smallest one, then its smaller
neighbours likewise, until only stars around the smallest node of each component are left.
The number of rounds grows with the logarithm of the largest component. No component is
ever gathered in one task, and every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.session import scratch_path


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps start there."""
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def block_pairs(id_: str, blocks: Column) -> Column:
    """Numbers of the pairs of blocks that a row takes part in, for groups too large for a task.

    Rows are dealt over ``blocks`` blocks by id; pair x * blocks + y (x <= y) holds two of them,
    or one. Any two rows of the group meet in some pair. With one block, that is pair 0.
    """
    own = block_of(id_, blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda x: F.least(x, own) * blocks + F.greatest(x, own))


def block_of(id_: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(id_, F.lit("block")), blocks)


def _toward_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours (a > b on every row is not required) linked to the least one."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every node in ``links(a, b)`` that is not its component's
    smallest; component_id is that smallest node. Links may repeat or point either way."""
    oriented = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(spark, oriented.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = _toward_least(large)
        small = near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            near.select("a", F.col("least").alias("b")))
        now = stored(spark, small.distinct(), "links")
