"""Exact percentiles that scale with hot groups.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one task. Here each value's rank inside its group is computed from a global
range-partitioned order instead: the range exchange splits a large group over
many tasks, each task ranks its slice, and a small table of per-slice counts
turns local ranks into group ranks. Only the few rows at the wanted ranks are
then kept and interpolated. The slices are written once and read by both steps: their
bounds come from a sample, and computed twice they could differ.

Percentiles interpolate linearly between closest ranks: position p x (n - 1),
counted from 0 in the sorted values, the same definition as NumPy's default.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.sinks import write_snapshot


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], partitions: int | None = None
) -> DataFrame:
    """One row per group with one column per entry of ``probs`` (name -> p in [0, 1])."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    slices = vals.repartitionByRange(n_parts, *keys, "_v").withColumn("_pid", F.spark_partition_id())
    ordered = write_snapshot(spark, slices, scratch_path(spark, "value_slices"))
    ranked = ordered.withColumn("_lr", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy("_v")))

    slices = ordered.groupBy("_pid", *keys).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    wanted = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        wanted += [F.floor(pos).alias(f"{name}__lo"), F.ceil(pos).alias(f"{name}__hi"),
                   (pos - F.floor(pos)).alias(f"{name}__f")]
    slices = slices.select("_pid", *keys, "_off", *wanted)

    rank = F.col("_off") + F.col("_lr") - 1
    hit = None
    for name in probs:
        h = (rank == F.col(f"{name}__lo")) | (rank == F.col(f"{name}__hi"))
        hit = h if hit is None else hit | h
    picked = ranked.join(slices, ["_pid", *keys]).withColumn("_r", rank).where(hit)
    aggs = []
    for name in probs:
        lo = F.max(F.when(F.col("_r") == F.col(f"{name}__lo"), F.col("_v")))
        hi = F.max(F.when(F.col("_r") == F.col(f"{name}__hi"), F.col("_v")))
        aggs += [lo.alias(f"{name}__vlo"), hi.alias(f"{name}__vhi"), F.first(f"{name}__f").alias(f"{name}__f")]
    grouped = picked.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[lerp(F.col(f"{n}__vlo"), F.col(f"{n}__vhi"), F.col(f"{n}__f")).alias(n) for n in probs])


def lerp(lo, hi, t):
    """Linear interpolation as NumPy computes it: from the nearer end, so results do
    not depend on which end a half-way point is measured from."""
    d = hi - lo
    return F.when(t < 0.5, lo + d * t).otherwise(hi - d * (1 - t))
