"""Writes that keep stored tables as immutable snapshots.

Plain Parquet tables cannot be updated in place, so updates, deletes and upserts
write a new snapshot folder and never overwrite the one being read; appends add
files without rewriting the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def append(batch: DataFrame, path: str) -> None:
    """Add ``batch``'s rows to the table at ``path`` as new files."""
    batch.write.mode("append").parquet(path)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows with the assignments applied where ``condition`` is true (NULL counts as
    false), plus a ``matched`` flag."""
    matched = F.coalesce(condition, F.lit(False))
    out = df.withColumn("matched", matched)
    for name, value in assignments.items():
        out = out.withColumn(name, F.when(F.col("matched"), value).otherwise(F.col(name)))
    return out


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is not true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def upsert(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows plus stored rows whose key is not among them."""
    kept = stored.join(incoming.select(*key).distinct(), key, "left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))


def write_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new snapshot folder and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
