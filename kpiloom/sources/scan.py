"""Resolving registered sources to the rows that feed them, and database reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import FEED_OF_KIND


def resolve_sources(sources: DataFrame, feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per source: its kind, the table that feeds it and that table's row count for it.

    ``feeds`` maps a table name to (rows, id column). Counts are one grouped
    aggregate per feed table; unknown kinds get feed NULL, known false, n_rows NULL."""
    counts = None
    for name, (rows, id_col) in feeds.items():
        c = rows.groupBy(F.col(id_col).alias("source_id")).agg(F.count("*").alias("_n")).withColumn("feed", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    kind = F.lower(F.trim("source_type"))
    feed = F.create_map(*[x for k, v in FEED_OF_KIND.items() for x in (F.lit(k), F.lit(v))])[kind]
    resolved = sources.select("source_id", kind.alias("kind"), feed.alias("feed"))
    return resolved.join(counts, ["source_id", "feed"], "left").select(
        "source_id", "kind", "feed", F.col("feed").isNotNull().alias("known"),
        F.when(F.col("feed").isNotNull(), F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_rows"),
    )


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range queries split on a
    date or key column; filters and projections applied later are pushed into the
    queries by Spark's JDBC source."""
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )
