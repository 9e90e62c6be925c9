"""Stored facts replayed as a stream, in the order in which they arrived.

A new result table is first filled from history by the same stream job that later keeps it
current: the stored rows are put into the landing folder part by part, and the job reads them
as it reads new files. Its checkpoint lets it stop after any part and go on from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import scratch_path
from ..tables import load
from . import kpi_refresh, late_facts

PARTS = 6
FILES_PER_BATCH = 1_000


def parts_by_arrival(spark: SparkSession, rows: DataFrame, parts: int = PARTS) -> Iterator[DataFrame]:
    """``rows`` in equal spans of ``loaded_at``, earliest first; rows without it come first.

    All parts are written in one pass, each to a folder of its own."""
    instant = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    first, last = rows.agg(F.min(instant), F.max(instant)).first()
    span = (last - first + 1) if first is not None else 1
    part = F.floor((instant - F.lit(first or 0)) * parts / F.lit(span)).cast("int")
    path = scratch_path(spark, "arrivals")
    rows.withColumn("part", F.coalesce(part, F.lit(0))).write.partitionBy("part").parquet(path)
    stored = spark.read.schema(rows.withColumn("part", F.lit(0)).schema).parquet(path)
    return (stored.where(F.col("part") == i).drop("part") for i in range(parts))


def replay(spark: SparkSession, rows: DataFrame, start: Callable[[DataFrame], list[StreamingQuery]], stops: int = 1) -> None:
    """Run the stream job that ``start`` begins over all of ``rows``. The job stops ``stops``
    times on the way and goes on from its checkpoint."""
    landing = scratch_path(spark, "landing")
    restart = {round(PARTS * (i + 1) / (stops + 1)) for i in range(stops + 1)}
    for n, part in enumerate(parts_by_arrival(spark, rows), start=1):
        part.write.mode("append").parquet(landing)
        if n in restart:
            stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing)
            for query in start(stream):
                query.awaitTermination()


def monthly_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Monthly KPIs per source, built up by the refresh stream over all stored facts."""
    checkpoint, result = scratch_path(spark, "kpi_checkpoint"), scratch_path(spark, "kpi_result")
    replay(spark, load(spark, base, "daily_facts"), lambda stream: [kpi_refresh.start(stream, checkpoint, result)])
    return kpi_refresh.latest(spark, result)


def daily_revenue_on_time(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per source of the facts that came within a week, and how many came later."""
    checkpoint, result, late = (scratch_path(spark, f"late_{name}") for name in ("checkpoint", "result", "rows"))
    replay(spark, load(spark, base, "daily_facts"), lambda stream: list(late_facts.start(stream, checkpoint, result, late)))
    return late_facts.final(kpi_refresh.latest(spark, result, key=late_facts.KEY))
