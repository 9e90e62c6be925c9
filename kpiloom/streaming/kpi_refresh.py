"""Monthly KPIs per source, kept current while fact files arrive.

The stream aggregates every arriving row into per-(source, month) state held in
the checkpoint. Each micro-batch writes its updated groups to the result table
under its own batch folder (overwritten on replay, so a restart after a failure
writes the same files); readers take the latest version of every key. Stopping
and restarting from the checkpoint neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

KEY = ["source_id", "month"]


def monthly_kpis(rows: DataFrame) -> DataFrame:
    """Per source and month: revenue, units, visits, rows and mean satisfaction."""
    return rows.groupBy("source_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("website_visits").cast("bigint").alias("visits"), F.count("*").alias("rows"),
        F.avg("customer_satisfaction").alias("satisfaction"),
    )


def write_versioned(result_path: str):
    """foreachBatch sink: the batch's updated rows go to ``batch_id=<id>``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    return sink


def start(stream: DataFrame, checkpoint: str, result_path: str, aggregate=monthly_kpis,
          available_now: bool = True) -> StreamingQuery:
    """Start the refresh over a streaming DataFrame of fact rows."""
    writer = (
        aggregate(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_versioned(result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest(spark: SparkSession, result_path: str, key=KEY) -> DataFrame:
    """The current result table: the newest version of every key."""
    log = spark.read.parquet(result_path)
    cols = [c for c in log.columns if c not in (*key, "batch_id")]
    return (
        log.groupBy(*key)
        .agg(F.max(F.struct("batch_id", *cols)).alias("_v"))
        .select(*key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    )
