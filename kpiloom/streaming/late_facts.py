"""Daily revenue per source from a fact stream with a lateness allowance.

A row is on time when it arrives (``loaded_at``) before the start of its date plus
``allowed_days + 1`` days, i.e. within ``allowed_days`` after its day ended. Late
rows are excluded from revenue, written to a side table and counted per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .kpi_refresh import write_versioned

KEY = ["source_id", "date"]


def on_time(allowed_days: int = 7) -> F.Column:
    deadline = F.date_add("date", allowed_days + 1).cast("timestamp_ntz")
    return F.col("loaded_at") < deadline


def daily_on_time(rows: DataFrame, allowed_days: int = 7) -> DataFrame:
    ok = on_time(allowed_days)
    return rows.groupBy(*KEY).agg(
        F.sum(F.when(ok, F.col("revenue"))).alias("revenue"),
        F.count_if(ok).alias("rows"),
        F.count_if(~ok).alias("late_rows"),
    )


def start(stream: DataFrame, checkpoint: str, result_path: str, late_path: str,
          allowed_days: int = 7) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the aggregation and the side output of late rows."""
    agg = (
        daily_on_time(stream, allowed_days).writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/daily")
        .foreachBatch(write_versioned(result_path)).trigger(availableNow=True).start()
    )
    late = (
        stream.where(~on_time(allowed_days)).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late")
        .option("path", late_path).trigger(availableNow=True).start()
    )
    return agg, late


def final(latest_rows: DataFrame) -> DataFrame:
    """Days with at least one on-time row."""
    return latest_rows.where(F.col("rows") > 0).select("source_id", "date", "revenue", "rows", "late_rows")
