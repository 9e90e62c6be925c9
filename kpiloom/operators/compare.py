"""Period comparison: latest against previous bucket, and whole windows against each other."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import changes
from .evaluate import evaluate_metrics

# Rolling comparison ranges and their length in days.
ROLLING_RANGES = {"month": 30, "quarter": 90, "year": 365}


def range_days(name: str) -> int:
    """Length of a comparison range: month 30, quarter 90, anything else 365 days."""
    return ROLLING_RANGES.get(name, 365)


def latest_vs_previous(series: DataFrame, keys: Sequence[str], period: str = "period") -> DataFrame:
    """Per series, the latest row against the previous row that has data.

    A series with one row uses it as its own previous. Works on aggregated series,
    so the window partitions are small."""
    w = Window.partitionBy(*keys).orderBy(F.col(period).desc())
    top = series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    extra = [c for c in series.columns if c not in (*keys, period, "value")]
    agg = top.groupBy(*keys).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(period))).alias(period),
        F.max(F.when(F.col("_rn") == 1, F.col("value"))).alias("current_value"),
        F.max(F.when(F.col("_rn") == 2, F.col("value"))).alias("_prev"),
        *[F.first(F.when(F.col("_rn") == 1, F.col(c)), ignorenulls=True).alias(c) for c in extra],
    )
    return (
        agg.withColumn("previous_value", F.coalesce("_prev", "current_value"))
        .drop("_prev")
        .withColumn("change", F.col("current_value") - F.col("previous_value"))
        .withColumn("change_pct", changes.abs_base("current_value", "previous_value"))
        .withColumn("trend", changes.direction(F.col("change")))
    )


def rolling_windows(as_of: dt.date, ranges: Sequence[str]) -> list[tuple]:
    """Current and previous windows of each range ending at ``as_of``; both ends
    inclusive, so the boundary day belongs to both windows."""
    rows = []
    for r in ranges:
        n = range_days(r)
        rows.append((r, "current", as_of - dt.timedelta(days=n), as_of))
        rows.append((r, "previous", as_of - dt.timedelta(days=2 * n), as_of - dt.timedelta(days=n)))
    return rows


def window_values(
    facts: DataFrame,
    metrics: DataFrame,
    windows: list[tuple],
    by: Sequence[str] = (),
    date_col: str = "date",
) -> DataFrame:
    """Each metric per (time_range, window) and ``by`` group.

    Fact rows are range-joined to the small window table (broadcast; it has two
    rows per range), so one scan serves every range and a row on a shared
    boundary counts in both windows."""
    table = facts.sparkSession.createDataFrame(
        windows, "time_range string, window string, w_start date, w_end date"
    )
    lo, hi = min(w[2] for w in windows), max(w[3] for w in windows)
    rows = facts.where(F.col(date_col).between(lo, hi))
    tagged = rows.join(
        F.broadcast(table), (F.col(date_col) >= F.col("w_start")) & (F.col(date_col) <= F.col("w_end"))
    ).drop("w_start", "w_end")
    return evaluate_metrics(tagged, metrics, by=["time_range", "window", *by])


def pivot_windows(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn (window, value) rows into current_value and previous_value columns."""
    return values.groupBy(*keys).agg(
        F.max(F.when(F.col("window") == "current", F.col("value"))).alias("current_value"),
        F.max(F.when(F.col("window") == "previous", F.col("value"))).alias("previous_value"),
    )
