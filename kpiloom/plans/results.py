"""Cleaning and merging of metric results fetched from remote sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import normalize_metric_name
from ..functions.values import iso_date_prefix, number_or_zero, plain_number
from ..operators.series import with_missing_months
from ..rules import SYNONYMS, first_match
from ..tables import load


def normalize_results(results: DataFrame) -> DataFrame:
    """Canonical metric names, numeric values (0 when missing or unreadable) and
    ISO periods as dates; one row per input row."""
    return results.select(
        "source_id", "segment", normalize_metric_name("metric_name").alias("metric"),
        iso_date_prefix("period").alias("period"), number_or_zero("value").alias("value"), "fetched_at",
    )


def normalize_metric_table(spark: SparkSession, base: str) -> DataFrame:
    """Fetched metric results with canonical names, numeric values and dated periods."""
    return normalize_results(load(spark, base, "metric_results"))


def latest_results(results: DataFrame) -> DataFrame:
    """Newest fetch per source, segment, metric and period (ties to the greatest value)."""
    return (
        normalize_results(results)
        .where(F.col("period").isNotNull())
        .groupBy("source_id", "segment", "metric", "period")
        .agg(F.max(F.struct("fetched_at", "value")).alias("_last"), F.count("*").alias("n_fetches"))
        .select("source_id", "segment", "metric", "period", "_last.value", "_last.fetched_at", "n_fetches")
    )


def latest_metric_results(spark: SparkSession, base: str) -> DataFrame:
    """Only the newest fetch of every remote metric value."""
    return latest_results(load(spark, base, "metric_results"))


def monthly_results(results: DataFrame) -> DataFrame:
    """One value per source, segment, metric and month, from each series' first month to its
    last. The newest fetch counts (ties: a readable value, then the greatest). Months that
    are missing or whose newest value cannot be read are NULL, never 0."""
    series = ["source_id", "segment", "metric"]
    newest = (
        results.select(
            "source_id", "segment", normalize_metric_name("metric_name").alias("metric"),
            F.trunc(iso_date_prefix("period"), "month").alias("month"), plain_number("value").alias("value"), "fetched_at",
        )
        .where(F.col("month").isNotNull())
        .groupBy(*series, "month")
        .agg(F.max(F.struct("fetched_at", "value")).alias("_last"), F.count("*").alias("n_fetches"))
    )
    seen = ~F.col("added")
    return with_missing_months(newest, series, "month").select(
        *series, "month", F.when(seen, F.col("_last.value")).alias("value"),
        F.when(seen, F.col("n_fetches")).otherwise(0).cast("bigint").alias("n_fetches"),
    )


def metric_results_series(spark: SparkSession, base: str) -> DataFrame:
    """Monthly series of every remote metric with its gaps shown, for merges and forecasts."""
    return monthly_results(load(spark, base, "metric_results"))


RATE_WORDS_SYNONYMS = ("average", "rate", "ratio", "satisfaction", "score")


def merge_sources_synonyms(
    spark: SparkSession, base: str, current: dt.date = dt.date(2024, 12, 1), previous: dt.date = dt.date(2024, 11, 1)
) -> DataFrame:
    """Remote results merged per organisation under canonical names: synonyms are
    added, rate-like names averaged over the distinct contributing sources."""
    latest = latest_results(load(spark, base, "metric_results")).where(F.col("segment").isNull())
    orgs = load(spark, base, "data_sources").select("source_id", "organization_id")
    rows = (
        latest.where(F.col("period").isin(current, previous))
        .join(orgs, "source_id")
        .withColumn("canonical", first_match(F.col("metric"), SYNONYMS, default=F.col("metric")))
    )
    rate_like = F.lit(False)
    for w in RATE_WORDS_SYNONYMS:
        rate_like = rate_like | F.col("canonical").contains(w)
    agg = rows.groupBy("organization_id", "canonical").agg(
        F.sum(F.when(F.col("period") == current, F.col("value")).otherwise(0.0)).alias("_cur"),
        F.sum(F.when(F.col("period") == previous, F.col("value")).otherwise(0.0)).alias("_prev"),
        F.count_distinct("source_id").alias("n_sources"),
    )
    div = F.when(rate_like, F.col("n_sources")).otherwise(F.lit(1))
    return agg.select(
        "organization_id", F.col("canonical").alias("metric"),
        (F.col("_cur") / div).alias("current_value"), (F.col("_prev") / div).alias("previous_value"), "n_sources",
    )


# Reference SQL (DuckDB dialect) for cleaning fetched metric results.
CLEAN_RESULTS_SQL = r"""
SELECT source_id, segment,
  trim(regexp_replace(lower(metric_name), '[\s.\-_]+', '_', 'g'), '_') AS metric,
  TRY_CAST(CASE WHEN regexp_full_match(substr(period, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(period, 1, 10) END AS DATE) AS period,
  CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(value) AS DOUBLE)
       ELSE 0.0 END AS value,
  fetched_at
FROM metric_results
"""

NEWEST_RESULTS_SQL = f"""
WITH c AS ({CLEAN_RESULTS_SQL})
SELECT source_id, segment, metric, period, arg_max(value, (fetched_at, value)) AS value, max(fetched_at) AS fetched_at,
  count(*) AS n_fetches
FROM c WHERE period IS NOT NULL GROUP BY 1, 2, 3, 4
"""
