"""Trend reports over each source's daily revenue series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import series as S
from ..tables import load

KEYS = ["source_id"]


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per source and date, the sum of non-NULL revenue (dates with none absent)."""
    return S.daily_sum(load(spark, base, "daily_facts"), KEYS)


def period_change(spark: SparkSession, base: str) -> DataFrame:
    """Change between consecutive points under the four percentage conventions."""
    return S.period_changes(daily_revenue(spark, base), KEYS)


def moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Forward-looking 3- and 7-point moving averages."""
    return S.moving_averages(daily_revenue(spark, base), KEYS).select("source_id", "date", "value", "ma3", "ma7")


def point_trend(spark: SparkSession, base: str) -> DataFrame:
    """Direction of each point against the previous one."""
    return S.point_trends(daily_revenue(spark, base), KEYS).select("source_id", "date", "value", "trend")


def overall_trend(spark: SparkSession, base: str) -> DataFrame:
    """Last value against first value per source."""
    return S.overall_trends(daily_revenue(spark, base), KEYS)


def trend_strength(spark: SparkSession, base: str) -> DataFrame:
    """Consistency and volatility of each source's revenue trend."""
    return S.trend_strengths(daily_revenue(spark, base), KEYS)


def seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and monthly lagged-product seasonality flags."""
    return S.seasonality_flags(daily_revenue(spark, base), KEYS)


def resample_mean(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue re-grained to daily, weekly, monthly and quarterly means."""
    daily = daily_revenue(spark, base)
    parts = [
        S.resample_means(daily, KEYS, r).withColumn("resolution", F.lit(r))
        for r in ("daily", "weekly", "monthly", "quarterly")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_id", "resolution", "period", "value")


def source_orgs(facts: DataFrame) -> DataFrame:
    """Each source's organisation as seen on its fact rows. A source whose rows name several
    belongs to the one with the smallest id, with all of its rows."""
    return facts.groupBy("source_id").agg(F.min("organization_id").alias("organization_id"))


def merge_trends(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue trends of each organisation's sources merged by date: values
    and moving averages added, NULLs ignored."""
    facts = load(spark, base, "daily_facts")
    ma = S.moving_averages(S.daily_sum(facts, KEYS), KEYS)
    return (
        ma.join(source_orgs(facts), "source_id")
        .groupBy("organization_id", "date")
        .agg(F.sum("value").alias("value"), F.sum("ma3").alias("ma3"), F.sum("ma7").alias("ma7"))
    )


# Reference SQL (DuckDB dialect) stating what the daily-series reports return.
DAILY_SERIES_SQL = """
SELECT source_id, date, sum(revenue) AS value FROM daily_facts
GROUP BY source_id, date HAVING sum(revenue) IS NOT NULL
"""

DAILY_REVENUE_CHANGES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
l AS (SELECT *, lag(value) OVER (PARTITION BY source_id ORDER BY date) AS p FROM s)
SELECT source_id, date, value AS current_value, p AS previous_value, value - p AS change,
  CASE WHEN p = 0 THEN CASE WHEN value > 0 THEN 100.0 ELSE 0.0 END ELSE round((value - p) / abs(p) * 100, 2) END AS abs_base,
  CASE WHEN p = 0 THEN 0.0 ELSE (value - p) / p * 100 END AS zero_base,
  CASE WHEN p = 0 THEN CASE WHEN value > 0 THEN 100.0 ELSE 0.0 END ELSE round((value - p) / p * 100, 2) END AS hundred,
  CASE WHEN value = 0 OR p = 0 THEN NULL ELSE (value - p) / p * 100 END AS strict
FROM l WHERE p IS NOT NULL
"""

FORWARD_MOVING_AVERAGES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT source_id, date, value,
  CASE WHEN count(value) OVER w3 = 3 THEN avg(value) OVER w3 END AS ma3,
  CASE WHEN count(value) OVER w7 = 7 THEN avg(value) OVER w7 END AS ma7
FROM s
WINDOW w3 AS (PARTITION BY source_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING),
       w7 AS (PARTITION BY source_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
"""

FIRST_LAST_TREND_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
fl AS (SELECT source_id, arg_min(value, date) AS first_value, arg_max(value, date) AS last_value FROM s GROUP BY 1)
SELECT *, CASE WHEN last_value - first_value > 0 THEN 'up' WHEN last_value - first_value < 0 THEN 'down'
  ELSE 'stable' END AS trend FROM fl
"""
