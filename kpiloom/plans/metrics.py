"""Metric evaluation reports over daily fact rows.

Every report starts from the usable metrics: active catalog entries of fact-fed
sources whose calculation Spark accepts. All metrics of all sources are
evaluated together in one grouped scan (see ``operators.evaluate``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import changes
from ..functions.dates import bucket_start, scope_start
from ..operators.catalog import fact_fed_sources, usable_metrics, validated_catalog
from ..operators.compare import (
    ROLLING_RANGES,
    latest_vs_previous,
    pivot_windows,
    rolling_windows,
    window_values,
)
from ..operators.evaluate import evaluate_metrics
from ..session import scratch_path
from ..sources import sinks
from ..tables import load

AS_OF = dt.date(2024, 12, 31)
CHART_TYPES = ("line", "bar", "area")


def _inputs(spark: SparkSession, base: str):
    return load(spark, base, "metric_catalog"), load(spark, base, "data_sources"), load(spark, base, "daily_facts")


def usable(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(usable metrics, fact rows)."""
    catalog, sources, facts = _inputs(spark, base)
    return usable_metrics(catalog, sources, facts), facts


def _metric_keys(metrics: DataFrame, *extra: str) -> DataFrame:
    return metrics.select("source_id", "metric_id", "metric", "expression", *extra)


def validate_metrics(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every catalog calculation of fact-fed sources, accepted or not, with its
    value over the source's whole fact table. Sources left without an accepted metric
    are written to ``errors``, beside the verdicts."""
    out = out or scratch_path(spark, "metric_checks")
    catalog, sources, facts = _inputs(spark, base)
    checked = validated_catalog(catalog, sources, facts)
    values = evaluate_metrics(facts, checked.where("accepted").select("source_id", "metric_id", "expression"))
    verdicts = sinks.write_snapshot(spark, checked.join(values.select("metric_id", "value"), "metric_id", "left").select(
        "metric_id", "connection_id", F.coalesce("accepted", F.lit(False)).alias("accepted"),
        "final_calculation", "value",
    ), f"{out}/verdicts")
    sinks.write_snapshot(spark, sources_without_accepted_metrics(verdicts), f"{out}/errors")
    return verdicts


def sources_without_accepted_metrics(validated: DataFrame) -> DataFrame:
    """Error report: fact-fed sources none of whose calculations was accepted."""
    return (
        validated.groupBy("connection_id")
        .agg(F.count_if("accepted").alias("n_accepted"), F.count("*").alias("n_metrics"))
        .where(F.col("n_accepted") == 0)
        .withColumn("error", F.lit("no accepted metric"))
    )


def series(
    spark: SparkSession, base: str, as_of: dt.date = AS_OF, scope: str = "past_12_months", unit: str = "month"
) -> DataFrame:
    metrics, facts = usable(spark, base)
    start = scope_start(as_of, scope)
    rows = facts.where(F.col("date").between(start, as_of)).withColumn("period", bucket_start("date", unit))
    values = evaluate_metrics(rows, _metric_keys(metrics), by=["period"])
    return values.where(F.col("value").isNotNull())


def metric_series(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every usable metric per month over the last twelve months; one row per
    metric and month that has a value."""
    return series(spark, base, as_of).select("source_id", "metric_id", "metric", "period", "value")


def kpi_snapshot(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Latest monthly value of every usable metric against the previous month that
    has data: change, percentage (absolute base) and direction."""
    s = series(spark, base, as_of)
    return latest_vs_previous(s, ["metric_id"]).select(
        "source_id", "metric_id", "metric", "period", "current_value", "previous_value",
        "change", "change_pct", "trend",
    )


def grid(spark: SparkSession, base: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    metrics, facts = usable(spark, base)
    rows = facts.where(F.col("date") >= as_of - dt.timedelta(days=days))
    return evaluate_metrics(rows, _metric_keys(metrics), by=["date", "department", "product", "location"])


def metric_grid(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Usable metrics per day and dimension combination from 30 days back (no upper
    bound): the cells questions are answered from."""
    return grid(spark, base, as_of).select("metric_id", "date", "department", "product", "location", "value")


def grid_stats(cells: DataFrame, keys=("source_id", "metric_id")) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("value").alias("total"), F.avg("value").alias("mean"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )


def grid_summary(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Sum, mean and extremes of each metric over its grid cells, and the metric
    with the largest total per source."""
    stats = grid_stats(grid(spark, base, as_of))
    w = Window.partitionBy("source_id").orderBy(F.col("total").desc_nulls_last(), "metric_id")
    return stats.withColumn(
        "is_largest", (F.row_number().over(w) == 1) & F.col("total").isNotNull()
    ).select("source_id", "metric_id", "total", "mean", "min_value", "max_value", "is_largest")


def history(spark: SparkSession, base: str, as_of: dt.date = AS_OF, lookback_days: int = 365) -> DataFrame:
    metrics, facts = usable(spark, base)
    return history_of(metrics, facts, as_of, lookback_days)


def history_of(metrics: DataFrame, facts: DataFrame, as_of: dt.date = AS_OF, lookback_days: int = 365) -> DataFrame:
    rows = facts.where(F.col("date").between(as_of - dt.timedelta(days=lookback_days), as_of))
    extra = [c for c in ("visualization_type",) if c in metrics.columns]
    values = evaluate_metrics(rows, _metric_keys(metrics, *extra), by=["date"])
    return values.where(F.col("value").isNotNull())


def metric_history(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily history of each usable metric over a one-year look-back; days without
    data are absent, not zero."""
    return history(spark, base, as_of).select("source_id", "metric_id", "date", "value")


def compare(
    spark: SparkSession, base: str, as_of: dt.date = AS_OF, ranges=tuple(ROLLING_RANGES)
) -> DataFrame:
    metrics, facts = usable(spark, base)
    return compare_of(metrics, facts, as_of, ranges)


def compare_of(metrics: DataFrame, facts: DataFrame, as_of: dt.date = AS_OF, ranges=tuple(ROLLING_RANGES)) -> DataFrame:
    keys = _metric_keys(metrics)
    values = window_values(facts, keys, rolling_windows(as_of, ranges))
    pivoted = pivot_windows(values, ["metric_id", "time_range"])
    wanted = metrics.select(
        "source_id", "metric_id", "metric", "organization_id",
        F.explode(F.array(*[F.lit(r) for r in ranges])).alias("time_range"),
    )
    cur = F.coalesce(F.col("current_value"), F.lit(0.0))
    prev = F.coalesce(F.col("previous_value"), F.lit(0.0))
    return (
        wanted.join(pivoted, ["metric_id", "time_range"], "left")
        .withColumn("current_value", cur)
        .withColumn("previous_value", prev)
        .withColumn("change", F.col("current_value") - F.col("previous_value"))
        .withColumn("change_pct", changes.zero_base("current_value", "previous_value"))
    )


def period_compare(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each usable metric over the whole current rolling month, quarter and year
    against the window before it; empty windows count as 0."""
    return compare(spark, base, as_of).select(
        "source_id", "metric_id", "time_range", "current_value", "previous_value", "change", "change_pct"
    )


def metric_by_timestamp(spark: SparkSession, base: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Trend points of line, bar and area metrics per raw date in the current window."""
    metrics, facts = usable(spark, base)
    charted = metrics.where(F.col("visualization_type").isin(*CHART_TYPES))
    rows = facts.where(F.col("date").between(as_of - dt.timedelta(days=days), as_of))
    return evaluate_metrics(rows, _metric_keys(charted), by=["date"]).select("metric_id", "date", "value")


def movement_bucket(pct) -> F.Column:
    p = F.col(pct) if isinstance(pct, str) else pct
    return F.when(p > 10, "top").when(p < -10, "concerning").otherwise("stable")


def movement_buckets(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Top (> 10%), concerning (< -10%) or stable for each metric and range."""
    return compare(spark, base, as_of).select(
        "metric_id", "time_range", "change_pct", movement_bucket("change_pct").alias("bucket")
    )


def top_movers(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per source, the three best-improving metrics (when positive) and every
    metric falling more than 10% over the rolling month."""
    month = compare(spark, base, as_of, ranges=("month",))
    w = Window.partitionBy("source_id").orderBy(F.col("change_pct").desc(), "metric_id")
    ranked = month.withColumn("rank", F.row_number().over(w))
    improvement = ranked.where((F.col("rank") <= 3) & (F.col("change_pct") > 0)).withColumn(
        "kind", F.lit("improvement")
    )
    attention = ranked.where(F.col("change_pct") < -10).withColumn("kind", F.lit("attention"))
    pct_text = F.format_number(F.abs("change_pct"), 1)
    message = F.when(
        F.col("kind") == "improvement", F.concat(F.col("metric"), F.lit(" improved by "), pct_text, F.lit("%"))
    ).otherwise(F.concat(F.col("metric"), F.lit(" fell by "), pct_text, F.lit("%; needs attention")))
    return improvement.unionByName(attention).select(
        "source_id", "metric_id", "kind", F.col("rank").cast("int").alias("rank"), "change_pct",
        message.alias("message"),
    )


def org_scorecard(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every active metric of every source of every organisation with its latest
    KPI, or zeros and ``data_available = false`` when it has none."""
    catalog, sources, _ = _inputs(spark, base)
    orgs = load(spark, base, "organizations").select("organization_id")
    owned = sources.join(orgs, "organization_id").select("source_id", "organization_id")
    active = catalog.where("is_active").join(owned, F.col("connection_id") == F.col("source_id"))
    kpis = kpi_snapshot(spark, base, as_of).select(
        "metric_id", "current_value", "previous_value", "change", "change_pct", "trend"
    )
    from ..functions.names import normalize_metric_name

    w = Window.partitionBy("source_id")
    z = F.lit(0.0)
    return (
        active.join(kpis, "metric_id", "left")
        .select(
            "organization_id", "source_id", "metric_id", normalize_metric_name("name").alias("metric"), "category",
            F.coalesce("current_value", z).alias("current_value"),
            F.coalesce("previous_value", z).alias("previous_value"),
            F.coalesce("change", z).alias("change"),
            F.coalesce("change_pct", z).alias("change_pct"),
            F.coalesce("trend", F.lit("stable")).alias("trend"),
            F.col("trend").isNotNull().alias("data_available"),
            F.count("*").over(w).alias("n_metrics"),
        )
    )


def align_periods(
    spark: SparkSession, base: str, as_of: dt.date = AS_OF,
    current: dt.date = dt.date(2024, 12, 1), previous: dt.date = dt.date(2024, 11, 1),
) -> DataFrame:
    """Each metric's current month paired with its previous month (0 when absent)."""
    s = series(spark, base, as_of)
    cur = s.where(F.col("period") == current).select("metric_id", "metric", F.col("value").alias("current_value"))
    prev = s.where(F.col("period") == previous).select("metric_id", F.col("value").alias("previous_value"))
    return (
        cur.join(prev, "metric_id", "left")
        .withColumn("previous_value", F.coalesce("previous_value", F.lit(0.0)))
        .withColumn("change", F.col("current_value") - F.col("previous_value"))
        .withColumn("change_pct", changes.zero_base("current_value", "previous_value"))
    )


def has_data(
    spark: SparkSession, base: str, start: dt.date = dt.date(2024, 12, 1), end: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Whether each fact-fed source has any row dated in the range."""
    sources = fact_fed_sources(load(spark, base, "data_sources")).select("source_id")
    facts = load(spark, base, "daily_facts")
    hits = facts.where(F.col("date").between(start, end)).select("source_id").distinct().withColumn("hit", F.lit(True))
    return sources.join(hits, "source_id", "left").select(
        "source_id", F.coalesce("hit", F.lit(False)).alias("has_data")
    )


# Reference SQL (DuckDB dialect) for the range check of fact-fed sources.
SOURCES_WITH_DECEMBER_ROWS_SQL = """
SELECT s.source_id, EXISTS (SELECT 1 FROM daily_facts f WHERE f.source_id = s.source_id
  AND f.date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') AS has_data
FROM data_sources s WHERE lower(trim(s.source_type)) IN ('postgresql', 'mysql', 'snowflake')
"""
