"""What every source of an organisation contributes, whatever its kind, and what fails."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import bucket_start
from ..operators.catalog import validated_catalog
from ..operators.evaluate import evaluate_metrics
from ..session import scratch_path
from ..sources import sinks
from ..tables import FEED_OF_KIND, load
from . import ingest, results
from . import metrics as M

MART = "source_id string, metric_id bigint, metric string, month date, value double"
FAILURES = "feed string, source_id string, metric_id bigint, error string"


def _fact_kpis(spark: SparkSession, base: str) -> DataFrame:
    metrics, facts = M.usable(spark, base)
    monthly = facts.withColumn("month", bucket_start("date", "month"))
    return evaluate_metrics(monthly, metrics.select("source_id", "metric_id", "metric", "expression"), by=["month"])


def _remote_kpis(spark: SparkSession, base: str) -> DataFrame:
    series = results.metric_results_series(spark, base).where("segment is null")
    return series.select("source_id", F.lit(None).cast("long").alias("metric_id"), "metric", "month", "value")


def _columns_as_kpis(monthly: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """One row per measure column of a monthly table."""
    wide = monthly.select(F.col(source).alias("source_id"), F.lit(None).cast("long").alias("metric_id"), "month", *(F.col(c).cast("double") for c in columns))
    return wide.unpivot(["source_id", "metric_id", "month"], columns, "metric", "value")


def _sheet_kpis(spark: SparkSession, base: str) -> DataFrame:
    return _columns_as_kpis(ingest.sheet_kpi_series(spark, base), "sheet_id", ["revenue", "orders", "ad_spend"])


def _headcount_kpis(spark: SparkSession, base: str) -> DataFrame:
    return _columns_as_kpis(ingest.headcount_by_join_month(spark, base), "source_id", ["joiners", "avg_salary", "headcount"])


FEEDS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "daily_facts": _fact_kpis,
    "metric_results": _remote_kpis,
    "sheet_rows": _sheet_kpis,
    "employee_docs": _headcount_kpis,
}


def _feed_of(sources: DataFrame) -> DataFrame:
    kinds = F.create_map(*(F.lit(x) for pair in FEED_OF_KIND.items() for x in pair))
    return sources.select("organization_id", "source_id", "source_type", kinds[F.lower(F.trim("source_type"))].alias("feed"))


def org_kpi_mart(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Monthly KPIs of every registered source in one table, whatever feeds it.

    Each feed is computed and written on its own, so one that cannot be read leaves the others
    as they are. What failed is written to ``failures`` beside the table: whole feeds, metrics
    whose calculation is rejected, and sources of an unknown kind, each with the error."""
    out = out or scratch_path(spark, "kpi_mart")
    sources = _feed_of(load(spark, base, "data_sources"))
    parts, broken = [spark.createDataFrame([], MART).withColumn("feed", F.lit(""))], []
    for feed, kpis in FEEDS.items():
        try:
            rows = kpis(spark, base).where("value is not null").select(*(c.split()[0] for c in MART.split(", ")))
            parts.append(sinks.write_snapshot(spark, rows, f"{out}/feeds/{feed}").withColumn("feed", F.lit(feed)))
        except PySparkException as error:
            broken.append((feed, None, None, str(error).split("\\n")[0]))
    failures = [spark.createDataFrame(broken, FAILURES)]
    failures.append(sources.where("feed is null").select("feed", "source_id", F.lit(None).cast("long").alias("metric_id"), F.concat(F.lit("unknown source type "), "source_type").alias("error")))
    if not any(feed == "daily_facts" for feed, *_ in broken):
        rejected = validated_catalog(*M._inputs(spark, base)).where("is_active and not coalesce(accepted, false)")
        failures.append(rejected.select(F.lit("daily_facts").alias("feed"), "source_id", "metric_id", F.col("reason").alias("error")))
    sinks.write_snapshot(spark, reduce(DataFrame.unionByName, failures), f"{out}/failures")
    registered = sources.select("organization_id", "source_id", "feed")
    return sinks.write_snapshot(spark, reduce(DataFrame.unionByName, parts).join(registered, ["source_id", "feed"]).select(
        "organization_id", "source_id", "feed", "metric_id", "metric", "month", "value"), f"{out}/kpis")


def source_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each registered source can be analysed, and which of its metrics cannot.

    Problems are rows, not exceptions: a source of an unknown kind or with a rejected metric has
    status ``error`` and says why, and no other source is touched. A source that has no rows or
    no metrics yet is connected all the same."""
    sources = load(spark, base, "data_sources").select("organization_id", "source_id")
    scan = ingest.source_scan(spark, base).select("source_id", "kind", "known", "n_rows")
    active = load(spark, base, "metric_catalog").where("is_active").select("metric_id", F.col("connection_id").alias("source_id"))
    available = M.kpi_snapshot(spark, base).select("metric_id", F.lit(True).alias("available"))
    checked = validated_catalog(*M._inputs(spark, base)).where("is_active and not coalesce(accepted, false)")
    failed = F.array_sort(F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("metric_id", "reason"))))
    per_source = (
        active.join(available, "metric_id", "left")
        .join(checked.select("metric_id", F.coalesce("reason", F.lit("rejected")).alias("reason")), "metric_id", "left")
        .groupBy("source_id")
        .agg(F.count("*").alias("n_metrics"), F.count("available").alias("n_available"), failed.alias("failed"))
    )
    why = F.array_join(F.transform("failed", lambda f: F.concat(F.lit("metric "), f["metric_id"].cast("string"), F.lit(": "), f["reason"])), "; ")
    has_failed = F.coalesce(F.size("failed") > 0, F.lit(False))
    return sources.join(scan, "source_id").join(per_source, "source_id", "left").select(
        "organization_id", "source_id", "kind",
        F.when(~F.col("known") | has_failed, "error").otherwise("connected").alias("status"),
        F.when(~F.col("known"), F.concat(F.lit("unknown source type "), F.coalesce(F.nullif("kind", F.lit("")), F.lit("(empty)"))))
        .when(has_failed, why).when(F.col("n_rows") == 0, "connected, no rows yet")
        .when(F.col("n_metrics").isNull(), "connected, no metrics yet").otherwise("connected").alias("message"),
        "n_rows", F.coalesce("n_metrics", F.lit(0)).cast("long").alias("n_metrics"), F.coalesce("n_available", F.lit(0)).cast("long").alias("n_available"),
        F.coalesce(F.transform("failed", lambda f: f["metric_id"]), F.array().cast("array<long>")).alias("failed_metrics"),
    )
