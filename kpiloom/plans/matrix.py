"""Analytics configurations: every listed metric and range, overall and per dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import changes
from ..operators.catalog import validated_catalog
from ..operators.compare import pivot_windows, range_days
from ..operators.evaluate import evaluate_metrics
from ..session import scratch_path
from ..sources import sinks
from ..tables import load
from . import metrics as M


def matrix_rows(spark: SparkSession, base: str, as_of: dt.date = M.AS_OF, dimensions: bool = True) -> DataFrame:
    """Current against previous window of each configured metric and range, for the whole
    source and, with ``dimensions``, each member of each configured dimension.

    A fact row is copied only into the windows and dimensions that configurations list for
    metrics of its source. Names of dimensions are matched in any case, and kept as listed."""
    configs = load(spark, base, "analytics_configs").where("is_active")
    metrics, facts = M.usable(spark, base)
    columns = facts.columns if dimensions else []
    days = F.when(F.col("time_range") == "month", 30).when(F.col("time_range") == "quarter", 90).otherwise(365)
    listed = configs.select("config_id", F.explode(F.array_distinct("metrics")).alias("metric_id")).join(metrics.select("metric_id", "source_id"), "metric_id").join(
        configs.select("config_id", F.explode(F.array_distinct("time_ranges")).alias("time_range")).withColumn("n_days", days), "config_id")
    named = configs.select("config_id", F.explode(F.array_distinct("dimensions")).alias("dimension")).withColumn("column", F.lower("dimension")).where(F.col("column").isin(columns))
    whole = configs.select("config_id", *(F.lit(None).cast("string").alias(c) for c in ("dimension", "column")))
    wanted = listed.join(named.unionByName(whole), "config_id")

    window = lambda name, back: F.struct(F.lit(name).alias("window"), F.date_sub(F.lit(as_of), back + F.col("n_days")).alias("w_start"), F.date_sub(F.lit(as_of), back).alias("w_end"))
    spans = wanted.select(F.col("source_id").alias("_source"), "n_days", "column").distinct().select(
        "_source", "n_days", F.col("column").alias("_column"), F.inline(F.array(window("current", F.lit(0)), window("previous", F.col("n_days")))))
    within = (F.col("source_id") == F.col("_source")) & (F.col("date") >= F.col("w_start")) & (F.col("date") <= F.col("w_end"))
    oldest = as_of - dt.timedelta(days=2 * max(range_days(r) for r in ("month", "quarter", "year")))
    member = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("_column") == c, F.col(c).cast("string")) for c in columns))
    sliced = facts.where(F.col("date").between(oldest, as_of)).join(spans, within).withColumn("member", member).where("_column is null or member is not null")
    used = metrics.join(listed.select("metric_id").distinct(), "metric_id", "left_semi").select("source_id", "metric_id", "expression")
    pivot = pivot_windows(evaluate_metrics(sliced, used, by=["n_days", "window", "_column", "member"]), ["metric_id", "n_days", "_column", "member"])
    same = [F.col("w.metric_id") == F.col("p.metric_id"), F.col("w.n_days") == F.col("p.n_days"), F.col("w.column").eqNullSafe(F.col("p._column"))]
    change = changes.strict_change("current_value", "previous_value")
    return wanted.alias("w").join(pivot.alias("p"), same, "left").where("w.column is null or p.member is not null").select(
        "config_id", "w.metric_id", "time_range", "dimension", "member", "current_value", "previous_value",
        change.alias("change"), changes.strict("current_value", "previous_value").alias("change_pct"),
        changes.direction(change).alias("trend"),
    )


def analytics_matrix(spark: SparkSession, base: str, as_of: dt.date = M.AS_OF, out: str | None = None) -> DataFrame:
    """Run every active analytics configuration: each listed metric and range against the
    window before, overall and per configured dimension, with strict change.

    The matrix is written to ``out`` with a ``summary`` of each run's moves and the ``skipped``
    metric ids and dimensions."""
    out = out or scratch_path(spark, "analytics")
    rows = sinks.write_snapshot(spark, matrix_rows(spark, base, as_of), f"{out}/matrix")
    sinks.write_snapshot(spark, summarize_moves(rows), f"{out}/summary")
    sinks.write_snapshot(spark, config_skips(spark, base), f"{out}/skipped")
    return rows


def config_skips(spark: SparkSession, base: str) -> DataFrame:
    """Metric ids and dimensions that active configurations list but their run skips, and
    why: a metric is missing, inactive, of another kind of source or rejected; a dimension
    is no column of the fact table."""
    configs = load(spark, base, "analytics_configs").where("is_active")
    catalog, sources, facts = (load(spark, base, t) for t in ("metric_catalog", "data_sources", "daily_facts"))
    checked = validated_catalog(catalog, sources, facts).select(
        "metric_id", F.coalesce("accepted", F.lit(False)).alias("accepted"))
    known = catalog.select("metric_id", "is_active").join(checked, "metric_id", "left")
    listed = configs.select("config_id", F.explode(F.array_distinct("metrics")).alias("metric_id")).where("metric_id is not null")
    reason = (
        F.when(F.col("is_active").isNull(), "missing").when(~F.col("is_active"), "inactive")
        .when(F.col("accepted").isNull(), "source").when(~F.col("accepted"), "rejected")
    )
    metrics = listed.join(known, "metric_id", "left").select(
        "config_id", F.lit("metric").alias("kind"), F.col("metric_id").cast("string").alias("item"), reason.alias("reason"))
    columns = [c.lower() for c in facts.columns]
    dimensions = configs.select("config_id", F.explode(F.array_distinct("dimensions")).alias("item")).select(
        "config_id", F.lit("dimension").alias("kind"), "item", F.when(~F.lower("item").isin(columns), "missing").alias("reason"))
    return metrics.unionByName(dimensions).where("reason is not null")


def summarize_moves(matrix: DataFrame) -> DataFrame:
    """Per configuration: improving (> 5%), declining (< -5%) and stable moves, the
    number of distinct metrics, and the notable moves beyond 20% either way."""
    whole = matrix.where(F.col("dimension").isNull())
    pct = F.col("change_pct")
    notable = F.when((pct > 20) | (pct < -20), F.concat(F.col("metric_id").cast("string"), F.lit("/"), "time_range"))
    return whole.groupBy("config_id").agg(
        F.count_if(pct > 5).alias("improving"),
        F.count_if(pct < -5).alias("declining"),
        F.count_if((pct >= -5) & (pct <= 5) & (pct != 0)).alias("stable"),
        F.count_distinct("metric_id").alias("total_metrics"),
        F.array_sort(F.collect_list(notable)).alias("notable"),
    )


def movement_summary(spark: SparkSession, base: str, as_of: dt.date = M.AS_OF) -> DataFrame:
    """Summary of each analytics run's moves."""
    return summarize_moves(matrix_rows(spark, base, as_of, dimensions=False))
