"""Ingest, snapshot and source-resolution jobs over the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.breakdown import pct_of
from ..session import scratch_path
from ..sources import documents, facts as facts_src, sheets, sinks, versions
from ..sources.scan import resolve_sources
from ..tables import load


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def _fact_order(df: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    return df.select(*load(spark, base, "daily_facts").columns)


def ingest_daily_facts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean fact table: rows with a missing key part quarantined, departments
    trimmed, latest version of every natural key.

    Writes the table by date, the quarantined rows with their reason beside it, and a
    ``report`` of the rows read, kept, replaced and quarantined."""
    out = out or scratch_path(spark, "daily_facts_ingest")
    raw = load(spark, base, "daily_facts")
    r = facts_src.write_clean_table(spark, raw, f"{out}/daily_facts")
    counts = spark.createDataFrame([(r.read, r.kept, r.replaced, r.quarantined)],
                                   "n_read bigint, n_kept bigint, n_replaced bigint, n_quarantined bigint")
    sinks.write_snapshot(spark, counts, f"{out}/report")
    return versions.read(spark, r.table_path, raw.schema)


def upsert_daily_facts(spark: SparkSession, base: str, split_at: str = "2024-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Clean table built from the loads before ``split_at``, then the later loads
    merged into it as a new version that rewrites only the dates they name; the result
    equals one ingest over all rows. A ``report`` beside it holds the rows inserted and
    replaced by the merge."""
    out = out or scratch_path(spark, "daily_facts_upsert")
    raw = load(spark, base, "daily_facts")
    table = f"{out}/daily_facts"
    facts_src.write_clean_table(spark, raw.where(F.col("loaded_at") < _ts(split_at)), table)
    merged = facts_src.merge_into(spark, table, raw.where(F.col("loaded_at") >= _ts(split_at)))
    counts = spark.createDataFrame([(merged.inserted, merged.replaced)], "n_inserted bigint, n_replaced bigint")
    sinks.write_snapshot(spark, counts, f"{out}/report")
    return versions.read(spark, table, raw.schema, merged.version)


def append_rows(spark: SparkSession, base: str, split_at: str = "2024-12-01 00:00:00") -> DataFrame:
    """Stored table of the loads before ``split_at`` with the later batch appended."""
    raw = load(spark, base, "daily_facts")
    path = scratch_path(spark, "daily_facts_appended")
    raw.where(F.col("loaded_at") < _ts(split_at)).write.parquet(path)
    sinks.append(raw.where(~(F.col("loaded_at") < _ts(split_at))), path)
    return _fact_order(spark.read.parquet(path), spark, base)


def delete_where(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fact rows without negative revenue (unknown revenue kept), as a new snapshot
    with a ``report`` of the number of rows removed."""
    out = out or scratch_path(spark, "daily_facts_deleted")
    raw = load(spark, base, "daily_facts")
    refund = F.col("revenue") < 0
    kept = sinks.write_snapshot(spark, sinks.delete_where(raw, refund), f"{out}/daily_facts")
    sinks.write_snapshot(spark, raw.agg(F.count_if(refund).alias("n_removed")), f"{out}/report")
    return _fact_order(kept, spark, base)


def update_where(spark: SparkSession, base: str, threshold: float = 0.6, out: str | None = None) -> DataFrame:
    """Catalog metrics with confidence below ``threshold`` deactivated, as a new
    snapshot, with the per-row match flag. A ``report`` counts the matched rows and
    those modified, which were active before."""
    out = out or scratch_path(spark, "metric_catalog_updated")
    catalog = load(spark, base, "metric_catalog")
    low = F.col("confidence_score") < threshold
    updated = sinks.write_snapshot(spark, sinks.update_where(catalog, low, {"is_active": F.lit(False)}), f"{out}/metric_catalog")
    counts = catalog.agg(F.count_if(low).alias("n_matched"), F.count_if(low & F.col("is_active")).alias("n_modified"))
    sinks.write_snapshot(spark, counts, f"{out}/report")
    return updated.select("metric_id", "confidence_score", "is_active", "matched")


def upsert_rows(spark: SparkSession, base: str) -> DataFrame:
    """Regenerated articles (from 2024-11-15, titles upper-cased) upserted into the
    store of articles dated before 2024-12-01, as a new snapshot."""
    articles = load(spark, base, "articles")
    stored = sinks.write_snapshot(
        spark, articles.where(F.col("date") < F.lit("2024-12-01").cast("date")), scratch_path(spark, "articles")
    )
    incoming = articles.where(F.col("date") >= F.lit("2024-11-15").cast("date")).withColumn("title", F.upper("title"))
    merged = sinks.upsert(stored, incoming, ["article_id"])
    out = sinks.write_snapshot(spark, merged, scratch_path(spark, "articles_upserted"))
    return out.select("article_id", "organization_id", "date", "title", "time_period")


def ingest_employee_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed employee rows, one per document with a usable joining date, written as a
    table with the documents left out and why in ``quarantine`` beside it."""
    out = out or scratch_path(spark, "employees")
    docs = load(spark, base, "employee_docs")
    sinks.write_snapshot(spark, documents.quarantined_employees(docs), f"{out}/quarantine")
    return sinks.write_snapshot(spark, documents.ingest_employees(docs), f"{out}/employees")


def document_scan(spark: SparkSession, base: str) -> DataFrame:
    """Sales employees' documents with at least one date-time among the projected fields."""
    return documents.document_scan_rows(load(spark, base, "employee_docs"))


def document_schema(spark: SparkSession, base: str) -> DataFrame:
    """Inferred top-level field types of all exported documents."""
    return documents.infer_schema(load(spark, base, "employee_docs"))


def header_grid_scan(spark: SparkSession, base: str) -> DataFrame:
    """Spreadsheet cells named by their header."""
    return sheets.header_cells(load(spark, base, "sheet_rows"))


def ingest_sheet_exports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed spreadsheet rows by header position. The written table also flags rows
    shorter or longer than their header (``width_flag``)."""
    out = out or scratch_path(spark, "sheet_exports")
    return sinks.write_snapshot(spark, sheets.typed_rows(load(spark, base, "sheet_rows")), f"{out}/rows").drop("width_flag")


def sheet_kpi_series(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, orders and ad spend per spreadsheet source."""
    rows = sheets.typed_rows(load(spark, base, "sheet_rows")).where(F.col("date").isNotNull())
    return rows.groupBy("sheet_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
        F.sum("ad_spend").alias("ad_spend"), F.count("*").alias("n_rows"),
    )


def sheet_channel_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sums per spreadsheet source and channel, with the channel's share of the
    sheet's month. Rows without a channel count in the month's totals only."""
    measures = ("revenue", "orders", "ad_spend")
    rows = sheets.typed_rows(load(spark, base, "sheet_rows")).where(F.col("date").isNotNull())
    sums = rows.groupBy("sheet_id", "channel", F.trunc("date", "month").alias("month")).agg(*[F.sum(m).alias(m) for m in measures])
    month = Window.partitionBy("sheet_id", "month")
    shares = {f"{m}_pct": F.coalesce(pct_of(m, F.sum(m).over(month)), F.lit(0.0)) for m in measures}
    return sums.withColumns(shares).where(F.col("channel").isNotNull()).select(
        "sheet_id", "channel", "month", *measures, *shares)


def headcount_by_join_month(spark: SparkSession, base: str) -> DataFrame:
    """Joiners, mean salary and running headcount per document source and month."""
    emp = documents.ingest_employees(load(spark, base, "employee_docs"))
    monthly = emp.groupBy("source_id", F.trunc("date_of_joining", "month").alias("month")).agg(
        F.count("*").alias("joiners"), F.avg("salary").alias("avg_salary")
    )
    w = Window.partitionBy("source_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("headcount", F.sum("joiners").over(w))


def org_monthly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, cost, margin and visits per organisation from the clean facts."""
    clean = facts_src.clean_facts(load(spark, base, "daily_facts"))
    agg = clean.groupBy("organization_id", F.trunc("date", "month").alias("month")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("costs"), F.lit(0.0)).alias("costs"),
        F.coalesce(F.sum("website_visits"), F.lit(0)).cast("bigint").alias("visits"),
        F.count_distinct("source_id").alias("sources"),
    )
    margin = F.when(F.col("revenue") != 0, (F.col("revenue") - F.col("costs")) / F.col("revenue"))
    return agg.select("organization_id", "month", "revenue", "costs", margin.alias("margin"), "visits", "sources")


def source_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every registered source resolved to its feeding table with a row count."""
    feeds = {
        "daily_facts": (load(spark, base, "daily_facts"), "source_id"),
        "metric_results": (load(spark, base, "metric_results"), "source_id"),
        "employee_docs": (load(spark, base, "employee_docs"), "source_id"),
        "sheet_rows": (load(spark, base, "sheet_rows"), "sheet_id"),
    }
    return resolve_sources(load(spark, base, "data_sources"), feeds)


# Reference SQL (DuckDB dialect) for the fact ingest and snapshot jobs.
LATEST_FACT_VERSIONS_SQL = """
WITH t AS (SELECT source_id, organization_id, date, trim(department) AS department, product, location, revenue, costs,
  units_sold, customer_satisfaction, marketing_spend, new_customers, repeat_customers, website_visits, loaded_at
  FROM daily_facts
  WHERE source_id IS NOT NULL AND date IS NOT NULL AND department IS NOT NULL AND product IS NOT NULL AND location IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id, date, department, product, location
  ORDER BY loaded_at DESC NULLS LAST, organization_id DESC NULLS LAST, revenue DESC NULLS LAST, costs DESC NULLS LAST,
    units_sold DESC NULLS LAST, customer_satisfaction DESC NULLS LAST, marketing_spend DESC NULLS LAST,
    new_customers DESC NULLS LAST, repeat_customers DESC NULLS LAST, website_visits DESC NULLS LAST) AS rn FROM t)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

FACTS_WITHOUT_REFUNDS_SQL = "SELECT * FROM daily_facts WHERE NOT coalesce(revenue < 0, false)"

SOURCE_FEED_COUNTS_SQL = """
WITH c AS (
  SELECT source_id AS id, 'daily_facts' AS feed, count(*) AS n FROM daily_facts GROUP BY 1
  UNION ALL SELECT source_id, 'metric_results', count(*) FROM metric_results GROUP BY 1
  UNION ALL SELECT source_id, 'employee_docs', count(*) FROM employee_docs GROUP BY 1
  UNION ALL SELECT sheet_id, 'sheet_rows', count(*) FROM sheet_rows GROUP BY 1),
s AS (SELECT source_id, lower(trim(source_type)) AS kind FROM data_sources),
k AS (SELECT *, CASE WHEN kind IN ('postgresql', 'mysql', 'snowflake') THEN 'daily_facts' WHEN kind = 'salesforce' THEN 'metric_results'
  WHEN kind = 'mongodb' THEN 'employee_docs' WHEN kind = 'google_sheets' THEN 'sheet_rows' END AS feed FROM s)
SELECT k.source_id, kind, k.feed, k.feed IS NOT NULL AS known, CASE WHEN k.feed IS NOT NULL THEN coalesce(c.n, 0) END AS n_rows
FROM k LEFT JOIN c ON c.id = k.source_id AND c.feed = k.feed
"""
