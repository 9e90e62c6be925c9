"""One table over all kinds of sources, and their status. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import metrics, organisations
from kpiloom.tables import SCHEMAS

NOW = dt.datetime(2024, 12, 31)


def catalog_row(i, source, calculation, active=True):
    return (i, source, f"Metric {i}", "x", calculation, [], "monthly", "line", None, 0.5, active, NOW)


def fact(source, day, department, revenue, units):
    return (source, 7, day, department, "p", "x", revenue, 1.0, units, 4.0, 1.0, 0, 0, 0, NOW)


@pytest.fixture
def base(spark, tmp_path):
    tables = {
        "organizations": [(1, "One", False, True, NOW)],
        "data_sources": [(s, 1, s, kind, "t", None, NOW, NOW) for s, kind in (
            ("sql", " MySQL"), ("other", "postgresql"), ("idle", "snowflake"), ("crm", "salesforce"), ("sheet", "google_sheets"), ("docs", "mongodb"), ("odd", "Fax"))],
        "metric_catalog": [
            catalog_row(1, "sql", "SUM(revenue)"), catalog_row(2, "sql", "SUM(CAST(department AS INT))"), catalog_row(3, "sql", "SUM(revnue)"),
            catalog_row(4, "other", "SUM(units_sold)"), catalog_row(5, "other", "SUM(nothing)", active=False), catalog_row(6, "crm", "SUM(nothing)")],
        "daily_facts": [
            fact("sql", dt.date(2024, 11, 3), "Sales", 10.0, 1), fact("sql", dt.date(2024, 11, 3), "Sales", 10.0, 1), fact("sql", dt.date(2024, 12, 3), "Ops", None, 1),
            fact("other", dt.date(2024, 12, 5), "Ops", 5.0, 3), fact("crm", dt.date(2024, 12, 5), "Ops", 5.0, 3), fact("nobody", dt.date(2024, 12, 5), "Ops", 5.0, 3)],
        "metric_results": [("crm", "Deal Count", None, "2024-10-01", "4", "monthly", NOW), ("crm", "Deal Count", None, "2024-12-01", "6", "monthly", NOW),
                           ("crm", "Deal Count", "east", "2024-12-01", "1", "monthly", NOW), ("sql", "Deal Count", None, "2024-12-01", "9", "monthly", NOW)],
        "sheet_rows": [("sheet", 1, ["Date", "Revenue"]), ("sheet", 2, ["2024-05-02", "$1,000"])],
        "employee_docs": [("0" * 24, "docs", '{"_id":{"$oid":"1"},"name":"A","salary":100,"dateOfJoining":{"$date":"2024-02-03T00:00:00Z"}}', NOW)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_mart_holds_every_kind_of_source(spark, base, tmp_path):
    got = organisations.org_kpi_mart(spark, base, str(tmp_path / "out")).collect()
    assert {(r.source_id, r.metric_id, r.metric, r.month.month, r.value) for r in got} == {
        ("sql", 1, "metric_1", 11, 20.0), ("other", 4, "metric_4", 12, 3.0), ("crm", None, "deal_count", 10, 4.0), ("crm", None, "deal_count", 12, 6.0),
        ("sheet", None, "revenue", 5, 1000.0), ("docs", None, "joiners", 2, 1.0), ("docs", None, "avg_salary", 2, 100.0), ("docs", None, "headcount", 2, 1.0)}
    assert len(got) == 8 and {r.organization_id for r in got} == {1}
    failures = {(r.source_id, r.metric_id): r.error for r in spark.read.parquet(str(tmp_path / "out" / "failures")).collect()}
    assert set(failures) == {("sql", 2), ("sql", 3), ("odd", None)} and "Fax" in failures["odd", None] and all(failures.values())


def test_a_broken_feed_leaves_the_others(spark, base, tmp_path, monkeypatch):
    broken = lambda spark, base: spark.range(1).select(F.raise_error(F.lit("sheet gone")).alias("source_id"), *(F.lit(None).alias(c) for c in ("metric_id", "metric", "month")), F.lit(1.0).alias("value"))
    monkeypatch.setitem(organisations.FEEDS, "sheet_rows", broken)
    got = organisations.org_kpi_mart(spark, base, str(tmp_path / "out")).collect()
    assert {r.feed for r in got} == {"daily_facts", "metric_results", "employee_docs"} and len(got) == 7
    (error,) = [r.error for r in spark.read.parquet(str(tmp_path / "out" / "failures")).where("feed = 'sheet_rows'").collect()]
    assert "sheet gone" in error


def test_status_names_what_failed(spark, base):
    got = {r.source_id: r for r in organisations.source_status(spark, base).collect()}
    assert {s: (r.status, r.n_rows, r.n_metrics, r.n_available, r.failed_metrics) for s, r in got.items()} == {
        "sql": ("error", 3, 3, 1, [2, 3]), "other": ("connected", 1, 1, 1, []), "idle": ("connected", 0, 0, 0, []), "crm": ("connected", 3, 1, 0, []),
        "sheet": ("connected", 2, 0, 0, []), "docs": ("connected", 1, 0, 0, []), "odd": ("error", None, 0, 0, [])}
    assert "metric 2" in got["sql"].message and "fax" in got["odd"].message and all(r.message for r in got.values())


def test_no_report_has_a_metric_that_fails_when_run(spark, base):
    reports = (metrics.metric_series, metrics.period_compare, metrics.metric_grid, metrics.movement_buckets, metrics.metric_by_timestamp, metrics.grid_summary, metrics.top_movers)
    for report in reports:
        assert {r.metric_id for r in report(spark, base).select("metric_id").collect()} <= {1, 4}
