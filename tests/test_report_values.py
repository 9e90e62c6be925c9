"""Hand-worked values of the reports over one small set of tables, made up for the test."""

import datetime as dt
import json

import pytest

from kpiloom.plans import  forecast, ingest, matrix, metrics, narrative
from kpiloom.tables import SCHEMAS

from .test_organisations import NOW, fact

D = dt.date
FACTS = [  # source, day, department, revenue, units
    ("a", D(2024, 12, 20), "Sales", 60.0, 6), ("a", D(2024, 12, 20), "Sales", 40.0, 4), ("a", D(2024, 11, 20), "Ops", 80.0, 8),
    ("b", D(2024, 12, 21), "Sales", 50.0, 1), ("b", D(2024, 12, 1), "Sales", 40.0, 2),
]
DAILY = [("h", D(2024, 10, 31) + dt.timedelta(days=t), "Sales", None, t) for t in range(1, 36)]


def metric(i, source, name, calculation, chart, category="Finance"):
    return (i, source, name, category, calculation, [], "monthly", chart, None, None, True, NOW)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    graph = json.dumps({"total_revenue": {"current": 100, "previous": 80, "change": 20, "change_percentage": 25.0}})
    article = lambda i, asked: (i, 1, D(2024, 12, 31), "Revenue up", "", "Financial", "", " Weekly", graph, asked)
    request = lambda i, day, period: (i, 1, day, period, NOW)
    oid = {"$oid": "1"}
    docs = [{"_id": oid, "name": "A", "department": "Sales", "dateOfJoining": {"$date": "2024-02-03T01:00:00Z"}, "updated_at": "2024-01-01"},
            {"_id": oid, "name": "B", "department": "Sales", "dateOfJoining": "2024-02-03"}, {"_id": oid, "name": "C", "department": "sales", "dateOfJoining": {"$date": "2024-02-03T01:00:00Z"}}]
    record = lambda title, category="x": {"title": title, "content": "", "category": category}
    remote = [("a", "Total Revenue", 100, 80), ("a", "avg price", 10, 8), ("b", "total.revenue", 50, 40), ("b", "avg-price", 20, 12), ("b", "net income", 5, 5)]
    tables = {
        "organizations": [(1, "One", False, True, NOW), (2, "Two", False, True, NOW)],
        "data_sources": [(s, org, s, kind, "t", None, NOW, NOW) for s, org, kind in (("a", 1, "mysql"), ("b", 1, "postgresql"), ("crm", 1, "salesforce"), ("h", 2, "mysql"))],
        "metric_catalog": [
            metric(1, "a", "Total Revenue", "SUM(revenue)", "line"), metric(2, "a", "avg price", "AVG(revenue)", "Line Chart"), metric(3, "b", "total.revenue", "SUM(revenue)", "bar"),
            metric(4, "b", "avg price", "AVG(revenue)", "table"), metric(5, "crm", "Deals", "COUNT(*)", "line", "Other"), metric(6, "h", "units", "SUM(units_sold)", "line")],
        "analytics_configs": [(1, "a", [1, 2, 99], ["month"], ["Department", "region"], None, 1.0, True), (2, "a", [1], ["month"], [], None, 1.0, False)],
        "daily_facts": [fact(*r) for r in FACTS + DAILY],
        "lineitem": [(1, 1, 1, i, 5.0 * i, 10.0 * i, None if i == 1 else 0.1, 0.0, "N", "O", NOW) for i in (1, 2, 3)],
        "metric_results": [(s, name, None, f"2024-{month}-01", str(v), "monthly", NOW) for s, name, *values in remote for month, v in zip((12, 11), values)],
        "articles": [article("new", []), article("old", ["second?", "first?"])],
        "feed_requests": [request(1, D(2024, 12, 5), " Daily"), request(2, D(2024, 12, 24), "weekly"), request(3, D(2024, 12, 10), "weekly"), request(4, D(2024, 3, 10), "monthly"), request(5, D(2024, 3, 10), None)],
        "employee_docs": [(str(i), "docs", json.dumps(d), NOW) for i, d in enumerate(docs)],
        "sheet_rows": [("s", 1, ["Date", "Revenue", ""]), ("s", 2, ["2024-05-02", ""]), ("s", 3, ["x", "1", "2", "3"])],
        "model_replies": [(1, 1, None, "articles", json.dumps([record("T"), record("T "), record("T"), record("T", "y"), {"title": "T"}]), NOW)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows(df, *columns, where="true"):
    rounded = lambda v: round(v, 4) if isinstance(v, float) else v
    return {tuple(map(rounded, r)) for r in df.where(where).select(*columns).collect()}


def test_period_comparison_and_moves(spark, base):
    values = ["metric_id", "current_value", "previous_value", "change", "change_pct"]
    compared = metrics.period_compare(spark, base).where("source_id <> 'h'")
    assert rows(compared, *values, where="time_range = 'month'") == {(1, 100, 80, 20, 25), (2, 50, 80, -30, -37.5), (3, 90, 40, 50, 125), (4, 45, 40, 5, 12.5)}
    assert rows(compared, *values, where="time_range = 'quarter' and metric_id = 1") == {(1, 180, 0, 180, 0)}
    moves = metrics.movement_buckets(spark, base)
    assert rows(moves, "metric_id", "bucket", where="time_range = 'month' and metric_id < 5") == {(1, "top"), (2, "concerning"), (3, "top"), (4, "top")}
    movers = metrics.top_movers(spark, base)
    assert rows(movers, "metric_id", "kind", "rank", where="source_id <> 'h'") == {(1, "improvement", 1), (2, "attention", 2), (3, "improvement", 1), (4, "improvement", 2)}


def test_grid_and_points(spark, base):
    grid = metrics.metric_grid(spark, base)
    assert rows(grid, "metric_id", "date", "department", "value", where="metric_id < 5") == {
        (1, D(2024, 12, 20), "Sales", 100), (2, D(2024, 12, 20), "Sales", 50), *((m, d, "Sales", v) for m in (3, 4) for d, v in ((D(2024, 12, 21), 50), (D(2024, 12, 1), 40)))}
    summary = metrics.grid_summary(spark, base)
    assert rows(summary, "metric_id", "total", "mean", "min_value", "max_value", "is_largest", where="metric_id < 5") == {
        (1, 100, 100, 100, 100, True), (2, 50, 50, 50, 50, False), (3, 90, 45, 40, 50, True), (4, 90, 45, 40, 50, False)}
    points = metrics.metric_by_timestamp(spark, base)
    assert rows(points, "metric_id", "date", "value", where="metric_id < 5") == {(1, D(2024, 12, 20), 100), (3, D(2024, 12, 21), 50), (3, D(2024, 12, 1), 40)}


def test_months_side_by_side_and_scorecard(spark, base):
    pairs = narrative.align_periods(spark, base)
    assert rows(pairs, "metric_id", "current_value", "previous_value", "change_pct", where="metric_id < 5") == {(1, 100, 80, 25), (2, 50, 80, -37.5), (3, 90, 0, 0), (4, 45, 0, 0)}
    card = metrics.org_scorecard(spark, base)
    assert rows(card, "metric_id", "current_value", "previous_value", "trend", "data_available", "n_metrics", where="organization_id = 1") == {
        (1, 100, 80, "up", True, 2), (2, 50, 80, "down", True, 2), (3, 90, 90, "stable", True, 2), (4, 45, 45, "stable", True, 2), (5, 0, 0, "stable", False, 1)}


def test_analytics_run(spark, base, tmp_path):
    run = matrix.analytics_matrix(spark, base, out=str(tmp_path / "run"))
    assert rows(run, "config_id", "metric_id", "dimension", "member", "current_value", "previous_value", "change_pct", "trend") == {
        (1, 1, None, None, 100, 80, 25, "up"), (1, 2, None, None, 50, 80, -37.5, "down"),
        *((1, m, "Department", d, c, p, None, "stable") for m, c in ((1, 100), (2, 50)) for d, c, p in (("Sales", c, None), ("Ops", None, 80)))}
    summary = {(1, 1, 1, 0, 2, ("1/month", "2/month"))}
    for found in (matrix.movement_summary(spark, base), spark.read.parquet(str(tmp_path / "run" / "summary"))):
        assert {(*r[:-1], tuple(r.notable)) for r in found.collect()} == summary
    assert rows(spark.read.parquet(str(tmp_path / "run" / "skipped")), "kind", "item", "reason") == {("metric", "99", "missing"), ("dimension", "region", "missing")}


def test_charts_and_categories(spark, base):
    traits = narrative.metric_traits(spark, base)
    assert rows(traits, "metric_id", "is_percentage", "is_large", "significant", "minimal", "value_range", "decimals", "financial", "count", where="metric_id in (1, 3)") == {
        (1, True, False, True, False, 100, 0, True, True), (3, True, False, False, True, 90, 0, True, True)}
    spec = narrative.chart_spec(spark, base)
    assert rows(spec, "metric_id", "chart_type", "stack_type", "show_points", "show_labels", "axis_label", "format_type", where="metric_id in (1, 3)") == {
        (1, "bar", None, False, True, "Amount ($)", "currency"), (3, "area", None, True, False, "Amount ($)", "currency")}
    assert rows(narrative.chart_type_simple(spark, base), "metric_id", "chart_type", where="metric_id < 5") == {(1, "bar"), (2, "pie"), (3, "pie"), (4, "pie")}
    assert rows(narrative.metric_category(spark, base), "metric_id", "business_category", where="metric_id in (1, 2, 5)") == {(1, "Financial"), (2, "Financial"), (5, "Other")}


def test_documents_and_sheets(spark, base):
    assert rows(ingest.document_scan(spark, base), "doc_id", "name", "joined_at", "updated_at") == {("1", "A", dt.datetime(2024, 2, 3, 1), None)}
    assert rows(ingest.header_grid_scan(spark, base), "row_number", "position", "field", "value") == {
        (2, 1, "Date", "2024-05-02"), (2, 2, "Revenue", ""), (2, 3, "", None), (3, 1, "Date", "x"), (3, 2, "Revenue", "1"), (3, 3, "", "2")}


def test_forecast_scores(spark, base):
    (r,) = forecast.forecast_accuracy(spark, base).where("metric_id = 6").collect()
    mape = sum(700 / t for t in range(8, 36)) / 28
    assert (r.n_scored, r.mae, r.mse, r.rmse, r.quality) == (28, 7, 49, 7, "low") and abs(r.mape - mape) < 1e-9
    assert rows(forecast.forecastable_metrics(spark, base), "metric_id", "points", "confidence") == {(6, 35, 0.6)}
    fits = spark.createDataFrame([(1, m, 1, D(2025, 1, 1), v, s) for m, v, s in (("sarima", 20.0, "ok"), ("holt_winters", 10.0, "ok"), ("additive", None, "failed: x"))],
                                 "metric_id long, model string, step int, period date, value double, status string")
    (r,) = forecast.ensemble(fits).collect()
    assert (r.value, r.n_models, r.models) == (15.0, 2, ["holt_winters", "sarima"])
