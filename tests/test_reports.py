"""Jobs write their side tables and reports beside their results."""

import datetime as dt
import json
import os

from kpiloom.plans import forecast, ingest, metrics, narrative
from kpiloom.tables import load


def test_fact_jobs_report_their_row_counts(spark, odd, tmp_path):
    facts = load(spark, odd, "daily_facts")
    n = facts.count()
    kept = ingest.ingest_daily_facts(spark, odd, out=f"{tmp_path}/ingest").count()
    r = spark.read.parquet(f"{tmp_path}/ingest/report").first()
    bad = spark.read.parquet(f"{tmp_path}/ingest/daily_facts_quarantine")
    assert r.n_read == n == r.n_kept + r.n_replaced + r.n_quarantined and r.n_kept == kept
    assert r.n_quarantined == bad.count() > 0 and bad.where("reason IS NULL").count() == 0
    left = ingest.delete_where(spark, odd, out=f"{tmp_path}/delete").count()
    assert spark.read.parquet(f"{tmp_path}/delete/report").first().n_removed == n - left


def test_update_reports_matched_and_modified_metrics(spark, odd, tmp_path):
    ingest.update_where(spark, odd, out=str(tmp_path / "u"))
    low = [r for r in load(spark, odd, "metric_catalog").collect() if r.confidence_score is not None and r.confidence_score < 0.6]
    assert tuple(spark.read.parquet(f"{tmp_path}/u/report").first()) == (len(low), sum(bool(r.is_active) for r in low))


def test_documents_and_sheets_keep_what_is_odd(spark, odd, tmp_path):
    ingest.ingest_employee_docs(spark, odd, out=f"{tmp_path}/docs")
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_path}/docs/quarantine").collect()}
    assert reasons and reasons <= {"invalid_json", "no_joining_date"}
    ingest.ingest_sheet_exports(spark, odd, out=f"{tmp_path}/sheets")
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/sheets/rows").select("width_flag").distinct().collect()} <= {None, "short", "long"}


def test_metric_reports(spark, odd, tmp_path):
    verdicts = metrics.validate_metrics(spark, odd, out=f"{tmp_path}/v").collect()
    good = {r.connection_id for r in verdicts if r.accepted}
    errors = {r.connection_id for r in spark.read.parquet(f"{tmp_path}/v/errors").collect()}
    assert errors == {r.connection_id for r in verdicts} - good
    pairs = narrative.align_periods(spark, odd, out=f"{tmp_path}/a").count()
    assert spark.read.parquet(f"{tmp_path}/a/pairs").where("chart_type IS NOT NULL").count() == pairs > 0
    narrative.metric_category(spark, odd, out=f"{tmp_path}/c")
    assert spark.read.parquet(f"{tmp_path}/c/names").where("size(metrics) = 0").count() == 0


def test_forecast_reports(spark, odd, tmp_path):
    steps = forecast.forecast_auto(spark, odd, out=f"{tmp_path}/f").select("metric_id").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/f/quality").where("status = 'ok'").count() == steps
    fitted = {r.metric_id for r in forecast.forecast_ensemble(spark, odd, out=f"{tmp_path}/e").select("metric_id").distinct().collect()}
    assert fitted.isdisjoint(r.metric_id for r in spark.read.parquet(f"{tmp_path}/e/failed").collect())
