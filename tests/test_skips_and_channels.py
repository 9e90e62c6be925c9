"""Skipped configuration items and spreadsheet channel shares."""

from pyspark.sql import functions as F

from kpiloom.operators.catalog import validated_catalog
from kpiloom.plans import ingest, matrix
from kpiloom.tables import load


def test_listed_metrics_are_either_skipped_or_usable(spark, odd):
    skipped = matrix.config_skips(spark, odd)
    catalog, sources, facts = (load(spark, odd, t) for t in ("metric_catalog", "data_sources", "daily_facts"))
    usable = {r.metric_id for r in validated_catalog(catalog, sources, facts).where("is_active and accepted").collect()}
    listed = {(r.config_id, m) for r in load(spark, odd, "analytics_configs").where("is_active").collect() for m in r.metrics if m is not None}
    got = skipped.where("kind = 'metric'").collect()
    assert {(r.config_id, int(r.item)) for r in got} == {x for x in listed if x[1] not in usable}
    known = {r.metric_id for r in catalog.collect()}
    assert got and all((r.reason == "missing") == (int(r.item) not in known) for r in got)
    assert {r.item for r in skipped.where("kind = 'dimension'").collect()} <= {"region"}


def test_channel_sums_add_up_to_the_sheets_month(spark, tmp_path):
    # Made-up spreadsheet rows: two channels, one empty cell, and a row without a channel cell.
    rows = [("s", 1, ["Date", "Revenue", "Channel"]), ("s", 2, ["2024-01-02", "$1,000", "web"]), ("s", 3, ["2024-01-09", "500", " web"]),
            ("s", 4, ["2024-01-09", "300", "shop"]), ("s", 5, ["2024-01-10", "200"]), ("s", 6, ["", "9", "web"])]
    spark.createDataFrame(rows, "sheet_id string, row_number int, cells array<string>").write.parquet(str(tmp_path / "sheet_rows.parquet"))
    got = {r.channel: (r.revenue, r.revenue_pct, r.orders, r.orders_pct) for r in ingest.sheet_channel_breakdown(spark, str(tmp_path)).collect()}
    assert got == {"web": (1500.0, 75.0, None, 0.0), "shop": (300.0, 15.0, None, 0.0)}
    assert ingest.sheet_kpi_series(spark, str(tmp_path)).agg(F.sum("revenue")).first()[0] == 2000.0
