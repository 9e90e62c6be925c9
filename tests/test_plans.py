"""Physical plan checks: filters reach the scan and the hot path stays in the JVM."""

from kpiloom.plans import metrics, trends


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_reach_the_parquet_scan(spark, sf001):
    text = plan_text(metrics.metric_series(spark, sf001))
    assert "PushedFilters: [" in text and "GreaterThanOrEqual(date" in text


def test_no_python_in_metric_evaluation(spark, sf001):
    for df in (metrics.kpi_snapshot(spark, sf001), trends.trend_strength(spark, sf001)):
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "FlatMapGroupsInPandas" not in text
