"""Metric evaluation deals the rows of one large source to many tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.operators import evaluate
from kpiloom.operators.evaluate import evaluate_metrics


@pytest.fixture
def plain_joins(spark):
    """Neither broadcasts nor merged partitions, as with large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_days_of_one_source_are_spread(spark, plain_joins):
    first = dt.date(2024, 1, 1)
    rows = [("a", first + dt.timedelta(days=i % 100), "xyz"[i % 3], float(i)) for i in range(400)] + [(None, first, "x", 1.0), ("b", first, "x", 1.0)]
    facts = spark.createDataFrame(rows, "source_id string, date date, product string, revenue double")
    metrics = spark.createDataFrame(
        [("a", 1, "SUM(revenue)"), ("a", 2, "COUNT(DISTINCT product)"), ("a", 3, "SUM(revenue)"), ("c", 4, "SUM(revenue)")],
        "source_id string, metric_id int, expression string")
    values = evaluate_metrics(facts, metrics, by=["date"]).withColumn("task", F.spark_partition_id()).collect()
    assert {(v.metric_id, v.date): v.value for v in values} == {
        (m, first + dt.timedelta(days=d)): 3.0 if m == 2 else 4.0 * d + 600 for m in (1, 2, 3) for d in range(100)}
    assert len(values) == 300 and len({v.task for v in values}) > 3


def test_more_metrics_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(evaluate, "METRICS_PER_TASK", 2)
    tasks = spark.sparkContext.defaultParallelism + 5
    facts = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0)], "source_id string, date date, revenue double")
    metrics = spark.createDataFrame([("a", i, "SUM(revenue)") for i in range(2 * tasks)], "source_id string, metric_id int, expression string")
    values = evaluate_metrics(facts, metrics, by=["date"])
    assert f", {tasks})" in values._jdf.queryExecution().executedPlan().toString() and values.count() == 2 * tasks
