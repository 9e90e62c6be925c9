"""Calculation checks and the shared metric evaluator."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.operators.catalog import check_calculation
from kpiloom.operators.evaluate import evaluate_metrics
from kpiloom.tables import SCHEMAS

ROWS = [
    ("s1", 1, dt.date(2024, 1, 1), "Sales", "p1", "x", 100.0, 60.0, 2, 4.0, 10.0, 1, 1, 10, None),
    ("s1", 1, dt.date(2024, 1, 2), "Sales", "p2", "x", 50.0, 20.0, 1, None, 5.0, 0, 1, 5, None),
    ("s2", 2, dt.date(2024, 1, 1), "Ops", None, "y", None, 5.0, 3, 3.0, 1.0, 2, 0, 0, None),
]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(ROWS, SCHEMAS["daily_facts"])


@pytest.mark.parametrize("text,accepted,final", [
    ("SUM(revenue)", True, "SUM(revenue)"),
    ("sum(revenue) / nullif(sum(units_sold), 0)", True, "sum(revenue) / nullif(sum(units_sold), 0)"),
    ("revenue", True, "AVG(revenue)"),
    ('SUM("Revenue")', True, 'SUM("Revenue")'),
    ("COUNT(DISTINCT product)", True, "COUNT(DISTINCT product)"),
    ("SUM(revnue)", False, None),
    ("SUM(updated_at)", False, None),
    ("SUM(revenue) FROM daily_facts", False, None),
    ("DROP TABLE daily_facts", False, None),
    ("SUM(revenue); SELECT 1", False, None),
    ("(SUM(revenue)", False, None),
    ('SUM("Ad Spend")', False, None),
    ("reflect('java.lang.System', 'exit', '0')", False, None),
])
def test_calculation_checks(facts, text, accepted, final):
    _, ok, final_text, _, _ = check_calculation(facts, text)
    assert (ok, final_text) == (accepted, final)


def test_each_metric_sees_only_its_source(spark, facts):
    metrics = spark.createDataFrame(
        [("s1", 1, "SUM(revenue)"), ("s2", 2, "SUM(revenue)"), ("s1", 3, "COUNT(DISTINCT product)"),
         ("s2", 4, "SUM(costs) / NULLIF(SUM(units_sold), 0)")],
        "source_id string, metric_id bigint, expression string",
    )
    got = {r.metric_id: r.value for r in evaluate_metrics(facts, metrics).collect()}
    assert got == {1: 150.0, 2: None, 3: 2.0, 4: 5.0 / 3}


def test_evaluation_does_not_depend_on_partitioning_or_chunking(spark, facts):
    metrics = spark.createDataFrame(
        [("s1", 1, "SUM(revenue)"), ("s1", 2, "MAX(costs)"), ("s2", 3, "AVG(customer_satisfaction)")],
        "source_id string, metric_id bigint, expression string",
    )
    a = sorted(evaluate_metrics(facts, metrics, by=["date"]).collect())
    b = sorted(evaluate_metrics(facts.repartition(5), metrics, by=["date"], chunk_size=1).collect())
    assert a == b and len(a) == 5
