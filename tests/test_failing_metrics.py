"""One failing calculation must not change or stop the others' results."""

from pyspark.sql import functions as F

from kpiloom.operators.catalog import check_calculations, usable_metrics
from kpiloom.operators.evaluate import evaluate_metrics
from kpiloom.tables import load


def test_failing_calculations_are_null_and_leave_others_alone(spark):
    facts = spark.createDataFrame(
        [("a", "x", 10.0, 0), ("a", "y", 5.0, 0), ("b", "x", 8.0, 2)], "source_id string, department string, revenue double, units_sold int")
    metrics = spark.createDataFrame(
        [(1, "a", "SUM(revenue)"), (2, "a", "SUM(CAST(department AS INT))"), (3, "a", "SUM(revenue)/SUM(units_sold)"), (4, "b", "SUM(revenue)/SUM(units_sold)")],
        "metric_id int, source_id string, expression string")
    got = {r.metric_id: r.value for r in evaluate_metrics(facts, metrics).collect()}
    assert got == {1: 15.0, 2: None, 3: None, 4: 4.0}
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    texts = metrics.withColumnRenamed("expression", "calculation")
    verdicts = {r.calculation: r for r in check_calculations(facts, texts).collect()}
    bad = verdicts.pop("SUM(CAST(department AS INT))")
    assert not bad.accepted and "CAST_INVALID_INPUT" in bad.reason and all(v.accepted for v in verdicts.values())


def test_reports_survive_a_failing_catalog_metric(spark, odd):
    catalog, sources, facts = (load(spark, odd, t) for t in ("metric_catalog", "data_sources", "daily_facts"))
    usable = usable_metrics(catalog, sources, facts).select("source_id", "metric_id", "expression")
    broken = usable.limit(1).select("source_id", F.lit(-1).cast("long").alias("metric_id"), F.lit("SUM(CAST(department AS INT))").alias("expression"))
    rounded = lambda df: {r.metric_id: r.value and round(r.value, 4) for r in df.collect()}
    with_it = rounded(evaluate_metrics(facts, usable.unionByName(broken)))
    assert with_it.pop(-1) is None and with_it == rounded(evaluate_metrics(facts, usable))
