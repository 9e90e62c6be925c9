"""Onboarding, exact quartiles and merged trends on rows made up for the test."""

import datetime as dt

import numpy as np

from kpiloom.operators.quantiles import exact_quantiles
from kpiloom.plans import profile, trends
from kpiloom.tables import SCHEMAS

from .test_organisations import NOW, catalog_row, fact


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))


def test_onboarding_writes_catalog_profile_and_problems(spark, tmp_path):
    source = lambda s, kind, column: (s, 1, s, kind, "t", column, NOW, NOW)
    facts = [fact("a", dt.date(2024, 1, d), "x" if d < 3 else "y", float(d), None) for d in (1, 2, 3)] + [fact("gone", None, "x", 1.0, 1), fact("crm", dt.date(2024, 1, 1), "x", 1.0, 1)]
    write(spark, tmp_path, data_sources=[source("a", "mysql", "no_such"), source("gone", "mysql", "date"), source("idle", " MySQL", None), source("crm", "salesforce", None)],
          metric_catalog=[catalog_row(5, "a", "SUM(costs)")], daily_facts=facts)
    got = {(r.source_id, r.metric): r for r in profile.onboard_sources(spark, str(tmp_path), str(tmp_path / "one")).collect()}
    assert {s for s, _ in got} == {"a", "gone"}
    r = got["a", "revenue"]
    assert (r.date_column, r.date_valid, r.calculation, r.value) == ("date", True, "SUM(revenue)", 6.0) and not got["gone", "revenue"].date_valid
    read = lambda name, run="one": spark.read.parquet(str(tmp_path / run / name))
    assert {r.source_id: r.problem for r in read("problems").collect()} == {"idle": "no rows", "gone": "date column is not complete enough"}
    catalog = read("metric_catalog")
    added = {r.name for r in catalog.where("metric_id <> 5").collect()}
    assert added == {m for (s, m), r in got.items() if s == "a" and r.value is not None} and catalog.where("metric_id = 5").count() == 1
    columns = {(r.source_id, r.column_name): (r.n_rows, r.non_null, r.n_distinct) for r in read("profile").collect()}
    assert columns["a", "department"] == (3, 3, 2) and columns["a", "units_sold"] == (3, 0, 0) and columns["gone", "date"] == (1, 0, 0) and ("crm", "date") not in columns


def test_quartiles_do_not_need_a_shared_exchange(spark):
    rng = np.random.default_rng(4)
    values = {"hot": rng.integers(0, 50, 5000).astype(float), "few": np.array([1.0, 2.0, 3.0, 10.0]), "one": np.array([7.0])}
    rows = spark.createDataFrame([(k, float(v)) for k, own in values.items() for v in own] + [("few", None)], "k string, v double").repartition(7)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.k: (r.q1, r.q3) for r in exact_quantiles(rows, ["k"], "v", {"q1": 0.25, "q3": 0.75}, partitions=16).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert got == {k: tuple(np.quantile(own, [0.25, 0.75])) for k, own in values.items()}


def test_a_source_of_several_organisations_counts_once(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = [fact("a", day, "x", 1.0, 1), ("a", 3, *fact("a", day, "x", 10.0, 1)[2:]), fact("b", day, "x", 100.0, 1)]
    write(spark, tmp_path, daily_facts=rows)
    assert {(r.organization_id, r.value) for r in trends.merge_trends(spark, str(tmp_path)).collect()} == {(3, 11.0), (7, 100.0)}

