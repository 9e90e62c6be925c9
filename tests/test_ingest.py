"""Fact ingest, merges and snapshot writes."""

import datetime as dt
from pyspark.sql.types import StructType

from kpiloom.plans import ingest
from kpiloom.session import scratch_path
from kpiloom.sources import sinks
from kpiloom.tables import load

T1, T2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)


def fact(day, product, revenue, loaded):
    return ("s", 1, dt.date(2024, 1, day), "Sales", product, "l", revenue, None, 1, None, None, 1, 1, 1, loaded)


def test_append_keeps_the_multiset(spark, sf001):
    raw = load(spark, sf001, "daily_facts")
    out = ingest.append_rows(spark, sf001)
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0


def test_upsert_rows_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "article_id string, v int")
    incoming = spark.createDataFrame([("b", 20), ("c", 3)], "article_id string, v int")
    once = sinks.upsert(stored, incoming, ["article_id"])
    twice = sinks.upsert(once, incoming, ["article_id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 20), ("c", 3)]


def test_snapshot_never_overwrites(spark):
    path = scratch_path(spark, "snap")
    sinks.write_snapshot(spark, spark.range(3), path)
    try:
        sinks.write_snapshot(spark, spark.range(5), path)
        raised = False
    except Exception:
        raised = True
    assert raised and spark.read.parquet(path).count() == 3
