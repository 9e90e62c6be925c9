"""Stream jobs over replayed facts against the same aggregation run once."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.streaming import kpi_refresh, replay
from kpiloom.tables import SCHEMAS, load
from tests.helpers import assert_same


def test_replayed_refresh_equals_one_aggregation(spark, odd):
    streamed = replay.monthly_kpis(spark, odd)
    once = kpi_refresh.monthly_kpis(load(spark, odd, "daily_facts"))
    assert_same(streamed, once.select(streamed.columns).toPandas())


def test_late_rows_are_counted_not_summed(spark, odd):
    streamed = replay.daily_revenue_on_time(spark, odd)
    on_time = F.col("loaded_at") < F.date_add("date", 8).cast("timestamp_ntz")
    once = load(spark, odd, "daily_facts").groupBy("source_id", "date").agg(
        F.sum(F.when(on_time, F.col("revenue"))).alias("revenue"), F.count_if(on_time).alias("rows"),
        F.count_if(~on_time).alias("late_rows")).where("rows > 0")
    assert_same(streamed, once.select(streamed.columns).toPandas())


def test_parts_follow_each_other_and_hold_every_row(spark):
    loads = [None, *[dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i) for i in range(50)]]
    rows = spark.createDataFrame([(i, at) for i, at in enumerate(loads)], "id int, loaded_at timestamp_ntz")
    parts = [sorted(r.id for r in part.collect()) for part in replay.parts_by_arrival(spark, rows)]
    assert [i for part in parts for i in part] == list(range(51)) and all(parts)


def test_replay_of_no_rows(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMAS["daily_facts"])
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "daily_facts.parquet"))
    assert replay.monthly_kpis(spark, str(tmp_path)).collect() == []
