"""Hand-worked cases of the series, calendar, change, formatting and link rules."""

import datetime as dt

import pytest

from kpiloom.functions import changes
from kpiloom.operators import forecast as FC
from kpiloom.operators import series as S
from kpiloom.operators.compare import latest_vs_previous
from kpiloom.operators.quantiles import exact_quantiles
from kpiloom.plans.metrics import movement_bucket
from kpiloom.plans.narrative import mentions

SERIES = [10, 12, 11, 15, 15, 14, 18]
D0 = dt.date(2024, 1, 1)


def series_df(spark, values, key="s"):
    rows = [(key, D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_id string, date date, value double")


def test_latest_against_previous(spark):
    s = series_df(spark, SERIES).withColumnRenamed("date", "period")
    r = latest_vs_previous(s, ["source_id"]).first()
    assert (r.current_value, r.previous_value, r.change_pct, r.trend) == (18.0, 14.0, 28.57, "up")


def test_lone_point_is_its_own_previous(spark):
    s = series_df(spark, [7]).withColumnRenamed("date", "period")
    r = latest_vs_previous(s, ["source_id"]).first()
    assert (r.previous_value, r.change, r.change_pct, r.trend) == (7.0, 0.0, 0.0, "stable")


def test_forward_moving_averages(spark):
    rows = S.moving_averages(series_df(spark, SERIES), ["source_id"]).orderBy("date").collect()
    ma3 = [None if r.ma3 is None else round(r.ma3, 2) for r in rows]
    ma7 = [None if r.ma7 is None else round(r.ma7, 2) for r in rows]
    assert ma3 == [11.0, 12.67, 13.67, 14.67, 15.67, None, None]
    assert ma7 == [13.57] + [None] * 6


def test_point_and_overall_trend(spark):
    s = series_df(spark, SERIES)
    assert [r.trend for r in S.point_trends(s, ["source_id"]).orderBy("date").collect()] == [
        "stable", "up", "down", "up", "stable", "down", "up"]
    assert S.overall_trends(s, ["source_id"]).first().trend == "up"


def test_trend_strength(spark):
    r = S.trend_strengths(series_df(spark, SERIES), ["source_id"]).first()
    assert (r.strength, r.consistency, r.volatility) == ("weak", 20.0, 16.24)
    short = S.trend_strengths(series_df(spark, [3]), ["source_id"]).first()
    assert (short.strength, short.consistency, short.volatility) == ("insufficient_data", 0.0, 0.0)


@pytest.mark.parametrize("c,p,expected", [
    (120, 100, (20, 20, 20, 20)),
    (-50, -100, (50, -50, -50, -50)),
    (5, 0, (100, 0, 100, None)),
    (-5, 0, (0, 0, 0, None)),
    (0, 10, (-100, -100, -100, None)),
])
def test_percentage_conventions(spark, c, p, expected):
    df = spark.createDataFrame([(float(c), float(p))], "c double, p double")
    r = df.select(*[fn("c", "p").alias(n) for n, fn in changes.CONVENTIONS.items()]).first()
    assert tuple(r) == expected


@pytest.mark.parametrize("values,weekly,monthly", [([5] * 13, False, None), ([5] * 14, True, None), ([5] * 60, True, True)])
def test_seasonality_cases(spark, values, weekly, monthly):
    r = S.seasonality_flags(series_df(spark, values), ["source_id"]).first()
    assert (r.weekly, r.monthly) == (weekly, monthly)


@pytest.mark.parametrize("values,model", [([5] * 13, "holt_winters"), ([1, 2, 3] * 10, "sarima"), ([5] * 60, "additive")])
def test_model_choice(spark, values, model):
    h = series_df(spark, values).withColumnRenamed("source_id", "metric_id")
    assert FC.model_choice(h, ["metric_id"]).first().model == model


def test_exact_quartiles(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)] + [("b", 4.0)], "k string, v double")
    got = {r.k: (r.q1, r.q3) for r in exact_quantiles(df, ["k"], "v", {"q1": 0.25, "q3": 0.75}, partitions=3).collect()}
    assert got == {"a": (1.75, 4.75), "b": (4.0, 4.0)}


def test_quartiles_do_not_depend_on_partitioning(spark):
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", float(i)) for i in range(11)]
    df = spark.createDataFrame(rows, "k string, v double")
    a = sorted(exact_quantiles(df, ["k"], "v", {"m": 0.5}, partitions=1).collect())
    b = sorted(exact_quantiles(df.repartition(7), ["k"], "v", {"m": 0.5}, partitions=13).collect())
    assert a == b


def test_movement_buckets(spark):
    df = spark.createDataFrame([(10.0,), (10.01,), (-10.01,), (-10.0,)], "p double")
    assert [r[0] for r in df.select(movement_bucket("p")).collect()] == ["stable", "top", "concerning", "stable"]


def test_spread_bounds(spark):
    pts = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0), (2, 1, 10.0)], "metric_id int, step int, value double")
    got = {(r.metric_id, r.step): (round(r.value - r.lower, 6), round(r.upper - r.value, 6))
           for r in FC.spread_bounds(pts).collect()}
    assert got == {(1, 1): (9.8, 9.8), (1, 2): (9.8, 9.8), (2, 1): (1.96, 1.96)}


def test_value_and_token_links(spark):
    # Invented article text and chart data for the test.
    graph = '{"gross_sales": {"current": 10, "previous": 9, "change_percentage": 11.1},' \
            ' "net_margin": {"current": 1234.5, "previous": 1000, "change_percentage": -5.0}}'
    arts = spark.createDataFrame([("a1", 1, "Sales hit 1,234.50, down 5.0%", "", graph)],
                                 "article_id string, organization_id bigint, title string, content string, graph_data string")
    got = {r.metric: (r.by_token, r.by_number, r.linked) for r in mentions(arts).collect()}
    assert got == {"gross_sales": (True, False, True), "net_margin": (False, False, False)}
