"""Hold-out evaluation and forecasts a year ahead, on made-up series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kpiloom.operators import forecast as FC
from kpiloom.plans import forecast
from kpiloom.tables import SCHEMAS

START = dt.date(2022, 1, 1)


def points(spark, series):
    rows = [(i, START + dt.timedelta(days=d), float(v)) for i, values in series.items() for d, v in values]
    return spark.createDataFrame(rows, "metric_id long, date date, value double")


def test_backtest_errors_and_choice(spark):
    wave = [(d, 100 + d + 10 * math.sin(d)) for d in range(0, 240, 2)]
    series = {1: wave, 2: [(d, 5.0) for d in range(60)], 3: [(d, d) for d in range(59)]}
    got = {(r.metric_id, r.model): r for r in FC.backtest(points(spark, series)).collect()}
    assert {i for i, _ in got} == {1, 2} and len(got) == 8
    values, m = [v for _, v in wave], 90
    errors = [values[m + k] - values[m - 7 + k % 7] for k in range(30)]
    naive = got[1, "naive"]
    assert naive.n_train == m and math.isclose(naive.mae, sum(map(abs, errors)) / 30)
    assert math.isclose(naive.rmse, math.sqrt(sum(e * e for e in errors) / 30))
    assert math.isclose(naive.mape, 100 * sum(abs(e) / values[m + k] for k, e in enumerate(errors)) / 30)
    assert all(r.mape < 1 for (i, _), r in got.items() if i == 2)
    for i in (1, 2):
        ranked = sorted((r for (j, _), r in got.items() if i == j), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == [1, 2, 3, 4] and ranked == sorted(ranked, key=lambda r: (r.mae, r.model))
        chosen = FC.model_choice(points(spark, {i: series[i][:-30]})).first().model
        assert [r.model for r in ranked if r.selected] == [chosen]


def test_held_out_points_change_no_forecast(spark):
    known = [(d, 50 + d % 7 + d / 3) for d in range(70)]
    # With forecast f, errors against all a and all b sum to 30 |b - a| where f lies between them.
    low, high = ([*known, *((70 + k, v) for k in range(30))] for v in (-1e6, 1e6))
    got = {(r.metric_id, r.model): r for r in FC.backtest(points(spark, {1: low, 2: high})).collect()}
    for model in (*FC.MODELS, "naive"):
        assert math.isclose(got[1, model].mae + got[2, model].mae, 2e6, rel_tol=1e-12)
        assert got[1, model].selected == got[2, model].selected


def test_backtest_reads_and_sorts_the_histories_once(spark):
    plan = FC.backtest(points(spark, {1: [(d, d) for d in range(60)]}))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ") == 1 and plan.count("Sort [metric_id#") == 2  # the second ranks the models


def test_short_histories_are_fitted_by_many_tasks(spark):
    fits = FC.fit_models(points(spark, {i: [(d, i + d) for d in range(20)] for i in range(60)}), ["holt_winters"])
    assert fits.select(F.spark_partition_id()).distinct().count() > 4


def test_naive_forecasts_are_made_by_many_tasks(spark):
    made = FC.spread_bounds(FC.seasonal_naive_forecast(points(spark, {i: [(d, i + d) for d in range(20)] for i in range(60)})))
    assert made.select(F.spark_partition_id()).distinct().count() > 4


def test_accuracy_sorts_each_history_once(spark):
    series = {1: [(d, d * d) for d in range(50)], 2: [(d, d % 7) for d in range(9)], 3: [(d, 1) for d in range(7)]}
    got = FC.seasonal_naive_accuracy(points(spark, series))
    assert got._jdf.queryExecution().executedPlan().toString().count("Sort [metric_id") == 1
    rows = {r.metric_id: r for r in got.collect()}
    assert {i: r.n_scored for i, r in rows.items()} == {1: 30, 2: 2} and rows[2].mae == 0
    assert math.isclose(rows[1].mae, sum(d * d - (d - 7) ** 2 for d in range(20, 50)) / 30)


@pytest.fixture(scope="module")
def year_ahead(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("snapshots")
    days = 3 * 366
    laws = {"constant": lambda d: 7.0, "line": lambda d: 100 + 0.5 * d, "season": lambda d: 200 + 100 * math.sin(2 * math.pi * d / 365.25)}
    rows = [("s", f" {name.title()}", START + dt.timedelta(days=d), f(d), dt.datetime(2025, 1, 1)) for name, f in laws.items() for d in range(days)]
    rows += [("s", "constant", START, 9e9, dt.datetime(2024, 1, 1)), ("s", "constant", START, None, dt.datetime(2026, 1, 1)), ("s", "constant", START, math.inf, dt.datetime(2026, 1, 1))]
    rows += [("s", "short", dt.date(2024, 5, 1) + dt.timedelta(days=d), 1.0 + d, dt.datetime(2025, 1, 1)) for d in range(16)] + [("s", "one", START, 3.0, dt.datetime(2025, 1, 1))]
    spark.createDataFrame(rows, SCHEMAS["metric_snapshots"]).write.parquet(str(folder / "metric_snapshots.parquet"))
    return laws, forecast.long_range_forecast(spark, str(folder), str(folder / "out")).collect(), spark.read.parquet(str(folder / "out" / "failed")).collect()


def test_a_year_ahead_continues_known_laws(year_ahead):
    laws, rows, _ = year_ahead
    start = {"daily": lambda p: p, "weekly": lambda p: p - dt.timedelta(days=6), "monthly": lambda p: p.replace(day=1), "quarterly": lambda p: p.replace(day=1, month=p.month - 2)}
    for name, allowed in (("constant", 0.01), ("line", 0.02), ("season", 0.05)):
        own = [r for r in rows if r.metric == name]
        assert len(own) == 365 + 52 + 12 + 4
        for r in own:
            first = (start[r.resolution](r.period) - START).days
            span = range(first, (r.period - START).days + 1)
            truth = sum(map(laws[name], span)) / len(span)
            assert abs(r.value - truth) <= allowed * abs(truth), (name, r)
            assert r.lower <= r.value <= r.upper


def test_series_without_a_forecast_are_reported(year_ahead):
    _, rows, failed = year_ahead
    assert {r.resolution for r in rows if r.metric == "short"} == {"daily"}
    assert {(r.metric, r.resolution) for r in failed} == {("one", x) for x in ("daily", "weekly", "monthly", "quarterly")} | {("short", x) for x in ("weekly", "monthly", "quarterly")}
    assert all(r.error for r in failed)
