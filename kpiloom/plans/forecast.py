"""Forecasting jobs over the daily history of every usable metric."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as FC
from ..operators import long_range
from ..operators.catalog import validated_catalog
from ..session import scratch_path
from ..sources import sinks
from ..tables import load
from . import metrics as M
from .calendar import forecast_spine

HORIZON = 30
CHART_TYPES = ("line", "bar", "area")
FORECASTABLE_CHARTS = ("line", "bar", "area", "line_chart", "Line Chart")


def history(spark: SparkSession, base: str, as_of: dt.date = M.AS_OF) -> DataFrame:
    return M.history(spark, base, as_of)


def select_model(spark: SparkSession, base: str) -> DataFrame:
    """Model choice per metric history from its length, seasonality and stationarity."""
    return FC.model_choice(history(spark, base))


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """In-sample errors and quality grade of a seasonal-naive fit per metric."""
    return FC.seasonal_naive_accuracy(history(spark, base), horizon=HORIZON)


def forecast_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Spread and fixed-percentage bounds of a seasonal-naive forecast per metric."""
    points = FC.seasonal_naive_forecast(history(spark, base), horizon=HORIZON)
    return FC.spread_bounds(points).select(
        "metric_id", "step", "period", "value", "lower", "upper",
        (F.col("value") * 0.9).alias("lower_fixed"), (F.col("value") * 1.1).alias("upper_fixed"),
    )


def _fits(spark: SparkSession, base: str, models) -> DataFrame:
    return FC.fit_models(history(spark, base), models, HORIZON)


def forecast_holt_winters(spark: SparkSession, base: str) -> DataFrame:
    """Additive-trend, weekly-season exponential smoothing forecast per metric."""
    f = _fits(spark, base, ["holt_winters"]).where("status = 'ok'")
    return f.select("metric_id", "step", "period", "value")


def forecast_sarima(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal ARIMA(1,1,1)(1,1,1) season-12 forecast per metric."""
    f = _fits(spark, base, ["sarima"]).where("status = 'ok'")
    return f.select("metric_id", "step", "period", "value")


def forecast_additive(spark: SparkSession, base: str) -> DataFrame:
    """Piecewise-linear trend plus Fourier seasonality forecast with 95% intervals."""
    f = _fits(spark, base, ["additive"]).where("status = 'ok'")
    return f.select("metric_id", "step", "period", "value", "lower", "upper")


def ensemble(fits: DataFrame) -> DataFrame:
    ok = fits.where("status = 'ok'")
    return ok.groupBy("metric_id", "step").agg(
        F.first("period").alias("period"), F.avg("value").alias("value"),
        F.count("*").cast("int").alias("n_models"), F.array_sort(F.collect_list("model")).alias("models"),
    )


def forecast_ensemble(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-step mean of the models that fitted each metric. Metrics that no model could
    fit are written to ``failed`` with the messages."""
    out = out or scratch_path(spark, "forecast_ensemble")
    fits = sinks.write_snapshot(spark, _fits(spark, base, FC.MODELS), f"{out}/fits")
    sinks.write_snapshot(spark, failed_metrics(fits), f"{out}/failed")
    return ensemble(fits)


def failed_metrics(fits: DataFrame) -> DataFrame:
    """Metrics no model could fit, with the failure messages."""
    per = fits.groupBy("metric_id").agg(
        F.count_if(F.col("status") == "ok").alias("_ok"), F.collect_set("status").alias("errors")
    )
    return per.where(F.col("_ok") == 0).drop("_ok")


def auto_fits(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(chart-worthy metrics, fits of the model chosen for each one that has a history)."""
    metrics, facts = M.usable(spark, base)
    charted = metrics.where(F.col("visualization_type").isin(*CHART_TYPES))
    hist = M.history_of(charted, facts)
    choice = FC.model_choice(hist).select("metric_id", "model")
    return charted, FC.fit_models(hist.join(choice, "metric_id"), ["auto"], HORIZON)


def graded(charted: DataFrame, fits: DataFrame) -> DataFrame:
    """Errors, grade and status of each charted metric's fit. Metrics without a history or
    whose fit failed have status ``failed`` and no errors."""
    per_metric = fits.groupBy("metric_id", "model").agg(
        *[F.first(c).alias(c) for c in ("status", "n_points", "n_scored", "mae", "mse", "rmse", "mape")]
    )
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    return charted.select("metric_id").join(per_metric, "metric_id", "left").select(
        "metric_id", "model", F.when(ok, "ok").otherwise("failed").alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_points", "n_scored")],
        "mae", "mse", "rmse", "mape", F.when(ok, FC.quality(F.col("mape"))).alias("quality"),
    )


def forecast_auto(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """30-day forecast of every chart-worthy metric with its chosen model and spread bounds.
    Errors, grade and status per metric are written to ``quality``, beside the fits."""
    out = out or scratch_path(spark, "forecast")
    charted, fits = auto_fits(spark, base)
    fits = sinks.write_snapshot(spark, fits, f"{out}/fits")
    sinks.write_snapshot(spark, graded(charted, fits), f"{out}/quality")
    ok = fits.where("status = 'ok'").select("metric_id", "model", "step", "period", "value")
    return FC.spread_bounds(ok).select("metric_id", "model", "step", "period", "value", "lower", "upper")


def forecast_quality(spark: SparkSession, base: str) -> DataFrame:
    """In-sample errors and quality grade of each automatic forecast."""
    return graded(*auto_fits(spark, base))


def forecastable_metrics(spark: SparkSession, base: str, as_of: dt.date = M.AS_OF) -> DataFrame:
    """Active chart metrics with an aggregate calculation and at least 30 daily points,
    with an adjusted confidence score."""
    catalog, sources, facts = M._inputs(spark, base)
    checked = validated_catalog(catalog, sources, facts)
    calc = F.lower("calculation")
    agg_word = F.lit(False)
    for w in ("sum", "avg", "count", "min", "max", "mean", "median"):
        agg_word = agg_word | calc.contains(w)
    cands = checked.where(F.col("is_active") & F.col("visualization_type").isin(*FORECASTABLE_CHARTS) & agg_word)
    usable = cands.where("accepted")
    points = M.history_of(usable, facts, as_of).groupBy("metric_id").agg(F.count("*").alias("points"))
    conf = F.when(F.coalesce("confidence_score", F.lit(0.0)) == 0, 0.5).otherwise(F.col("confidence_score"))
    conf = conf + F.when(F.col("points") > 180, 0.2).otherwise(0.0) + F.when(
        F.col("aggregation_period").isin("daily", "weekly", "monthly"), 0.1
    ).otherwise(0.0)
    return usable.join(points, "metric_id").where(F.col("points") >= 30).select(
        "metric_id", "category", "points", F.least(conf, F.lit(1.0)).alias("confidence")
    )


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every model's errors on the last 30 known days of each metric, forecast from the days
    before, with their ranks and the model that would have been chosen."""
    return FC.backtest(history(spark, base), held_out=HORIZON)


def long_range_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Remote metrics a year ahead by day, week, month and quarter, with 95% intervals.

    Series and resolutions that could not be forecast are written to ``failed`` with the reason,
    beside the forecasts."""
    out = out or scratch_path(spark, "long_range")
    values = sinks.write_snapshot(spark, long_range.daily_values(load(spark, base, "metric_snapshots")), f"{out}/values")
    points, last = long_range.at_resolutions(values)
    calendar = forecast_spine(last, long_range.SERIES, "next_12_months")
    fits = sinks.write_snapshot(spark, long_range.forecast(points, calendar), f"{out}/fits")
    sinks.write_snapshot(spark, fits.where("error is not null").select("source_id", "metric", "resolution", "error"), f"{out}/failed")
    return fits.where("error is null").select("source_id", "metric", "resolution", "step", "period", "value", "lower", "upper")
