"""Forecasts a year ahead from several years of daily values, at four resolutions.

A series is fitted by its daily values and by their means per whole week, month and quarter.
Every fit is one least-squares regression on a straight line and yearly (for days also weekly)
waves, with prediction intervals from its residuals. Each group is one bounded series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import normalize_metric_name

YEAR = 365.25
DAYS = {"daily": 1, "weekly": 7, "monthly": 30, "quarterly": 91}  # of a bucket, about
WAVES = {"daily": 4, "weekly": 4, "monthly": 3, "quarterly": 1}  # yearly waves
LEAST_YEARS = 2  # of history, before yearly waves can be told from a trend

SERIES = ["source_id", "metric"]
FITS = "source_id string, metric string, resolution string, step int, value double, lower double, upper double, error string"


def daily_values(snapshots: DataFrame) -> DataFrame:
    """One value per source, metric and date: the newest that is a finite number, the greatest
    among those taken at the same time. Other dates are gaps."""
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    return snapshots.where(finite).groupBy("source_id", normalize_metric_name("metric_name").alias("metric"), "date").agg(
        F.max(F.struct("taken_at", "value")).alias("_last")).select(*SERIES, "date", "_last.value")


def at_resolutions(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, last dates) of each series: its values by day and their means per week, month and
    quarter. Buckets that are not wholly between the first and last date are left out; ``day`` is
    a bucket's middle, in days since 1970."""
    bounds = values.groupBy(*SERIES).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    start = {"weekly": F.date_trunc("week", "date").cast("date"), "monthly": F.trunc("date", "month"), "quarterly": F.trunc("date", "quarter")}
    length = {"weekly": F.date_add("start", 6), "monthly": F.last_day("start"), "quarterly": F.last_day(F.add_months("start", 2))}
    points = values.select(*SERIES, F.lit("daily").alias("resolution"), F.unix_date("date").cast("double").alias("day"), "value")
    for name, begin in start.items():
        means = values.groupBy(*SERIES, begin.alias("start")).agg(F.avg("value").alias("value")).withColumn("end", length[name])
        whole = means.join(bounds, SERIES).where("start >= first and end <= last")
        points = points.unionByName(whole.select(*SERIES, F.lit(name).alias("resolution"), ((F.unix_date("start") + F.unix_date("end")) / 2).alias("day"), "value"))
    return points, bounds.select(*SERIES, "last")


def line_and_waves(day: np.ndarray, y: np.ndarray, ahead: np.ndarray, yearly: int, weekly: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, half widths of their 95% intervals) at the days ``ahead``."""
    origin, periods = day[0], [(YEAR, yearly), (7.0, weekly)]

    def columns(t: np.ndarray) -> np.ndarray:
        waves = [f(2 * np.pi * k * t / period) for period, n in periods for k in range(1, n + 1) for f in (np.sin, np.cos)]
        return np.stack([np.ones(len(t)), (t - origin) / YEAR, *waves], axis=1)

    x, new = columns(day), columns(ahead)
    # A little shrinkage of the waves keeps short series with gaps stable.
    shrink = np.diag([0, 0] + [1e-6 * len(y)] * (x.shape[1] - 2))
    inverse = np.linalg.pinv(x.T @ x + shrink)
    weights = inverse @ (x.T @ y)
    free = max(len(y) - x.shape[1], 1)
    spread = np.sqrt(np.sum((y - x @ weights) ** 2) / free)
    return new @ weights, 1.96 * spread * np.sqrt(1 + np.einsum("ij,jk,ik->i", new, inverse, new))


def _fit(pdf: pd.DataFrame) -> pd.DataFrame:
    source, metric, resolution = (pdf[c].iloc[0] for c in (*SERIES, "resolution"))
    names = [c.split()[0] for c in FITS.split(", ")]
    pdf = pdf.sort_values("day")
    day, y = pdf["day"].to_numpy(), pdf["value"].to_numpy(dtype=float)
    try:
        if len(y) < 2:
            raise ValueError(f"{len(y)} points, at least 2 are needed")
        enough = day[-1] - day[0] >= (LEAST_YEARS - 0.3) * YEAR and len(y) > 2 * WAVES[resolution] + 2
        weekly = 3 if resolution == "daily" and len(y) >= 28 else 0
        ahead = pdf["ahead"].iloc[0]
        value, half = line_and_waves(day, y, np.asarray(ahead, float), WAVES[resolution] if enough else 0, weekly)
        if not (np.isfinite(value).all() and np.isfinite(half).all()):
            raise ValueError("forecast is not finite")
        return pd.DataFrame({"source_id": source, "metric": metric, "resolution": resolution, "step": np.arange(1, len(value) + 1), "value": value,
                             "lower": value - half, "upper": value + half, "error": None}, columns=names)
    except (ValueError, ArithmeticError, np.linalg.LinAlgError) as error:
        return pd.DataFrame([(source, metric, resolution, None, None, None, None, str(error))], columns=names)


def forecast(points: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of FITS with their ``period``; a failed fit is one row with its ``error``.

    ``calendar`` has the future ``step`` and ``period`` (a bucket's last day) of each series and
    resolution."""
    length = F.create_map(*(F.lit(x) for pair in DAYS.items() for x in pair))
    middle = F.unix_date("period") - (length[F.col("resolution")] - 1) / 2
    ahead = calendar.groupBy(*SERIES, "resolution").agg(F.transform(F.array_sort(F.collect_list(F.struct("step", middle.alias("day")))), lambda s: s["day"]).alias("ahead"))
    every = ahead.join(points, [*SERIES, "resolution"], "left")
    fits = every.where("value is not null").groupBy(*SERIES, "resolution").applyInPandas(_fit, FITS)
    empty = every.where("value is null").select(*SERIES, "resolution", F.lit("no whole period").alias("error"))
    return fits.join(calendar, [*SERIES, "resolution", "step"], "left").unionByName(empty, allowMissingColumns=True)
