"""Series analytics over aggregated time series.

All functions take a series table with key columns, an order column and
``value``, already aggregated to one row per key and period, so every window
partition is one series (bounded by its number of periods, not by fact rows).
Offsets count rows, not calendar periods: the previous point is the previous
period that has data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import changes


def daily_sum(facts: DataFrame, keys: Sequence[str], measure: str = "revenue", date_col: str = "date") -> DataFrame:
    """Per key and date, the sum of the non-NULL measure; dates with none are absent."""
    return (
        facts.groupBy(*keys, date_col)
        .agg(F.sum(measure).alias("value"))
        .where(F.col("value").isNotNull())
    )


def _w(keys, order):
    return Window.partitionBy(*keys).orderBy(order)


def with_previous(series: DataFrame, keys: Sequence[str], order: str = "date") -> DataFrame:
    return series.withColumn("previous_value", F.lag("value").over(_w(keys, order)))


def period_changes(series: DataFrame, keys: Sequence[str], order: str = "date") -> DataFrame:
    """Change from the nearest earlier point under each percentage convention."""
    s = with_previous(series, keys, order).where(F.col("previous_value").isNotNull())
    c, p = F.col("value"), F.col("previous_value")
    return s.select(
        *keys, order, c.alias("current_value"), p.alias("previous_value"), (c - p).alias("change"),
        *[fn(c, p).alias(name) for name, fn in changes.CONVENTIONS.items()],
    )


def moving_averages(
    series: DataFrame, keys: Sequence[str], order: str = "date", sizes=(3, 7), align: str = "forward"
) -> DataFrame:
    """``ma<n>``: mean of this point and the next n-1 (``forward``) or the previous
    n-1 (``trailing``); NULL when fewer points remain than the window needs."""
    out = series
    for n in sizes:
        frame = (0, n - 1) if align == "forward" else (-(n - 1), 0)
        w = _w(keys, order).rowsBetween(*frame)
        out = out.withColumn(f"ma{n}", F.when(F.count("value").over(w) == n, F.avg("value").over(w)))
    return out


def point_trends(series: DataFrame, keys: Sequence[str], order: str = "date") -> DataFrame:
    """Up, down or stable against the previous point; the first point is stable."""
    prev = F.lag("value").over(_w(keys, order))
    return series.withColumn("trend", changes.direction(F.col("value") - prev))


def overall_trends(series: DataFrame, keys: Sequence[str], order: str = "date") -> DataFrame:
    """Last value against first value of each series."""
    return (
        series.groupBy(*keys)
        .agg(F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"))
        .withColumn("trend", changes.direction(F.col("last_value") - F.col("first_value")))
    )


def trend_strengths(series: DataFrame, keys: Sequence[str], order: str = "date") -> DataFrame:
    """Consistency of direction and volatility of each series.

    consistency = 1 - flips / (n - 2), where a flip is a change of ``delta > 0``
    between consecutive deltas (1 when n = 2); volatility = mean absolute deviation
    over the signed mean (0 when the mean is 0). Both x100, 2 decimals."""
    w = _w(keys, order)
    delta = F.col("value") - F.lag("value").over(w)
    s = series.withColumn("_d", delta).withColumn("_pd", F.lag("_d").over(w))
    s = s.withColumn("_flip", ((F.col("_d") > 0) != (F.col("_pd") > 0)).cast("int"))
    s = s.withColumn("_mean", F.avg("value").over(Window.partitionBy(*keys)))
    agg = s.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.coalesce(F.sum("_flip"), F.lit(0)).alias("_flips"),
        F.first("_mean").alias("_mean"),
        F.avg(F.abs(F.col("value") - F.col("_mean"))).alias("_mad"),
    )
    n = F.col("n")
    consistency = F.when(n == 2, F.lit(1.0)).otherwise(1 - F.try_divide(F.col("_flips"), n - 2))
    volatility = F.when(F.col("_mean") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("_mad"), F.col("_mean")))
    strength = (
        F.when((F.col("_c") > 0.8) & (F.col("_v") < 0.1), "strong")
        .when((F.col("_c") > 0.6) & (F.col("_v") < 0.2), "moderate")
        .otherwise("weak")
    )
    return (
        agg.withColumn("_c", consistency)
        .withColumn("_v", volatility)
        .select(
            *keys, "n",
            F.when(n < 2, "insufficient_data").otherwise(strength).alias("strength"),
            F.when(n < 2, 0.0).otherwise(F.round(F.col("_c") * 100, 2)).alias("consistency"),
            F.when(n < 2, 0.0).otherwise(F.round(F.col("_v") * 100, 2)).alias("volatility"),
        )
    )


def lagged_product_sums(series: DataFrame, keys: Sequence[str], lags: Sequence[int], order: str = "date",
                        centered: bool = False) -> DataFrame:
    """n, sum of v^2 and sum of v(t) x v(t+p) for each lag p (``centered`` subtracts
    the series mean first, giving a true autocovariance)."""
    w = _w(keys, order)
    s = series
    v: Column = F.col("value")
    if centered:
        s = s.withColumn("_v", v - F.avg(v).over(Window.partitionBy(*keys)))
        v = F.col("_v")
    else:
        s = s.withColumn("_v", v)
        v = F.col("_v")
    for p in lags:
        s = s.withColumn(f"_lead{p}", F.lead("_v", p).over(w))
    return s.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.sum(v * v).alias("sum_sq"),
        *[F.sum(v * F.col(f"_lead{p}")).alias(f"lag{p}") for p in lags],
    )


def seasonality_flags(series: DataFrame, keys: Sequence[str], order: str = "date", centered: bool = False) -> DataFrame:
    """Weekly (lag 7, n >= 14) and monthly (lag 30, n >= 60, else NULL) tests:
    sum v(t) v(t+p) > 0.3 x sum v(t)^2."""
    s = lagged_product_sums(series, keys, (7, 30), order, centered)
    weekly = (F.col("n") >= 14) & F.coalesce(F.col("lag7") > 0.3 * F.col("sum_sq"), F.lit(False))
    monthly = F.when(F.col("n") >= 60, F.coalesce(F.col("lag30") > 0.3 * F.col("sum_sq"), F.lit(False)))
    return s.select(
        *keys, "n", weekly.alias("weekly"), monthly.alias("monthly"),
        (weekly | F.coalesce(monthly, F.lit(False))).alias("seasonal"),
    )


_STEP = {"weekly": ("week", "interval 1 week"), "monthly": ("month", "interval 1 month"),
         "quarterly": ("quarter", "interval 3 months")}


def resample_means(series: DataFrame, keys: Sequence[str], resolution: str, order: str = "date") -> DataFrame:
    """Mean per week, month or quarter labelled by the bucket's last day; every bucket
    from the first to the last of each series appears, empty ones with NULL."""
    from ..functions.dates import bucket_end, bucket_start

    if resolution == "daily":
        return series.select(*keys, F.col(order).alias("period"), "value")
    unit, step = _STEP[resolution]
    b = series.withColumn("_b", bucket_start(order, unit))
    means = b.groupBy(*keys, "_b").agg(F.avg("value").alias("value"))
    spine = (
        b.groupBy(*keys)
        .agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"))
        .select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(step))).alias("_b"))
    )
    return spine.join(means, [*keys, "_b"], "left").select(*keys, bucket_end("_b", unit).alias("period"), "value")


def with_missing_months(df: DataFrame, keys: Sequence[str], month: str, step: Column | int = 1) -> DataFrame:
    """Adds the buckets missing between each key's rows. ``month`` holds the first day of a
    bucket of ``step`` months, once per key. An added row repeats the one before it, with
    ``added`` true."""
    step = F.lit(step) if isinstance(step, int) else step
    following = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    gap = F.coalesce((F.months_between(following, month) / step).cast("int"), F.lit(1))
    return (
        df.withColumn("_gap", gap)
        .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)))
        .withColumn(month, F.add_months(month, F.col("_i") * step))
        .withColumn("added", F.col("_i") > 0)
        .drop("_gap", "_i")
    )
