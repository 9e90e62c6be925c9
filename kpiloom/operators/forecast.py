"""Forecasting many series in one Spark job.

Model choice, seasonal-naive scoring and interval rules are window and aggregate
expressions over the history table. For the model fits the history is dealt out by
series key and sorted, and each task fits many series of equal length at once (see
``operators.models``). A failed fit returns a status row instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import models

MODELS = ("holt_winters", "sarima", "additive")
EPS = 2.220446049250313e-16
POINTS_AT_ONCE = 2_000_000  # of a task's series, read before they are fitted
SERIES_AT_ONCE = 32  # fitted together; their states fit a processor's cache
TASKS_PER_CORE = 3  # fits take long for few bytes, by which Spark would leave them to a few tasks

FIT_SCHEMA = (
    "metric_id bigint, model string, step int, period date, value double, lower double, upper double, "
    "status string, mae double, mse double, rmse double, mape double, n_scored bigint, n_points bigint"
)


def _w(keys, order="date"):
    return Window.partitionBy(*keys).orderBy(order)


def _dealt(history: DataFrame, keys: Sequence[str] = ("metric_id",)) -> DataFrame:
    """The series, each whole in one of a few tasks per core."""
    return history.repartition(TASKS_PER_CORE * history.sparkSession.sparkContext.defaultParallelism, *keys)


def _with_neighbours(history: DataFrame, w: Window, value: str) -> DataFrame:
    """The value 7 points on, and mean and deviation of the last 3 points, of every point."""
    trailing = w.rowsBetween(-2, 0)
    return (
        history.withColumn("_lead7", F.lead(value, 7).over(w))
        .withColumn("_m3", F.avg(value).over(trailing))
        .withColumn("_s3", F.stddev_samp(value).over(trailing))
    )


def _traits(value: str, whole: F.Column) -> dict[str, F.Column]:
    """What the model choice depends on, as aggregates of a series; ``whole`` holds for points with 3 trailing ones."""
    return {
        "n": F.count(value), "_lag7": F.sum(F.col(value) * F.col("_lead7")), "_sd": F.stddev_pop(value),
        "_sd_m": F.stddev_samp(F.when(whole, F.col("_m3"))), "_sd_s": F.stddev_samp(F.when(whole, F.col("_s3"))),
    }


def _choice(traits: DataFrame, *kept: str) -> DataFrame:
    seasonal = (F.col("n") >= 14) & F.coalesce(F.abs("_lag7") > 0.7, F.lit(False))
    calm = F.coalesce((F.col("_sd_m") < 0.1 * F.col("_sd")) & (F.col("_sd_s") < 0.1 * F.col("_sd")), F.lit(False))
    stationary = (F.col("n") < 10) | calm
    model = (
        F.when(F.col("n") < 30, "holt_winters").when(F.col("seasonal") & (F.col("n") >= 60), "additive")
        .when(F.col("stationary"), "sarima").otherwise("holt_winters")
    )
    return traits.select(*kept, "n", seasonal.alias("seasonal"), stationary.alias("stationary")).withColumn("model", model)


def model_choice(history: DataFrame, keys: Sequence[str] = ("metric_id",), order: str = "date") -> DataFrame:
    """n, seasonal and stationary tests and the chosen model per series.

    seasonal: n >= 14 and |sum v(t) v(t+7)| > 0.7; stationary: n < 10, or the sample
    deviations of the trailing 3-point means and 3-point deviations (points 3..n)
    are both below 0.1 x the population deviation."""
    keys = list(keys)
    w = _w(keys, order)
    h = _with_neighbours(history.withColumn("_rn", F.row_number().over(w)), w, "value")
    agg = h.groupBy(*keys).agg(*[trait.alias(name) for name, trait in _traits("value", F.col("_rn") >= 3).items()])
    return _choice(agg, *keys)


def seasonal_naive_accuracy(history: DataFrame, keys=("metric_id",), horizon: int = 30, season: int = 7) -> DataFrame:
    """In-sample errors of the fit f(t) = v(t - season) on the last min(h, n - season) points."""
    keys = list(keys)
    w = _w(keys, F.col("date").desc())
    h = history.withColumn("_f", F.lead("value", season).over(w)).withColumn("_rd", F.row_number().over(w)).withColumn(
        "_n", F.count("*").over(Window.partitionBy(*keys)))
    scored = h.where(F.col("_f").isNotNull() & (F.col("_rd") <= F.least(F.lit(horizon), F.col("_n") - season)))
    e = F.col("value") - F.col("_f")
    agg = scored.groupBy(*keys).agg(
        F.count("*").alias("n_scored"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.avg(F.abs(e) / F.greatest(F.abs("value"), F.lit(EPS))).alias("_ape"),
    )
    return agg.select(*keys, "n_scored", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      (F.col("_ape") * 100).alias("mape")).withColumn("quality", quality(F.col("mape")))


def quality(mape) -> F.Column:
    return F.when(mape < 10, "high").when(mape < 20, "medium").otherwise("low")


def spread_bounds(points: DataFrame, keys=("metric_id",)) -> DataFrame:
    """value -/+ 1.96 x population deviation of the series' forecast values
    (0.1 x value for a single point); NaN and infinite points dropped."""
    keys = list(keys)
    finite = points.where(~F.isnan("value") & (F.abs("value") != float("inf")))
    part = Window.partitionBy(*keys)
    sd = F.when(F.count("value").over(part) == 1, 0.1 * F.col("value")).otherwise(F.stddev_pop("value").over(part))
    return finite.withColumn("_sd", sd).withColumn("lower", F.col("value") - 1.96 * F.col("_sd")).withColumn(
        "upper", F.col("value") + 1.96 * F.col("_sd")
    ).drop("_sd")


def seasonal_naive_forecast(history: DataFrame, keys=("metric_id",), horizon: int = 30, season: int = 7) -> DataFrame:
    """Step k repeats v(n - season + ((k - 1) mod season) + 1); series with n >= season."""
    keys = list(keys)
    part = Window.partitionBy(*keys)
    h = _dealt(history.select(*keys, "date", "value"), keys).withColumn("_rd", F.row_number().over(part.orderBy(F.col("date").desc()))).withColumn(
        "_n", F.count("*").over(part)
    ).withColumn("_last", F.max("date").over(part))
    last = h.where((F.col("_n") >= season) & (F.col("_rd") <= season)).withColumn("_idx", season + 1 - F.col("_rd"))
    steps = last.select(*keys, "_last", "value", F.explode(F.sequence(F.col("_idx"), F.lit(horizon), F.lit(season))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"),
                        F.date_add("_last", F.col("step")).alias("period"), "value")


def _errors(y: np.ndarray, fitted: np.ndarray) -> dict[str, np.ndarray]:
    """Error measures of each row."""
    e = np.abs(y - fitted)
    mse = np.mean(e * e, axis=1)
    return {"mae": np.mean(e, axis=1), "mse": mse, "rmse": np.sqrt(mse), "mape": np.mean(e / np.maximum(np.abs(y), EPS), axis=1) * 100}


def _whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole series from batches that are sorted by series."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= POINTS_AT_ONCE:
            table = pa.Table.from_batches(held)
            ids = table["metric_id"].to_numpy()
            begun = int(np.argmax(ids == ids[-1]))  # of the last series, which may go on
            if begun:
                yield table.slice(0, begun)
            held = table.slice(begun).combine_chunks().to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _alike(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str | None]]:
    """(ids, days, values, model) of up to ``SERIES_AT_ONCE`` series with equally many points
    and the same ``model``, if there is one; days and values have a row for each series."""
    ids, days, values = (table[c].to_numpy() for c in ("metric_id", "day", "value"))
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    lengths = np.diff(np.r_[starts, len(ids)])
    chosen = table["model"].take(pa.array(starts)).to_numpy() if "model" in table.column_names else np.full(len(starts), None)
    kinds: dict[tuple, list[int]] = {}
    for start, n, model in zip(starts, lengths, chosen):
        kinds.setdefault((n, model), []).append(start)
    for (n, model), found in kinds.items():
        for i in range(0, len(found), SERIES_AT_ONCE):
            first = np.array(found[i : i + SERIES_AT_ONCE])
            at = first[:, None] + np.arange(n)
            yield ids[first], days[at].astype(float), values[at], model


def _per_series(dealt: DataFrame, fit: Callable[..., Iterator[dict]], schema: str, *columns: str) -> DataFrame:
    """Rows that ``fit`` makes of series alike, given as columns of numbers, texts or one value."""
    types = {c.split()[0]: {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "date": pa.date32(), "string": pa.string(), "boolean": pa.bool_()}[c.split()[1]]
             for c in schema.split(", ")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_series(batches):
            made = []
            for alike in _alike(table):
                for rows in fit(*alike):
                    n = len(rows["metric_id"])
                    made.append(pa.record_batch([
                        pa.nulls(n, t) if (v := rows.get(c)) is None else pa.repeat(pa.scalar(v, t), n) if np.isscalar(v) else pa.array(v, from_pandas=True).cast(t)
                        for c, t in types.items()], names=list(types)))
            yield from pa.Table.from_batches(made).combine_chunks().to_batches(max_chunksize=100_000)

    points = dealt.sortWithinPartitions("metric_id", "date").select(
        "metric_id", F.unix_date("date").alias("day"), F.col("value").cast("double").alias("value"), *columns)
    return points.mapInArrow(run, schema)


def _each_if_all_fail(fit: Callable, *series: np.ndarray) -> Iterator[tuple[np.ndarray, tuple | Exception]]:
    """(places, results) of the series fitted together; one by one when that raises an error."""
    n = len(series[0])
    try:
        yield np.arange(n), fit(*series)
    except (ValueError, ArithmeticError, np.linalg.LinAlgError) as error:
        if n == 1:
            yield np.arange(1), error
            return
        for i in range(n):
            for _, result in _each_if_all_fail(fit, *(x[i : i + 1] for x in series)):
                yield np.array([i]), result


def _forecast(model: str, day: np.ndarray, y: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if model == "additive":
        return models.additive(day, y, horizon)
    if model not in MODELS:
        raise ValueError(f"unknown model {model}")
    return *getattr(models, model)(y, horizon), np.zeros(len(y))


def _fit_alike(ids, day, y, chosen, wanted: Sequence[str], horizon: int) -> Iterator[dict]:
    n = y.shape[1]
    steps = np.arange(1, horizon + 1)
    for model in [chosen] if "auto" in wanted else wanted:
        for at, result in _each_if_all_fail(lambda d, v: _forecast(model, d, v, horizon), day, y):
            if isinstance(result, Exception):
                yield {"metric_id": ids[at], "model": model, "status": f"failed: {result}", "n_points": n}
                continue
            values, fitted, deviation = result
            good = np.isfinite(values).all(axis=1)
            if not good.all():
                yield {"metric_id": ids[at][~good], "model": model, "status": "failed: non-finite forecast", "n_points": n}
            if good.any():
                values, fitted, own = values[good], fitted[good], at[good]
                scored = np.flatnonzero(~np.isnan(fitted).all(axis=0))[-horizon:]
                half = 1.96 * deviation[good][:, None] * np.sqrt(1.0 + steps / n)
                errors = _errors(y[own][:, scored], fitted[:, scored])
                yield {
                    "metric_id": np.repeat(ids[own], horizon), "model": model, "step": np.tile(steps, len(own)).astype("int32"),
                    "period": (day[own, -1:] + steps).astype("int32").ravel(),
                    "value": values.ravel(), "lower": (values - half).ravel(), "upper": (values + half).ravel(), "status": "ok",
                    **{name: np.repeat(x, horizon) for name, x in errors.items()}, "n_scored": len(scored), "n_points": n}


def fit_models(history: DataFrame, wanted: Sequence[str] = MODELS, horizon: int = 30) -> DataFrame:
    """Fit the wanted models (or ``["auto"]`` with a ``model`` column) to every series.

    One row per series, model and step with status ``ok``, or one status row per
    failed fit."""
    wanted = list(wanted)
    columns = ["model"] if "auto" in wanted else []
    dealt = _dealt(history.select("metric_id", "date", "value", *columns))
    return _per_series(dealt, lambda *alike: _fit_alike(*alike, wanted, horizon), FIT_SCHEMA, *columns)


BACKTEST_SCHEMA = "metric_id bigint, model string, n_train bigint, mae double, rmse double, mape double, selected boolean"


def _score_on_held_out(ids, day, y, chosen, held_out: int) -> Iterator[dict]:
    m = y.shape[1] - held_out
    known, actual = y[:, :m], y[:, m:]
    ahead = day[:, m:] - day[:, m - 1 : m]  # days from the last known point to each held-out one

    def forecast(model: str, day: np.ndarray, known: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        if model == "naive":
            return known[:, m - 7 + np.arange(held_out) % 7]
        return _forecast(model, day, known, ahead if model == "additive" else held_out)[0]

    for model in (*MODELS, "naive"):
        for at, values in _each_if_all_fail(lambda *x: forecast(model, *x), day[:, :m], known, ahead):
            errors = {}  # a failed fit has none and ranks last
            if not isinstance(values, Exception):
                good = np.isfinite(values).all(axis=1)
                errors = {name: np.where(good, x, np.nan) for name, x in _errors(actual[at], values).items() if name != "mse"}
            yield {"metric_id": ids[at], "model": model, "n_train": m, "selected": model == chosen, **errors}


def backtest(history: DataFrame, held_out: int = 30, least: int = 60) -> DataFrame:
    """Errors of every model and a seasonal-naive forecast on the last ``held_out`` points.

    The models see the points before only, and so does the model choice marked as ``selected``.
    Series of fewer than ``least`` points are left out. Failed fits have NULL errors."""
    series, in_order = Window.partitionBy("metric_id"), _w(["metric_id"])
    placed = _dealt(history.select("metric_id", "date", "value").where("metric_id is not null")).withColumn(
        "_rn", F.row_number().over(in_order)).withColumn("_n", F.count("*").over(series)).where(F.col("_n") >= least)
    known = F.col("_rn") <= F.col("_n") - held_out
    seen = _with_neighbours(placed.withColumn("_seen", F.when(known, F.col("value"))), in_order, "_seen")
    traits = _traits("_seen", known & (F.col("_rn") >= 3))
    chosen = _choice(seen.withColumns({name: trait.over(series) for name, trait in traits.items()}), "metric_id", "date", "value")
    scores = _per_series(chosen, lambda *alike: _score_on_held_out(*alike, held_out), BACKTEST_SCHEMA, "model")
    best = Window.partitionBy("metric_id").orderBy(F.col("mae").asc_nulls_last(), "model")
    return scores.select(*[c for c in scores.columns if c != "selected"], F.row_number().over(best).alias("rank"), "selected")
