"""Per-series forecasting models in NumPy, fitted inside Spark tasks.

Each function takes one series as a float array in time order (gaps treated as
consecutive points), or several of equal length as the rows of a matrix, and returns
(forecast array, fitted one-step values) of the same shape. The smoothing and ARMA
parameters are chosen by least squares of the one-step errors over a parameter grid,
evaluated for all series and grid points at once.

* Holt-Winters: level, additive trend and additive season (Winters 1960).
* Seasonal ARIMA(1,1,1)(1,1,1)s by conditional sum of squares (Box and Jenkins 1970).
* Additive regression: piecewise-linear trend with changepoints plus Fourier
  seasonality, ridge-regularised (after Taylor and Letham 2018).
"""

from __future__ import annotations

import itertools

import numpy as np

SMOOTHING_GRID = np.array([0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.98])


def _smooth(y: np.ndarray, weights: np.ndarray, season: int) -> tuple[np.ndarray, ...]:
    """Smooth every row of ``y`` with every row of weights (series or 1, weights, 3).

    Returns squared errors, last level, trend and seasons, each by series and weights, and the
    one-step forecasts with the first weights. ``season`` 1 means none."""
    a, b, g = np.moveaxis(weights, -1, 0)
    by_trend, by_season = a * b, (1 - a) * g
    shape, n, m = (len(y), weights.shape[1]), y.shape[1], season
    if m > 1:
        first, second = y[:, :m].mean(axis=1), y[:, m : 2 * m].mean(axis=1)
        slope = (second - first) / m
        centre = (m - 1) / 2.0
        start = first + slope * (m - 1 - centre)
        around = y[:, :m] - (first[:, None] + slope[:, None] * (np.arange(m) - centre))
    else:
        start, slope, around = y[:, 0], y[:, 1] - y[:, 0], np.zeros((len(y), 1))
    level, trend = (np.repeat(x[:, None], shape[1], axis=1) for x in (start, slope))
    seasons = [np.repeat(around[:, i, None], shape[1], axis=1) for i in range(m)]
    fitted = np.full(y.shape, np.nan)
    sse, error, part = np.zeros(shape), np.empty(shape), np.empty(shape)
    for t in range(m, n):  # each state moves by its share of the error, in place
        seasonal = seasons[t % m]
        level += trend
        np.add(level, seasonal, out=error)
        fitted[:, t] = error[:, 0]
        np.subtract(y[:, t, None], error, out=error)
        sse += np.multiply(error, error, out=part)
        level += np.multiply(error, a, out=part)
        trend += np.multiply(error, by_trend, out=part)
        if m > 1:
            seasonal += np.multiply(error, by_season, out=part)
    return sse, level, trend, np.stack(seasons, axis=-1), fitted


def holt_winters(y: np.ndarray, horizon: int, season: int = 7) -> tuple[np.ndarray, np.ndarray]:
    rows, n = np.atleast_2d(y), y.shape[-1]
    if n < 2:
        raise ValueError("need at least 2 points")
    m = season if n >= 2 * season else 1
    grid = np.array(list(itertools.product(SMOOTHING_GRID, SMOOTHING_GRID, SMOOTHING_GRID if m > 1 else [0.0])))
    best = grid[np.argmin(_smooth(rows, grid[None], m)[0], axis=1)]
    _, level, trend, seasons, fitted = _smooth(rows, best[:, None], m)
    steps = np.arange(1, horizon + 1)
    forecast = level + steps * trend + (seasons[:, 0, (n - 1 + steps) % m] if m > 1 else 0.0)
    return forecast.reshape(*y.shape[:-1], horizon), fitted.reshape(y.shape)


ARMA_GRID = np.array([-0.8, -0.4, 0.0, 0.4, 0.8])


def _total(x: list[np.ndarray]) -> np.ndarray:
    return ((x[0] + x[1]) + (x[2] + x[3])) + ((x[4] + x[5]) + (x[6] + x[7]))


def _arma_residuals(w: np.ndarray, params: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray]:
    """One-step residuals of (1 - p B)(1 - P B^s) w = (1 + q B)(1 + Q B^s) e for every row of
    ``w`` and every row of parameters (series or 1, parameters, 4).

    Returns their squares' sums by series and parameters, and the residuals with the first
    parameters."""
    p, q, P, Q = np.moveaxis(params, -1, 0)
    pP, qQ = p * P, q * Q
    n, none = w.shape[1], np.zeros((len(w), params.shape[1]))
    last = [none] * (s + 2)  # residuals of the last s + 1 points, by point
    first = np.zeros(w.shape)
    sums = [none.copy() for _ in range(9)]  # eight partial sums and the rest round less than one
    for t in range(n):
        ar = p * w[:, t - 1, None] if t >= 1 else 0.0
        ma = q * last[(t - 1) % (s + 2)]
        if s and t >= s:
            ar = ar + P * w[:, t - s, None]
            ma += Q * last[(t - s) % (s + 2)]
        if s and t >= s + 1:
            ar -= pP * w[:, t - s - 1, None]
            ma += qQ * last[(t - s - 1) % (s + 2)]
        last[t % (s + 2)] = e = w[:, t, None] - ar - ma
        first[:, t] = e[:, 0]
        if t < n - n % 8:
            sums[t % 8] += e * e
        else:
            if t == n - n % 8:
                sums[8] = _total(sums)
            sums[8] += e * e
    return (sums[8] if n % 8 else _total(sums)), first


def _grid_errors(w: np.ndarray, s: int) -> np.ndarray:
    """Sums of squared one-step residuals of every row of ``w`` by series and point of the seasonal grid.

    The factors of the model are applied one after another, each only for the parameters met
    so far, so that the whole grid takes part in the last recursion alone."""
    k, (rows, n) = len(ARMA_GRID), w.shape
    by = ARMA_GRID[:, None]

    def differ(x: np.ndarray, lag: int) -> np.ndarray:  # (points, parameters, series) less each share of the lagged ones
        out = np.repeat(x[:, :, None], k, axis=2)
        out[lag:] -= by * x[:-lag, :, None]
        return out.reshape(n, -1, rows)

    ar = differ(differ(w.T[:, None], 1), s)  # by p, P
    seasonal = [np.zeros((k * k, k, rows)) for _ in range(s)]  # by p, P and Q, for the last s points
    error, part, sums = (np.zeros((k, k**3 * rows)) for _ in range(3))  # by q, then p, P, Q
    for t in range(n):
        now = seasonal[t % s]
        now *= -by
        now += ar[t][:, None]
        error *= -by
        error += now.ravel()
        sums += np.multiply(error, error, out=part)
    return sums.reshape(k, k, k * k, rows).transpose(3, 1, 0, 2).reshape(rows, -1)


def _best_arma(w: np.ndarray, grid: np.ndarray, s: int) -> np.ndarray:
    """The parameters of least squared residuals for every row of ``w``."""
    if not s:
        return grid[np.argmin(_arma_residuals(w, grid[None], s)[0], axis=1)]
    sums = _grid_errors(w, s)
    best = np.argmin(sums, axis=1)
    # Where rounding could decide, as for constants and lines, the residuals themselves are compared.
    margin = 1e-9 * sums.min(axis=1) + 1e-15 * (w * w).sum(axis=1)
    clear = np.isfinite(sums).all(axis=1) & ((sums <= (sums.min(axis=1) + margin)[:, None]).sum(axis=1) == 1)
    if not clear.all():
        best[~clear] = np.argmin(_arma_residuals(w[~clear], grid[None], s)[0], axis=1)
    return grid[best]


def sarima(y: np.ndarray, horizon: int, season: int = 12) -> tuple[np.ndarray, np.ndarray]:
    rows, n = np.atleast_2d(y), y.shape[-1]
    if n < 3:
        raise ValueError("need at least 3 points")
    s = season if n >= 2 * season else 0
    d1 = np.diff(rows)
    drift = np.zeros(len(rows)) if s else d1.mean(axis=1)  # seasonal differences have none left
    w = d1[:, s:] - d1[:, :-s] if s else d1 - drift[:, None]
    seasonal = ARMA_GRID if s else [0.0]
    grid = np.array(list(itertools.product(ARMA_GRID, ARMA_GRID, seasonal, seasonal)))
    best = _best_arma(w, grid, s)
    e = _arma_residuals(w, best[:, None], s)[1]
    p, q, P, Q = best.T
    known = w.shape[1]
    w, ahead = (np.concatenate([x, np.zeros((len(rows), horizon))], axis=1) for x in (w, e))
    values = np.concatenate([rows, np.zeros((len(rows), horizon))], axis=1)
    for k in range(horizon):
        t, i = known + k, n + k
        w[:, t] = p * w[:, t - 1] + q * ahead[:, t - 1]
        values[:, i] = values[:, i - 1] + drift
        if s:
            for lag, ar, ma in ((s, P, Q), (s + 1, -p * P, q * Q)):
                if t >= lag:
                    w[:, t] += ar * w[:, t - lag] + ma * ahead[:, t - lag]
            values[:, i] += values[:, i - s] - values[:, i - s - 1]
        values[:, i] += w[:, t]
    fitted = np.full(rows.shape, np.nan)
    fitted[:, 1 + s :] = rows[:, 1 + s :] - e
    return values[:, n:].reshape(*y.shape[:-1], horizon), fitted.reshape(y.shape)


YEARLY_ORDER = 10


def _design(t: np.ndarray, changepoints: np.ndarray, periods: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """(series, points, terms) of the times ``t`` (series, points)."""
    waves = [2 * np.pi * j * t / period[:, None] for period, order in periods for j in range(1, order + 1)]
    cols = [np.ones_like(t), t, *(np.maximum(t - c[:, None], 0.0) for c in changepoints.T)]
    return np.stack([*cols, *(f(x) for x in waves for f in (np.sin, np.cos))], axis=-1)


def additive(day: np.ndarray, y: np.ndarray, horizon: int | np.ndarray, n_changepoints: int = 25, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forecast on real day numbers; returns (forecast, fitted, residual sd).

    ``horizon`` is a number of days, or the days after the last point to forecast, by series. The
    yearly terms are fitted at every length of history. The less of a year it covers, the more
    they shrink, as a short history cannot tell them from its trend.
    """
    rows, days, n = np.atleast_2d(y), np.atleast_2d(day), y.shape[-1]
    if n < 2:
        raise ValueError("need at least 2 points")
    t0 = days[:, :1]
    span = np.maximum(days[:, -1:] - t0, 1.0)
    t = (days - t0) / span
    k = min(n_changepoints, max(n - 2, 0))
    cps = np.quantile(t[:, : max(int(0.8 * n), 1)], np.linspace(0, 1, k + 2)[1:-1], axis=1).T if k else np.empty((len(rows), 0))
    periods = [(7.0 / span[:, 0], 3), (365.25 / span[:, 0], YEARLY_ORDER)]
    X = _design(t, cps, periods)
    scale = np.maximum(np.abs(rows).max(axis=1), 1.0)[:, None]
    penalty = np.full((len(rows), X.shape[2]), ridge * n)
    penalty[:, :2] = 0.0
    penalty[:, -2 * YEARLY_ORDER :] *= np.maximum(365.25 / span, 1.0) ** 6
    normal = X.transpose(0, 2, 1) @ X
    at = np.arange(X.shape[2])
    normal[:, at, at] += penalty + 1e-9
    beta = np.linalg.solve(normal, X.transpose(0, 2, 1) @ (rows / scale)[..., None]) * scale[..., None]
    fitted = (X @ beta)[..., 0]
    ahead = np.arange(1, horizon + 1) if np.isscalar(horizon) else np.atleast_2d(horizon)
    forecast = (_design((days[:, -1:] + ahead - t0) / span, cps, periods) @ beta)[..., 0]
    resid_sd = np.std(rows - fitted, axis=1) if n > 2 else np.zeros(len(rows))
    return forecast.reshape(*y.shape[:-1], -1), fitted.reshape(y.shape), resid_sd.reshape(y.shape[:-1])
