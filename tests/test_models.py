"""Forecast laws: planted structure is recovered and continued."""

import itertools

import numpy as np
import pytest

from kpiloom.operators import models

T = np.arange(120, dtype=float)
WEEK = np.array([3.0, -1.0, 0.5, 2.0, -2.5, -1.5, -0.5])


def close(a, b, rel):
    return np.all(np.abs(a - b) <= rel * np.maximum(np.abs(b), 1e-9))


def test_holt_winters_continues_trend_and_season():
    y = 50 + 0.8 * T + WEEK[(T % 7).astype(int)]
    fc, _ = models.holt_winters(y, 30)
    future = np.arange(120, 150)
    assert close(fc, 50 + 0.8 * future + WEEK[(future % 7).astype(int)], 0.01)


@pytest.mark.parametrize("fit", [models.holt_winters, models.sarima])
def test_constant_series_stays_constant(fit):
    fc, _ = fit(np.full(60, 42.0), 30)
    assert close(fc, np.full(30, 42.0), 1e-9)


@pytest.mark.parametrize("n", [3, 10, 23, 24, 120, 365])
def test_lines_of_any_length_are_continued(n):
    future = np.arange(n, n + 30)
    assert close(models.sarima(10 + 2.5 * np.arange(n), 30)[0], 10 + 2.5 * future, 0.01)
    assert close(models.additive(np.arange(n, dtype=float), 10 + 2.5 * np.arange(n), 30)[0], 10 + 2.5 * future, 0.01)


@pytest.mark.parametrize("n", [365, 730])
def test_additive_forecasts_a_yearly_wave(n):
    day = np.arange(n + 30.0)
    y = 100 + 15 * np.sin(2 * np.pi * day / 365.25) + np.random.default_rng(3).normal(0, 1, n + 30)
    fc, _, _ = models.additive(day[:n], y[:n], 30)
    assert np.abs(fc - y[n:]).mean() < 3


def test_additive_continues_a_line_and_a_week():
    day = T.copy()
    fc, _, _ = models.additive(day, 7 + 0.3 * day, 30)
    assert close(fc, 7 + 0.3 * np.arange(120, 150), 0.01)
    fc2, _, _ = models.additive(day, 100 + 10 * WEEK[(T % 7).astype(int)], 30)
    future = np.arange(120, 150)
    assert close(fc2, 100 + 10 * WEEK[(future % 7).astype(int)], 0.05)


def test_seasonal_fit_beats_naive_on_held_out_points():
    rng = np.random.default_rng(7)
    y = 200 + 0.5 * T + 20 * WEEK[(T % 7).astype(int)] + rng.normal(0, 2, len(T))
    train, test = y[:100], y[100:]
    fc, _ = models.holt_winters(train, 20)
    naive = np.full(20, train[-1])
    assert np.mean(np.abs(fc - test)) < np.mean(np.abs(naive - test))


@pytest.mark.parametrize("n", [5, 14, 24, 40, 130])
def test_series_fitted_together_are_as_if_alone(n):
    rng = np.random.default_rng(n)
    y = rng.poisson(20, (6, n)).astype(float)
    day = np.sort(np.stack([rng.choice(200, n, replace=False) for _ in y]), axis=1).astype(float)
    for fit in (lambda d, v: models.holt_winters(v, 30), lambda d, v: models.sarima(v, 30), lambda d, v: models.additive(d, v, 30)):
        together = fit(day, y)
        for i in range(len(y)):
            for many, one in zip(together, fit(day[i], y[i])):
                assert np.allclose(many[i], one, rtol=1e-9, atol=1e-9, equal_nan=True)


def test_whole_sarima_grid_has_the_errors_of_its_residuals():
    w = np.random.default_rng(3).normal(0, 5, (4, 50))
    grid = np.array(list(itertools.product(models.ARMA_GRID, repeat=4)))
    assert np.allclose(models._grid_errors(w, 12), models._arma_residuals(w, grid[None], 12)[0], rtol=1e-11)
