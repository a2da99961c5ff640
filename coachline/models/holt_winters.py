"""Holt-Winters smoothing with additive trend and weekly seasonality (Winters, 1960), one series per row.

A series is an array of daily values, and a model is a struct of `MODEL_FIELDS`. Each day's error ``e`` is
the value minus the level, trend and that weekday's seasonal component. The level is then incremented by
``trend + alpha * e``, the trend by ``alpha * beta * e`` and the seasonal component by ``gamma * e``.

Smoothing and forecasting are column expressions. Only the grid search runs in NumPy, vectorised over
many series and all candidate smoothing parameters.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.execution import register_module_by_value
from coachline.functions.columns import ColumnOrName, as_column, quote_identifier
from coachline.functions.numeric import array_sum, finite

register_module_by_value(__name__)

SEASON_LENGTH = 7
MODEL_FIELDS = (
    "alpha",
    "beta",
    "gamma",
    "initial_level",
    "initial_trend",
    "initial_season",
)

_MODEL_SCHEMA = (
    ", ".join(f"{name} double" for name in MODEL_FIELDS[:-1])
    + ", initial_season array<double>"
)

# Smoothing parameter grid, subject to the usual constraint gamma <= 1 - alpha. Beta has no effect when alpha is 0.
_ALPHAS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
_BETAS = (0.0, 0.1, 0.5)
_GAMMAS = (0.0, 0.1, 0.3)
_PARAM_GRID = np.array(
    [
        (a, b, g)
        for a, b, g in product(_ALPHAS, _BETAS, _GAMMAS)
        if a + g <= 1 and (a or not b)
    ]
)

# Solve only for the trend and the seven seasonal components. The level is redundant because the latter absorb it.
_NUM_STATE_PARAMS = 1 + SEASON_LENGTH
_SERIES_PER_CHUNK = 64
_DAYS_PER_BLOCK = 8 * SEASON_LENGTH


def fit(values: ColumnOrName) -> Column:
    """Fit the model that minimises the sum of squared one-step errors. Return null for a null series or failed fit."""
    return F.arrow_udf(_fit_batch, _MODEL_SCHEMA)(values)


def build_fixed_model(
    values: ColumnOrName, alpha: float, beta: float, gamma: float
) -> Column:
    """Build a model with the given smoothing parameters, initialised from the first two weeks of the series."""
    first_week = F.slice(values, 1, SEASON_LENGTH)
    level = array_sum(first_week) / SEASON_LENGTH
    trend = (
        array_sum(F.slice(values, SEASON_LENGTH + 1, SEASON_LENGTH)) / SEASON_LENGTH
        - level
    ) / SEASON_LENGTH
    seasonals = F.transform(first_week, lambda value: value - level)
    fields = (
        *(F.lit(float(param)) for param in (alpha, beta, gamma)),
        level,
        trend,
        seasonals,
    )
    return F.struct(
        *(column.alias(name) for name, column in zip(MODEL_FIELDS, fields, strict=True))
    )


def smooth(series_df: DataFrame, values: str, model: Column) -> DataFrame:
    """Add columns for the ``model`` and its final ``state``, which includes ``sse``, the sum of squared errors."""
    error = "(y - s.level - s.trend - s.season[0])"
    # Rotate the seasonal components so that index 0 always corresponds to the next day.
    state = f"""
        aggregate(
            {quote_identifier(values)},
            struct(model.initial_level AS level, model.initial_trend AS trend,
                   model.initial_season AS season, 0D AS sse),
            (s, y) -> named_struct(
                'level', s.level + s.trend + model.alpha * {error},
                'trend', s.trend + model.alpha * model.beta * {error},
                'season', array({", ".join(f"s.season[{day}]" for day in range(1, SEASON_LENGTH))},
                                s.season[0] + model.gamma * {error}),
                'sse', s.sse + pow({error}, 2)))
    """
    return series_df.withColumn("model", model).withColumn(
        "state", F.expr(f"IF(model IS NULL, NULL, {state})")
    )


def forecast(horizon: ColumnOrName) -> Column:
    """Forecast ``horizon`` days past the end of a smoothed series. Return null if there is no valid model."""
    days = as_column(horizon)
    return finite(
        F.col("state.level")
        + days * F.col("state.trend")
        + F.col("state.season")[(days - 1) % SEASON_LENGTH]
    )


def _fit_batch(batch: pa.Array) -> pa.Array:
    series = batch.to_numpy(zero_copy_only=False)
    lengths = batch.value_lengths().fill_null(0).to_numpy()
    models = np.full((len(batch), len(MODEL_FIELDS) - 1 + SEASON_LENGTH), np.nan)
    indices_by_length = [i for i in np.argsort(lengths, kind="stable") if lengths[i]]
    with np.errstate(all="ignore"):
        for start in range(0, len(indices_by_length), _SERIES_PER_CHUNK):
            chunk = indices_by_length[start : start + _SERIES_PER_CHUNK]
            models[chunk] = _fit_chunk(series[chunk], lengths[chunk])
    seasonals = pa.array(list(models[:, -SEASON_LENGTH:]), pa.list_(pa.float64()))
    failed = pa.array(~np.isfinite(models).all(axis=1))
    return pa.StructArray.from_arrays(
        [*models[:, :-SEASON_LENGTH].T, seasonals], MODEL_FIELDS, mask=failed
    )


def _fit_chunk(series: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row per series with its best smoothing parameters and initial level, trend and seasonal components."""
    # Detrend first to keep magnitudes small. A linear trend only shifts the initial level and trend.
    slopes = np.array([values[-1] - values[0] for values in series]) / np.maximum(
        lengths - 1, 1
    )
    intercepts = (
        np.array([values.mean() for values in series]) - slopes * (lengths + 1) / 2
    )
    padded = np.zeros((lengths.max(), len(series)))
    for i, values in enumerate(series):
        padded[: len(values), i] = (
            values - intercepts[i] - slopes[i] * np.arange(1, len(values) + 1)
        )
    gram, cross, base_sse = _build_normal_equations(padded, lengths)

    # Some parameters diverge on long series. A small ridge term keeps their equations solvable, and a
    # penalty for floating-point cancellation prevents them from being selected due to rounding error.
    is_finite = np.isfinite(gram).all(axis=(2, 3)) & np.isfinite(cross).all(axis=2)
    identity = np.eye(_NUM_STATE_PARAMS)
    ridge_gram = np.where(
        is_finite[..., None, None],
        gram * (1 + 1e-13 * identity) + 1e-13 * identity,
        identity,
    )
    states = np.linalg.solve(ridge_gram, -np.nan_to_num(cross)[..., None])[..., 0]
    sse = base_sse * (1 + 1e-10) + (cross * states).sum(axis=2)
    sse[~is_finite | np.isnan(sse)] = np.inf

    best = sse.argmin(axis=1)
    state = states[np.arange(len(series)), best]
    state[np.isinf(sse.min(axis=1))] = np.nan
    level = state[:, 1:].mean(axis=1)
    return np.column_stack(
        [
            _PARAM_GRID[best],
            level + intercepts,
            state[:, 0] + slopes,
            state[:, 1:] - level[:, None],
        ]
    )


def _build_normal_equations(
    padded: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the least-squares normal equations for the initial state, per series and candidate.

    For fixed smoothing parameters, the errors are linear in the initial state: ``e = e0 + X @ state``, where
    ``e0`` comes from smoothing the series from a zero state, and each column of ``X`` from smoothing
    zeros from a unit state. Returns ``X'X``, ``X'e0`` and ``e0'e0``. They are accumulated over blocks
    of days, so memory use does not grow with the length of the series.
    """
    num_series = len(lengths)
    num_candidates = len(_PARAM_GRID)
    alpha, beta, gamma = np.ascontiguousarray(_PARAM_GRID.T)
    state = np.zeros(
        (1 + _NUM_STATE_PARAMS, num_series + _NUM_STATE_PARAMS, num_candidates)
    )
    state[1:, num_series:] = np.eye(_NUM_STATE_PARAMS)[..., None]
    level = state[0]
    trend = state[1]
    seasonals = state[2:]
    gram = np.zeros((num_series, num_candidates, _NUM_STATE_PARAMS, _NUM_STATE_PARAMS))
    cross = np.zeros((num_series, num_candidates, _NUM_STATE_PARAMS))
    base_sse = np.zeros((num_series, num_candidates))

    for start in range(0, len(padded), _DAYS_PER_BLOCK):
        block = np.pad(
            padded[start : start + _DAYS_PER_BLOCK], ((0, 0), (0, _NUM_STATE_PARAMS))
        )
        errors = np.empty((*block.shape, num_candidates))
        for day, (values, error) in enumerate(zip(block, errors, strict=True)):
            level += trend
            error[:] = values[:, None] - level - seasonals[day % SEASON_LENGTH]
            level += alpha * error
            trend += alpha * beta * error
            seasonals[day % SEASON_LENGTH] += gamma * error
        is_observed = start + np.arange(len(block))[:, None] < lengths
        base_errors = np.where(is_observed[..., None], errors[:, :num_series], 0.0)
        unit_errors = errors[:, num_series:]
        gram += np.tensordot(
            is_observed.T.astype(float),
            np.einsum("dic,djc->dcij", unit_errors, unit_errors),
            axes=1,
        )
        cross += np.einsum("dsc,dic->sci", base_errors, unit_errors, optimize=True)
        base_sse += np.einsum("dsc,dsc->sc", base_errors, base_errors)
    return gram, cross, base_sse
