"""Numerical solver for the changepoint trend, run inside Spark tasks on batches of series.

The model is the piecewise-linear trend of Taylor and Letham, "Forecasting at Scale" (2018). With
time scaled to 0..1 and quantities by their maximum absolute value,

    y(t) = level + slope * t + sum(delta[j] * max(t - knot[j], 0)) + noise

with Laplace priors on the slope changes ``delta``, a half-normal prior on the standard deviation of
the Gaussian noise, and flat priors on level and slope.

For a given noise variance, the MAP estimate of ``delta`` solves a lasso with the penalty
``variance / prior_scale``. The lasso's solutions form a piecewise-linear path in the penalty (Efron
et al., "Least Angle Regression", 2004), and on each segment the optimal variance has a closed form.
Following the path therefore finds the global posterior mode in finitely many steps, with no initial
guess or convergence tolerance to choose.
"""

import numpy as np
import pyarrow as pa

MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
NOISE_PRIOR_VARIANCE = 0.5**2

# Without a floor, a series that can be fitted exactly would have an infinite density.
MIN_VARIANCE = 1e-3**2

# Differences and slope changes below these thresholds are treated as rounding error.
ROUNDING_TOLERANCE = 1e-11
MIN_DELTA = 1e-9

MAX_PATH_STEPS = 40 * MAX_CHANGEPOINTS


def changepoint_indices(n_rows: int) -> np.ndarray:
    """Return candidate changepoint indices, evenly spaced over the first 80%, excluding row 0."""
    last_idx = max(int(n_rows * CHANGEPOINT_RANGE) - 1, 0)
    return (
        np.linspace(0, last_idx, min(last_idx, MAX_CHANGEPOINTS) + 1)
        .round()
        .astype(int)[1:]
    )


def fit_histories(histories: pa.ListArray, prior_scale: float) -> pa.StructArray:
    """Fit a trend to every history in a batch. Series of equal length are solved together."""
    lengths = histories.value_lengths().to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    dates, quantities = histories.flatten().flatten()
    days = dates.cast(pa.int32()).to_numpy()
    quantities = quantities.to_numpy()

    level = np.zeros(len(lengths))
    slope = np.zeros(len(lengths))
    delta = np.zeros(len(days))
    for n_rows in np.unique(lengths):
        series_idx = np.flatnonzero(lengths == n_rows)
        row_idx = offsets[series_idx, None] + np.arange(n_rows)
        (
            level[series_idx],
            slope[series_idx],
            delta[row_idx[:, changepoint_indices(n_rows)]],
        ) = fit_trends(
            (days[row_idx] - days[row_idx[:, :1]]) / 7, quantities[row_idx], prior_scale
        )

    change_idx = np.flatnonzero(delta)
    changes = pa.StructArray.from_arrays(
        [dates.take(change_idx), delta[change_idx]], ["week", "delta"]
    )
    changes = pa.ListArray.from_arrays(np.searchsorted(change_idx, offsets), changes)
    return pa.StructArray.from_arrays(
        [dates.take(offsets[:-1]), level, slope, changes],
        ["origin", "level", "slope", "changes"],
    )


def fit_trends(
    weeks: np.ndarray, qty: np.ndarray, prior_scale: float
) -> tuple[np.ndarray, ...]:
    """Fit level, slope and slope changes to arrays of shape (series, rows). Weeks start at 0."""
    span = weeks[:, -1:]
    magnitude = np.abs(qty).max(axis=1, keepdims=True)
    time = weeks / span
    scaled_qty = (qty - qty[:, :1]) / np.where(magnitude > 0, magnitude, 1)
    hinges = np.maximum(
        time[:, :, None] - time[:, None, changepoint_indices(weeks.shape[1])], 0
    )

    # Level and slope are not penalised, so detrend every column first.
    columns = np.concatenate([hinges, scaled_qty[:, :, None]], axis=2)
    centred = time - time.mean(axis=1, keepdims=True)
    slopes = np.einsum("sr,src->sc", centred, columns) / (centred**2).sum(
        axis=1, keepdims=True
    )
    levels = columns.mean(axis=1) - slopes * time.mean(axis=1, keepdims=True)
    columns -= levels[:, None, :] + slopes[:, None, :] * time[:, :, None]
    products = columns.transpose(0, 2, 1) @ columns

    deltas = _posterior_mode(products, weeks.shape[1], prior_scale)
    deltas[np.abs(deltas) < MIN_DELTA] = 0
    level = levels[:, -1] - (levels[:, :-1] * deltas).sum(axis=1)
    slope = slopes[:, -1] - (slopes[:, :-1] * deltas).sum(axis=1)
    slope_scale = magnitude / span
    return (
        qty[:, 0] + level * magnitude[:, 0],
        slope * slope_scale[:, 0],
        deltas * slope_scale,
    )


def noise_neg_log_density(squared_error: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the negative log density of the residuals and noise prior at the optimal variance."""
    squared_error = np.maximum(squared_error, 0)
    variance = _optimal_variance(squared_error, 0, n_rows)
    return (
        n_rows * np.log(variance)
        + squared_error / variance
        + variance / NOISE_PRIOR_VARIANCE
    ) / 2


def _optimal_variance(
    base: np.ndarray, quad_coef: np.ndarray | int, n_rows: int
) -> np.ndarray:
    """Return the locally optimal variance ``v`` for squared error ``base + quad_coef * v**2``."""
    discriminant = n_rows**2 + 4 * (1 / NOISE_PRIOR_VARIANCE - quad_coef) * base
    return np.maximum(
        2 * base / (n_rows + np.sqrt(np.maximum(discriminant, 0))), MIN_VARIANCE
    )


def _posterior_mode(
    products: np.ndarray, n_rows: int, prior_scale: float
) -> np.ndarray:
    """Follow each series' lasso path from the largest penalty and return the lowest-cost deltas.

    ``products`` holds the inner products of the hinge columns and, last, the quantities.
    """
    gram, xty, yty = products[:, :-1, :-1], products[:, :-1, -1], products[:, -1, -1]
    best = np.zeros_like(xty)
    best_cost = noise_neg_log_density(yty, n_rows)
    if best.size == 0:
        return best
    unpenalised = np.linalg.solve(gram, xty[:, :, None])[:, :, 0]
    min_noise_cost = noise_neg_log_density(
        yty - (unpenalised * xty).sum(axis=1), n_rows
    )

    pending = np.arange(len(best))
    signs, upper = np.zeros_like(xty), np.abs(xty).max(axis=1)
    for _ in range(MAX_PATH_STEPS):
        # On this segment of the path, delta = ols - penalty * direction.
        active = signs != 0
        system = np.where(
            active[:, :, None] & active[:, None, :], gram, np.eye(best.shape[1])
        )
        solution = np.linalg.solve(system, np.stack([xty * active, signs], axis=2))
        ols, direction = solution.transpose(2, 0, 1)
        fitted_corr, corr_slope = (gram @ solution).transpose(2, 0, 1)

        # The segment ends when a knot enters the active set or an active coefficient reaches zero.
        resid_corr = xty - fitted_corr
        enters = ~active & (np.abs(resid_corr) > ROUNDING_TOLERANCE)
        leaves = ols * signs < -ROUNDING_TOLERANCE
        with np.errstate(divide="ignore", invalid="ignore"):
            breakpoints = np.select(
                [enters, leaves],
                [resid_corr / (np.sign(resid_corr) - corr_slope), ols / direction],
            )
        lower = np.minimum(breakpoints.max(axis=1), upper)

        base = np.maximum(yty - (ols * xty).sum(axis=1), 0)
        quad_coef = (direction * signs).sum(axis=1)
        variance = _optimal_variance(base, quad_coef / prior_scale**2, n_rows)
        penalty = np.clip(variance / prior_scale, lower, upper)
        deltas = ols - penalty[:, None] * direction
        cost = noise_neg_log_density(base + quad_coef * penalty**2, n_rows)
        cost += np.abs(deltas).sum(axis=1) / prior_scale
        improved = cost < best_cost[pending] - ROUNDING_TOLERANCE
        best[pending[improved]], best_cost[pending[improved]] = (
            deltas[improved],
            cost[improved],
        )

        # The prior cost only grows along the path; stop early once no fit can beat the best cost.
        prior_cost = np.abs(ols - lower[:, None] * direction).sum(axis=1) / prior_scale
        continue_mask = lower * prior_scale > MIN_VARIANCE
        continue_mask &= prior_cost + min_noise_cost[pending] < best_cost[pending]
        if not continue_mask.any():
            return best
        event_idx = np.arange(len(pending)), breakpoints.argmax(axis=1)
        signs[event_idx] = np.where(
            active[event_idx], 0, np.sign(resid_corr[event_idx])
        )
        pending, gram, xty, yty, signs, upper = (
            values[continue_mask] for values in (pending, gram, xty, yty, signs, lower)
        )
    raise ArithmeticError(
        f"{len(pending)} lasso paths did not end within {MAX_PATH_STEPS} steps"
    )
