"""Test the changepoint fit against its optimality conditions and an exhaustive search."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.models import changepoint
from demandcast.models.changepoint import fit_trends, changepoint_indices

PRIOR_SCALES = st.sampled_from([0.05, 0.5, 5.0])


@st.composite
def series(draw, max_rows=53):
    """Generate small integer quantities on irregularly spaced weeks.

    These produce ties and collinear points far more often than real noise does.
    """
    weeks = sorted(draw(st.sets(st.integers(0, 52), min_size=8, max_size=max_rows)))
    quantities = st.one_of(st.integers(-2, 4), st.integers(0, 300))
    qty = draw(st.lists(quantities, min_size=len(weeks), max_size=len(weeks)))
    return np.array(weeks, float) - weeks[0], np.array(qty, float)


def design_matrix(weeks):
    hinges = np.maximum(weeks[:, None] - weeks[changepoint_indices(len(weeks))], 0)
    return np.column_stack([np.ones_like(weeks), weeks, hinges])


def fit(weeks, qty, prior_scale=0.5):
    level, slope, deltas = fit_trends(weeks[None], qty[None], prior_scale)
    return np.concatenate([level, slope, deltas[0]])


def rescale(weeks, qty):
    return weeks / weeks[-1], qty / (np.abs(qty).max() or 1)


def optimal_variance(residuals):
    n = len(residuals)
    squared_error = (residuals**2).sum(axis=0)
    return np.maximum(
        (np.sqrt(n * n + 16 * squared_error) - n) / 8, changepoint.MIN_VARIANCE
    )


def negative_log_posterior(residuals, deltas, prior_scale):
    variance = optimal_variance(residuals)
    nll = len(residuals) * np.log(variance) / 2 + (residuals**2).sum(axis=0) / (
        2 * variance
    )
    return nll + 2 * variance + np.abs(deltas).sum(axis=0) / prior_scale


@settings(max_examples=300)
@given(series(), PRIOR_SCALES)
def test_fit_satisfies_optimality_conditions(sample, prior_scale):
    time, qty = rescale(*sample)
    coefficients = fit(time, qty, prior_scale)
    residuals = qty - design_matrix(time) @ coefficients
    scaled_gradient = (
        design_matrix(time).T @ residuals * prior_scale / optimal_variance(residuals)
    )
    deltas = coefficients[2:]
    assert scaled_gradient[:2] == pytest.approx(0, abs=1e-3)
    assert scaled_gradient[2:][deltas != 0] == pytest.approx(
        np.sign(deltas[deltas != 0]), abs=1e-3
    )
    assert np.abs(scaled_gradient[2:]).max() <= 1 + 1e-3


@settings(max_examples=40)
@given(series(max_rows=8), PRIOR_SCALES)
def test_fit_is_no_worse_than_exhaustive_search(sample, prior_scale):
    time, qty = rescale(*sample)
    design = design_matrix(time)
    coefficients = fit(time, qty, prior_scale)
    fitted_loss = negative_log_posterior(
        qty - design @ coefficients, coefficients[2:], prior_scale
    )
    penalties = np.geomspace(changepoint.MIN_VARIANCE, 1, 200) / prior_scale
    for signs in map(np.array, product([-1, 0, 1], repeat=len(changepoint_indices(8)))):
        active_cols = design[:, [True, True, *(signs != 0)]]
        rhs = (active_cols.T @ qty)[:, None] - np.outer(
            [0, 0, *signs[signs != 0]], penalties
        )
        candidates = np.linalg.solve(active_cols.T @ active_cols, rhs)
        losses = negative_log_posterior(
            qty[:, None] - active_cols @ candidates, candidates[2:], prior_scale
        )
        assert fitted_loss <= losses.min() + 1e-6


def test_changepoints_lie_in_first_80_percent_of_history():
    assert list(changepoint_indices(8)) == [1, 2, 3, 4, 5]
    assert (
        len(set(changepoint_indices(53))) == 25 and max(changepoint_indices(53)) == 41
    )
    assert len(changepoint_indices(2)) == 0


@pytest.mark.parametrize(("level", "slope"), [(0, 0), (0.1, 0), (-7, 0), (3, 0.25)])
def test_recovers_linear_trend_without_changepoints(level, slope):
    weeks = np.array([0, 1, 2, 5, 9, 10, 20, 21, 40.0])
    coefficients = fit(weeks, level + slope * weeks)
    assert coefficients[:2] == pytest.approx([level, slope], abs=1e-12)
    assert not coefficients[2:].any()


def test_recovers_known_changepoint():
    weeks = np.arange(50.0)
    trend = 20 + 2 * weeks - 3 * np.maximum(weeks - 25, 0)
    coefficients = fit(weeks, trend + np.random.default_rng(0).normal(0, 1, 50))
    assert design_matrix(weeks) @ coefficients == pytest.approx(trend, abs=1.5)
    assert coefficients[1:].sum() == pytest.approx(-1, abs=0.15)


def test_tight_prior_reduces_to_least_squares():
    weeks = np.arange(30.0)
    qty = np.random.default_rng(1).normal(50, 10, 30)
    assert fit(weeks, qty, 1e-4)[:2] == pytest.approx(np.polyfit(weeks, qty, 1)[::-1])


def test_batch_fit_matches_individual_fits():
    weeks = np.tile(np.arange(20.0), (50, 1))
    qty = np.random.default_rng(2).normal(0, 1, weeks.shape).cumsum(axis=1)
    batch_coefficients = np.column_stack(fit_trends(weeks, qty, 0.5))
    np.testing.assert_allclose(
        batch_coefficients, list(map(fit, weeks, qty)), atol=1e-10
    )


def test_raises_when_max_path_steps_exceeded(monkeypatch):
    monkeypatch.setattr(changepoint, "MAX_PATH_STEPS", 1)
    weeks = np.arange(30.0)[None]
    with pytest.raises(ArithmeticError, match="did not end"):
        changepoint.fit_trends(weeks, np.abs(weeks - 12), prior_scale=0.5)
