"""Least-squares regression on the last four observations, with weights shared by all series."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from demandcast.layouts import SERIES_KEY
from demandcast.operators.features import lag_features

LAGS = (1, 2, 3, 4)
LAG_COLUMNS = tuple(f"lag{lag}" for lag in LAGS)

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
MIN_EIGENVALUE = 1e-11

Coefficients = dict[str, float | None]


def build_lag_examples(panel: DataFrame) -> DataFrame:
    """Add the lag features and keep only the panel rows that have all four."""
    lagged = lag_features(panel.select(*SERIES_KEY, "week", "qty"), LAGS, sizes=())
    return lagged.filter(col(LAG_COLUMNS[-1]).isNotNull())


def fit_lag_weights(examples: DataFrame, cutoff: date) -> Coefficients:
    """Fit an ``intercept`` and one weight per lag. All are ``None`` if there is no unique solution.

    Spark aggregates the examples to their means and covariances, leaving a system of four
    equations to solve on the driver.
    """
    columns = (*LAG_COLUMNS, "qty")
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, upper_triangle = (
        examples.filter(col("week") <= cutoff)
        .agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
        )
        .first()
    )
    null_coefficients = dict.fromkeys(("intercept", *LAG_COLUMNS))
    if count < len(null_coefficients):
        return null_coefficients

    covariance = np.empty((len(columns), len(columns)))
    for (i, j), value in zip(pairs, upper_triangle):
        covariance[i, j] = covariance[j, i] = value
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    stddev = np.sqrt(np.diag(feature_cov))
    if not stddev.all():
        return null_coefficients
    if np.linalg.eigvalsh(feature_cov / np.outer(stddev, stddev))[0] < MIN_EIGENVALUE:
        return null_coefficients
    weights = np.linalg.solve(feature_cov, target_cov)
    return dict(
        zip(null_coefficients, map(float, [means[-1] - weights @ means[:-1], *weights]))
    )


def lag_prediction(coefficients: Coefficients) -> Column:
    """Return the prediction from the lag columns, or null if the coefficients are undetermined."""
    weights = {name: lit(value).cast("double") for name, value in coefficients.items()}
    return sum(
        (weights[name] * col(name) for name in LAG_COLUMNS), weights["intercept"]
    )
