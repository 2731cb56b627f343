"""Compare confidence intervals with a classical bootstrap that resamples whole stores."""

import numpy as np
import pytest

from demandcast.operators.resampling import bootstrap_difference_intervals
from demandcast.plans.backtests import wmape_difference_intervals
from demandcast.statements import load_statement
from tests.compare import run_sql

SCHEMA = "model string, store_id string, qty double, yhat double"


@pytest.mark.parametrize("data_dir", ["medium_dir", "large_dir"], indirect=True)
def test_intervals_match_store_level_bootstrap(spark, data_dir):
    predictions = run_sql(
        load_statement("baseline_predictions_leak_free"), data_dir
    ).to_pandas()
    predictions = (
        predictions[predictions.split == "val4"]
        .eval("error = abs(qty - yhat)")
        .eval("sold = abs(qty)")
    )
    store_totals = predictions.pivot_table(
        ["error", "sold"], "store_id", "model", "sum"
    )
    errors = store_totals.error
    volumes = store_totals.sold.ma4
    weights = np.random.default_rng(0).multinomial(
        len(volumes), [1 / len(volumes)] * len(volumes), 4000
    )

    results = wmape_difference_intervals(spark, data_dir).collect()
    assert (
        len({row[:2] for row in results if row.model_a < row.model_b})
        == len(results)
        == 6
    )
    for row in results:
        error_diffs = errors[row.model_a] - errors[row.model_b]
        assert (row.n_stores, row.difference) == (
            len(volumes),
            pytest.approx(error_diffs.sum() / volumes.sum()),
        )
        bootstrap_diffs = weights @ error_diffs / (weights @ volumes)
        assert 0.01 <= np.mean(bootstrap_diffs < row.diff_low) <= 0.045
        assert 0.01 <= np.mean(bootstrap_diffs > row.diff_high) <= 0.045


def test_intervals_are_independent_of_row_order(frame):
    biases = {"a": 0.5, "b": 2.0}
    rows = [
        (model, str(n % 9), float(n), n * biases[model])
        for model in biases
        for n in range(40)
    ]
    original_result = bootstrap_difference_intervals(
        frame(rows, SCHEMA), biases
    ).collect()
    reversed_result = bootstrap_difference_intervals(
        frame(rows[::-1], SCHEMA), biases
    ).collect()
    assert original_result == reversed_result


def test_zero_sales_yield_null_difference_and_bounds(frame):
    predictions_df = frame([("a", "s", 0.0, 1.0), ("b", "s", 0.0, 2.0)], SCHEMA)
    assert bootstrap_difference_intervals(predictions_df, "ab").collect() == [
        ("a", "b", 1, None, None, None)
    ]
