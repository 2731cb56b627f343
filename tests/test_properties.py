"""Property-based tests for invariants that hold for any set of transactions."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from demandcast.functions.dates import WEEKDAYS
from demandcast.operators import backtests, rollup, splits
from demandcast.operators.series import series_volume
from demandcast.weeks import forecast_window
from tests.compare import assert_same_rows

SCHEMA = "store_id string, product_id string, day date, qty double"

SALE_LINES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["1", "01", ""]),
        st.sampled_from(["a", "A"]),
        st.dates(date(2022, 1, 1), date(2022, 12, 31)),
        st.integers(-8, 80).map(lambda quarters: quarters / 4),
    ),
    min_size=40,
    max_size=120,
)


@settings(max_examples=5)
@given(SALE_LINES_STRATEGY, st.sampled_from(WEEKDAYS))
def test_rollups_preserve_series_totals(frame, rows, week_start):
    sales_df = frame(rows, SCHEMA)
    weekly_df = rollup.rollup_weekly(rollup.rollup_daily(sales_df), week_start)
    assert_same_rows(series_volume(weekly_df), series_volume(sales_df))


@settings(max_examples=4)
@given(SALE_LINES_STRATEGY)
def test_leak_free_predictions_ignore_target_week_actuals(frame, rows):
    labelled_df = splits.label_holdout(rollup.rollup_weekly(frame(rows, SCHEMA)), 2022)
    in_last_week = col("week").isin(splits.get_latest_weeks(labelled_df, 2022, 1))
    perturbed_df = labelled_df.withColumn(
        "qty", when(in_last_week, 999.0).otherwise(col("qty"))
    )
    before_df, after_df = (
        backtests.baseline_predictions(df, False) for df in (labelled_df, perturbed_df)
    )
    assert_same_rows(before_df.drop("qty"), after_df.drop("qty"))
