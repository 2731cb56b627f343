"""Operator tests on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from demandcast.models.trend import TrendModel
from demandcast.operators import (
    backtests,
    cleaning,
    metrics,
    profiling,
    rollup,
    splits,
)
from demandcast.weeks import calendar_year, forecast_window, weeks_ending_at

PANEL_SCHEMA = "week date, store_id string, product_id string, qty double"
CUTOFF, HORIZON = forecast_window(2022)
LINEAR_TREND_MODEL = TrendModel("linear")


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def collect_by_product(df, product_col, week_col, value_col):
    result = {}
    for row in df.orderBy(week_col).collect():
        result.setdefault(row[product_col], []).append(row[value_col])
    return result


@pytest.fixture(scope="module")
def raw(frame):
    # Synthetic transactions; the last four are intentionally invalid.
    return frame(
        [
            (" 1 ", "A", "2022-01-01 10:30:00", "2"),
            ("1", "A", "2022-01-01 18:00:00", "3"),
            ("1", "A", "2022-01-03 09:00:00", "-1"),
            ("1", "A", "2022-12-31 09:00:00", "4"),
            ("2", "B", "bad", "1"),
            ("2", "B", "2022-01-03 09:00:00", "x"),
            ("2", "B", "2022-01-03 09:00:00", "NaN"),
            (None, "B", "2022-01-03 09:00:00", "1"),
        ],
        "internal_store_id string, internal_product_id string, "
        "transaction_date string, quantity string",
    )


@pytest.fixture(scope="module")
def lines(raw):
    return cleaning.clean_transactions(raw, calendar_year(2022))


@pytest.fixture(scope="module")
def labelled(frame):
    rising_rows = [
        (week, "1", "A", 1.0 + n) for n, week in enumerate(weeks_ending_at(CUTOFF, 9))
    ]
    sparse_rows = [
        (date(2022, 3, 7), "2", "B", 2.0),
        (date(2022, 12, 12), "2", "B", 3.0),
    ]
    return_rows = [(date(2022, 2, 7), "3", "C", -4.0)]
    return splits.label_holdout(
        frame(rising_rows + sparse_rows + return_rows, PANEL_SCHEMA), 2022
    )


def test_rollups_respect_year_and_week_boundaries(lines):
    assert collect_as_dict(rollup.rollup_daily(lines), "day", "qty") == {
        date(2022, 1, 1): 5,
        date(2022, 1, 3): -1,
        date(2022, 12, 31): 4,
    }
    assert collect_as_dict(
        rollup.rollup_iso_weekly(lines, 2022), "iso_week", "qty"
    ) == {1: -1, 52: 4}
    assert collect_as_dict(rollup.rollup_weekly(lines), "week", "qty") == {
        date(2021, 12, 27): 5,
        date(2022, 1, 3): -1,
        date(2022, 12, 26): 4,
    }
    tuesday_week_totals = collect_as_dict(
        rollup.rollup_weekly(lines, "TUE"), "week", "qty"
    )
    assert tuesday_week_totals == {date(2021, 12, 28): 4, date(2022, 12, 27): 4}


def test_profiles_count_duplicates_and_year_boundary_rows(lines):
    assert collect_as_dict(profiling.weekly_activity(lines), "iso_week", "n_lines") == {
        1: 1,
        52: 3,
    }
    profile = profiling.table_profile(lines, ["day", "store_id", "product_id"]).first()
    assert (profile.n_rows, profile.n_duplicates) == (4, 1)


def test_rejected_rows_flag_invalid_fields(raw):
    flags_df = cleaning.rejected_transactions(raw).select(
        "bad_store", "bad_date", "bad_quantity"
    )
    assert sorted(flags_df.collect()) == [(0, 0, 1), (0, 0, 1), (0, 1, 0), (1, 0, 0)]


def test_holdout_weeks_are_shared_across_all_series(labelled):
    split_sizes = collect_as_dict(
        profiling.split_profile(labelled, 2022), "split", "n_rows"
    )
    assert split_sizes == {"train": 3, "val8": 4, "val4": 5}


def test_short_history_fills_latest_holdout_split_first(frame):
    weeks = weeks_ending_at(date(2022, 1, 31), 6)
    labelled_df = splits.label_holdout(
        frame([(week, "1", "A", 1.0) for week in weeks], PANEL_SCHEMA), 2022
    )
    assert collect_as_dict(labelled_df, "week", "split") == dict(
        zip(weeks, ["train", "val8"] + ["val4"] * 4)
    )


@pytest.mark.parametrize(
    ("include_current", "errors"),
    [
        (True, {"lastweek": 5, "seasonal4": 19, "ma4": 6.5, "ma8": 13}),
        (False, {"lastweek": 5, "seasonal4": 19, "ma4": 11, "ma8": 16}),
    ],
)
def test_row_based_baselines(labelled, include_current, errors):
    predictions_df = backtests.baseline_predictions(labelled, include_current).filter(
        "split = 'val4'"
    )
    expected = {model: error / 33 for model, error in errors.items()}
    assert collect_as_dict(
        metrics.wmape(predictions_df, ["model"]), "model", "wmape"
    ) == pytest.approx(expected)


def test_fixed_origin_baselines(labelled):
    predictions_df = backtests.fixed_origin_predictions(
        labelled.withColumnRenamed("week", "day"), 2022
    )
    assert collect_as_dict(
        metrics.wmape(predictions_df, ["model"]), "model", "wmape"
    ) == pytest.approx(
        {"mean_last_4": 19 / 33, "mean_last_8": 21 / 33, "naive_seasonal": 1}
    )
    quantiles_df = metrics.error_quantiles(metrics.wmape_by_series(predictions_df))
    summary = quantiles_df.filter("model = 'mean_last_4'").drop("model").first()
    assert summary == pytest.approx((2, 0.766667, 0.953333), abs=1e-6)


def test_fixed_origin_is_configurable(labelled):
    sales_df = labelled.withColumnRenamed("week", "day")
    predictions_df = backtests.fixed_origin_predictions(
        sales_df, 2022, windows=[2], validation=(47, 47)
    )
    assert collect_as_dict(predictions_df, "model", "yhat") == {
        "mean_last_2": 2.5,
        "naive_seasonal": 0,
    }


def test_wmape_with_zero_sales(frame):
    predictions_df = frame([(0.0, 1.0), (0.0, 2.0)], "qty double, yhat double")
    assert metrics.wmape(predictions_df).first().wmape is None
    assert metrics.wmape(predictions_df, on_zero="one").first().wmape == 3
