"""Compare the changepoint jobs with a reference implementation that fits one series at a time."""

from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from demandcast.models.changepoint import fit_trends, changepoint_indices
from demandcast.plans import end_to_end
from demandcast.statements import load_statement
from demandcast.weeks import WEEK, backtest_window, forecast_window
from tests.compare import assert_same_rows, run_sql
from tests.files import read_csv

YEAR_END, JANUARY = forecast_window(2022)
NOVEMBER_END, DECEMBER = backtest_window(2022)
PANEL_SCHEMA = "week date, store_id string, product_id string, qty double"
TOP_N = 60


def load_series(data_dir, sql=load_statement("weekly_panel")):
    """Return a chronologically ordered {week: qty} mapping for each (store_id, product_id)."""
    series = defaultdict(dict)
    for row in run_sql(sql, data_dir).sort_by("week").to_pylist():
        series[row["store_id"], row["product_id"]][row["week"]] = row["qty"]
    return series


def holdout_cutoff(series, n_weeks):
    return sorted({week for history in series.values() for week in history})[
        -n_weeks - 1
    ]


def filter_to_cutoff(history, cutoff):
    return {week: qty for week, qty in history.items() if week <= cutoff}


def recent_mean(history):
    return np.mean(list(history.values())[-4:]) if history else 0.0


def fit_reference_trend(history, prior_scale=0.5):
    first_week = min(history)
    week_offsets = np.array([(week - first_week) / WEEK for week in history])
    qty = np.array([*history.values()])
    knots = week_offsets[changepoint_indices(len(history))]
    (level,), (slope,), (deltas,) = fit_trends(
        week_offsets[None], qty[None], prior_scale
    )

    def predict(week):
        elapsed = (week - first_week) / WEEK
        return level + slope * elapsed + deltas @ np.maximum(elapsed - knots, 0)

    return predict


def fit_top_n_trends(series, rank_cutoff, train_cutoff, top_n=TOP_N, prior_scale=0.5):
    rank_series = {
        key: filter_to_cutoff(history, rank_cutoff) for key, history in series.items()
    }
    ranking = sorted(
        (-sum(history.values()), key) for key, history in rank_series.items() if history
    )
    train_series = {
        key: filter_to_cutoff(series[key], train_cutoff) for _, key in ranking[:top_n]
    }
    return {
        key: fit_reference_trend(history, prior_scale)
        for key, history in train_series.items()
        if len(history) >= 8
    }


def generate_expected_ensemble_rows(series):
    trend_models = fit_top_n_trends(series, holdout_cutoff(series, 8), YEAR_END)
    for key, history in series.items():
        mean = round(max(recent_mean(history), 0))
        for week in JANUARY:
            if key in trend_models:
                yield week, *key, "trend", mean, round(
                    max(round(trend_models[key](week), 6), 0)
                )
            else:
                yield week, *key, "ma4", mean, mean


def assert_result_rows_equal(result_df, expected):
    table = result_df.toArrow()
    records = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert records
    assert_same_rows(table, pa.Table.from_pylist(records, table.schema))


def test_raw_to_submission_matches_reference(spark, data_dir, tmp_path):
    panel_sql = (
        f"SELECT week, store_id, product_id, sum(qty) AS qty FROM ({load_statement('sale_lines')}) "
        "WHERE year(day) = 2022 GROUP BY ALL"
    )
    expected = sorted(
        (JANUARY.index(week) + 1, store, product, qty, method, mean)
        for week, store, product, method, mean, qty in generate_expected_ensemble_rows(
            load_series(data_dir, panel_sql)
        )
    )
    assert_result_rows_equal(
        end_to_end.raw_to_submission(spark, data_dir, tmp_path, top_n=TOP_N), expected
    )
    csv_rows = [list(map(str, row[:4])) for row in expected]
    for name in ("submission.csv", "submission.csv.gz"):
        assert read_csv(tmp_path / name, ";") == (
            ["semana", "pdv", "produto", "quantidade"],
            csv_rows,
        )
