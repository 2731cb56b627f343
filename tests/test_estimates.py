"""Test the approximate jobs against exact counts and quantiles."""

import math
from datetime import date

import numpy as np

from demandcast.operators.sketches import estimate_reach
from demandcast.plans import backtests, profiles
from demandcast.statements import load_statement
from demandcast.weeks import Period
from tests.compare import run_sql

SALE_LINES_CTE = f"WITH lines AS ({load_statement('sale_lines')})"


def assert_estimates_close(result, exact, keys):
    estimated = result.toPandas().set_index(keys).sort_index()
    exact = exact.to_pandas().set_index(keys).sort_index()
    assert len(exact) and estimated.n_lines.equals(exact.n_lines)
    assert ((estimated - exact).abs() <= np.maximum(0.03 * exact, 1)).all(axis=None)


def test_approx_weekly_activity(spark, data_dir):
    exact_sql = f"""{SALE_LINES_CTE}
        SELECT week, count(*) AS n_lines, count(DISTINCT store_id) AS n_stores,
            count(DISTINCT product_id) AS n_products,
            count(DISTINCT (store_id, product_id)) AS n_series
        FROM lines GROUP BY week"""
    result = profiles.approx_weekly_activity(spark, data_dir)
    assert_estimates_close(result, run_sql(exact_sql, data_dir), ["week"])


def test_approx_product_reach_over_rolling_windows_and_custom_range(
    spark, data_dir, tmp_path
):
    rolling_sql = f"""{SALE_LINES_CTE}, in_year AS (SELECT * FROM lines WHERE year(day) = 2022)
        SELECT product_id, ends.week, count(*) AS n_lines, count(DISTINCT store_id) AS n_stores
        FROM (SELECT DISTINCT product_id, week FROM in_year) AS ends JOIN in_year USING (product_id)
        WHERE ends.week - in_year.week BETWEEN 0 AND 49 GROUP BY ALL"""
    result = profiles.approx_product_reach(spark, data_dir, tmp_path)
    assert_estimates_close(
        result, run_sql(rolling_sql, data_dir), ["product_id", "week"]
    )

    date_range_sql = f"""{SALE_LINES_CTE}
        SELECT product_id, count(*) AS n_lines, count(DISTINCT store_id) AS n_stores
        FROM lines WHERE week BETWEEN '2022-06-06' AND '2022-08-29' GROUP BY ALL"""
    sketches = spark.read.parquet(str(tmp_path / "store_sketches.parquet"))
    result = estimate_reach(sketches, Period(date(2022, 6, 6), date(2022, 8, 29)))
    assert_estimates_close(result, run_sql(date_range_sql, data_dir), ["product_id"])


def test_approx_error_quantiles(spark, data_dir):
    exact = run_sql(load_statement("wmape_by_series"), data_dir).to_pandas().dropna()
    results = backtests.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(result.model for result in results) == ["mean_last_4", "mean_last_8"]
    for result in results:
        scores = sorted(exact.wmape[exact.model == result.model])
        assert result.n_series == len(scores)
        for estimate, quantile in (
            (result.p50, 0.5),
            (result.p90, 0.9),
            (result.p99, 0.99),
        ):
            position = math.ceil(quantile * len(scores)) - 1
            assert estimate in scores[max(position - 2, 0) : position + 3]
