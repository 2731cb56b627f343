"""Test the physical plan properties that determine how jobs scale."""

import re
from datetime import date, datetime

import pytest

from demandcast.jobs import JOBS
from demandcast.plans import inputs, upkeep
from demandcast.weeks import forecast_window


@pytest.fixture
def plan_of(spark, small_dir, capsys, configure, monkeypatch):
    """Return a function that captures a job's physical plan.

    The panel checkpoint is disabled so that the plan includes the source scan.
    """
    monkeypatch.setattr(inputs, "checkpoint", lambda df: df)
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        JOBS[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_long_series", 0),
        ("iso_weekly_splits", 1),
        ("seasonal_naive_backtest", 1),
        ("wmape_by_series", 1),
        ("lag_rolling_features", 2),
        ("gap_filled_panel", 2),
        ("best_baseline_per_series", 2),
        ("demand_spikes", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["store_reporting_gaps", "top_series"])
def test_partial_aggregation_precedes_first_shuffle(plan_of, name):
    pre_shuffle_plan = plan_of(name).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan


def test_scan_prunes_columns_and_pushes_down_date_filters(plan_of):
    scan = plan_of("wmape_by_series").partition("FileScan")[2]
    assert "remark" not in scan and "gross_value" not in scan
    assert "GreaterThanOrEqual(transaction_date,2022-10-10)" in scan
    assert (
        "GreaterThanOrEqual(ds,2022-01-01"
        in plan_of("demand_spikes").partition("Pushed")[2]
    )


def test_each_value_is_parsed_once(plan_of):
    assert plan_of("iso_weekly_splits").count("RLIKE") == 2


def test_window_group_limit_precedes_shuffle_by_store(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_products_per_store"))


def test_backfilled_runs_are_not_shuffled(spark, frame, tmp_path, capsys, monkeypatch):
    loaded_at = datetime(2022, 6, 8)
    frame(
        [
            ("s", "p", "2022-06-01", "4", loaded_at),
            ("s", "p", "2022-06-13", "3", loaded_at),
        ],
        "internal_store_id string, internal_product_id string, transaction_date string, "
        "quantity string, loaded_at timestamp_ntz",
    ).write.parquet(str(tmp_path / "raw_transactions.parquet"))
    plans = []
    original_materialize = upkeep.materialize

    def materialize_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_materialize(df)

    monkeypatch.setattr(upkeep, "materialize", materialize_spy)
    runs = upkeep.forecast_archive_backfill(
        spark, str(tmp_path), last_run=date(2022, 6, 20)
    )
    assert sorted(runs.collect()) == [
        (date(2022, 6, 13), "s", "p", 1, 4, 3.0),
        (date(2022, 6, 20), "s", "p", 2, 4, 0.0),
    ]
    post_explode_plan, explode_node, _ = plans[-1].partition(
        "Generate explode(sequence(delay"
    )
    assert (
        explode_node
        and "Join" in post_explode_plan
        and "Exchange" not in post_explode_plan
    )


def test_gap_fill_partition_count_scales_with_input_size(
    spark, frame, tmp_path, configure
):
    configure("spark.demandcast.taskRows", "10")
    for n_series in (100, 300):
        rows = [(datetime(2022, 12, 6), f"s{n}|p", 4.0) for n in range(n_series)]
        observations = frame(rows, "ds timestamp_ntz, id string, y double")
        observations.write.parquet(
            str(tmp_path / "long_series.parquet"), mode="overwrite"
        )
        filled = JOBS["gap_filled_panel"](spark, str(tmp_path))
        assert filled.rdd.getNumPartitions() == n_series // 10
        assert sorted(row.ma4 for row in filled.collect()) == sorted(
            [4, 2, 4 / 3, 1] * n_series
        )
