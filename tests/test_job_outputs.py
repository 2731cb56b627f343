"""Test the tables and reports that jobs write."""

import logging

import pytest
from pyspark.sql import DataFrameWriter

from demandcast.plans import backtests, ingest, panels, profiles
from demandcast.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.files import read_csv, read_json, read_parquet


def test_ingest_overwrites_table_and_reports_shape(spark, small_dir, odd_dir, tmp_path):
    ingest.ingest_transactions(spark, small_dir, tmp_path)
    ingest.ingest_transactions(spark, odd_dir, tmp_path)
    expected = run_sql(load_statement("ingest_transactions"), odd_dir)
    assert_same_rows(read_parquet(tmp_path / "transactions.parquet"), expected)
    report = read_json(tmp_path / "transactions_report.json")
    assert report == {"n_rows": len(expected), "columns": expected.column_names}


def test_ingest_partitions_by_month_without_sorting(
    spark, odd_dir, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    result = ingest.ingest_all_transaction_files(spark, odd_dir, tmp_path)
    assert_same_rows(
        result, run_sql(load_statement("ingest_all_transaction_files"), odd_dir)
    )
    month_partitions = list((tmp_path / "transactions.parquet").glob("month=*"))
    assert 1 < len(month_partitions) < min(writer_limits)
    assert set(writer_limits) == {int(spark.conf.get(conf_key))}


def test_downstream_jobs_can_read_ingested_tables(spark, odd_dir, tmp_path):
    for job in (
        ingest.ingest_transactions,
        ingest.ingest_stores,
        ingest.ingest_products,
    ):
        job(spark, odd_dir, tmp_path)
    report = profiles.data_quality_report(spark, str(tmp_path))
    assert_same_rows(report, run_sql(load_statement("data_quality_report"), odd_dir))

    panels.build_long_series(spark, str(tmp_path), tmp_path)
    expected_sql = (
        f"SELECT week, store_id, product_id, sum(qty) AS qty FROM ({load_statement('sale_lines')}) "
        "WHERE year(day) = 2022 AND NOT contains(store_id, '|') GROUP BY ALL"
    )
    assert_same_rows(
        panels.weekly_panel(spark, str(tmp_path)), run_sql(expected_sql, odd_dir)
    )


def test_daily_rollup_writes_summary_report(spark, odd_dir, tmp_path):
    panels.daily_rollup(spark, odd_dir, tmp_path)
    (expected,) = run_sql(load_statement("rollup_summary"), odd_dir).to_pylist()
    date_bounds = {name: str(expected[name]) for name in ("first_day", "last_day")}
    assert read_json(tmp_path / "daily_report.json") == expected | date_bounds


def test_saved_panel_is_sorted_across_part_files(
    spark, odd_dir, tmp_path, as_on_a_cluster
):
    panels.weekly_panel(spark, odd_dir, tmp_path, year=2021)
    saved = read_parquet(tmp_path / "weekly_panel.parquet")
    rows = [tuple(row.values()) for row in saved.to_pylist()]
    assert rows == sorted(rows) and {week.year for week, *_ in rows} == {2021}


def test_quarantine_row_counts_reconcile(spark, odd_dir, tmp_path):
    ingest.quarantine_transactions(spark, odd_dir, tmp_path)
    counts = read_json(tmp_path / "quarantine_report.json")
    assert counts["n_rejected"] == len(read_parquet(tmp_path / "quarantine.parquet"))
    assert counts["n_clean"] + counts["n_rejected"] == counts["n_raw"] == 4000


def test_quarantine_raises_on_row_count_mismatch(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        ingest.cleaning, "clean_transactions", lambda raw: raw.filter("false")
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        ingest.quarantine_transactions(spark, odd_dir)


@pytest.mark.parametrize("job", [profiles.panel_profile, profiles.split_profile])
def test_profiles_are_saved_as_json(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, tmp_path)
    saved = read_json(tmp_path / f"{job.__name__}.json")
    panel = run_sql(load_statement("weekly_panel"), odd_dir)
    assert sum(entry["n_rows"] for entry in saved) == len(panel)


def test_weekly_activity_logs_first_ten_weeks_in_order(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "demandcast"):
        profiles.weekly_activity(spark, odd_dir)
    _, _, *lines = caplog.messages[-1].splitlines()
    assert [int(line.split()[0]) for line in lines] == list(range(1, 11))


@pytest.mark.parametrize("details", [False, True])
def test_evaluation_details_are_written_only_when_enabled(
    spark, odd_dir, tmp_path, details
):
    backtests.evaluate_fixed_origin(spark, odd_dir, tmp_path, details=details)
    assert read_csv(tmp_path / "baseline_overall.csv")[0] == ["model", "wmape"]
    assert read_csv(tmp_path / "baseline_summary.csv")[0] == [
        "model",
        "n_series",
        "p50",
        "p90",
    ]
    assert (tmp_path / "baseline_details.csv").exists() == details


def test_backtest_saves_predictions_and_scores(spark, odd_dir, tmp_path):
    backtests.backtest_baselines(spark, odd_dir, tmp_path)
    predictions = read_parquet(tmp_path / "baseline_predictions.parquet")
    assert (
        predictions.column_names
        == "week store_id product_id qty yhat model split".split()
    )
    header, scores = read_csv(tmp_path / "baseline_scores.csv")
    assert header == ["model", "split", "n_rows", "wmape"]
    assert sum(int(n_rows) for _, _, n_rows, _ in scores) == len(predictions)
