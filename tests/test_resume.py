"""Tests for crash recovery, reruns and incremental loads in the same output directory."""

import shutil
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from demandcast.plans import end_to_end, upkeep
from demandcast.sources.progress import ProgressTracker
from demandcast.statements import load_statement
from tests import odd_tables
from tests.compare import assert_same_rows, run_sql
from tests.files import data_files, read_csv, read_json, count_rows


def stop(*_, **__):
    raise InterruptedError


def test_backtest_failure_warns_without_failing_job(
    spark, small_dir, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(end_to_end, "store_trend_backtest", stop)
    n_rows = end_to_end.raw_to_submission(spark, small_dir, tmp_path).count()
    checks = read_json(tmp_path / "submission_checks.json")
    assert checks["n_rows"] == n_rows
    assert all(
        checks[name] for name in ("schema_ok", "units_ok", "weeks_ok", "mondays_only")
    )
    assert "The backtest failed" in caplog.text


@pytest.mark.parametrize("store", ["7", ""], ids=["sound", "empty id"])
def test_submission_checks_validate_exported_file(spark, tmp_path, store):
    record = {"internal_store_id": store, "internal_product_id": "p", "quantity": "2"}
    table = pa.Table.from_pylist([record | {"transaction_date": "2022-12-01"}])
    pq.write_table(table, tmp_path / "sales.parquet")
    out_dir = tmp_path / "out"
    end_to_end.raw_to_submission(spark, str(tmp_path), out_dir)
    checks = read_json(out_dir / "submission_checks.json")
    assert checks["passed"] == checks["no_nulls"] == bool(store)
    assert checks["n_empty_ids"] == (0 if store else 4)

    shutil.rmtree(out_dir / "submission.csv.gz")
    end_to_end.raw_to_submission(spark, str(tmp_path), out_dir)
    assert read_csv(out_dir / "submission.csv.gz", ";") == read_csv(
        out_dir / "submission.csv", ";"
    )


def test_stage_rerun_invalidates_downstream_stages_across_restarts(spark, tmp_path):
    executed_stages = []

    def run_stage(name):
        (tmp_path / name).touch()
        executed_stages.append(name)

    def run_pipeline(*stages):
        tracker = ProgressTracker(spark, str(tmp_path))
        for name, version in stages:
            tracker.run([name], partial(run_stage, name), version=version)

    run_pipeline(("a", 1), ("b", 1))
    run_pipeline(("a", 2))
    run_pipeline(("a", 2), ("b", 1))
    (tmp_path / "b").unlink()
    run_pipeline(("a", 2), ("b", 1))
    assert executed_stages == ["a", "b", "a", "b", "b"]


INCREMENTAL_JOBS = [
    upkeep.incremental_daily_merge,
    upkeep.refresh_forecast_late_lines,
    upkeep.merge_planner_overrides,
]


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_run_with_new_files_matches_full_recompute(
    spark, odd_dir, tmp_path, job
):
    tables = odd_tables.build_tables()
    landing_dir = tmp_path / "in"
    for parts in ([2, 0], [1]):
        for name in ("raw_transactions", "long_series", "weekly_plans"):
            odd_tables.write_parts(tables[name], landing_dir / f"{name}.parquet", parts)
        result_df = job(spark, str(landing_dir), tmp_path / "out")
    assert_same_rows(result_df, run_sql(load_statement(job.__name__), odd_dir))


def test_late_record_at_high_watermark_is_merged_as_single_row(spark, tmp_path):
    raw_table = odd_tables.build_tables()["raw_transactions"]
    source_dir = tmp_path / "raw_transactions.parquet"
    odd_tables.write_parts(raw_table, source_dir)
    out_dir = tmp_path / "out"
    upkeep.incremental_daily_merge(spark, str(tmp_path), out_dir)
    files_before = data_files(out_dir)

    record = {"internal_store_id": "7", "internal_product_id": "kit", "quantity": "2"}
    record |= {
        "transaction_date": "2022-03-01",
        "loaded_at": pc.max(raw_table["loaded_at"]).as_py(),
    }
    pq.write_table(
        pa.Table.from_pylist([record], raw_table.schema), source_dir / "late.parquet"
    )
    merged_df = upkeep.incremental_daily_merge(spark, str(tmp_path), out_dir)
    assert_same_rows(
        merged_df, run_sql(load_statement("incremental_daily_merge"), tmp_path)
    )
    assert (
        files_before < data_files(out_dir)
        and count_rows(data_files(out_dir) - files_before) == 1
    )


def test_daily_merge_picks_up_rewritten_file_after_crash(spark, tmp_path, monkeypatch):
    raw_table = odd_tables.build_tables()["raw_transactions"]
    source_file = tmp_path / "raw_transactions.parquet"
    run_merge = partial(
        upkeep.incremental_daily_merge, spark, str(tmp_path), tmp_path / "out"
    )
    pq.write_table(
        raw_table.filter(pc.field("loaded_at") < datetime(2023, 1, 15, 12)), source_file
    )
    run_merge()

    pq.write_table(raw_table, source_file)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upkeep.StoredTable, "merge", stop)
        run_merge()
    merged_df = run_merge(monthly_from=date(2022, 10, 1))
    assert_same_rows(
        merged_df, run_sql(load_statement("incremental_daily_merge"), tmp_path)
    )


def test_backfill_overwrites_only_partitions_in_run_range(
    spark, odd_dir, empty_dir, tmp_path
):
    def backfill(data_dir, first_day, last_day):
        run_range = {
            "first_run": date(2022, 6, first_day),
            "last_run": date(2022, 6, last_day),
        }
        return upkeep.forecast_archive_backfill(spark, data_dir, tmp_path, **run_range)

    backfill(odd_dir, 6, 20)
    first_run_files = data_files(
        tmp_path / "forecast_archive.parquet" / "run_date=2022-06-06"
    )
    june_sql = f"FROM ({load_statement('forecast_archive_backfill')}) WHERE month(run_date) = 6"
    assert_same_rows(backfill(odd_dir, 13, 27), run_sql(june_sql, odd_dir))
    assert first_run_files and first_run_files < data_files(tmp_path)
    assert len(read_csv(tmp_path / "forecast_archive_scores.csv")[1]) == 4
    assert {row.run_date.day for row in backfill(empty_dir, 13, 20).collect()} == {
        6,
        27,
    }


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_rerun_leaves_result_and_data_files_unchanged(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, tmp_path).toArrow()
    files_before = data_files(tmp_path)
    assert_same_rows(job(spark, odd_dir, tmp_path), first_result)
    assert data_files(tmp_path) == files_before
