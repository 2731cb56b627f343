"""Compare streaming jobs with their batch SQL across micro-batches, restarts and batch replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from demandcast.jobs import JOBS
from demandcast.session import ROCKSDB_STATE_PROVIDER
from demandcast.statements import load_statement
from demandcast.streaming import jobs
from demandcast.streaming.feeds import BATCH_BYTES_CONF
from tests import odd_tables
from tests.compare import assert_same_rows, run_sql
from tests.files import list_part_files, read_parquet

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
SOURCE_TABLES = ("raw_transactions", "long_series", "raw_stores")

SIDE_OUTPUTS = {
    "stream_ingest_transactions": (
        "live_quarantine",
        load_statement("quarantine_transactions"),
    ),
    "stream_daily_rollup": (
        "late_lines",
        f"FROM ({load_statement('stream_ingest_transactions')}) WHERE loaded_at::DATE - day > 14",
    ),
}


def delete_last_commit(out_dir):
    """Delete batch 1 from each commit log to simulate a crash between its write and its commit."""
    commit_logs = list(out_dir.glob("*.checkpoint/commits"))
    assert commit_logs
    for commits_dir in commit_logs:
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_counts_rows_exactly_once(spark, odd_dir, tmp_path, name):
    tables = odd_tables.build_tables()
    landing_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    odd_tables.write_parts(tables["weekly_plans"], landing_dir / "weekly_plans.parquet")

    def write_parts_and_run(parts):
        for source_name in SOURCE_TABLES:
            odd_tables.write_parts(
                tables[source_name], landing_dir / f"{source_name}.parquet", parts
            )
        return JOBS[name](spark, str(landing_dir), out_dir, files_per_batch=1)

    write_parts_and_run([2, 0])
    delete_last_commit(out_dir)
    assert_same_rows(write_parts_and_run([1]), run_sql(load_statement(name), odd_dir))
    if name in SIDE_OUTPUTS:
        table_name, sql = SIDE_OUTPUTS[name]
        side_output_df = spark.read.parquet(
            str(out_dir / f"{table_name}.parquet")
        ).drop("batch")
        assert_same_rows(side_output_df, run_sql(sql, odd_dir))
    assert not spark.streams.active


@pytest.mark.parametrize("data_dir", ["medium_dir", "empty_dir"], indirect=True)
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_single_file_stream_matches_batch_sql(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(load_statement(name), data_dir)
    )


def test_micro_batch_publishes_only_updated_series(spark, tmp_path, configure):
    configure("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_PROVIDER)
    raw_table = odd_tables.build_tables()["raw_transactions"]
    source_dir = tmp_path / "raw_transactions.parquet"
    odd_tables.write_parts(raw_table, source_dir)
    JOBS["stream_moving_average"](spark, str(tmp_path), tmp_path / "out")

    series_filter = (pc.field("internal_store_id") == "7") & (
        pc.field("internal_product_id") == "kit"
    )
    pq.write_table(
        raw_table.filter(series_filter), source_dir / "found-in-an-archive.parquet"
    )
    os.utime(source_dir / "found-in-an-archive.parquet", (1e9, 1e9))
    JOBS["stream_moving_average"](spark, str(tmp_path), tmp_path / "out")
    published = read_parquet(
        tmp_path / "out" / "live_forecast_2022.parquet" / "layer-1"
    )
    assert [(row["store_id"], row["product_id"]) for row in published.to_pylist()] == [
        ("7", "kit")
    ]


def test_large_source_uses_rocksdb_with_more_state_partitions(
    spark, tmp_path, configure
):
    source_dir = tmp_path / "raw_transactions.parquet"
    out_dir = tmp_path / "out"
    odd_tables.write_parts(odd_tables.build_tables()["raw_transactions"], source_dir)
    source_bytes = sum(part.stat().st_size for part in list_part_files(source_dir))
    configure("spark.demandcast.stateSliceBytes", str(source_bytes // 11 + 1))
    result_df = JOBS["stream_moving_average"](spark, str(tmp_path), out_dir)
    assert_same_rows(
        result_df, run_sql(load_statement("stream_moving_average"), tmp_path)
    )
    state_dir = out_dir / "live_forecast_2022.parquet.checkpoint" / "state" / "0"
    assert len(list(state_dir.glob("*/1.zip"))) == 11
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_backlog_is_processed_in_bounded_batches_in_arrival_order(
    spark, tmp_path, configure
):
    configure(BATCH_BYTES_CONF, "1")
    raw_table = odd_tables.build_tables()["raw_transactions"].sort_by("loaded_at")
    source_dir = tmp_path / "raw_transactions.parquet"
    out_dir = tmp_path / "out"
    source_dir.mkdir()
    for index, name in enumerate("cab"):
        pq.write_table(
            raw_table.slice(1500 * index, 1500), source_dir / f"{name}.parquet"
        )
        os.utime(source_dir / f"{name}.parquet", (1e9, 1e9 + index))
    result_df = JOBS["stream_daily_rollup"](spark, str(tmp_path), out_dir)
    assert_same_rows(
        result_df, run_sql(load_statement("stream_daily_rollup"), tmp_path)
    )
    late_batches = [
        read_parquet(out_dir / "late_lines.parquet" / f"batch={n}") for n in range(3)
    ]
    time_bounds = [
        agg(batch["loaded_at"].to_pylist())
        for batch in late_batches
        for agg in (min, max)
    ]
    assert time_bounds == sorted(time_bounds)


def test_plan_accuracy_updates_incrementally_and_recomputes_on_plan_change(
    spark, tmp_path, monkeypatch
):
    tables = odd_tables.build_tables()
    scoring_modes = []
    original_plan_totals = jobs.plan_totals

    def plan_totals_spy(actuals, plan, added=None):
        scoring_modes.append("all" if added is None else "touched")
        return original_plan_totals(actuals, plan, added)

    monkeypatch.setattr(jobs, "plan_totals", plan_totals_spy)
    odd_tables.write_parts(tables["long_series"], tmp_path / "long_series.parquet")
    out_dir = tmp_path / "out"
    for parts in ([0], [1, 2]):
        odd_tables.write_parts(
            tables["weekly_plans"], tmp_path / "weekly_plans.parquet", parts
        )
        scores_df = jobs.stream_plan_accuracy(
            spark, str(tmp_path), out_dir, files_per_batch=1
        )
        assert_same_rows(
            scores_df, run_sql(load_statement("stream_plan_accuracy"), tmp_path)
        )
    assert scoring_modes == ["all", "touched", "touched", "all"]


def test_polling_stream_processes_new_files_until_stopped(spark, odd_dir, tmp_path):
    stores = odd_tables.build_tables()["raw_stores"]
    source_dir = tmp_path / "raw_stores.parquet"
    commits_dir = tmp_path / "out" / "live_stores.parquet.checkpoint" / "commits"
    odd_tables.write_parts(stores, tmp_path / "upload")
    source_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        job = JOBS["stream_store_upsert"]
        future = pool.submit(
            job, spark, str(tmp_path), tmp_path / "out", poll_seconds=1
        )
        deadline = time.monotonic() + 120
        for batch_id, part in enumerate(list_part_files(tmp_path / "upload")):
            part.rename(source_dir / part.name)
            while (
                not (commits_dir / str(batch_id)).exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert_same_rows(
        future.result(), run_sql(load_statement("stream_store_upsert"), odd_dir)
    )
