"""Tests for jobs that read tables written by upstream jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from demandcast.plans import ingest, inputs, panels
from demandcast.statements import load_statement
from demandcast.weeks import Period
from tests.compare import assert_same_rows, run_sql


def isolate_table(name, source_dir, tmp_path):
    """Return a new directory containing only a symlink to the named table in `source_dir`."""
    isolated_dir = tmp_path / f"only-{name}"
    isolated_dir.mkdir()
    (isolated_dir / f"{name}.parquet").symlink_to(source_dir / f"{name}.parquet")
    return str(isolated_dir)


@pytest.mark.parametrize("store", [ingest.ingest_transactions, panels.daily_rollup])
def test_period_filter_prunes_month_partitions(spark, odd_dir, tmp_path, store):
    store(spark, odd_dir, tmp_path)
    sales_df = inputs.load_daily_sales(
        spark, str(tmp_path), Period(date(2022, 10, 10), date(2022, 11, 1))
    )
    for part_file in tmp_path.glob("*.parquet/month=*/part-*"):
        if part_file.parent.name not in ("month=2022-10-01", "month=2022-11-01"):
            part_file.write_text("deliberately corrupted for the test")
    period_sql = f"FROM ({load_statement('sale_lines')}) WHERE day BETWEEN '2022-10-10' AND '2022-11-01'"
    expected_total = run_sql(f"SELECT sum(qty) AS qty {period_sql}", odd_dir)
    assert_same_rows(sales_df.agg(F.sum("qty").alias("qty")), expected_total)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (panels.daily_rollup, "transactions"),
        (panels.holdout_splits, "weekly_panel"),
    ],
)
def test_missing_input_error_includes_table_name(spark, tmp_path, job, table):
    with pytest.raises(FileNotFoundError, match=f", {table}"):
        job(spark, str(tmp_path))
