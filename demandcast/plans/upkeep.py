"""Incremental jobs that merge changes into stored tables instead of rebuilding them.

When rerun with the same ``out_dir``, each job resumes where it stopped and processes any new data.
The result matches that of a full rebuild.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, trunc

from demandcast.functions.numbers import to_units
from demandcast.layouts import SERIES_KEY
from demandcast.operators import baselines, metrics, revisions, vintages
from demandcast.operators.cleaning import clean_transactions
from demandcast.operators.joins import estimate_partitions
from demandcast.plans import inputs
from demandcast.plans.inputs import STEPS, YEAR
from demandcast.sources.deliveries import iter_pending_batches
from demandcast.sources.readers import read_table, table_path
from demandcast.sources.sinks import (
    overwrite_date_partitions,
    list_date_partitions,
    write_csv,
)
from demandcast.sources.storage import checkpoint, materialize, resolve_output_dir
from demandcast.sources.stored_table import StoredTable, sum_aggregates
from demandcast.weeks import (
    DAY,
    WEEK,
    Period,
    last_iso_weeks,
    weeks_to_period,
    forecast_window,
)


def incremental_daily_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    monthly_from: date = date(YEAR, 12, 1),
) -> DataFrame:
    """Incrementally merge sale lines into the daily table, no matter how late they arrive.

    Everything loaded before the month of ``monthly_from`` forms the initial load, followed by one
    load per month of ``loaded_at``. Later runs read only new files, regardless of ``loaded_at``.
    If a previously merged file has changed, the table is rebuilt.
    """
    table = StoredTable(
        spark,
        table_path(resolve_output_dir(spark, out_dir), "merged_daily"),
        "day date, store_id string, product_id string, "
        "qty double, n_lines bigint, last_loaded_at timestamp_ntz",
        keys=["day", *SERIES_KEY],
        totals={
            **sum_aggregates("qty", "n_lines"),
            "last_loaded_at": "max(last_loaded_at)",
        },
    )
    source_path = table_path(data_dir, inputs.RAW_TRANSACTIONS)
    for batch in iter_pending_batches(spark, source_path, f"{table.path}.deliveries"):
        # Split a resumed batch into the same loads as before, even if monthly_from has changed.
        cutoff = (table.note() or {}).get(batch.name, monthly_from.isoformat())
        for index, (month, subtotals_df) in enumerate(
            _iter_load_batches(batch.rows, date.fromisoformat(cutoff))
        ):
            write_fn = table.replace if batch.whole and index == 0 else table.merge
            write_fn(
                subtotals_df, load=f"{batch.name}-{month}", note={batch.name: cutoff}
            )
    return table.read()


def forecast_archive_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_run: date = date.fromisocalendar(YEAR, 1, 1),
    last_run: date = date.fromisocalendar(YEAR + 1, STEPS, 1),
    weeks: int = 8,
) -> DataFrame:
    """Backfill and score each Monday's mean forecast, built from the data loaded as of that day.

    Runs from ``first_run`` to ``last_run`` are overwritten, and others are preserved. The result
    and the scores compare every archived run with the current actuals.

    The weekly totals are shuffled rather than the runs, which have several times as many rows.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    path = table_path(output_dir, "forecast_archive")
    existing_runs = list_date_partitions(spark, path, "run_date")
    retained_runs = [run for run in existing_runs if not first_run <= run <= last_run]
    period = weeks_to_period([first_run - weeks * WEEK, last_run, *retained_runs])
    sales_df = inputs.sale_lines(spark, data_dir, period, keep=["loaded_at"])
    weekly_df = materialize(vintages.weekly_sums_by_delay(sales_df, weeks))
    num_partitions = estimate_partitions(weekly_df)
    partitioned_df = weekly_df.repartition(num_partitions, *SERIES_KEY)
    runs_df = vintages.forecast_runs(partitioned_df, first_run, last_run, weeks)
    with_actuals_df = materialize(vintages.join_actuals(runs_df, partitioned_df))
    forecasts_df = with_actuals_df.select(*runs_df.columns)
    archive_df = overwrite_date_partitions(
        forecasts_df, path, "run_date", Period(first_run, last_run)
    )
    if retained_runs:
        retained_df = archive_df.filter(
            col("run_date").isin(retained_runs)
        ).repartition(num_partitions, *SERIES_KEY)
        with_actuals_df = with_actuals_df.unionByName(
            materialize(vintages.join_actuals(retained_df, partitioned_df))
        )

    evaluation_df = with_actuals_df.withColumnsRenamed(
        {"units": "yhat", "actual_qty": "qty"}
    )
    scores_df = metrics.wmape(evaluation_df, ["run_date"]).select(
        "run_date", "n_rows", "wmape"
    )
    write_csv(
        scores_df.orderBy("run_date"), f"{output_dir}/forecast_archive_scores.csv"
    )
    return with_actuals_df


def refresh_forecast_late_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    weeks: int = 8,
    published_on: date | None = None,
) -> DataFrame:
    """Update the year-end mean forecast with late-arriving sales and report what changed.

    The initial version uses data loaded before ``published_on``, which defaults to the first
    Tuesday after the ISO year.
    """
    period = last_iso_weeks(year, weeks)
    published_on = published_on or period.last + 2 * DAY
    sales_df = inputs.sale_lines(spark, data_dir, period, keep=["loaded_at"])
    table = StoredTable(
        spark,
        table_path(resolve_output_dir(spark, out_dir), f"revised_forecast_{year}"),
        "store_id string, product_id string, old_qty bigint, new_qty bigint, action string",
        keys=SERIES_KEY,
    )
    initial_df = baselines.year_end_levels(
        sales_df.filter(col("loaded_at") < published_on), weeks
    )
    latest_df = baselines.year_end_levels(sales_df, weeks)
    comparison_df = checkpoint(
        revisions.compare_forecast_versions(initial_df, latest_df)
    )
    table.merge(revisions.restore_first_version(comparison_df), load="first-edition")
    table.revise(comparison_df)
    return table.read()


def merge_planner_overrides(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Store the moving-average forecast, then upsert the latest planner overrides into it.

    Later runs write only the rows changed by new sales or overrides.
    """
    cutoff, horizon = forecast_window(year, steps)
    table = StoredTable(
        spark,
        table_path(resolve_output_dir(spark, out_dir), f"planned_forecast_{year}"),
        "store_id string, product_id string, week date, qty bigint, source string",
        keys=[*SERIES_KEY, "week"],
    )
    baseline_df = baselines.moving_average_forecast(
        inputs.load_panel(spark, data_dir, year), cutoff, horizon
    )
    qty = to_units(col("yhat")).alias("qty")
    source = lit("model").alias("source")
    baseline_df = checkpoint(baseline_df.select(*SERIES_KEY, "week", qty, source))
    table.merge(baseline_df, load="first-edition")
    overrides_df = revisions.latest_plan(
        read_table(spark, data_dir, "weekly_plans"), horizon
    )
    table.revise(revisions.apply_overrides(baseline_df, overrides_df))
    return table.read()


def _iter_load_batches(
    raw_df: DataFrame, monthly_from: date
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each load's month and daily subtotals in month order, scanning the input only once."""
    initial_month = (monthly_from.replace(day=1) - DAY).replace(day=1)
    load_month = greatest(trunc("loaded_at", "month"), lit(initial_month))
    subtotals_df = materialize(
        clean_transactions(raw_df, keep=["loaded_at"])
        .groupBy(load_month.alias("load"), "day", *SERIES_KEY)
        .agg(
            F.sum("qty").alias("qty"),
            count("*").alias("n_lines"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .sortWithinPartitions("load")
    )
    for (month,) in sorted(subtotals_df.select("load").distinct().collect()) or [
        (initial_month,)
    ]:
        yield month, subtotals_df.filter(col("load") == month).drop("load")
