"""Streaming jobs. Each resumes from its checkpoint when rerun with the same ``out_dir``.

Transactions can arrive months late or be future-dated, so a watermark would drop rows. Where state
would otherwise grow without bound, it is kept in a stored table: each micro-batch is aggregated and
merged exactly once. Write volume is proportional to batch size, and results are independent of
arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from demandcast.layouts import SERIES_KEY, STORE_ATTRIBUTES
from demandcast.operators import cleaning, rollup
from demandcast.operators.joins import broadcast_if_small
from demandcast.operators.revisions import latest_plan
from demandcast.operators.scoring import SERIES_WEEK, plan_accuracy, plan_totals
from demandcast.plans.inputs import STEPS, YEAR
from demandcast.session import configured
from demandcast.sources.readers import read_table, table_path
from demandcast.sources.sinks import write_parquet
from demandcast.sources.storage import (
    cached,
    fingerprint,
    materialize,
    resolve_output_dir,
)
from demandcast.sources.stored_table import StoredTable, sum_aggregates
from demandcast.streaming.feeds import FileStreamSource
from demandcast.streaming.moving_average import running_forecast
from demandcast.weeks import calendar_year, weeks_to_period, forecast_window


def stream_ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append valid transactions to the clean table and rejected ones to the quarantine table."""
    output_dir = resolve_output_dir(spark, out_dir)
    source = FileStreamSource(
        spark, data_dir, "raw_transactions", files_per_batch, poll_seconds
    )
    clean_df = cleaning.clean_transactions(source.rows(), keep=["loaded_at"])
    rejected_df = cleaning.rejected_transactions(source.rows(), keep=["loaded_at"])
    clean_path = table_path(output_dir, "live_transactions")
    source.append(
        {clean_path: clean_df, table_path(output_dir, "live_quarantine"): rejected_df}
    )
    return spark.read.schema(clean_df.schema).parquet(clean_path)


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    open_days: int = 14,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily totals, routing records over ``open_days`` days late to a separate table.

    Lateness depends only on a record's own event and load dates, so a future-dated record cannot
    cause others to be treated as late.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    table = StoredTable(
        spark,
        table_path(output_dir, "live_daily"),
        "day date, store_id string, product_id string, qty double, n_lines bigint",
        keys=["day", *SERIES_KEY],
        totals=sum_aggregates("qty", "n_lines"),
    )
    late_path = table_path(output_dir, "late_lines")
    is_late = datediff(col("loaded_at").cast("date"), "day") > open_days

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.filter(is_late).write.parquet(
                f"{late_path}/batch={batch_id}", mode="overwrite"
            )
            table.merge(rollup.rollup_daily(batch_df.filter(~is_late)), str(batch_id))

    source = FileStreamSource(
        spark, data_dir, "raw_transactions", files_per_batch, poll_seconds
    )
    stream = cleaning.clean_transactions(source.rows(), keep=["loaded_at"])
    source.each_batch(stream, process_batch, table.path)
    return table.read()


def stream_weekly_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the weekly panel across all years, accepting arbitrarily late observations."""
    table = _weekly_table(
        spark, table_path(resolve_output_dir(spark, out_dir), "live_panel")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(_weekly_sums(batch_df), str(batch_id))

    source = FileStreamSource(
        spark, data_dir, "long_series", files_per_batch, poll_seconds
    )
    source.each_batch(
        cleaning.clean_observations(source.rows()), process_batch, table.path
    )
    return table.read()


def stream_moving_average(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a four-week moving average per series. Late records count toward their event week.

    Each micro-batch upserts forecasts only for the affected series, so its cost is independent of
    the total number of series. Returns the latest forecast for every series.
    """
    period = calendar_year(year)
    source = FileStreamSource(
        spark, data_dir, "raw_transactions", files_per_batch, poll_seconds
    )
    forecasts_df = running_forecast(
        cleaning.clean_transactions(source.rows(), period), period
    )
    table = StoredTable(
        spark,
        table_path(resolve_output_dir(spark, out_dir), f"live_forecast_{year}"),
        "store_id string, product_id string, last_week date, n_weeks int, ma4 double, units bigint",
        keys=SERIES_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(str(batch_id)):
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("overwrite").save()
        table.merge(batch_df, str(batch_id))

    with configured(spark, source.state_settings()):
        source.each_batch(forecasts_df, process_batch, table.path)
    return table.read()


def stream_plan_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the weekly plan's WMAPE as actuals for the planned weeks arrive.

    The plan is materialized once per run, and each micro-batch updates the weekly totals using only
    the affected series. All sales are rescored only if the plan has changed since the last run.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    _, horizon = forecast_window(year, steps)
    actuals = _weekly_table(spark, table_path(output_dir, f"live_actuals_{year}"))
    totals = StoredTable(
        spark,
        table_path(output_dir, f"live_plan_totals_{year}"),
        "week date, n_series bigint, n_planned bigint, abs_error double, abs_qty double",
        keys=["week"],
        totals=sum_aggregates("n_series", "n_planned", "abs_error", "abs_qty"),
    )
    plan_version = {
        "steps": steps,
        **fingerprint(spark, table_path(data_dir, "weekly_plans")),
    }
    plan_df = materialize(
        latest_plan(read_table(spark, data_dir, "weekly_plans"), horizon)
    )

    def refresh_scores(delta_df: DataFrame | None = None) -> DataFrame:
        actuals_version = actuals.version()
        last_scored = totals.note()
        if delta_df is not None and last_scored == [plan_version, actuals_version - 1]:
            affected_df = plan_df.join(delta_df, SERIES_WEEK, "left_semi")
            totals.merge(
                plan_totals(actuals.read(delta_df), affected_df, delta_df),
                note=[plan_version, actuals_version],
            )
        elif last_scored != [plan_version, actuals_version]:
            totals.replace(
                plan_totals(actuals.read(), plan_df),
                note=[plan_version, actuals_version],
            )
        path = table_path(output_dir, f"live_plan_accuracy_{year}")
        return write_parquet(plan_accuracy(totals.read()), path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_weekly_sums(batch_df)) as delta_df:
            actuals.merge(delta_df, str(batch_id))
            refresh_scores(broadcast_if_small(delta_df))

    source = FileStreamSource(
        spark, data_dir, "long_series", files_per_batch, poll_seconds
    )
    source.each_batch(
        cleaning.clean_observations(source.rows(), weeks_to_period(horizon)),
        process_batch,
        totals.path,
    )
    return refresh_scores()


def stream_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert stores, keeping the record with the lowest ``row_no`` regardless of arrival order."""
    attribute_aggs = {name: f"min_by({name}, row_no)" for name in STORE_ATTRIBUTES}
    aggregates = {
        "row_no": "min(row_no)",
        **attribute_aggs,
        **sum_aggregates("n_records"),
    }
    table = StoredTable(
        spark,
        table_path(resolve_output_dir(spark, out_dir), "live_stores"),
        "store_id string, row_no bigint, store_category string, premise string, zipcode string, "
        "n_records bigint",
        keys=["store_id"],
        totals=aggregates,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_store = batch_df.withColumn("n_records", lit(1)).groupBy("store_id")
        delta_df = by_store.agg(
            *(F.expr(expr).alias(name) for name, expr in aggregates.items())
        )
        table.merge(delta_df, str(batch_id))

    source = FileStreamSource(
        spark, data_dir, "raw_stores", files_per_batch, poll_seconds
    )
    source.each_batch(
        cleaning.normalize_store_records(source.rows()), process_batch, table.path
    )
    return table.read()


def _weekly_table(spark: SparkSession, path: str) -> StoredTable:
    schema = "week date, store_id string, product_id string, qty double, n_rows bigint"
    return StoredTable(
        spark,
        path,
        schema,
        keys=["week", *SERIES_KEY],
        totals=sum_aggregates("qty", "n_rows"),
    )


def _weekly_sums(observations_df: DataFrame) -> DataFrame:
    return rollup.rollup_observations(observations_df).withColumnRenamed(
        "n_lines", "n_rows"
    )
