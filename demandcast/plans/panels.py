"""Jobs that build the daily and weekly time series used by all downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.layouts import SERIES_KEY
from demandcast.operators import features, profiling, returns, rollup, splits
from demandcast.plans import inputs
from demandcast.plans.inputs import YEAR
from demandcast.sources.readers import table_path
from demandcast.sources.sinks import (
    log_preview,
    write_by_month,
    write_parquet,
    write_report,
)
from demandcast.sources.storage import resolve_output_dir
from demandcast.weeks import calendar_year, iso_weeks, last_monday


def daily_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write net units per day, store and product, and report the reduction in row count."""
    output_dir = resolve_output_dir(spark, out_dir)
    daily_df = rollup.rollup_daily(inputs.sale_lines(spark, data_dir))
    stored_df = write_by_month(
        daily_df, table_path(output_dir, inputs.DAILY), gather=True
    )
    summary = profiling.rollup_summary(stored_df).first()
    write_report(spark, f"{output_dir}/daily_report.json", summary.asDict())
    log_preview(stored_df, 5)
    return stored_df.drop("n_lines")


def match_returns_to_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily demand with returns netted against each series' earlier sales in LIFO order."""
    daily_df = rollup.rollup_daily(inputs.load_daily_sales(spark, data_dir))
    path = table_path(resolve_output_dir(spark, out_dir), "daily_demand")
    return write_by_month(returns.apply_returns_lifo(daily_df), path, gather=True)


def build_long_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sales totals as the long-format table that the modelling jobs read."""
    long_series_df = rollup.to_long_series(inputs.load_daily_sales(spark, data_dir))
    return write_parquet(
        long_series_df,
        table_path(resolve_output_dir(spark, out_dir), inputs.LONG_SERIES),
    )


def weekly_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = YEAR
) -> DataFrame:
    """Write a calendar year of the long-format table as totals per series and Monday-start week."""
    panel_df = inputs.load_weekly_sums(spark, data_dir, calendar_year(year)).orderBy(
        "week", *SERIES_KEY
    )
    return write_parquet(
        panel_df, table_path(resolve_output_dir(spark, out_dir), inputs.WEEKLY_PANEL)
    )


def weekly_panel_tuesday(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, first_day: str = "TUE"
) -> DataFrame:
    """Build the weekly panel for business weeks starting on ``first_day`` (Tuesday by default)."""
    return inputs.load_weekly_sums(spark, data_dir, calendar_year(year), first_day)


def holdout_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = YEAR
) -> DataFrame:
    """Write the panel with its last four weeks labelled ``val4`` and the four before ``val8``."""
    labelled_df = inputs.labelled_panel(spark, data_dir, year, anew=True)
    return write_parquet(
        labelled_df,
        table_path(resolve_output_dir(spark, out_dir), inputs.LABELLED_PANEL),
    )


def iso_weekly_splits(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Aggregate sales by ISO week, labelling weeks 1 to 48 ``train`` and 49 to 52 ``val``."""
    weekly_df = rollup.rollup_iso_weekly(
        inputs.load_daily_sales(spark, data_dir, iso_weeks(year)), year
    )
    return splits.split_by_iso_week(weekly_df.select(*SERIES_KEY, "iso_week", "qty"))


def lag_rolling_features(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Add lags and moving averages (including and excluding the current row) to the panel."""
    return features.lag_features(
        inputs.load_panel(spark, data_dir, year).select(*SERIES_KEY, "week", "qty")
    )


def gap_filled_panel(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Zero-fill each series' missing weeks so its moving average spans consecutive weeks.

    The partition count is explicit because Spark would size tasks from the sparse panel, although
    they sort several times as many rows.
    """
    num_partitions = inputs.estimate_panel_partitions(spark, data_dir)
    panel_df = inputs.load_panel(spark, data_dir, year).repartition(
        num_partitions, *SERIES_KEY
    )
    filled_df = rollup.fill_gaps(panel_df, last_monday(year))
    return filled_df.withColumn("ma4", features.rolling_mean(4))
