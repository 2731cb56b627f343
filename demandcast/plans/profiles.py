"""Profiling jobs that check data completeness and quality before forecasting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandcast.layouts import SERIES_KEY
from demandcast.operators import profiling, sketches
from demandcast.operators.rollup import rollup_daily
from demandcast.plans import inputs
from demandcast.plans.inputs import YEAR
from demandcast.sources.readers import table_path
from demandcast.sources.sinks import log_preview, write_json, write_parquet
from demandcast.sources.storage import checkpoint, resolve_output_dir
from demandcast.weeks import calendar_year


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned transactions, stores and products: sizes, nulls and duplicate keys."""
    tables = {
        "transactions": (inputs.sale_lines(spark, data_dir), ["day", *SERIES_KEY]),
        "stores": (inputs.stores(spark, data_dir), ["store_id"]),
        "products": (inputs.products(spark, data_dir), ["product_id"]),
    }
    profile_dfs = [
        profiling.table_profile(df, key_columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, (df, key_columns) in tables.items()
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


def weekly_activity(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Count sale lines, stores and products per ISO week number, and log the first ten weeks.

    ``year`` is a calendar year, so its first and last days may share week number 52 or 53.
    """
    sales_df = inputs.sale_lines(spark, data_dir, calendar_year(year))
    activity_df = checkpoint(profiling.weekly_activity(sales_df))
    log_preview(activity_df, 10, order_by=["iso_week"])
    return activity_df


def rollup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily rollup's row count reduction, date range and distinct ID counts."""
    return profiling.rollup_summary(rollup_daily(inputs.sale_lines(spark, data_dir)))


def panel_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = YEAR
) -> DataFrame:
    """Report the panel's row count, series count, week range and week start day."""
    profile_df = profiling.panel_profile(inputs.load_panel(spark, data_dir, year))
    return write_json(
        profile_df, f"{resolve_output_dir(spark, out_dir)}/panel_profile.json"
    )


def split_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = YEAR
) -> DataFrame:
    """Report the rows and weeks in each holdout split."""
    profile_df = profiling.split_profile(inputs.load_panel(spark, data_dir, year), year)
    return write_json(
        profile_df, f"{resolve_output_dir(spark, out_dir)}/split_profile.json"
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and product keys that have sales but no dimension row, and vice versa."""
    return profiling.unmatched_keys(
        inputs.sale_lines(spark, data_dir),
        inputs.stores(spark, data_dir),
        inputs.products(spark, data_dir),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how incomplete each week's sales are at forecast time, the following Monday."""
    return profiling.late_arrivals(
        inputs.sale_lines(spark, data_dir, keep=["loaded_at"])
    )


def store_reporting_gaps(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Find consecutive weeks in which a store reported no data, which a sparse panel would hide."""
    return profiling.reporting_gaps(
        inputs.sale_lines(spark, data_dir, calendar_year(year))
    )


def approx_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores, products and series per week without shuffling their IDs."""
    return sketches.approx_weekly_activity(inputs.sale_lines(spark, data_dir))


def approx_product_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    weeks: int = 8,
) -> DataFrame:
    """Estimate how many stores sold each product in every trailing window of ``weeks`` weeks.

    One sketch is stored per product and week, so other ranges can be queried later.
    """
    sketches_df = sketches.weekly_store_sketches(
        inputs.sale_lines(spark, data_dir, calendar_year(year))
    )
    stored_df = write_parquet(
        sketches_df, table_path(resolve_output_dir(spark, out_dir), "store_sketches")
    )
    return sketches.estimate_trailing_reach(stored_df, weeks)
