"""Profiling and data quality metrics for the cleaned tables. All counts are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    try_divide,
    weekday,
    weekofyear,
    when,
)

from demandcast.functions.dates import shift_weeks, week_start, weeks_between
from demandcast.functions.numbers import fallback
from demandcast.layouts import SERIES_KEY
from demandcast.operators.columns import stack
from demandcast.operators.series import volume
from demandcast.operators.splits import label_holdout
from demandcast.sources.storage import checkpoint

# A sale line is late if it is not loaded by the Monday after its week, when forecasts are made.
ON_TIME_DAYS = 7


def table_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null counts per column, with the table's size and duplicate count by ``keys``."""
    null_aliases = {column: f"nulls{index}" for index, column in enumerate(df.columns)}
    per_key = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        *(
            (
                when(col(column).isNull(), count("*")).alias(name)
                if column in keys
                else count_if(col(column).isNull()).alias(name)
            )
            for column, name in null_aliases.items()
        ),
    )
    totals = per_key.agg(
        count("*").alias("n_keys"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ["n_rows", *null_aliases.values()]
        ),
    )
    per_column = {
        column: {"n_nulls": col(name)} for column, name in null_aliases.items()
    }
    return totals.select("n_rows", "n_keys", stack("column_name", per_column)).select(
        "column_name",
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        "n_nulls",
        bround(try_divide("n_nulls", "n_rows"), 4).alias("null_fraction"),
        (col("n_rows") - col("n_keys")).alias("n_duplicates"),
    )


def rollup_summary(daily: DataFrame) -> DataFrame:
    """Summarise a daily rollup in one row: row reduction, date range, and store and product counts.

    The input must have ``n_lines``. Two distinct counts triple their input rows, so the data is
    first aggregated to one row per series.
    """
    series = daily.groupBy(*SERIES_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    n_lines, n_days = (coalesce(F.sum(name), lit(0)) for name in ("n_lines", "n_days"))
    return series.agg(
        n_lines.alias("n_lines"),
        n_days.alias("n_daily_rows"),
        (n_lines - n_days).alias("n_removed"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        count_distinct("store_id").alias("n_stores"),
        count_distinct("product_id").alias("n_products"),
    )


def weekly_activity(lines: DataFrame) -> DataFrame:
    """Count sale lines, distinct stores and distinct products per ISO week number."""
    return lines.groupBy(weekofyear("day").alias("iso_week")).agg(
        count("*").alias("n_lines"),
        count_distinct("store_id").alias("n_stores"),
        count_distinct("product_id").alias("n_products"),
    )


def panel_profile(panel: DataFrame) -> DataFrame:
    """Count rows by week start day (Monday is 0), with the panel's series count and date range."""
    weekday_aliases = {day: f"rows{day}" for day in range(7)}
    totals = panel.agg(
        count_distinct(*SERIES_KEY).alias("n_series"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        *(
            count_if(weekday("week") == day).alias(name)
            for day, name in weekday_aliases.items()
        ),
    )
    per_weekday = stack(
        "weekday", {day: {"n_rows": col(name)} for day, name in weekday_aliases.items()}
    )
    profile = totals.select(per_weekday, "n_series", "first_week", "last_week")
    return profile.filter(col("n_rows") > 0)


def split_profile(panel: DataFrame, year: int) -> DataFrame:
    """Count rows and weeks per holdout split. Rows are aggregated by week before labelling."""
    weekly_counts = label_holdout(checkpoint(panel.groupBy("week").count()), year)
    return weekly_counts.groupBy("split").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def category_demand(panel: DataFrame) -> DataFrame:
    """Return weekly totals by the panel's ``store_category`` and ``category`` columns."""
    return panel.groupBy("week", "store_category", "category").agg(
        F.sum("qty").alias("qty"),
        F.sum("n_lines").alias("n_lines"),
        count_distinct("store_id").alias("n_stores"),
        count("*").alias("n_series"),
    )


def unmatched_keys(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ids found only in sales (``unregistered``) or only in a dimension table (``unsold``).

    Uses a union and one aggregation instead of a join, so skewed keys are partially aggregated
    before the shuffle and the sale lines are scanned once for both dimensions.
    """
    store_key = {"store": {"id": col("store_id")}}
    product_key = {"product": {"id": col("product_id")}}
    sales_keys = lines.select(stack("dimension", store_key | product_key), "qty")
    dimension_keys = stores.select(stack("dimension", store_key)).union(
        products.select(stack("dimension", product_key))
    )
    has_sales = col("n_lines") > 0
    return (
        sales_keys.unionByName(dimension_keys.dropna(), allowMissingColumns=True)
        .groupBy("dimension", "id")
        .agg(
            bool_or(col("qty").isNull()).alias("is_registered"),
            count("qty").alias("n_lines"),
            fallback(volume()).alias("qty"),
        )
        .filter(col("is_registered") != has_sales)
        .withColumn("status", when(has_sales, "unregistered").otherwise("unsold"))
        .select("dimension", "id", "status", "n_lines", "qty")
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Summarise late-arriving lines per week: those with ``loaded_at`` after the next Monday."""
    week = week_start(col("day"))
    load_date = col("loaded_at").cast("date")
    is_late = datediff(load_date, week) > ON_TIME_DAYS
    return lines.groupBy(week.alias("week")).agg(
        count("*").alias("n_lines"),
        count_if(is_late).alias("n_late"),
        volume().alias("qty"),
        fallback(volume(is_late)).alias("late_qty"),
        F.max(datediff(load_date, "day")).alias("max_delay_days"),
    )


def reporting_gaps(lines: DataFrame) -> DataFrame:
    """Return each range of weeks with no sale lines between two active weeks of a store."""
    active_weeks = lines.select(
        "store_id", week_start(col("day")).alias("week")
    ).distinct()
    previous_week = col("previous")
    week = col("week")
    store_window = Window.partitionBy("store_id").orderBy(week)
    return (
        active_weeks.withColumn("previous", lag(week).over(store_window))
        .select(
            "store_id",
            shift_weeks(previous_week, 1).alias("first_week"),
            shift_weeks(week, -1).alias("last_week"),
            (weeks_between(previous_week, week).cast("int") - 1).alias("n_weeks"),
        )
        .filter(col("n_weeks") > 0)
    )
