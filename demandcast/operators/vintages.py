"""Point-in-time forecasts for past Mondays, using only the data loaded by each run date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from demandcast.functions.dates import shift_weeks, week_start, weeks_between
from demandcast.functions.numbers import fallback, to_units
from demandcast.layouts import SERIES_KEY

RUN_KEY = ["run_date", *SERIES_KEY]


def weekly_sums_by_delay(transactions: DataFrame, lookback_weeks: int) -> DataFrame:
    """Sum quantities by series, week and ``delay``, the weeks until a Monday run could read them.

    The delay is at least 1, and ``lookback_weeks + 1`` for rows that arrived too late for any run.
    """
    week = week_start(col("day"))
    raw_delay = ceil(weeks_between(week, col("loaded_at").cast("date")))
    delay = least(greatest(raw_delay, lit(1)), lit(lookback_weeks + 1)).cast("int")
    grouped = transactions.groupBy(
        *SERIES_KEY, week.alias("week"), delay.alias("delay")
    )
    return grouped.agg(F.sum("qty").alias("qty"))


def forecast_runs(
    sums_by_delay: DataFrame, first_run: date, last_run: date, lookback_weeks: int
) -> DataFrame:
    """For each series and Monday in the range, average the lookback weeks that had data by then.

    Each sum is exploded to the few runs it was available to, so all runs need a single shuffle, or
    none if the input is already partitioned by series.
    """
    week_bit = call_function("shiftleft", lit(1).cast("long"), col("age") - 1)
    n_weeks = bit_count(bit_or(week_bit))
    if not 1 <= lookback_weeks <= 63:
        raise ValueError(f"A run can average 1 to 63 weeks, got {lookback_weeks}")
    return (
        sums_by_delay.filter(col("delay") <= lookback_weeks)
        .withColumn("age", explode(sequence("delay", lit(lookback_weeks))))
        .withColumn("run_date", shift_weeks(col("week"), col("age")))
        .filter(col("run_date").between(first_run, last_run))
        .groupBy(*RUN_KEY)
        .agg(n_weeks.alias("n_weeks"), to_units(F.sum("qty") / n_weeks).alias("units"))
    )


def join_actuals(runs: DataFrame, sums_by_delay: DataFrame) -> DataFrame:
    """Add ``actual_qty`` for the week of each run, including late-arriving data.

    Joining on the series key alone avoids shuffling runs that are already partitioned by series.
    """
    weekly_totals = sums_by_delay.groupBy(*SERIES_KEY, "week").agg(
        F.sum("qty").alias("qty")
    )
    qty_by_week = map_from_entries(collect_list(struct("week", "qty"))).alias("sold")
    joined = runs.join(
        weekly_totals.groupBy(*SERIES_KEY).agg(qty_by_week).hint("merge"),
        list(SERIES_KEY),
        "left",
    )
    actual_qty = fallback(try_element_at("sold", "run_date"))
    return joined.select(*RUN_KEY, "n_weeks", "units", actual_qty.alias("actual_qty"))
