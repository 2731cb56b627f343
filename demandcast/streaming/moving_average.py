"""A moving-average forecast written as a single aggregation for use in stateful streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, expr, least, lit, size

from demandcast.functions.dates import week_array, week_start
from demandcast.functions.history import last_week, recent_mean
from demandcast.functions.numbers import to_units
from demandcast.layouts import SERIES_KEY
from demandcast.weeks import Period, weeks_in

WEEKS = 4


def running_forecast(transactions_df: DataFrame, period: Period) -> DataFrame:
    """Compute each series' mean over its latest four weeks with transactions in ``period``.

    State is a fixed-size set of weekly sums per series. This allows partial aggregation before the
    shuffle, and a late record is simply added to its event week.
    """
    weeks = weeks_in(period)
    sums = array(
        *(expr(f"sum(qty) FILTER (WHERE week = DATE '{week}')") for week in weeks)
    )
    weekly_totals = arrays_zip(week_array(weeks).alias("week"), "qty")
    history = col("history")
    return (
        transactions_df.withColumn("week", week_start(col("day")))
        .groupBy(*SERIES_KEY)
        .agg(sums.alias("qty"))
        .withColumn(
            "history", F.filter(weekly_totals, lambda row: row["qty"].isNotNull())
        )
        .select(
            *SERIES_KEY,
            last_week(history).alias("last_week"),
            least(size(history), lit(WEEKS)).alias("n_weeks"),
            recent_mean(history, WEEKS).alias("ma4"),
        )
        .withColumn("units", to_units(col("ma4")))
    )
