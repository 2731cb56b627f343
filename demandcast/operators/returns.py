"""Net returns against earlier sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, least, lit

from demandcast.functions.numbers import positive_or_zero, snap_to_zero
from demandcast.layouts import SERIES_KEY


def apply_returns_lifo(daily: DataFrame) -> DataFrame:
    """Add ``demand`` (sales net of later returns) and ``unmatched`` returns to daily totals.

    Returns are matched to sales last in, first out (LIFO). The balance of unreturned units is the
    running total minus its running minimum, where that minimum is negative. A day's demand is the
    minimum balance from that day onward minus its opening balance, capped at the day's quantity
    and floored at zero, so no loop over days is needed.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    asc_window = series_window.orderBy("day")
    desc_window = series_window.orderBy(desc("day"))
    qty = col("qty")
    running_total = col("total")
    opening_balance = col("before")
    demand = least(qty, F.min("height").over(desc_window) - opening_balance)
    return (
        daily.withColumn("total", F.sum(qty).over(asc_window))
        .withColumn(
            "height",
            running_total - least(F.min(running_total).over(asc_window), lit(0.0)),
        )
        .withColumn("before", lag("height", default=0.0).over(asc_window))
        .select(
            *SERIES_KEY,
            "day",
            qty,
            snap_to_zero(positive_or_zero(demand)).alias("demand"),
            snap_to_zero(positive_or_zero(-qty - opening_balance)).alias("unmatched"),
        )
    )
