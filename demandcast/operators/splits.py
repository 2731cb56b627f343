"""Time-based training and validation splits for weekly panels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from demandcast.functions.dates import is_in_period
from demandcast.weeks import calendar_year

TRAIN, VAL8, VAL4 = "train", "val8", "val4"
HOLDOUT_SPLITS = (VAL8, VAL4)

# Fixed, inclusive ISO week ranges for training and validation.
TRAIN_WEEKS = (1, 48)
VALIDATION_WEEKS = (49, 52)


def get_latest_weeks(panel: DataFrame, year: int, count: int) -> list[date]:
    """Return the latest ``count`` distinct weeks that start in ``year``, in descending order."""
    weeks = (
        panel.select("week")
        .distinct()
        .filter(is_in_period(col("week"), calendar_year(year)))
    )
    return [week for (week,) in weeks.orderBy(desc("week")).take(count)]


def label_holdout(
    panel: DataFrame, year: int, short_weeks: int = 4, long_weeks: int = 8
) -> DataFrame:
    """Add ``split``: ``val4`` for the last ``short_weeks`` weeks, ``val8`` for the rest of the last
    ``long_weeks`` weeks, and ``train`` otherwise.

    Holdout weeks are chosen across the whole panel, so all series are validated on the same dates.
    """
    holdout_weeks = get_latest_weeks(panel, year, long_weeks)
    week = col("week")
    split = when(week.isin(holdout_weeks[:short_weeks]), VAL4).when(
        week.isin(holdout_weeks[short_weeks:]), VAL8
    )
    return panel.withColumn("split", split.otherwise(TRAIN))


def split_by_iso_week(
    panel: DataFrame,
    train_range: tuple[int, int] = TRAIN_WEEKS,
    val_range: tuple[int, int] = VALIDATION_WEEKS,
) -> DataFrame:
    """Add ``split``: ``train`` or ``val`` by ``iso_week`` range, or null outside both ranges."""
    week = col("iso_week")
    split = when(week.between(*train_range), TRAIN).when(
        week.between(*val_range), "val"
    )
    return panel.withColumn("split", split)
