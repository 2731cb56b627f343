"""Lag and moving average features for each series of a weekly panel.

Windows count rows, not calendar weeks: a week without sales is skipped, not zero-filled. A window
partition holds one series' weeks, so its size does not depend on sales volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, lag, last, when

from demandcast.layouts import SERIES_KEY


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by week."""
    return Window.partitionBy(*SERIES_KEY).orderBy("week")


def lagged(offset: int) -> Column:
    """Return the quantity lagged by ``offset`` rows, or null if the history is too short."""
    return lag("qty", offset).over(series_window())


def rolling_mean(size: int, include_current: bool = True) -> Column:
    """Average the quantity over up to ``size`` rows ending at the current or previous row."""
    frame_end = 0 if include_current else -1
    return avg("qty").over(series_window().rowsBetween(frame_end - size + 1, frame_end))


def lag_features(
    panel: DataFrame, lags: Sequence[int] = (1, 4), sizes: Sequence[int] = (4, 8)
) -> DataFrame:
    """Add ``lag<n>``, ``ma<n>`` (including the current row) and ``prior_ma<n>`` (excluding it)."""
    return panel.withColumns(
        {
            **{f"lag{offset}": lagged(offset) for offset in lags},
            **{f"ma{size}": rolling_mean(size) for size in sizes},
            **{
                f"prior_ma{size}": rolling_mean(size, include_current=False)
                for size in sizes
            },
        }
    )


def latest_value(column: str, cutoff: date) -> Column:
    """Return the last non-null value in preceding rows up to the cutoff, with no lookback limit."""
    masked_value = when(col("week") <= cutoff, col(column))
    prior_rows = series_window().rowsBetween(Window.unboundedPreceding, -1)
    return last(masked_value, ignorenulls=True).over(prior_rows)
