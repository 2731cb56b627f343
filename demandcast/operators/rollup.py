"""Aggregate sale lines into daily and weekly series.

Quantities are net of returns, and days or weeks without lines produce no row. Rollups use partial
aggregation, so a series with many lines is reduced before the shuffle; all per-series operators
build on them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lead,
    lit,
    sequence,
    weekofyear,
    when,
)

from demandcast.functions.dates import (
    shift_weeks,
    week_start,
    weeks_between,
    is_in_period,
)
from demandcast.functions.numbers import fallback
from demandcast.functions.parsing import split_series_id
from demandcast.layouts import ID_SEPARATOR, SERIES_KEY
from demandcast.operators.features import series_window
from demandcast.weeks import WEEK, iso_weeks


def rollup_daily(lines: DataFrame) -> DataFrame:
    """Return ``qty`` and ``n_lines`` per day and series."""
    return _rollup(lines, col("day"), SERIES_KEY)


def rollup_weekly(lines: DataFrame, first_day: str = "MON") -> DataFrame:
    """Build the weekly panel: ``qty`` and ``n_lines`` per series and week start date."""
    return _rollup(lines, week_start(col("day"), first_day).alias("week"), SERIES_KEY)


def rollup_observations(observations: DataFrame, first_day: str = "MON") -> DataFrame:
    """Build the weekly panel from ``id, day, qty`` rows, dropping ids with no product component.

    Ids are split after aggregation, when there are fewer rows to parse.
    """
    valid_observations = observations.filter(col("id").contains(ID_SEPARATOR))
    weekly = _rollup(
        valid_observations, week_start(col("day"), first_day).alias("week"), ["id"]
    )
    return weekly.select("week", *split_series_id(col("id")), "qty", "n_lines")


def rollup_iso_weekly(lines: DataFrame, year: int) -> DataFrame:
    """Return ``qty`` and ``n_lines`` per series and week number of the given ISO year."""
    year_lines = lines.filter(is_in_period(col("day"), iso_weeks(year)))
    return _rollup(year_lines, weekofyear("day").alias("iso_week"), SERIES_KEY)


def _rollup(lines: DataFrame, period: Column, keys: Sequence[str]) -> DataFrame:
    return (
        lines.dropna(subset=list(keys))
        .groupBy(period, *keys)
        .agg(fallback(F.sum("qty")).alias("qty"), count("*").alias("n_lines"))
    )


def to_long_series(lines: DataFrame) -> DataFrame:
    """Return daily totals in long format: ``ds, id, y``.

    Stores whose id contains the separator are dropped, since their series id would be ambiguous.
    """
    daily = rollup_daily(lines.filter(~col("store_id").contains(ID_SEPARATOR)))
    return daily.select(
        col("day").alias("ds"),
        concat_ws(ID_SEPARATOR, *SERIES_KEY).alias("id"),
        col("qty").alias("y"),
    )


def fill_gaps(panel: DataFrame, last_week: date) -> DataFrame:
    """Zero-fill missing weeks from each series' first week through ``last_week``.

    ``observed`` flags original rows, and ``weeks_idle`` counts weeks since the last observed row.
    """
    next_week = coalesce(lead("week").over(series_window()), lit(last_week + WEEK))
    gap_weeks = weeks_between(col("week"), next_week).cast("int") - 1
    is_observed = col("weeks_idle") == 0
    return (
        panel.filter(col("week") <= last_week)
        .withColumn("silent_weeks", gap_weeks)
        .withColumn("weeks_idle", explode(sequence(lit(0), "silent_weeks")))
        .select(
            *SERIES_KEY,
            shift_weeks(col("week"), col("weeks_idle")).alias("week"),
            when(is_observed, col("qty")).otherwise(0.0).alias("qty"),
            is_observed.alias("observed"),
            "weeks_idle",
        )
    )
