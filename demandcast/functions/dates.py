"""Column expressions for dates, weeks and forecast horizons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_add,
    date_sub,
    datediff,
    extract,
    lit,
    nullif,
    pmod,
    unix_date,
)

from demandcast.weeks import Period

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

# The Unix epoch, 1970-01-01, was a Thursday.
EPOCH_WEEKDAY = WEEKDAYS.index("THU")


def is_in_period(day: Column, period: Period) -> Column:
    """Check that a date is non-null and in the period. Unlike ``year()``, this is pushed down."""
    condition = day.isNotNull()
    if period.first:
        condition &= day >= period.first
    if period.last:
        condition &= day <= period.last
    return condition


def week_start(day: Column, first_day: str = "MON") -> Column:
    """Truncate ``day`` to the start of its week, with weeks starting on ``first_day``."""
    if first_day.upper() not in WEEKDAYS:
        raise ValueError(
            f"first_day must be one of {', '.join(WEEKDAYS)}, got {first_day!r}"
        )
    offset = EPOCH_WEEKDAY - WEEKDAYS.index(first_day.upper())
    return date_sub(day, pmod(unix_date(day) + offset, lit(7)))


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), day)


def shift_weeks(day: Column, weeks: Column | int) -> Column:
    """Shift a date forward by ``weeks`` weeks, or backward if negative."""
    return date_add(day, weeks * 7)


def is_in_last_iso_weeks(day: Column, weeks: int) -> Column:
    """Check whether a date is in the last ``weeks`` weeks of its 52- or 53-week ISO year."""
    return iso_year(shift_weeks(day, weeks)) > iso_year(day)


def weeks_between(earlier: Column, later: Column) -> Column:
    """Return the number of weeks between two dates as a double."""
    return datediff(later, earlier) / 7


def week_array(weeks: Sequence[date]) -> Column:
    """Convert a sequence of weeks to an array literal."""
    return lit(list(weeks)).cast("array<date>")


def horizon_step(week: Column, horizon: Sequence[date]) -> Column:
    """Return the 1-based position of a week in the horizon, or null if it is not found."""
    return nullif(array_position(week_array(horizon), week), lit(0)).cast("int")
