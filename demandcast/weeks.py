"""Calendar arithmetic for job parameters. A week is identified by the date of its Monday."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None


ALL_TIME = Period()


def calendar_year(year: int) -> Period:
    """Return the period from 1 January to 31 December."""
    return Period(date(year, 1, 1), date(year, 12, 31))


def iso_week_count(year: int) -> int:
    """Return the number of ISO weeks (52 or 53). The last one always contains 28 December."""
    return date(year, 12, 28).isocalendar().week


def iso_weeks(year: int, first: int = 1, last: int = 53) -> Period:
    """Return the period covering a range of ISO weeks, clamped to the ISO year."""
    return Period(
        date.fromisocalendar(year, max(first, 1), 1),
        date.fromisocalendar(year, min(last, iso_week_count(year)), 7),
    )


def last_iso_weeks(year: int, n_weeks: int) -> Period:
    """Return the period covering the last ``n_weeks`` weeks of an ISO year."""
    return iso_weeks(year, iso_week_count(year) - n_weeks + 1)


def last_monday(year: int) -> date:
    """Return the last Monday of a calendar year."""
    year_end = date(year, 12, 31)
    return year_end - year_end.weekday() * DAY


def weeks_after(week: date, n_weeks: int) -> list[date]:
    """Return the ``n_weeks`` weeks that follow ``week``."""
    return [week + step * WEEK for step in range(1, n_weeks + 1)]


def weeks_ending_at(week: date, n_weeks: int) -> list[date]:
    """Return the ``n_weeks`` weeks up to and including ``week``, oldest first."""
    return weeks_after(week - n_weeks * WEEK, n_weeks)


def weeks_in(period: Period) -> list[date]:
    """Return the weeks that overlap a bounded period."""
    first_week = period.first - period.first.weekday() * DAY
    return weeks_after(first_week - WEEK, (period.last - first_week) // WEEK + 1)


def weeks_to_period(weeks: Sequence[date]) -> Period:
    """Return the period from the start of the earliest week to the end of the latest."""
    return Period(min(weeks), max(weeks) + 6 * DAY)


def forecast_window(year: int, steps: int = 4) -> tuple[date, list[date]]:
    """Return the cutoff and horizon for a forecast made at year end."""
    return _cutoff_and_horizon(last_monday(year), steps)


def backtest_window(year: int, steps: int = 4) -> tuple[date, list[date]]:
    """Return the cutoff and horizon for a backtest on the year's last ``steps`` weeks."""
    return _cutoff_and_horizon(last_monday(year) - steps * WEEK, steps)


def _cutoff_and_horizon(cutoff: date, steps: int) -> tuple[date, list[date]]:
    if steps < 1:
        raise ValueError(f"A horizon needs at least one week, got {steps}")
    return cutoff, weeks_after(cutoff, steps)
