"""Column expressions for a series' history: an array of ``(week, qty)`` structs sorted by week.

Histories are built from a weekly panel, so their length is bounded by the number of weeks,
regardless of how many transactions the series has.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    get,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from demandcast.functions.numbers import fallback


def collect_history(condition: Column | None = None) -> Column:
    """Aggregate a series' panel rows into a history, optionally filtered by ``condition``."""
    row = struct("week", "qty")
    return sort_array(collect_list(row if condition is None else when(condition, row)))


def truncate_history(history: Column, cutoff: date) -> Column:
    """Return the rows up to and including the ``cutoff`` week."""
    return F.filter(history, lambda row: row["week"] <= cutoff)


def last_week(history: Column) -> Column:
    """Return the latest week, or null if the history is empty."""
    return try_element_at(history, lit(-1))["week"]


def recent_mean(history: Column, window_size: int, end: Column | None = None) -> Column:
    """Return the mean quantity of up to ``window_size`` latest rows, or null if there are none.

    If ``end`` is given, only the first ``end`` rows of the history are considered.
    """
    end = size(history) if end is None else end
    total = sum(
        fallback(get(history, end - lag)["qty"]) for lag in range(window_size, 0, -1)
    )
    return try_divide(total, least(end, lit(window_size)))


def array_sum(values: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to each element and sum the results. Returns 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + transform(value))


def array_tail(values: Column) -> Column:
    """Return an array without its first element."""
    return F.slice(values, 2, size(values))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two elements for even lengths."""
    count = size(values)
    return (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2
