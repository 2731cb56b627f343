"""Column expressions to fit a trend to each series' history and evaluate it at any week.

A trend is a struct with the ``level`` and weekly ``slope`` at the ``origin`` week, and the slope
``changes`` as an array of ``(week, delta)``. Only the changepoint fit runs outside the JVM.
"""

from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    greatest,
    lit,
    size,
    struct,
)

from demandcast.functions.dates import weeks_between
from demandcast.models import changepoint

# Serialize the fitting code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(changepoint)

TrendKind = Literal["changepoint", "linear"]

TREND_TYPE = (
    "struct<origin: date, level: double, slope: double, "
    "changes: array<struct<week: date, delta: double>>>"
)

PRIOR_SCALE = 0.5
MIN_OBSERVATIONS = 8


@dataclass(frozen=True)
class TrendModel:
    """Configuration for fitting trends.

    ``changepoint`` fits a piecewise linear trend; a larger ``prior_scale`` makes it more flexible.
    ``linear`` fits a least-squares line, the limit of ``changepoint`` as the scale goes to zero.
    Series with fewer than ``min_obs`` rows are not fitted.
    """

    kind: TrendKind = "changepoint"
    prior_scale: float = PRIOR_SCALE
    min_obs: int = MIN_OBSERVATIONS

    def __post_init__(self) -> None:
        if self.kind not in ("changepoint", "linear"):
            raise ValueError(
                f"kind must be 'changepoint' or 'linear', got {self.kind!r}"
            )
        if not self.prior_scale > 0:
            raise ValueError(f"prior_scale must be positive, got {self.prior_scale}")
        if self.min_obs < 2:
            raise ValueError(f"A line needs two rows, but min_obs is {self.min_obs}")

    def can_fit(self, history: Column) -> Column:
        """Return whether the history has at least ``min_obs`` observations."""
        return size(history) >= self.min_obs

    def fit(self, history: Column) -> Column:
        """Fit a trend to a history that passes :meth:`can_fit`. Gaps count as elapsed time."""
        if self.kind == "linear":
            return _fit_linear_trend(history)
        return _fit_changepoint_trend(history, self.prior_scale)


def trend_at(trend: Column, week: Column) -> Column:
    """Evaluate a trend at the given week, extrapolating its last segment indefinitely."""
    base_value = trend["level"] + trend["slope"] * weeks_between(trend["origin"], week)

    def apply_slope_change(acc: Column, change: Column) -> Column:
        return acc + change["delta"] * greatest(
            weeks_between(change["week"], week), lit(0.0)
        )

    return aggregate(trend["changes"], base_value, apply_slope_change)


def _fit_linear_trend(history: Column) -> Column:
    """Fit a least-squares line, summing relative to the first row so a constant series is exact."""
    first_row, n = history[0], size(history)

    def build_sums(x: Column, y: Column, xx: Column, xy: Column) -> Column:
        return struct(x.alias("x"), y.alias("y"), xx.alias("xx"), xy.alias("xy"))

    def add_row(acc: Column, row: Column) -> Column:
        x = weeks_between(first_row["week"], row["week"])
        y = row["qty"] - first_row["qty"]
        return build_sums(acc.x + x, acc.y + y, acc.xx + x * x, acc.xy + x * y)

    def solve(sums: Column) -> Column:
        slope = (n * sums.xy - sums.x * sums.y) / (n * sums.xx - sums.x * sums.x)
        level = first_row["qty"] + (sums.y - slope * sums.x) / n
        return struct(first_row["week"], level, slope, array()).cast(TREND_TYPE)

    return aggregate(history, build_sums(*[lit(0.0)] * 4), add_row, solve)


def _fit_changepoint_trend(history: Column, prior_scale: float) -> Column:
    fit_histories = changepoint.fit_histories

    @arrow_udf(TREND_TYPE)
    def fit_changepoints(histories: pa.Array) -> pa.Array:
        return fit_histories(histories, prior_scale)

    return fit_changepoints(history)
