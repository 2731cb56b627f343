"""Numeric column expressions for quantities and forecasts."""

import sys
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, rint, try_divide, when

# Absolute values below this are treated as floating-point noise.
ZERO_TOLERANCE = 1e-9

ZeroDivisionMode = Literal["null", "one"]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above every number."""
    return when(F.abs(value) <= sys.float_info.max, value)


def fallback(*values: Column, default: float = 0.0) -> Column:
    """Return the first non-null value, or ``default`` if all are null."""
    return coalesce(*values, lit(default))


def clip_nonnegative(value: Column) -> Column:
    """Clip negative values to zero, preserving nulls."""
    return when(value < 0, 0.0).otherwise(value)


def positive_or_zero(value: Column) -> Column:
    """Replace negative and null values with zero."""
    return greatest(value, lit(0.0))


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def to_units(value: Column) -> Column:
    """Clip at zero and round half to even to whole units. Non-finite values become null."""
    return rint(clip_nonnegative(finite_or_null(value))).try_cast("long")


def wmape_from_totals(
    abs_error: Column, abs_qty: Column, on_zero: ZeroDivisionMode = "null"
) -> Column:
    """Compute WMAPE from the total absolute error and total absolute quantity.

    If the quantity is zero, ``on_zero`` selects whether to return null or use a denominator of one.
    """
    if on_zero not in ("null", "one"):
        raise ValueError(f"on_zero must be 'null' or 'one', got {on_zero!r}")
    ratio = try_divide(abs_error, abs_qty)
    return coalesce(ratio, abs_error) if on_zero == "one" else ratio
