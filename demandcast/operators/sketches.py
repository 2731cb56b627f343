"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from demandcast.functions.dates import week_start, is_in_period
from demandcast.layouts import SERIES_KEY
from demandcast.weeks import Period

# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
LOG2_REGISTERS = 14


def approx_weekly_activity(lines: DataFrame) -> DataFrame:
    """Return each week's exact line count and approximate distinct stores, products and series."""
    distinct_keys = {
        "n_stores": ["store_id"],
        "n_products": ["product_id"],
        "n_series": SERIES_KEY,
    }
    return lines.groupBy(week_start(col("day")).alias("week")).agg(
        count("*").alias("n_lines"),
        *(
            hll_sketch_estimate(_hll_sketch(*id_cols)).alias(name)
            for name, id_cols in distinct_keys.items()
        ),
    )


def weekly_store_sketches(lines: DataFrame) -> DataFrame:
    """Return ``n_lines`` and a sketch of distinct ``stores`` per product and week."""
    return lines.groupBy("product_id", week_start(col("day")).alias("week")).agg(
        count("*").alias("n_lines"), _hll_sketch("store_id").alias("stores")
    )


def estimate_reach(sketches: DataFrame, period: Period) -> DataFrame:
    """Merge weekly sketches in ``period`` into line and approximate store counts per product."""
    period_sketches = sketches.filter(is_in_period(col("week"), period))
    return period_sketches.groupBy("product_id").agg(
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("stores")).alias("n_stores"),
    )


def estimate_trailing_reach(sketches: DataFrame, n_weeks: int) -> DataFrame:
    """Estimate store reach over the trailing ``n_weeks`` for each product and week with sales.

    There is one sketch per product and week, so windows stay small regardless of store count.
    """
    product_window = Window.partitionBy("product_id").orderBy(unix_date("week"))
    trailing_window = product_window.rangeBetween(-7 * (n_weeks - 1), Window.currentRow)
    return sketches.select(
        "product_id",
        "week",
        F.sum("n_lines").over(trailing_window).alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("stores").over(trailing_window)).alias(
            "n_stores"
        ),
    )


def _hll_sketch(*id_cols: str) -> Column:
    """Build a sketch of hashed ids, since a sketch takes one column and ignores empty strings."""
    return hll_sketch_agg(xxhash64(*id_cols), LOG2_REGISTERS)
