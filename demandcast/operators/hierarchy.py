"""Hierarchical forecasts reconciled to product and store totals."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, floor, lit, try_divide, when

from demandcast.functions.numbers import fallback, to_units
from demandcast.layouts import SERIES_KEY
from demandcast.operators.joins import Lookup, join_lookup
from demandcast.operators.ranking import running_totals
from demandcast.operators.series import volume
from demandcast.sources.storage import checkpoint
from demandcast.weeks import weeks_ending_at

# Totals use the last four weeks. Shares are noisier, so they use the last eight.
TOTAL_WEEKS, SHARE_WEEKS = 4, 8


def top_down_forecast(panel: DataFrame, cutoff: date) -> DataFrame:
    """Allocate each product's weekly total to its stores in whole units that sum to the total.

    Uses the largest remainder method: quotas are floored and leftover units go to the largest
    remainders. A product may be sold in any number of stores, so the ranking is distributed.
    """
    series = checkpoint(_aggregate_recent_series(panel, cutoff))
    weight = col("weight")
    product_totals = series.groupBy("product_id").agg(
        to_units(F.sum("weekly_total")).alias("product_qty"),
        F.sum(when(weight > 0, weight)).alias("product_weight"),
    )
    quota = col("product_qty") * weight / col("product_weight")
    quotas = join_lookup(
        series.filter(weight > 0), product_totals, "product_id"
    ).select(
        *SERIES_KEY,
        "weight",
        "product_qty",
        floor(quota).alias("whole"),
        F.round(quota - floor(quota), 9).alias("remainder"),
    )
    ranked = running_totals(
        quotas,
        by=["product_id"],
        order=[desc("remainder"), "store_id"],
        rank=lit(1),
        given=col("whole"),
    )
    gets_extra_unit = col("rank") <= col("product_qty") - col("given_total")
    store_qty = col("whole") + gets_extra_unit.cast("long")
    return ranked.select(
        *SERIES_KEY, "weight", "product_qty", store_qty.alias("store_qty")
    )


def reconcile_totals(panel: DataFrame, cutoff: date, iterations: int = 10) -> DataFrame:
    """Scale each series' recent mean ``base`` alternately to the store and product totals.

    Uses iterative proportional fitting. Each value is its base times a store factor and a product
    factor, and each set of factors is computed from the other. Only the factors change between
    iterations, so the series are checkpointed once and never rewritten.
    """
    if iterations < 1:
        raise ValueError(f"Reconciling needs at least one iteration, got {iterations}")
    series = checkpoint(
        _aggregate_recent_series(panel.filter(col("qty") > 0), cutoff).drop("weight")
    )
    scaled = col("base") * col("factor")

    def compute_factors(df: DataFrame, key: str) -> DataFrame:
        factor = fallback(try_divide(F.sum("weekly_total"), F.sum(scaled)))
        return df.groupBy(key).agg(factor.alias("factor"))

    unscaled = series.withColumn("factor", lit(1.0))
    stores = Lookup.measure(compute_factors(unscaled, "store_id"), "store_id")
    products = Lookup.measure(
        compute_factors(stores.attach_to(series), "product_id"), "product_id"
    )
    for _ in range(iterations - 1):
        stores = replace(
            stores, table=compute_factors(products.attach_to(series), "store_id")
        )
        product_factors = checkpoint(
            compute_factors(stores.attach_to(series), "product_id")
        )
        products = replace(products, table=product_factors)

    with_store_factor = stores.attach_to(series).withColumnRenamed(
        "factor", "store_factor"
    )
    yhat = scaled * col("store_factor")
    return products.attach_to(with_store_factor).select(
        *SERIES_KEY, "base", yhat.alias("yhat")
    )


def _aggregate_recent_series(panel: DataFrame, cutoff: date) -> DataFrame:
    """Compute each series' sum and mean over ``SHARE_WEEKS`` and its part of the weekly total."""
    week = col("week")
    recent_qty = fallback(volume(week.isin(weeks_ending_at(cutoff, TOTAL_WEEKS))))
    return (
        panel.filter(week.isin(weeks_ending_at(cutoff, SHARE_WEEKS)))
        .groupBy(*SERIES_KEY)
        .agg(
            volume().alias("weight"),
            avg("qty").alias("base"),
            (recent_qty / TOTAL_WEEKS).alias("weekly_total"),
        )
    )
