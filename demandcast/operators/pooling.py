"""Pooled estimates for sparse series, using data from the same product, category or peer stores."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from demandcast.functions.dates import weeks_between, is_in_period
from demandcast.functions.history import collect_history, recent_mean, array_sum
from demandcast.functions.numbers import (
    clip_nonnegative,
    positive_or_zero,
    snap_to_zero,
)
from demandcast.layouts import SERIES_KEY
from demandcast.operators.columns import stack
from demandcast.operators.joins import assortment_grid, join_lookup
from demandcast.operators.ranking import exact_percentiles
from demandcast.operators.series import collect_histories, volume
from demandcast.sources.storage import checkpoint
from demandcast.weeks import WEEK, weeks_to_period, weeks_ending_at

SEASONAL_LAG = 52 * WEEK


def seasonally_adjusted_forecast(
    panel: DataFrame, products: DataFrame, cutoff: date, horizon: Sequence[date]
) -> DataFrame:
    """Forecast each series as the mean of its last four rows times its category's seasonal factor.

    ``factor`` is the category's total in the same horizon week last year, divided by its mean over
    the four weeks ending at last year's cutoff. It defaults to 1 unless both are positive.
    """
    week = col("week")
    prior_year_cols = {target: f"total{step}" for step, target in enumerate(horizon)}
    totals = {
        "usual": volume(week.isin(weeks_ending_at(cutoff - SEASONAL_LAG, 4))) / 4,
        **{
            name: volume(week == target - SEASONAL_LAG)
            for target, name in prior_year_cols.items()
        },
    }
    levels = collect_histories(panel.filter(week <= cutoff), **totals).select(
        *SERIES_KEY,
        positive_or_zero(recent_mean(col("history"), 4)).alias("level"),
        *totals,
    )
    # Wrap the category in a struct to make the join key null-safe.
    series = checkpoint(join_lookup(levels, products, "product_id")).withColumn(
        "pool", struct("category")
    )
    category_totals = series.groupBy("pool").agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    baseline, total = col("usual"), col("total")
    factor = when((baseline > 0) & (total > 0), total / baseline).otherwise(1.0)
    per_week = stack(
        "week",
        {target: {"total": col(name)} for target, name in prior_year_cols.items()},
    )
    return (
        join_lookup(series.drop(*totals), category_totals, "pool")
        .select("*", per_week)
        .select(*SERIES_KEY, "week", "category", "level", factor.alias("factor"))
        .withColumn("yhat", col("level") * col("factor"))
    )


def prediction_intervals(
    panel: DataFrame,
    cutoff: date,
    backtest_weeks: Sequence[date],
    coverage: float = 0.8,
) -> DataFrame:
    """Return the mean of each series' last four rows as ``yhat``, with a prediction interval.

    The bounds come from percentiles of backtest errors pooled by product. The backtest makes the
    same forecast at ``cutoff`` and evaluates it on ``backtest_weeks``.
    """
    week = col("week")
    series = checkpoint(
        collect_histories(
            panel,
            earlier=collect_history(week <= cutoff),
            actuals=collect_list(when(week.isin(list(backtest_weeks)), col("qty"))),
        ).select(
            *SERIES_KEY,
            "actuals",
            positive_or_zero(recent_mean(col("history"), 4)).alias("yhat"),
            clip_nonnegative(recent_mean(col("earlier"), 4)).alias("earlier_yhat"),
        )
    )
    errors = series.withColumn("qty", explode("actuals")).select(
        "product_id", (col("qty") - col("earlier_yhat")).alias("error")
    )
    quantiles = {"yhat_low": (1 - coverage) / 2, "yhat_high": (1 + coverage) / 2}
    offsets = exact_percentiles(errors, ["product_id"], "error", quantiles)
    bounds = {name: clip_nonnegative(col("yhat") + col(name)) for name in quantiles}
    return join_lookup(
        series.select(*SERIES_KEY, "yhat"), offsets, "product_id"
    ).select(
        *SERIES_KEY,
        "yhat",
        coalesce("n_values", lit(0)).alias("n_errors"),
        *(snap_to_zero(bound).alias(name) for name, bound in bounds.items()),
    )


def cold_start_forecast(
    lines: DataFrame, stores: DataFrame, recent_weeks: Sequence[date]
) -> DataFrame:
    """Forecast weekly units for registered stores with no sales history, using peer stores.

    Peers are stores in the same category with a sale line in ``recent_weeks``. Each new store gets
    a forecast for every product its peers sold in those weeks, at the mean rate per peer and week.
    """
    is_recent = is_in_period(col("day"), weeks_to_period(recent_weeks))
    series = checkpoint(lines.groupBy(*SERIES_KEY).agg(volume(is_recent).alias("qty")))
    store_categories = stores.select("store_id", "store_category").dropna()
    peer_sales = join_lookup(
        series.filter(col("qty").isNotNull()), store_categories, "store_id", "inner"
    )
    peer_counts = peer_sales.groupBy("store_category").agg(
        count_distinct("store_id").alias("n_peers")
    )
    rates = (
        peer_sales.groupBy("store_category", "product_id")
        .agg(volume().alias("qty"))
        .filter(col("qty") > 0)
        .join(peer_counts, "store_category")
        .withColumn("yhat", col("qty") / (len(recent_weeks) * col("n_peers")))
    )
    new_stores = store_categories.join(
        series.select("store_id").distinct(), "store_id", "left_anti"
    )
    forecast = assortment_grid(new_stores, rates, on=["store_category"])
    return forecast.select(*SERIES_KEY, "store_category", "n_peers", "yhat")


def fit_week_effects(panel: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit a multiplicative ``factor`` per week on positive rows, controlling for series levels.

    Levels and factors are updated alternately, then the factors are normalised to a mean of 1.
    Given the factors, a series' level depends only on its own row, so each iteration is a single
    pass over the series that collects one value per week.
    """
    series = checkpoint(
        collect_histories(panel.filter(col("qty") > 0), total=volume()).drop(
            *SERIES_KEY
        )
    )
    weekly_stats = checkpoint(
        series.select(inline("history"))
        .groupBy("week")
        .agg(count("*").alias("n_series"), volume().alias("total"))
    )
    week_totals = dict(weekly_stats.select("week", "total").collect())
    if not week_totals:
        return weekly_stats.withColumnRenamed("total", "factor")

    first_week = min(week_totals)
    factors = np.ones((max(week_totals) - first_week) // WEEK + 1)

    def get_factor(week: Column) -> Column:
        return lit(factors)[weeks_between(lit(first_week), week).cast("int")]

    for _ in range(iterations):
        exposure = array_sum(col("history.week"), get_factor)
        levels = series.select("history.week", (col("total") / exposure).alias("level"))
        level_sums = (
            levels.withColumn("week", explode("week")).groupBy("week").sum("level")
        )
        for week, level_sum in level_sums.collect():
            factors[(week - first_week) // WEEK] = week_totals[week] / level_sum
    factors /= factors[[(week - first_week) // WEEK for week in week_totals]].mean()
    return weekly_stats.select(
        "week", "n_series", get_factor(col("week")).alias("factor")
    )
