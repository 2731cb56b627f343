"""Grid search over the number of trend-fitted series and the trend's prior scale."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    transform,
    when,
)

from demandcast.functions.history import recent_mean, array_sum, truncate_history
from demandcast.functions.numbers import wmape_from_totals, fallback, positive_or_zero
from demandcast.layouts import SERIES_KEY
from demandcast.models.trend import TrendModel, trend_at
from demandcast.operators.columns import stack
from demandcast.operators.ensemble import series_to_fit

RESULT_SCHEMA = (
    "top_n int, cps double, wmape double, tail_error double, "
    "n_series bigint, n_stores bigint, n_predictions bigint"
)

RESULT_SORT_ORDER = ("wmape", "top_n", "cps")


def tune_grid(
    histories: DataFrame,
    cutoff: date,
    validation_weeks: Sequence[date],
    top_ns: Sequence[int],
    prior_scales: Sequence[float],
    model: TrendModel,
    leak_free: bool = False,
) -> DataFrame:
    """Evaluate the trend and moving-average ensemble for each ``top_n`` and prior scale ``cps``.

    Series are ranked and fitted on rows up to the cutoff. Series without a trend (the tail) use a
    four-row moving average that includes the target row. With ``leak_free``, they use the average
    as of the cutoff instead, and all predictions are clipped at zero to match production forecasts.

    The top-N sets are nested, so each series is fitted once per scale rather than per combination.
    Each combination starts from the total baseline error and substitutes the trend error for its
    fitted series. This reads ``histories`` twice, so callers should checkpoint it.
    """
    top_ns, prior_scales = sorted(set(top_ns)), sorted(set(map(float, prior_scales)))
    if not top_ns or not prior_scales:
        return histories.sparkSession.createDataFrame([], RESULT_SCHEMA)

    series = _score_tail_baseline(histories, cutoff, validation_weeks, leak_free)
    baseline_totals = series.agg(
        lit(0).alias("rank"),
        fallback(F.sum("abs_qty")).alias("abs_qty"),
        fallback(F.sum("tail_error")).alias("tail_error"),
    ).withColumn("cps", explode(lit(prior_scales)))

    def trend_error(actual: Column) -> Column:
        yhat = trend_at(col("trend"), actual["week"])
        return F.abs(actual["qty"] - (positive_or_zero(yhat) if leak_free else yhat))

    train_history = col("known")
    trends = {
        cps: {"trend": replace(model, prior_scale=cps).fit(train_history)}
        for cps in prior_scales
    }
    error_adjustments = (
        series_to_fit(series, max(top_ns))
        .filter(model.can_fit(train_history))
        .select("*", stack("cps", trends))
        .select(
            "rank",
            "cps",
            "store_id",
            (-col("tail_error")).alias("tail_error"),
            array_sum(col("actuals"), trend_error).alias("trend_error"),
        )
    )

    tail_error = positive_or_zero(F.round(F.sum("tail_error"), 9))
    total_error = tail_error + fallback(F.sum("trend_error"))
    return (
        baseline_totals.unionByName(error_adjustments, allowMissingColumns=True)
        .withColumn("top_n", explode(lit(top_ns)))
        .filter(col("rank") <= col("top_n"))
        .groupBy("top_n", "cps")
        .agg(
            # Round so that combinations with identical predictions tie exactly.
            F.round(
                wmape_from_totals(total_error, F.sum("abs_qty"), on_zero="one"), 12
            ).alias("wmape"),
            tail_error.alias("tail_error"),
            count("store_id").alias("n_series"),
            count_distinct("store_id").alias("n_stores"),
            (count("store_id") * len(validation_weeks)).alias("n_predictions"),
        )
    )


def select_best_config(results: DataFrame) -> dict:
    """Return the lowest-WMAPE row, or ``{}`` if none. Ties go to lower ``top_n``, then ``cps``."""
    best = results.orderBy(*RESULT_SORT_ORDER).first()
    return best.asDict() if best else {}


def _score_tail_baseline(
    histories: DataFrame,
    cutoff: date,
    validation_weeks: Sequence[date],
    leak_free: bool,
) -> DataFrame:
    """Return each series' training rows (``known``), validation rows and moving-average error."""
    full_history = col("history")
    train_history = col("known")
    actuals = col("actuals")
    indexed_history = transform(
        full_history, lambda row, index: row.withField("number", index + 1)
    )
    validation_rows = F.filter(
        indexed_history, lambda row: row["week"].isin(list(validation_weeks))
    )

    def tail_error(row: Column) -> Column:
        if leak_free:
            return F.abs(row["qty"] - positive_or_zero(recent_mean(train_history, 4)))
        return F.abs(row["qty"] - recent_mean(full_history, 4, end=row["number"]))

    return histories.withColumns(
        {"known": truncate_history(full_history, cutoff), "actuals": validation_rows}
    ).select(
        *SERIES_KEY,
        train_history,
        actuals,
        when(
            size(train_history) > 0, array_sum(train_history, lambda row: row["qty"])
        ).alias("volume"),
        array_sum(actuals, lambda row: F.abs(row["qty"])).alias("abs_qty"),
        array_sum(actuals, tail_error).alias("tail_error"),
    )
