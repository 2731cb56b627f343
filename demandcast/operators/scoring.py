"""Score forecasts against actual sales.

Sales with no forecast always count in full as error. Forecasts for a series and week with no
sales are penalised only by :func:`forecast_outcome`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    least,
    lit,
    min_by,
    size,
    when,
)

from demandcast.functions.numbers import (
    wmape_from_totals,
    fallback,
    positive_or_zero,
    snap_to_zero,
)
from demandcast.layouts import DATED_HEADER, SERIES_KEY
from demandcast.operators.joins import join_lookup
from demandcast.operators.ranking import running_totals
from demandcast.operators.validation import split_fields
from demandcast.sources.storage import checkpoint

SERIES_WEEK = [*SERIES_KEY, "week"]


def forecast_coverage(
    forecasts: DataFrame, known_series: DataFrame, horizon: Sequence[date]
) -> DataFrame:
    """Summarise horizon coverage per ``model``, including counts of missing and unknown series."""
    known_series = checkpoint(known_series.select(*SERIES_KEY).dropna().distinct())
    has_every_week = least(
        lit(True), *(bool_or(col("week") == week) for week in horizon)
    )
    coverage = (
        forecasts.groupBy("model", *SERIES_KEY)
        .agg(count("*").alias("n_rows"), has_every_week.alias("is_complete"))
        .join(known_series.withColumn("is_known", lit(True)), list(SERIES_KEY), "left")
        .groupBy("model")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_series"),
            count_distinct("store_id").alias("n_stores"),
            count_if("is_complete").alias("n_complete"),
            count("is_known").alias("n_known"),
        )
    )
    return coverage.withColumns(
        {
            "n_missing": known_series.select(count("*")).scalar() - col("n_known"),
            "n_unknown": col("n_series") - col("n_known"),
        }
    ).drop("n_known")


def mean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate by averaging ``yhat`` per ``model``, series and week, then flooring at zero."""
    mean_yhat = positive_or_zero(avg("yhat"))
    return forecasts.groupBy("model", *SERIES_WEEK).agg(mean_yhat.alias("yhat"))


def score_models(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute WMAPE per ``model`` and week, over all actuals and over matched actuals only.

    Duplicate forecasts for a series and week are averaged, then floored at zero.
    """
    actuals = checkpoint(actuals.select(*SERIES_WEEK, "qty"))
    weekly_totals = actuals.groupBy("week").agg(F.sum(F.abs("qty")).alias("abs_qty"))
    deduplicated = mean_forecasts(forecasts)
    errors = _aggregate_forecast_errors(deduplicated, actuals, ["model", "week"]).join(
        weekly_totals, "week", "left"
    )
    return errors.select(
        "model",
        "week",
        "n_forecasts",
        "n_matched",
        _wmape_over_all_actuals(col("abs_qty")).alias("wmape"),
        wmape_from_totals(col("matched_error"), col("matched_qty")).alias(
            "wmape_matched"
        ),
    )


def parse_submitted_forecasts(lines: DataFrame, horizon: Sequence[date]) -> DataFrame:
    """Parse submissions, keeping the first valid line per file, series and horizon week.

    A file's invalid lines collapse into one row of nulls, so files with no forecasts still appear.
    """
    week, store, product, units = (
        get("fields", index) for index in range(len(DATED_HEADER))
    )
    is_valid = (
        (size("fields") == len(DATED_HEADER))
        & week.isin([str(day) for day in horizon])
        & units.rlike(r"^[0-9]{1,9}\z")
    )
    return (
        lines.withColumn("fields", split_fields(col("line_text")))
        .withColumn("fields", when(is_valid, col("fields")))
        .groupBy(
            "file_id",
            store.alias("store_id"),
            product.alias("product_id"),
            week.cast("date").alias("week"),
        )
        .agg(min_by(units.cast("double"), "line_id").alias("yhat"))
    )


def leaderboard(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute WMAPE and ``rank`` per ``file_id``. Files with equal scores share a rank."""
    actuals = checkpoint(actuals.select(*SERIES_WEEK, "qty"))
    abs_qty = actuals.select(F.sum(F.abs("qty"))).scalar()
    scores = checkpoint(
        _aggregate_forecast_errors(forecasts, actuals, ["file_id"]).withColumn(
            "wmape", _wmape_over_all_actuals(abs_qty)
        )
    )
    cumulative_counts = running_totals(
        scores.groupBy("wmape").count(), [], ["wmape"], upto=col("count")
    )
    rank_offsets = cumulative_counts.select(
        "wmape", (col("upto") - col("count")).alias("n_better")
    )
    rank = (coalesce("n_better", lit(0)) + 1).cast("int")
    return join_lookup(scores, rank_offsets, "wmape", spread=["file_id"]).select(
        "file_id", "n_forecasts", "n_matched", "wmape", rank.alias("rank")
    )


def plan_totals(
    actuals: DataFrame, plan: DataFrame, added: DataFrame | None = None
) -> DataFrame:
    """Return weekly counts of series with sales, how many were planned, and the WMAPE components.

    If ``added`` holds aggregates just merged into ``actuals``, return the incremental change in the
    totals instead. Only the actuals for the affected series and weeks are then required.
    """
    if added is None:
        changes = actuals.withColumns(
            {"added_qty": col("qty"), "added_rows": col("n_rows")}
        )
    else:
        increments = added.withColumnsRenamed(
            {"qty": "added_qty", "n_rows": "added_rows"}
        )
        changes = actuals.join(increments, SERIES_WEEK)
    is_new = col("n_rows") == col("added_rows")
    new_qty = col("qty")
    old_qty = when(~is_new, col("qty") - col("added_qty"))
    planned_qty = positive_or_zero(col("yhat"))
    return (
        changes.join(plan, SERIES_WEEK, "left")
        .groupBy("week")
        .agg(
            count_if(is_new).alias("n_series"),
            count_if(is_new & col("yhat").isNotNull()).alias("n_planned"),
            F.sum(
                F.abs(new_qty - planned_qty) - fallback(F.abs(old_qty - planned_qty))
            ).alias("abs_error"),
            F.sum(F.abs(new_qty) - fallback(F.abs(old_qty))).alias("abs_qty"),
        )
    )


def plan_accuracy(totals: DataFrame) -> DataFrame:
    """Return weekly counts and WMAPE from the output of :func:`plan_totals`."""
    wmape = wmape_from_totals(
        snap_to_zero(col("abs_error")), snap_to_zero(col("abs_qty"))
    )
    return totals.select("week", "n_series", "n_planned", wmape.alias("wmape"))


def forecast_outcome(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return units sold, forecast and forecast with no sales, and WMAPE per week and ``method``."""
    qty = fallback(col("qty"))
    yhat = fallback(col("yhat"))
    return (
        forecast.select(*SERIES_WEEK, "method", col("qty").alias("yhat"))
        .join(actuals, SERIES_WEEK, "full")
        .groupBy("week", coalesce("method", lit("none")).alias("method"))
        .agg(
            count("*").alias("n_series"),
            F.sum(qty).alias("qty"),
            F.sum(yhat).alias("yhat"),
            fallback(F.sum(when(col("qty").isNull(), yhat))).alias(
                "yhat_without_sales"
            ),
            wmape_from_totals(F.sum(F.abs(qty - yhat)), F.sum(F.abs(qty))).alias(
                "wmape"
            ),
        )
    )


def _aggregate_forecast_errors(
    forecasts: DataFrame, actuals: DataFrame, by: Sequence[str]
) -> DataFrame:
    return (
        forecasts.join(actuals, SERIES_WEEK, "left")
        .groupBy(*by)
        .agg(
            count("yhat").alias("n_forecasts"),
            count("qty").alias("n_matched"),
            fallback(F.sum(F.abs(col("qty") - col("yhat")))).alias("matched_error"),
            fallback(F.sum(F.abs("qty"))).alias("matched_qty"),
        )
    )


def _wmape_over_all_actuals(abs_qty: Column) -> Column:
    """Compute WMAPE, deriving unmatched volume by subtraction to avoid a model-actual cross join."""
    unmatched_qty = positive_or_zero(abs_qty - col("matched_qty"))
    return wmape_from_totals(col("matched_error") + unmatched_qty, abs_qty)
