"""Blend several models' forecasts into an ensemble weighted by inverse historical error."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from demandcast.functions.numbers import fallback
from demandcast.operators.joins import join_lookup
from demandcast.operators.scoring import SERIES_WEEK


def compute_past_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the mean absolute error over all prior weeks, per ``model`` and week.

    A week without sales counts as 0. ``past_error`` is null in a model's first week.
    """
    abs_error = F.abs(fallback(col("qty")) - col("yhat"))
    prior_weeks = (
        Window.partitionBy("model")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_error = F.sum("error").over(prior_weeks) / F.sum("n_forecasts").over(
        prior_weeks
    )
    return (
        forecasts.join(actuals, SERIES_WEEK, "left")
        .groupBy("model", "week")
        .agg(F.sum(abs_error).alias("error"), count("*").alias("n_forecasts"))
        .select("model", "week", past_error.alias("past_error"))
    )


def blend_forecasts(forecasts: DataFrame, errors: DataFrame) -> DataFrame:
    """Average the models' forecasts per series and week, weighted by 1 / ``past_error``.

    Falls back to equal weights where any model's past error is null or zero.
    """
    join_key = struct("model", "week").alias("entry")
    weights = errors.select(
        join_key, try_divide(lit(1.0), "past_error").alias("weight")
    )
    weighted_mean = try_divide(F.sum(col("weight") * col("yhat")), F.sum("weight"))
    mean = when(count("weight") == count("*"), weighted_mean).otherwise(avg("yhat"))
    return (
        join_lookup(forecasts.select("*", join_key), weights, "entry")
        .groupBy(*SERIES_WEEK)
        .agg(
            count("*").cast("int").alias("n_models"),
            # Clamp the mean to the range of its inputs to guard against floating-point error.
            least(greatest(mean, F.min("yhat")), F.max("yhat")).alias("yhat"),
        )
    )
