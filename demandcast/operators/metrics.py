"""Score predictions by WMAPE: total absolute error divided by total absolute quantity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping_id,
    lit,
    percentile_approx,
)

from demandcast.functions.numbers import ZeroDivisionMode, wmape_from_totals
from demandcast.layouts import SERIES_KEY
from demandcast.operators.ranking import exact_percentiles

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def wmape(
    predictions: DataFrame, by: Sequence[str] = (), on_zero: ZeroDivisionMode = "null"
) -> DataFrame:
    """Compute ``n_rows, abs_error, abs_qty, wmape`` per group from ``qty`` and ``yhat``."""
    totals = predictions.groupBy(*by).agg(
        count("qty").alias("n_rows"),
        F.sum(F.abs(col("qty") - col("yhat"))).alias("abs_error"),
        F.sum(F.abs("qty")).alias("abs_qty"),
    )
    return totals.withColumn(
        "wmape", wmape_from_totals(col("abs_error"), col("abs_qty"), on_zero)
    )


def score_table(
    predictions: DataFrame, labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``n_rows`` and ``wmape`` for every label combination, including empty groups."""
    return wmape(_pad_label_combinations(predictions, labels), list(labels)).select(
        *labels, "n_rows", "wmape"
    )


def wmape_by_series(predictions: DataFrame) -> DataFrame:
    """Compute WMAPE per model and series, with the number of scored weeks as ``n_weeks``."""
    return wmape(predictions, ["model", *SERIES_KEY]).withColumnRenamed(
        "n_rows", "n_weeks"
    )


def error_quantiles(series_scores: DataFrame) -> DataFrame:
    """Compute each model's scored series count and exact median and 90th percentile WMAPE."""
    quantiles = exact_percentiles(
        series_scores, ["model"], "wmape", {"p50": 0.5, "p90": 0.9}
    )
    return quantiles.withColumnRenamed("n_values", "n_series")


def model_summary(series_scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's overall ``wmape`` together with its :func:`error_quantiles`."""
    overall = (
        _pad_label_combinations(series_scores, {"model": models})
        .groupBy("model")
        .agg(wmape_from_totals(F.sum("abs_error"), F.sum("abs_qty")).alias("wmape"))
    )
    return overall.join(error_quantiles(series_scores), "model", "left").fillna(
        {"n_series": 0}
    )


def approx_error_quantiles(series_scores: DataFrame) -> DataFrame:
    """Approximate :func:`error_quantiles`, plus ``p99``, using a mergeable sketch per partition."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("wmape", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        series_scores.filter(col("wmape").isNotNull())
        .groupBy("model")
        .agg(
            count("*").alias("n_series"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def accuracy_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute WMAPE over the cube of ``store_category`` and ``category``, labelled by ``level``.

    Subtotals are rolled up from the finest grain, so the predictions are aggregated only once.
    """
    dimensions = ("store_category", "category")
    base_totals = predictions.groupBy(*dimensions).agg(
        count("*").alias("n_rows"),
        F.sum("qty").alias("qty"),
        F.sum("yhat").alias("yhat"),
        F.sum(F.abs(col("qty") - col("yhat"))).alias("abs_error"),
        F.sum(F.abs("qty")).alias("abs_qty"),
    )
    level = get(lit(["both", "store", "product", "all"]), grouping_id().cast("int"))
    segments = base_totals.cube(*dimensions).agg(
        level.alias("level"),
        *(F.sum(name).alias(name) for name in ("n_rows", "qty", "yhat")),
        wmape_from_totals(F.sum("abs_error"), F.sum("abs_qty")).alias("wmape"),
    )
    return segments.select("level", *dimensions, "n_rows", "qty", "yhat", "wmape")


def _pad_label_combinations(
    df: DataFrame, labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a row of nulls for every combination of labels, so that each forms a group."""
    padding_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in labels.items():
        padding_df = padding_df.withColumn(name, explode(lit(list(values))))
    return df.unionByName(padding_df, allowMissingColumns=True)
