"""Predict the probability that a series has a sale in a future week from frequency and recency.

A series' calendar is an array of the weeks with sales, as offsets from the cutoff. Every week
before the cutoff is a training origin, and its lookback features are computed by filtering that
array, so building the training examples requires no join or window.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    lit,
    log1p,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from demandcast.functions.dates import shift_weeks, weeks_between
from demandcast.layouts import SERIES_KEY
from demandcast.models.regression import Regression, fit_regression, predict
from demandcast.operators.columns import evaluate_once, expand_steps, stack
from demandcast.operators.joins import get_shuffle_partitions
from demandcast.sources.storage import checkpoint

COUNT_COLUMNS = ("age", "idle", "sales", "sales_in_quarter", "sales_in_month")
FEATURES = (*(f"log_{name}" for name in ("step", *COUNT_COLUMNS)), "rate", "overdue")


def build_sale_calendars(
    panel: DataFrame, cutoff: date, **aggregates: Column
) -> DataFrame:
    """Build ``calendar`` and ``first_seen`` for each series with a row on or before the cutoff."""
    week_offset = weeks_between(lit(cutoff), col("week")).cast("int")
    calendar = sort_array(collect_list(when(col("qty") > 0, week_offset)))
    agg_exprs = {"calendar": calendar, "first_seen": F.min(week_offset), **aggregates}
    return (
        # Fix the partition count, since each small row is later exploded to one row per origin.
        panel.repartition(get_shuffle_partitions(panel), *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(*(aggregate.alias(name) for name, aggregate in agg_exprs.items()))
        .filter(col("first_seen") <= 0)
    )


def fit_sale_model(calendars: DataFrame, steps: int) -> Regression:
    """Fit a logistic regression on :func:`build_training_examples`, predicting 0.5 if empty."""
    examples = checkpoint(_with_features(build_training_examples(calendars, steps)))
    return fit_regression(
        LogisticRegression(tol=1e-4), examples, FEATURES, if_empty=0.5
    )


def build_training_examples(calendars: DataFrame, steps: int) -> DataFrame:
    """Build examples for each series, origin and ``step`` with a target week up to the cutoff.

    Examples with identical counts are aggregated into one row with a ``weight``. The calendar
    length bounds the number of distinct rows, so training does not scale with the series count.
    """
    origins = calendars.filter(col("first_seen") < 0).withColumn(
        "origin", explode(sequence("first_seen", lit(-1)))
    )

    def count_outcomes(step: int) -> Column:
        week = col("origin") + step
        sold = array_contains("calendar", week)
        conditions = {"sold": (week <= 0) & sold, "silent": (week <= 0) & ~sold}
        return struct(
            *(count_if(cond).alias(name) for name, cond in conditions.items())
        )

    step_outcomes = array(*map(count_outcomes, range(1, steps + 1)))
    grouped = (
        _with_counts(origins)
        .groupBy(*COUNT_COLUMNS)
        .agg(step_outcomes.alias("outcomes"))
    )
    outcome = element_at("outcomes", col("step"))
    labels = stack(
        "label", {1.0: {"weight": outcome["sold"]}, 0.0: {"weight": outcome["silent"]}}
    )
    return (
        expand_steps(grouped, steps)
        .select("step", *COUNT_COLUMNS, labels)
        .filter(col("weight") > 0)
    )


def predict_sales(
    model: Regression, calendars: DataFrame, cutoff: date, steps: int
) -> DataFrame:
    """Return the sale ``probability`` and actual ``sold`` flag per series and forecast ``week``."""
    cutoff_counts = _with_counts(calendars.withColumn("origin", lit(0)))
    return predict(
        model, _with_features(expand_steps(cutoff_counts, steps)), FEATURES
    ).select(
        *calendars.drop("calendar", "first_seen").columns,
        shift_weeks(lit(cutoff), col("step")).alias("week"),
        array_contains("calendar", col("step")).alias("sold"),
        col("prediction").alias("probability"),
    )


def _with_counts(calendars: DataFrame) -> DataFrame:
    """Add the age, recency and frequency counts as of the ``origin`` week."""
    origin = col("origin")

    def count_recent_sales(weeks: int) -> Column:
        return size(F.filter("past", lambda week: week > origin - weeks))

    past_sales = F.filter("calendar", lambda week: week <= origin).alias("past")
    return calendars.select("*", evaluate_once(past_sales)).withColumns(
        {
            "age": origin - col("first_seen"),
            "idle": origin - coalesce(array_max("past"), col("first_seen") - 1),
            "sales": size("past"),
            "sales_in_quarter": count_recent_sales(13),
            "sales_in_month": count_recent_sales(4),
        }
    )


def _with_features(examples: DataFrame) -> DataFrame:
    rate = col("sales") / (col("age") + 4)
    log_cols = {f"log_{name}": log1p(name) for name in ("step", *COUNT_COLUMNS)}
    return examples.withColumns(
        {**log_cols, "rate": rate, "overdue": log1p(rate * col("idle"))}
    )
