"""A pooled demand model that shrinks short and new series towards related series.

The model regresses on log quantity. This limits the influence of bulk orders and approximates the
median, which minimises absolute error. The weight of a series' own history grows with its length;
the remaining weight goes to other series of the same product, store and their categories.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from demandcast.functions.numbers import fallback, positive_or_zero
from demandcast.layouts import SERIES_KEY
from demandcast.models.regression import Regression, fit_regression, predict
from demandcast.operators.features import series_window, latest_value, rolling_mean
from demandcast.operators.joins import join_lookup
from demandcast.sources.storage import checkpoint

FEATURES = (
    "trust",
    "own_level",
    "own_recent_level",
    "product_level",
    "store_level",
    "borrowed_product_level",
    "borrowed_store_level",
)

# At this many rows, a series' own history and the pooled estimate have equal weight.
SHRINKAGE_ROWS = 2

# Pseudo-count that smooths each product or store mean towards its category mean.
CATEGORY_PRIOR_ROWS = 10


def build_demand_features(
    panel: DataFrame, stores: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return every panel row with its features, ``baseline`` and, up to the cutoff, ``label``.

    To prevent leakage, features are derived only from labels, excluding those of the row's own
    series from its week onwards. They never use the row's quantity or any after the cutoff.
    """
    is_training = col("week") <= cutoff
    past_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_past_labels = count("label").over(past_window)
    history_weight = n_past_labels / (n_past_labels + SHRINKAGE_ROWS)
    recent_label = avg("label").over(series_window().rowsBetween(-3, 0))
    features = checkpoint(
        panel.withColumn(
            "label", when(is_training, log1p(positive_or_zero(col("qty"))))
        )
        .withColumns({"ma4": rolling_mean(4), "recent_label": recent_label})
        .select(
            *SERIES_KEY,
            "week",
            "qty",
            "label",
            positive_or_zero(latest_value("ma4", cutoff)).alias("baseline"),
            history_weight.alias("trust"),
            fallback(history_weight * avg("label").over(past_window)).alias(
                "own_level"
            ),
            fallback(history_weight * latest_value("recent_label", cutoff)).alias(
                "own_recent_level"
            ),
            fallback(F.sum("label").over(full_window)).alias("series_sum"),
            count("label").over(full_window).alias("series_rows"),
        )
    )
    product_totals = _aggregate_labels(features, products, "product_id", "category")
    store_totals = _aggregate_labels(features, stores, "store_id", "store_category")
    return _with_leave_one_out_mean(
        _with_leave_one_out_mean(features, product_totals, "product"),
        store_totals,
        "store",
    )


def fit_demand_model(features: DataFrame) -> Regression:
    """Fit the model on the labelled rows. If there are none, it predicts zero demand."""
    examples = features.filter(col("label").isNotNull()).withColumn("weight", lit(1))
    estimator = GeneralizedLinearRegression(family="gaussian")
    return fit_regression(estimator, examples, FEATURES, if_empty=0.0)


def predict_demand(model: Regression, features: DataFrame) -> DataFrame:
    """Return the predicted units as ``yhat``, with the actual ``qty`` and the ``baseline``."""
    yhat = positive_or_zero(expm1("prediction")).alias("yhat")
    return predict(model, features, FEATURES).select(
        *SERIES_KEY, "week", "qty", "baseline", yhat
    )


def _aggregate_labels(
    df: DataFrame, dim_df: DataFrame, key: str, category_col: str
) -> DataFrame:
    """Sum and count the labels per store or product, adding the category prior."""
    totals = checkpoint(
        df.groupBy(key)
        .agg(
            fallback(F.sum("label")).alias("label_sum"),
            count("label").alias("label_rows"),
        )
        .join(dim_df.select(key, category_col), key, "left")
        .withColumn("pool", struct(category_col))
    )
    mean_label = fallback(try_divide(F.sum("label_sum"), F.sum("label_rows")))
    category_means = totals.groupBy("pool").agg(mean_label.alias("level"))
    return join_lookup(totals, category_means, "pool", spread=[key]).select(
        key,
        (col("label_sum") + CATEGORY_PRIOR_ROWS * col("level")).alias("label_sum"),
        (col("label_rows") + CATEGORY_PRIOR_ROWS).alias("label_rows"),
    )


def _with_leave_one_out_mean(
    df: DataFrame, totals: DataFrame, dimension: str
) -> DataFrame:
    """Add the mean label of the other series in the row's store or product."""
    others_sum = col("label_sum") - col("series_sum")
    others_mean = others_sum / (col("label_rows") - col("series_rows"))
    return (
        join_lookup(df, totals, f"{dimension}_id")
        .withColumn(f"{dimension}_level", others_mean)
        .withColumn(f"borrowed_{dimension}_level", others_mean * (1 - col("trust")))
        .drop("label_sum", "label_rows")
    )
