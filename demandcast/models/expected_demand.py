"""Forecast intermittent demand as the probability of a sale times its expected size.

A moving average of observed weeks estimates demand conditional on a sale. Most series have no
sales in most weeks, so using it for every week overestimates demand several times over.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log

from demandcast.functions.history import collect_history, recent_mean
from demandcast.functions.numbers import fallback, positive_or_zero
from demandcast.layouts import SERIES_KEY
from demandcast.models.regression import Regression
from demandcast.models.sale_probability import predict_sales, build_sale_calendars
from demandcast.operators.joins import join_lookup

# Number of a series' most recent sales averaged to estimate the sale size.
SALE_SIZE_WINDOW_ROWS = 8


def build_series_features(panel: DataFrame, cutoff: date) -> DataFrame:
    """Build each series' sale calendar, ``own_size`` and four-row ``baseline`` as of the cutoff."""
    history = col("history")
    sales = F.filter(history, lambda row: row["qty"] > 0)
    train_df = panel.filter(col("week") <= cutoff)
    return (
        build_sale_calendars(train_df, cutoff, history=collect_history())
        .withColumn("sales", sales)
        .withColumn("own_size", recent_mean(col("sales"), SALE_SIZE_WINDOW_ROWS))
        .withColumn("baseline", positive_or_zero(recent_mean(history, 4)))
        .drop("history", "sales")
    )


def predict_demand(
    model: Regression, series: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Predict ``probability``, ``sale_size`` and their product ``yhat`` per week after the cutoff.

    A series with only returns falls back to the geometric mean size of its product's other series.
    """
    product_sizes = series.groupBy("product_id").agg(
        exp(avg(log("own_size"))).alias("usual_size")
    )
    with_sale_size = join_lookup(series, product_sizes, "product_id").withColumn(
        "sale_size", fallback(col("own_size"), col("usual_size"))
    )
    yhat = (col("probability") * col("sale_size")).alias("yhat")
    predictions = predict_sales(model, with_sale_size, cutoff, horizon)
    return predictions.select(
        *SERIES_KEY, "week", "probability", "sale_size", yhat, "baseline"
    )
