"""Jobs that train global models across all series or stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from demandcast.functions.dates import week_start
from demandcast.layouts import SERIES_KEY
from demandcast.models import (
    demand,
    expected_demand,
    lag_regression,
    peers,
    sale_probability,
)
from demandcast.models.regression import save_and_load
from demandcast.models.trend import TrendModel
from demandcast.operators.columns import stack_forecasts
from demandcast.operators.ensemble import ensemble_forecast
from demandcast.operators.joins import join_lookup
from demandcast.operators.metrics import score_table
from demandcast.operators.scoring import SERIES_WEEK
from demandcast.operators.series import series_volume
from demandcast.plans import inputs
from demandcast.plans.inputs import STEPS, TOP_N, YEAR
from demandcast.sources.readers import table_path
from demandcast.sources.sinks import write_csv, write_parquet, write_report
from demandcast.sources.storage import checkpoint, resolve_output_dir
from demandcast.weeks import (
    backtest_window,
    calendar_year,
    weeks_to_period,
    forecast_window,
)


def pooled_lag_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Fit a regression on the last four observations and predict the holdout one row ahead."""
    cutoff, _ = backtest_window(year, steps)
    examples = checkpoint(
        lag_regression.build_lag_examples(inputs.load_panel(spark, data_dir, year))
    )
    coefficients = lag_regression.fit_lag_weights(examples, cutoff)
    write_report(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/lag_coefficients.json",
        coefficients,
    )
    yhat = lag_regression.lag_prediction(coefficients).alias("yhat")
    return examples.filter(col("week") > cutoff).select(
        *SERIES_KEY, "week", "qty", yhat
    )


def global_demand_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Train a global demand model and compare it to the four-row moving average on the holdout."""
    output_dir = resolve_output_dir(spark, out_dir)
    cutoff, _ = backtest_window(year, steps)
    features = demand.build_demand_features(
        inputs.load_panel(spark, data_dir, year),
        inputs.stores(spark, data_dir),
        inputs.products(spark, data_dir),
        cutoff,
    )
    model = save_and_load(
        spark, demand.fit_demand_model(features), f"{output_dir}/demand_model"
    )
    predictions = demand.predict_demand(model, features.filter(col("week") > cutoff))
    saved_predictions = write_parquet(
        predictions, table_path(output_dir, "demand_model_predictions")
    )
    forecast_cols = {"global": col("yhat"), "baseline": col("baseline")}
    scores = score_table(
        saved_predictions.select("qty", stack_forecasts(forecast_cols)),
        {"model": forecast_cols},
    )
    write_csv(scores, f"{output_dir}/demand_model_scores.csv")
    return saved_predictions


def sale_probability_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Predict the probability of a sale for each series and holdout week."""
    cutoff, _ = backtest_window(year, steps)
    panel = inputs.load_panel(spark, data_dir, year)
    calendars = checkpoint(sale_probability.build_sale_calendars(panel, cutoff))
    model = sale_probability.fit_sale_model(calendars, steps)
    model = save_and_load(
        spark, model, f"{resolve_output_dir(spark, out_dir)}/sale_probability_model"
    )
    return sale_probability.predict_sales(model, calendars, cutoff, steps)


def expected_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Forecast January demand as sale probability times sale size, and evaluate it on all weeks.

    The saved forecast uses only data from ``year``. The result adds the actual ``qty``, filled with
    0 where no actuals exist yet. Scores include zero-sales weeks and unseen series, and are reported
    alongside the ensemble's.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cutoff, horizon = forecast_window(year, steps)
    labelled_panel = inputs.labelled_panel(spark, data_dir, year)
    features = checkpoint(expected_demand.build_series_features(labelled_panel, cutoff))
    model = sale_probability.fit_sale_model(features, steps)
    model = save_and_load(spark, model, f"{output_dir}/expected_demand_model")
    forecast = expected_demand.predict_demand(model, features, cutoff, steps)
    forecast = write_parquet(forecast, table_path(output_dir, "expected_demand"))

    actuals = checkpoint(
        inputs.load_weekly_sums(spark, data_dir, weeks_to_period(horizon))
    )
    benchmark = ensemble_forecast(labelled_panel, cutoff, horizon, TOP_N, TrendModel())
    joined_forecasts = forecast.join(
        benchmark.select(*SERIES_WEEK, col("qty").alias("units")), SERIES_WEEK
    )
    eval_df = joined_forecasts.join(actuals, SERIES_WEEK, "full").fillna(0)
    forecast_cols = {
        "expected_demand": col("yhat"),
        "ensemble": col("units").cast("double"),
    }
    scores = score_table(
        eval_df.select("qty", stack_forecasts(forecast_cols)), {"model": forecast_cols}
    )
    write_csv(scores, f"{output_dir}/expected_demand_scores.csv")
    with_actuals = forecast.join(actuals, SERIES_WEEK, "left").fillna({"qty": 0.0})
    return with_actuals.select(
        *SERIES_WEEK, "probability", "sale_size", "yhat", "qty", "baseline"
    )


def new_series_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    holdout_weeks: int = 8,
    count: int = 10,
) -> DataFrame:
    """Predict the products each store will start selling; ``hit`` flags those sold in the holdout."""
    cutoff, _ = backtest_window(year, holdout_weeks)
    observations = inputs.load_observations(
        spark, data_dir, calendar_year(year)
    ).dropna(subset=SERIES_KEY)
    series = checkpoint(
        observations.groupBy(*SERIES_KEY).agg(
            (week_start(F.min("day")) > cutoff).alias("hit")
        )
    )
    candidates = peers.new_series_candidates(series.filter(~col("hit")), count)
    labelled_candidates = candidates.join(
        series.filter("hit"), list(SERIES_KEY), "left"
    ).fillna({"hit": False})
    return labelled_candidates.select("store_id", "rank", "product_id", "score", "hit")


def store_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    segments: int = 8,
) -> DataFrame:
    """Cluster stores by product category mix and write the cluster centroids."""
    transactions = inputs.sale_lines(spark, data_dir, calendar_year(year)).filter(
        col("qty") > 0
    )
    sales = series_volume(transactions).withColumnRenamed("volume", "qty")
    category_mixes = peers.compute_category_mixes(
        join_lookup(sales, inputs.products(spark, data_dir), "product_id")
    )
    clustered = checkpoint(peers.cluster_category_mixes(category_mixes, segments))
    path = table_path(resolve_output_dir(spark, out_dir), "segment_mixes")
    return peers.compute_centroid_distances(
        clustered, write_parquet(peers.compute_centroids(clustered), path)
    )
