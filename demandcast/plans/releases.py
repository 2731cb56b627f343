"""Release pipelines that chain jobs, each reading only the table written by the previous one.

Every stage is a standalone job that can also be run directly on the output directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandcast.layouts import SERIES_KEY, SUBMISSION_SEPARATOR
from demandcast.models.trend import PRIOR_SCALE
from demandcast.operators.backtests import fixed_origin_models
from demandcast.operators.splits import VAL4
from demandcast.operators.validation import require_whole_units
from demandcast.plans import (
    backtests,
    exports,
    forecasts,
    ingest,
    inputs,
    panels,
    trends,
)
from demandcast.plans.inputs import STEPS, TOP_N, YEAR
from demandcast.sources.readers import read_table
from demandcast.sources.sinks import read_csv, write_report
from demandcast.sources.storage import list_names, resolve_output_dir


def baseline_release_from_stored_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    windows: Sequence[int] = backtests.WINDOWS,
    steps: int = 5,
) -> DataFrame:
    """Backtest mean baselines on the daily table and publish the best one's January forecast.

    Ties (scores equal to nine decimals, or missing) go to the longer window. The pipeline starts
    from the most upstream table in ``data_dir``: raw transactions, cleaned ones or daily totals.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    input_dir = data_dir
    source_table = inputs.find_first_table(
        spark, data_dir, *inputs.TRANSACTION_TABLES, inputs.DAILY
    )
    if source_table == inputs.RAW_TRANSACTIONS:
        ingest.ingest_transactions(spark, data_dir, output_dir)
        input_dir = output_dir
    if source_table != inputs.DAILY:
        panels.daily_rollup(spark, input_dir, output_dir)
        input_dir = output_dir

    summary_df = backtests.evaluate_fixed_origin(
        spark, input_dir, output_dir, year=year, windows=windows
    )
    scores = dict(summary_df.select("model", "wmape").collect())
    models = dict(zip(windows, fixed_origin_models(windows)))
    best_window = min(
        windows, key=lambda weeks: (round(scores[models[weeks]] or 0, 9), -weeks)
    )

    forecast_df = forecasts.baseline_mean_forecast(
        spark, input_dir, output_dir, year=year, weeks=best_window, steps=steps
    )
    path = f"{output_dir}/baseline_forecast.csv"
    require_whole_units(
        read_csv(spark, path, dict(forecast_df.dtypes), SUBMISSION_SEPARATOR)
    )
    wmape = lit(scores[models[best_window]]).cast("double")
    return forecast_df.withColumns({"model": lit(models[best_window]), "wmape": wmape})


def model_release_from_stored_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
    top_n: int = TOP_N,
    prior_scale: float = PRIOR_SCALE,
) -> DataFrame:
    """Write the labelled panel, run every model on it, and publish the predictions and submission.

    Returns the union of all models' stored predictions. ``release_summary.json`` records the best
    baseline on ``val4``, its WMAPE, the trend model's WMAPE and the list of outputs.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    trend_params = {"year": year, "top_n": top_n, "prior_scale": prior_scale}
    panels.weekly_panel(spark, data_dir, output_dir, year=year)
    panels.holdout_splits(spark, output_dir, output_dir, year=year)
    scores_df = backtests.backtest_baselines(spark, output_dir, output_dir, year=year)
    trends.backtest_top_series(spark, output_dir, output_dir, **trend_params)
    forecast_df = trends.ensemble_forecast(
        spark, output_dir, output_dir, steps=steps, **trend_params
    )
    exports.export_dated_submission(
        spark, output_dir, output_dir, table="forecast", year=year, steps=steps
    )

    best_baseline = (
        scores_df.filter(col("split") == VAL4)
        .dropna()
        .orderBy("wmape", "model")
        .first()
    )
    trend_result = read_csv(
        spark, f"{output_dir}/trend_backtest_scores.csv", {"wmape": "double"}
    ).first()
    summary = {
        "best_baseline": best_baseline and best_baseline.model,
        "best_baseline_wmape": best_baseline and best_baseline.wmape,
        "trend_wmape": trend_result.wmape,
        "outputs": [
            name
            for name in list_names(spark, output_dir)
            if name != "release_summary.json"
        ],
    }
    write_report(spark, f"{output_dir}/release_summary.json", summary)

    ensemble_result = forecast_df.withColumns(
        {
            "model": lit("ensemble"),
            "split": lit("forecast"),
            "qty": lit(None).cast("double"),
            "yhat": col("qty").cast("double"),
        }
    )
    baseline_result, trend_result, ensemble_result = (
        df.select("model", *SERIES_KEY, "week", "split", "qty", "yhat")
        for df in (
            read_table(spark, output_dir, "baseline_predictions"),
            read_table(spark, output_dir, "trend_backtest_predictions"),
            ensemble_result,
        )
    )
    return baseline_result.union(trend_result).union(ensemble_result)
