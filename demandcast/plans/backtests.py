"""Jobs that backtest the baseline models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.layouts import SERIES_KEY
from demandcast.operators import backtests, baselines, metrics, resampling
from demandcast.operators.splits import HOLDOUT_SPLITS, VAL4, VALIDATION_WEEKS
from demandcast.plans import inputs
from demandcast.plans.inputs import STEPS, YEAR
from demandcast.sources.readers import table_path
from demandcast.sources.sinks import write_csv, write_parquet
from demandcast.sources.storage import checkpoint, resolve_output_dir
from demandcast.weeks import WEEK, backtest_window

WINDOWS = (4, 8)


def evaluate_fixed_origin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    windows: Sequence[int] = WINDOWS,
    validation_weeks: Sequence[int] = VALIDATION_WEEKS,
    details: bool = False,
) -> DataFrame:
    """Train baselines on ISO weeks 1-48 and evaluate on weeks 49-52, overall and across series.

    ``validation_weeks`` overrides the first and last validation week. Row-level predictions are
    large, so they are written only when ``details`` is set.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    predictions = _predict_fixed_origin(
        spark, data_dir, year, windows, validation_weeks
    )
    if details:
        predictions = checkpoint(predictions)
        write_csv(predictions, f"{output_dir}/baseline_details.csv")
    series_scores = checkpoint(metrics.wmape_by_series(predictions).drop(*SERIES_KEY))
    summary = checkpoint(
        metrics.model_summary(series_scores, backtests.fixed_origin_models(windows))
    )
    write_csv(summary.select("model", "wmape"), f"{output_dir}/baseline_overall.csv")
    write_csv(summary.drop("wmape"), f"{output_dir}/baseline_summary.csv")
    return summary


def wmape_by_series(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Compute per-series WMAPE for the fixed-origin baselines to find poorly forecast series."""
    return metrics.wmape_by_series(
        _predict_fixed_origin(spark, data_dir, year, windows)
    )


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Estimate the moving averages' median and upper per-series WMAPE quantiles without a sort."""
    predictions = _predict_fixed_origin_means(spark, data_dir, year, windows)
    return metrics.approx_error_quantiles(metrics.wmape_by_series(predictions))


def accuracy_by_segment(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, weeks: int = 4
) -> DataFrame:
    """Report fixed-origin moving-average error by store and product category, with subtotals."""
    predictions = _predict_fixed_origin_means(spark, data_dir, year, [weeks])
    return metrics.accuracy_by_segment(inputs.join_categories(predictions, data_dir))


def backtest_baselines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = YEAR
) -> DataFrame:
    """Evaluate two lags and two moving averages on both holdouts, and write predictions and scores.

    These moving averages include the row they predict, which leaks the target. For leak-free
    scores, see ``baseline_predictions_leak_free``.
    """
    predictions = backtests.baseline_predictions(
        inputs.labelled_panel(spark, data_dir, year)
    )
    _, scores = _write_backtest(
        predictions, resolve_output_dir(spark, out_dir), "baseline"
    )
    return scores


def baseline_predictions_leak_free(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = YEAR
) -> DataFrame:
    """Predict each holdout row with four baselines using only prior weeks, and write the scores."""
    labelled_panel = inputs.labelled_panel(spark, data_dir, year)
    predictions = backtests.baseline_predictions(labelled_panel, include_current=False)
    saved_predictions, _ = _write_backtest(
        predictions, resolve_output_dir(spark, out_dir), "leak_free"
    )
    return saved_predictions.select(
        "model", *SERIES_KEY, "week", "split", "qty", "yhat"
    )


def wmape_difference_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    coverage: float = 0.95,
    replicates: int = resampling.REPLICATES,
) -> DataFrame:
    """Bootstrap stores for confidence intervals on the leak-free baselines' WMAPE differences."""
    labelled_panel = inputs.labelled_panel(spark, data_dir, year)
    predictions = backtests.baseline_predictions(labelled_panel, include_current=False)
    val_predictions = predictions.filter(col("split") == VAL4)
    return resampling.bootstrap_difference_intervals(
        val_predictions, backtests.ROW_BASELINE_MODELS, coverage, replicates
    )


def best_baseline_per_series(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Select each series' best baseline on the first holdout and evaluate it on the second."""
    return backtests.best_baseline_per_series(
        inputs.labelled_panel(spark, data_dir, year)
    )


def seasonal_naive_backtest(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Predict each observed week of an ISO year from the same week of the previous year."""
    return baselines.seasonal_naive(inputs.load_observations(spark, data_dir), year)


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    steps: int = STEPS,
    origins: int = 10,
) -> DataFrame:
    """Evaluate the baselines per horizon step, at cutoffs one horizon apart through the year."""
    last_cutoff, _ = backtest_window(year, steps)
    cutoffs = [last_cutoff - offset * steps * WEEK for offset in range(origins)]
    panel = inputs.load_panel(spark, data_dir, year)
    predictions = backtests.rolling_origin_predictions(panel, cutoffs, steps)
    return metrics.wmape(predictions, ["model", "cutoff", "step"]).drop(
        "abs_error", "abs_qty"
    )


def backtest_with_zero_sales_weeks(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, steps: int = STEPS
) -> DataFrame:
    """Evaluate forecasts including zero-sales weeks, which the standard backtest excludes."""
    panel = inputs.load_panel(spark, data_dir, year)
    predictions = backtests.zero_filled_predictions(
        panel, *backtest_window(year, steps)
    )
    labels = {"model": ["ma4", "calendar4"], "basis": ["observed", "all_weeks"]}
    return metrics.score_table(predictions, labels)


def _predict_fixed_origin(
    spark: SparkSession,
    data_dir: str,
    year: int,
    windows: Sequence[int],
    validation: Sequence[int] = VALIDATION_WEEKS,
) -> DataFrame:
    period = backtests.fixed_origin_period(year, windows, validation)
    sales = inputs.load_daily_sales(spark, data_dir, period)
    return backtests.fixed_origin_predictions(sales, year, windows, validation)


def _predict_fixed_origin_means(
    spark: SparkSession, data_dir: str, year: int, windows: Sequence[int]
) -> DataFrame:
    predictions = _predict_fixed_origin(spark, data_dir, year, windows)
    return predictions.filter(col("model") != backtests.NAIVE_SEASONAL)


def _write_backtest(
    predictions: DataFrame, output_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    output_df = predictions.select("week", *SERIES_KEY, "qty", "yhat", "model", "split")
    saved_predictions = write_parquet(
        output_df, table_path(output_dir, f"{name}_predictions")
    )
    labels = {"model": backtests.ROW_BASELINE_MODELS, "split": HOLDOUT_SPLITS}
    return saved_predictions, write_csv(
        metrics.score_table(saved_predictions, labels),
        f"{output_dir}/{name}_scores.csv",
    )
