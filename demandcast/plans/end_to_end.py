"""End-to-end pipeline from raw transactions to a validated submission."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.functions.dates import horizon_step
from demandcast.layouts import INDEXED_HEADER, SUBMISSION_SEPARATOR
from demandcast.models.trend import MIN_OBSERVATIONS, PRIOR_SCALE, TrendKind, TrendModel
from demandcast.operators.cleaning import clean_transactions
from demandcast.operators.ensemble import ensemble_forecast
from demandcast.operators.rollup import rollup_weekly
from demandcast.operators.splits import label_holdout
from demandcast.operators.submission import indexed_layout
from demandcast.plans import inputs
from demandcast.plans.exports import write_validation_report, write_submission
from demandcast.plans.inputs import CLEAN_TRANSACTIONS, STEPS, TOP_N, YEAR
from demandcast.plans.trends import store_trend_backtest
from demandcast.sources.progress import ProgressTracker
from demandcast.sources.readers import (
    SUFFIX,
    TRANSACTIONS,
    read_date_range,
    scan_by_signature,
    table_path,
)
from demandcast.sources.sinks import read_csv, write_by_month
from demandcast.sources.storage import fingerprint, resolve_output_dir
from demandcast.weeks import calendar_year, forecast_window

log = logging.getLogger(__name__)


def raw_to_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
    top_n: int = TOP_N,
    trend: TrendKind = "changepoint",
    prior_scale: float = PRIOR_SCALE,
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Build the January submission from raw data: clean, aggregate, forecast, export and validate.

    Rerunning with the same ``out_dir`` resumes after the last completed stage. Changing an input or
    setting reruns the stages that depend on it. Validation reads the written CSV back, so empty IDs
    count as null. The backtest is informational, so a failure there only logs a warning.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cutoff, horizon = forecast_window(year, steps)
    model = TrendModel(trend, prior_scale, min_obs)
    source = scan_by_signature(spark, data_dir, TRANSACTIONS)
    source_path = table_path(data_dir, source.name)
    progress = ProgressTracker(spark, output_dir)

    def write_clean_transactions() -> None:
        write_by_month(
            clean_transactions(source.rows), table_path(output_dir, CLEAN_TRANSACTIONS)
        )

    def build_weekly_panel() -> DataFrame:
        transactions = read_date_range(
            spark, output_dir, CLEAN_TRANSACTIONS, calendar_year(year)
        )
        return rollup_weekly(transactions).drop("n_lines")

    source_metadata = {"source": source_path, **fingerprint(spark, source_path)}
    progress.run(
        [CLEAN_TRANSACTIONS + SUFFIX], write_clean_transactions, **source_metadata
    )
    panel = progress.table(inputs.WEEKLY_PANEL, build_weekly_panel, year=year)
    labelled_panel = progress.table(
        inputs.LABELLED_PANEL, lambda: label_holdout(panel, year)
    )
    forecast = progress.table(
        "forecast",
        lambda: ensemble_forecast(labelled_panel, cutoff, horizon, top_n, model),
        steps=steps,
        top_n=top_n,
        model=model,
    )
    forecast_with_step = forecast.withColumn("step", horizon_step(col("week"), horizon))
    submission = indexed_layout(forecast_with_step)

    def validate_written_submission() -> None:
        column_types = dict(submission.dtypes)
        saved_submission = read_csv(
            spark, f"{output_dir}/submission.csv", column_types, SUBMISSION_SEPARATOR
        )
        write_validation_report(
            saved_submission,
            horizon,
            f"{output_dir}/submission_checks.json",
            dated=False,
        )

    output_files = ["submission.csv", "submission.csv.gz"]
    progress.run(
        output_files, lambda: write_submission(submission, f"{output_dir}/submission")
    )
    progress.run(["submission_checks.json"], validate_written_submission)
    try:
        output_files = [
            "trend_backtest_predictions.parquet",
            "trend_backtest_scores.csv",
        ]
        progress.run(
            output_files,
            lambda: store_trend_backtest(labelled_panel, top_n, model, output_dir),
        )
    except Exception:
        log.warning(
            "The backtest failed; the submission is not affected", exc_info=True
        )

    diagnostic_cols = ["method", "ma4_qty"]
    return indexed_layout(forecast_with_step, diagnostic_cols).select(
        *INDEXED_HEADER, *diagnostic_cols
    )
