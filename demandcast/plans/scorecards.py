"""Jobs that validate and score forecasts submitted by partners and other teams."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import blending, scoring, submission, validation
from demandcast.plans import inputs
from demandcast.plans.inputs import STEPS, YEAR
from demandcast.sources.readers import read_table, table_path
from demandcast.sources.sinks import write_csv, write_parquet
from demandcast.sources.storage import checkpoint, resolve_output_dir
from demandcast.weeks import calendar_year, weeks_to_period, forecast_window


def validate_submissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Validate every submitted file, including malformed ones, and write the check results."""
    _, horizon = forecast_window(year, steps)
    checks_df = validation.validate_files(
        read_table(spark, data_dir, "submission_lines"), horizon
    )
    return write_csv(
        checks_df, f"{resolve_output_dir(spark, out_dir)}/delivered_file_checks.csv"
    )


def submission_leaderboard(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, steps: int = STEPS
) -> DataFrame:
    """Rank all submitted files by WMAPE against actual sales."""
    _, horizon = forecast_window(year, steps)
    lines_df = read_table(spark, data_dir, "submission_lines")
    actuals_df = inputs.load_weekly_sums(spark, data_dir, weeks_to_period(horizon))
    return scoring.leaderboard(
        scoring.parse_submitted_forecasts(lines_df, horizon), actuals_df
    )


def forecast_coverage(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, steps: int = STEPS
) -> DataFrame:
    """Report each partner model's coverage, including how many of the year's series it missed."""
    _, horizon = forecast_window(year, steps)
    history_df = inputs.load_observations(spark, data_dir, calendar_year(year))
    return scoring.forecast_coverage(
        _load_partner_forecasts(spark, data_dir, horizon), history_df, horizon
    )


def score_partner_forecasts(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, steps: int = STEPS
) -> DataFrame:
    """Score partner models per week against actual sales."""
    _, horizon = forecast_window(year, steps)
    actuals_df = inputs.load_weekly_sums(spark, data_dir, weeks_to_period(horizon))
    return scoring.score_models(
        _load_partner_forecasts(spark, data_dir, horizon), actuals_df
    )


def blend_partner_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Blend partner forecasts, weighting each model by its accuracy in prior weeks."""
    output_dir = resolve_output_dir(spark, out_dir)
    _, horizon = forecast_window(year, steps)
    forecasts_df = checkpoint(
        scoring.mean_forecasts(_load_partner_forecasts(spark, data_dir, horizon))
    )
    errors_df = blending.compute_past_errors(
        forecasts_df, inputs.load_weekly_sums(spark, data_dir, weeks_to_period(horizon))
    )
    errors_df = write_parquet(errors_df, table_path(output_dir, "partner_past_errors"))
    return write_parquet(
        blending.blend_forecasts(forecasts_df, errors_df),
        table_path(output_dir, "consensus"),
    )


def _load_partner_forecasts(
    spark: SparkSession, data_dir: str, horizon: Sequence[date]
) -> DataFrame:
    forecasts_df = submission.model_forecasts(
        read_table(spark, data_dir, "partner_forecasts")
    )
    return submission.in_horizon(forecasts_df, horizon)
