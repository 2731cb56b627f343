"""Jobs that export forecast tables as submission files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    substring,
    xxhash64,
)

from demandcast import layouts
from demandcast.layouts import INDEXED_HEADER, SUBMISSION_SEPARATOR
from demandcast.operators import submission
from demandcast.operators.validation import validate_submission
from demandcast.plans.inputs import STEPS, YEAR
from demandcast.sources.readers import read_table
from demandcast.sources.sinks import write_csv, write_json, write_report
from demandcast.sources.storage import cached, checkpoint, resolve_output_dir
from demandcast.weeks import forecast_window

log = logging.getLogger(__name__)


def export_dated_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "weekly_plans",
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Export a forecast table as a CSV with dated weeks, and write a validation report for it.

    No rows are filtered out, and a failed check does not stop the export.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    _, horizon = forecast_window(year, steps)
    values = (*layouts.PREDICTION_COLUMNS, *layouts.QUANTITY_COLUMNS)
    forecast = submission.normalise_forecast(read_table(spark, data_dir, table), values)
    dated = submission.submission_dated(forecast)
    saved_submission = write_csv(
        dated, f"{output_dir}/dated_submission.csv", SUBMISSION_SEPARATOR
    )
    write_validation_report(
        saved_submission,
        horizon,
        f"{output_dir}/dated_submission_checks.json",
        dated=True,
    )
    return saved_submission


def export_indexed_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "partner_forecasts",
    year: int = YEAR,
    steps: int = STEPS,
    values: Sequence[str] = layouts.PREDICTION_COLUMNS,
) -> DataFrame:
    """Export each ``model`` in an external forecast table as a CSV with weeks numbered from 1.

    The prediction is the first column in ``values`` that exists. A report lists each model's
    directory, row count, week range and null counts. A table without a ``model`` column is treated
    as a single unnamed model.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    _, horizon = forecast_window(year, steps)
    forecast = submission.model_forecasts(read_table(spark, data_dir, table), values)
    submission_df = submission.submission_indexed(forecast, horizon, keep=["model"])
    # Cache because the sort samples its input first, which would read and parse it twice.
    with cached(
        submission_df.withColumn("folder", _safe_folder_name(col("model")))
    ) as cached_df:
        submission_df = write_submission(
            cached_df, f"{output_dir}/submissions", ["folder"]
        )
    week_col = INDEXED_HEADER[0]
    report = submission_df.groupBy("model", "folder").agg(
        count("*").alias("n_rows"),
        F.min(week_col).alias("first_week"),
        F.max(week_col).alias("last_week"),
        *(
            count_if(col(name).isNull()).alias(f"nulls_in_{name}")
            for name in INDEXED_HEADER
        ),
    )
    write_json(report, f"{output_dir}/submissions_report.json")
    return submission_df.drop("folder")


def export_smoothed_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "weekly_plans",
    year: int = YEAR,
    steps: int = STEPS,
) -> DataFrame:
    """Export a four-row moving average of the quantities in a table with no prediction column.

    Rows with the same series and week are ordered by ``entry_id``, if that column exists.
    """
    _, horizon = forecast_window(year, steps)
    source_df = read_table(spark, data_dir, table)
    sort_cols = [column for column in source_df.columns if column.lower() == "entry_id"]
    forecast = submission.normalise_forecast(
        source_df, layouts.QUANTITY_COLUMNS, sort_cols
    )
    smoothed = submission.smooth_forecast(forecast, sort_cols)
    submission_df = submission.submission_indexed(smoothed, horizon, keep=sort_cols)
    return write_submission(
        submission_df, f"{resolve_output_dir(spark, out_dir)}/smoothed_submission"
    )


def write_submission(
    df: DataFrame, base_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Sort once and write the indexed columns to ``<base_path>.csv`` and ``<base_path>.csv.gz``."""
    sort_cols = [*partition_by, *INDEXED_HEADER[:-1]]
    # Equal sort keys go to one task, so add a unique ID to avoid skew from duplicate series-weeks.
    with_row_id = df.withColumn("number", monotonically_increasing_id())
    sorted_df = checkpoint(with_row_id.orderBy(*sort_cols, "number").drop("number"))
    output_df = sorted_df.select(*partition_by, *INDEXED_HEADER)
    if partition_by:
        # The writer would otherwise sort by the partition columns alone and lose the row order.
        output_df = output_df.sortWithinPartitions(*sort_cols)
    for suffix, compression in ((".csv", "none"), (".csv.gz", "gzip")):
        write_csv(
            output_df,
            base_path + suffix,
            SUBMISSION_SEPARATOR,
            compression,
            partition_by,
        )
    return sorted_df


def write_validation_report(
    df: DataFrame, horizon: Sequence[date], path: str, dated: bool
) -> None:
    """Validate a submission, write the results and log a warning if any check fails."""
    checks = validate_submission(df, horizon, dated).first().asDict()
    write_report(df.sparkSession, path, checks)
    if not checks.pop("passed"):
        failed_checks = [name for name, result in checks.items() if result is False]
        log.warning("The submission fails %s; see %s", ", ".join(failed_checks), path)


def _safe_folder_name(model: Column) -> Column:
    """Build a filesystem-safe name. A hash suffix distinguishes names that differ only in case."""
    slug = substring(lower(regexp_replace(model, "[^A-Za-z0-9]+", "-")), 1, 40)
    digest = lower(F.hex(xxhash64(model)))
    return coalesce(concat(slug, lit("-"), digest), lit("unnamed"))
