"""Writers for tables, CSV exports and reports.

Table writers overwrite the target path and return a DataFrame that reads the output back, so
downstream steps see exactly what was stored and do not recompute it.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from demandcast.sources.readers import MONTH
from demandcast.sources.storage import list_names, read_text, write_text
from demandcast.weeks import Period

log = logging.getLogger(__name__)

# RFC 4180 quoting, with values preserved exactly. Spark would otherwise trim them and
# escape quotes with a backslash, which other CSV readers do not support.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A task keeps a file open for up to this many partitions, and buffers one row group for each.
MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 128
ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table."""
    rows.write.parquet(path, mode="overwrite")
    log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_by_month(rows: DataFrame, path: str, gather: bool = False) -> DataFrame:
    """Overwrite a Parquet table partitioned by the month of ``day``.

    Source data arrives roughly in date order. For shuffled input, set ``gather`` to rebalance by
    month first; otherwise every task would write a small file for every month.
    """
    spark = rows.sparkSession
    with_month_df = rows.withColumn(MONTH, trunc("day", "month"))
    output_df = with_month_df.hint("rebalance", MONTH) if gather else with_month_df
    _write_partitions(output_df, path, MONTH, "static")
    if not any(name.startswith(f"{MONTH}=") for name in list_names(spark, path)):
        # Empty input creates no partitions, so write an empty file for schema inference.
        return write_parquet(rows.limit(0), path)
    log.info("Wrote %s", path)
    return spark.read.schema(with_month_df.schema).parquet(path).drop(MONTH)


def list_date_partitions(spark: SparkSession, path: str, column: str) -> list[date]:
    """List the partition values of a table partitioned by a date column."""
    name_parts = (name.partition("=") for name in list_names(spark, path))
    return [date.fromisoformat(value) for key, _, value in name_parts if key == column]


def overwrite_date_partitions(
    rows: DataFrame, path: str, column: str, period: Period
) -> DataFrame:
    """Overwrite the partitions in a bounded, inclusive period, leaving all others unchanged.

    Spark stages the new partition directories and moves each into place as a unit. ``rows`` is
    evaluated twice and is not shuffled, so it should be materialized first.
    """
    spark = rows.sparkSession
    _write_partitions(rows, path, column, "dynamic")
    written_dates = {day for (day,) in rows.select(column).distinct().collect()}
    for day in set(list_date_partitions(spark, path, column)) - written_dates:
        if period.first <= day <= period.last:
            rows.drop(column).limit(0).write.parquet(
                f"{path}/{column}={day}", mode="overwrite"
            )
    log.info("Wrote %d partitions of %s", len(written_dates), path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_csv(
    rows: DataFrame,
    path: str,
    sep: str = ",",
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a directory of UTF-8 CSV part files, each with a header.

    Sort order is preserved when the part files are read in name order. Nulls and empty strings are
    both written as empty fields and read back as null.
    """
    (
        rows.write.options(**CSV_DIALECT, partitionOverwriteMode="static")
        .partitionBy(*partition_by)
        .csv(path, mode="overwrite", sep=sep, compression=compression)
    )
    log.info("Wrote %s", path)
    reader = rows.sparkSession.read.schema(rows.schema).options(**CSV_DIALECT)
    return reader.csv(path, sep=sep, multiLine=True)


def read_csv(
    spark: SparkSession, path: str, dtypes: Mapping[str, str], sep: str = ","
) -> DataFrame:
    """Read a CSV export as a consumer would, taking column names and order from its header.

    Fields that are empty or cannot be cast to their column's type in ``dtypes`` become null.
    """
    raw_df = spark.read.options(**CSV_DIALECT).csv(path, sep=sep, multiLine=True)
    return raw_df.select(
        *(raw_df[name].try_cast(dtypes.get(name, "string")) for name in raw_df.columns)
    )


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory of JSON Lines files."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_report(spark: SparkSession, path: str, report: Mapping[str, Any]) -> None:
    """Write summary metrics to a single JSON file and log them."""
    write_text(spark, path, json.dumps(report, indent=2, default=str) + "\n")
    log.info("Wrote %s: %s", path, json.dumps(report, default=str))


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a report written by :func:`write_report`."""
    text = read_text(spark, path)
    if text is None:
        raise FileNotFoundError(f"No report at {path}")
    return json.loads(text)


def log_preview(rows: DataFrame, num_rows: int, order_by: Sequence[str] = ()) -> None:
    """Log the first ``num_rows`` rows if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        preview_rows = (rows.orderBy(*order_by) if order_by else rows).take(num_rows)
        lines = [
            "\t".join(map(str, values)) for values in (rows.columns, *preview_rows)
        ]
        log.info("First rows:\n%s", "\n".join(lines))


def _write_partitions(
    rows: DataFrame, path: str, column: str, overwrite_mode: str
) -> None:
    """Write partitioned Parquet, using concurrent writers to avoid a per-task sort by partition.

    The concurrent-writer config stays set on the session, because reverting it would break a write
    that another thread has already planned without a sort.
    """
    if rows.sparkSession.conf.get(MAX_OPEN_FILES_CONF, None) is None:
        rows.sparkSession.conf.set(MAX_OPEN_FILES_CONF, str(MAX_OPEN_FILES))
    writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
    writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.parquet(path, mode="overwrite", partitionBy=column)
