"""Jobs that ingest raw data into clean tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import cleaning
from demandcast.plans import inputs
from demandcast.sources import readers
from demandcast.sources.readers import read_table, scan_by_signature, table_path
from demandcast.sources.sinks import (
    log_preview,
    write_by_month,
    write_parquet,
    write_report,
)
from demandcast.sources.storage import resolve_output_dir


def ingest_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the raw transactions dataset by its columns and write its valid rows."""
    source = scan_by_signature(spark, data_dir, readers.TRANSACTIONS)
    return _write_table(
        cleaning.clean_transactions(source.rows), out_dir, inputs.CLEAN_TRANSACTIONS
    )


def ingest_all_transaction_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and union all raw transaction datasets into one table, tagged by ``source``.

    Datasets may differ in column types and date column. Those with the same schema share a scan.
    """
    source_name = readers.data_set_name(spark, data_dir)
    cleaned_dfs = [
        cleaning.clean_transactions(
            raw_df.withColumn("source", source_name), keep=["source"]
        )
        for raw_df in readers.scan_all_by_signature(
            spark, data_dir, readers.TRANSACTIONS
        )
    ]
    transactions = reduce(DataFrame.unionByName, cleaned_dfs).select(
        "source", *cleaning.TRANSACTION_FIELDS
    )
    return _write_table(transactions, out_dir, inputs.CLEAN_TRANSACTIONS)


def ingest_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the raw stores dataset and write the first record for each store."""
    source = scan_by_signature(spark, data_dir, readers.STORES)
    return _write_table(
        cleaning.clean_stores(source.rows), out_dir, inputs.CLEAN_STORES
    )


def ingest_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the raw product catalogue and write each product with its first category."""
    source = scan_by_signature(spark, data_dir, readers.PRODUCTS)
    return _write_table(
        cleaning.clean_products(source.rows), out_dir, inputs.CLEAN_PRODUCTS
    )


def ingest_products_by_synonym(
    spark: SparkSession, data_dir: str, *, table: str = "raw_skus"
) -> DataFrame:
    """Clean a product table that uses alternative names for its ID and category columns."""
    return cleaning.clean_products(read_table(spark, data_dir, table))


def quarantine_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected raw rows with their rejection reasons, so they can be fixed upstream.

    Raises ``RuntimeError`` if the clean and rejected row counts do not sum to the input count.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    raw_df = read_table(spark, data_dir, "raw_transactions")
    rejected_df = cleaning.rejected_transactions(raw_df, keep=["loaded_at"])
    rejected_df = write_parquet(rejected_df, table_path(output_dir, "quarantine"))
    counts = {
        "n_raw": raw_df.count(),
        "n_clean": cleaning.clean_transactions(raw_df).count(),
        "n_rejected": rejected_df.count(),
    }
    write_report(spark, f"{output_dir}/quarantine_report.json", counts)
    if counts["n_clean"] + counts["n_rejected"] != counts["n_raw"]:
        raise RuntimeError(
            f"Clean and rejected lines do not add up to the input: {counts}"
        )
    return rejected_df


def clean_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the long-format table (date, composite ID, value) to the transaction schema."""
    return inputs.load_observations(spark, data_dir)


def _write_table(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark, out_dir)
    write_fn = write_by_month if "day" in df.columns else write_parquet
    saved_df = write_fn(df, table_path(output_dir, name))
    report = {"n_rows": saved_df.count(), "columns": saved_df.columns}
    write_report(spark, f"{output_dir}/{name}_report.json", report)
    log_preview(saved_df, 5)
    return saved_df
