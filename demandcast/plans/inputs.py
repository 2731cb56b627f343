"""Input table loaders and shared job defaults.

Tables are derived from raw data on the fly. If a directory holds an earlier job's materialised
output instead, that is read directly, so jobs can reuse one cleaning, rollup or labelling step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.functions.dates import is_in_period
from demandcast.operators import cleaning
from demandcast.operators.joins import join_lookup, estimate_partitions
from demandcast.operators.rollup import rollup_observations
from demandcast.operators.splits import label_holdout
from demandcast.sources.readers import read_date_range, read_table, table_path
from demandcast.sources.storage import checkpoint, exists
from demandcast.weeks import ALL_TIME, Period, calendar_year, weeks_to_period, weeks_in

# Default training year, forecast horizon in weeks, and number of series to fit a trend to.
YEAR = 2022
STEPS = 4
TOP_N = 200

CLEAN_TRANSACTIONS = "transactions"
CLEAN_STORES = "stores"
CLEAN_PRODUCTS = "products"
RAW_TRANSACTIONS = "raw_transactions"
DAILY = "daily"
LONG_SERIES = "long_series"
WEEKLY_PANEL = "weekly_panel"
LABELLED_PANEL = "labelled_panel"

TRANSACTION_TABLES = (RAW_TRANSACTIONS, CLEAN_TRANSACTIONS)
PANEL_TABLES = (LONG_SERIES, WEEKLY_PANEL, LABELLED_PANEL)


def find_first_table(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return the first of ``names`` that exists in ``data_dir``, or raise an error listing them."""
    for name in names:
        if exists(spark, table_path(data_dir, name)):
            return name
    raise FileNotFoundError(f"{data_dir} has none of the tables {', '.join(names)}")


def sale_lines(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load clean transactions for a period. Extra columns in ``keep`` require the raw table."""
    if (
        not keep
        and find_first_table(spark, data_dir, *TRANSACTION_TABLES) == CLEAN_TRANSACTIONS
    ):
        return read_date_range(spark, data_dir, CLEAN_TRANSACTIONS, period).select(
            *cleaning.TRANSACTION_FIELDS
        )
    return cleaning.clean_transactions(
        read_table(spark, data_dir, RAW_TRANSACTIONS), period, keep
    )


def load_daily_sales(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Load transactions or their saved daily aggregates, for jobs that only sum quantities."""
    if (
        find_first_table(spark, data_dir, RAW_TRANSACTIONS, DAILY, CLEAN_TRANSACTIONS)
        == DAILY
    ):
        return read_date_range(spark, data_dir, DAILY, period).select(
            *cleaning.TRANSACTION_FIELDS
        )
    return sale_lines(spark, data_dir, period)


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store dimension table, with one row per store."""
    if _has_only_clean_table(spark, data_dir, CLEAN_STORES):
        return read_table(spark, data_dir, CLEAN_STORES)
    return cleaning.clean_stores(read_table(spark, data_dir, "raw_stores"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension table, with one row per product."""
    if _has_only_clean_table(spark, data_dir, CLEAN_PRODUCTS):
        return read_table(spark, data_dir, CLEAN_PRODUCTS)
    return cleaning.clean_products(read_table(spark, data_dir, "raw_products"))


def join_categories(df: DataFrame, data_dir: str) -> DataFrame:
    """Add ``store_category`` and ``category`` from the dimension tables; null for unmatched IDs."""
    spark = df.sparkSession
    df = join_lookup(
        df, stores(spark, data_dir).select("store_id", "store_category"), "store_id"
    )
    return join_lookup(df, products(spark, data_dir), "product_id")


def load_observations(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Load long-format observations for a period, converted to the transaction schema."""
    return cleaning.clean_long_series(read_table(spark, data_dir, LONG_SERIES), period)


def load_weekly_sums(
    spark: SparkSession, data_dir: str, period: Period, first_day: str = "MON"
) -> DataFrame:
    """Load long-format observations for a period, summed by series and week."""
    observations = cleaning.clean_observations(
        read_table(spark, data_dir, LONG_SERIES), period
    )
    return rollup_observations(observations, first_day).drop("n_lines")


def load_panel(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Load the weekly panel for a calendar year. The first and last weeks are partial."""
    table = find_first_table(spark, data_dir, *PANEL_TABLES)
    if table == LONG_SERIES:
        return load_weekly_sums(spark, data_dir, calendar_year(year))
    return _read_stored_panel(spark, data_dir, table, year).drop("split")


def estimate_panel_partitions(spark: SparkSession, data_dir: str) -> int:
    """Estimate the partition count for fan-out operations on the panel from its source size."""
    return estimate_partitions(
        read_table(spark, data_dir, find_first_table(spark, data_dir, *PANEL_TABLES))
    )


def labelled_panel(
    spark: SparkSession, data_dir: str, year: int, anew: bool = False
) -> DataFrame:
    """Load a calendar year's panel with its holdout ``split``; ``anew`` ignores saved labels.

    Labelling reads the panel twice, so it is checkpointed to scan the long-format table only once.
    """
    candidates = (
        [LONG_SERIES, WEEKLY_PANEL]
        if anew
        else [LONG_SERIES, LABELLED_PANEL, WEEKLY_PANEL]
    )
    table = find_first_table(spark, data_dir, *candidates)
    if table == LABELLED_PANEL:
        return _read_stored_panel(spark, data_dir, table, year)
    panel = load_panel(spark, data_dir, year)
    return label_holdout(checkpoint(panel) if table == LONG_SERIES else panel, year)


def _read_stored_panel(
    spark: SparkSession, data_dir: str, table: str, year: int
) -> DataFrame:
    """Read a saved panel and validate its year. Parquet statistics let the check skip the scan."""
    panel = read_table(spark, data_dir, table)
    if not panel.filter(
        ~is_in_period(col("week"), weeks_to_period(weeks_in(calendar_year(year))))
    ).isEmpty():
        raise ValueError(f"{table_path(data_dir, table)} is not the panel of {year}")
    return panel


def _has_only_clean_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return find_first_table(spark, data_dir, f"raw_{name}", name) == name
