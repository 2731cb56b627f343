"""Clean raw transaction, store and product data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, min_by, struct

from demandcast import layouts
from demandcast.functions.dates import is_in_period
from demandcast.functions.numbers import fallback
from demandcast.functions.parsing import (
    clean_id,
    date_pushdown_filter,
    parse_day,
    parse_quantity,
    split_series_id,
)
from demandcast.layouts import SERIES_KEY, TRANSACTION_COLUMNS
from demandcast.operators.columns import (
    ColumnCandidates,
    evaluate_once,
    find_column,
    resolve_columns,
)
from demandcast.weeks import ALL_TIME, Period

TRANSACTION_FIELDS = (*SERIES_KEY, "day", "qty")

# Maps each field to the flag set on a rejected row when that field is missing or unparseable.
REJECTION_FLAGS = {
    "store_id": "bad_store",
    "product_id": "bad_product",
    "day": "bad_date",
    "qty": "bad_quantity",
}


def clean_transactions(
    raw_df: DataFrame,
    period: Period = ALL_TIME,
    keep: Sequence[str] = (),
    columns: ColumnCandidates = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Return the transactions in a period that have a valid store, product, day and quantity.

    Zero and negative quantities and duplicate rows are retained. ``keep`` lists extra columns to
    pass through, and ``columns`` maps the four fields to their candidate source column names.
    """
    df = raw_df.select(*resolve_columns(raw_df, columns), *keep).dropna(
        subset=SERIES_KEY
    )
    if period != ALL_TIME:
        df = df.filter(
            date_pushdown_filter(col("day"), period, df.schema["day"].dataType)
        )
    return (
        df.select(*SERIES_KEY, _parse_day_and_quantity(df), *keep)
        .filter(is_in_period(col("day"), period) & col("qty").isNotNull())
        .withColumns({key: clean_id(col(key)) for key in SERIES_KEY})
    )


def rejected_transactions(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the raw rows dropped by :func:`clean_transactions`, flagging each invalid field."""
    fields = resolve_columns(raw_df, TRANSACTION_COLUMNS)
    raw_cols = [
        *(find_column(raw_df, names) for names in TRANSACTION_COLUMNS.values()),
        *keep,
    ]
    df = raw_df.select(*fields, *raw_cols)
    flags = [col(field).isNull().alias(flag) for field, flag in REJECTION_FLAGS.items()]
    return (
        df.select(*SERIES_KEY, _parse_day_and_quantity(df), *raw_cols)
        .select(*raw_cols, *flags)
        .filter(greatest(*REJECTION_FLAGS.values()))
    )


def _parse_day_and_quantity(df: DataFrame) -> Column:
    return evaluate_once(
        parse_day(col("day"), df.schema["day"].dataType).alias("day"),
        parse_quantity(col("qty"), df.schema["qty"].dataType).alias("qty"),
    )


def clean_observations(raw_df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Parse long-format ``ds, id, y`` rows into ``id, day, qty``.

    Rows without a date or id are dropped. Unlike in transactions, an invalid quantity becomes 0.
    """
    df = raw_df.select(
        *resolve_columns(raw_df, {"id": ["id"], "day": ["ds"], "qty": ["y"]})
    )
    observations = df.select(
        col("id").cast("string"),
        parse_day(col("day"), df.schema["day"].dataType).alias("day"),
        fallback(parse_quantity(col("qty"), df.schema["qty"].dataType)).alias("qty"),
    )
    return observations.filter(col("id").isNotNull() & is_in_period(col("day"), period))


def clean_long_series(raw_df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Convert long-format rows to transactions. Ids are split but not trimmed."""
    return clean_observations(raw_df, period).select(
        *split_series_id(col("id")), "day", "qty"
    )


def source_row_order(raw_df: DataFrame) -> Column:
    """Return the source-order sort key: ``row_no`` if present, else file path and row index."""
    if find_column(raw_df, ["row_no"]):
        return col("row_no")
    return struct("_metadata.file_path", "_metadata.row_index")


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Null is treated as a regular key value."""
    value_cols = [column for column in df.columns if column not in keys]
    deduped = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_by).alias("first")
    )
    return deduped.select(*keys, "first.*")


def normalize_store_records(raw_df: DataFrame) -> DataFrame:
    """Return every store record with a trimmed id and its source order as ``row_no``."""
    return _normalize_records(
        raw_df, "store_id", layouts.STORE_ID_COLUMNS, layouts.STORE_ATTRIBUTES
    )


def clean_stores(raw_df: DataFrame) -> DataFrame:
    """Deduplicate stores, keeping the attributes of each store's first record."""
    return dedupe_first(normalize_store_records(raw_df), ["store_id"], "row_no").drop(
        "row_no"
    )


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Deduplicate products, keeping the category of each product's first record."""
    records = _normalize_records(
        raw_df, "product_id", layouts.PRODUCT_ID_COLUMNS, layouts.PRODUCT_ATTRIBUTES
    )
    return dedupe_first(records, ["product_id"], "row_no").drop("row_no")


def _normalize_records(
    raw_df: DataFrame,
    key: str,
    key_candidates: Sequence[str],
    attributes: ColumnCandidates,
) -> DataFrame:
    df = raw_df.select(
        *resolve_columns(raw_df, {key: key_candidates}, attributes),
        source_row_order(raw_df).alias("row_no")
    )
    string_cols = [col(name).cast("string") for name in attributes]
    return df.select(clean_id(col(key)).alias(key), "row_no", *string_cols)
