"""Readers that locate Parquet data sets by name or by schema signature."""

import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    left,
    length,
    lit,
    replace,
    split,
    url_decode,
)

from demandcast import layouts
from demandcast.functions.dates import is_in_period
from demandcast.sources.storage import is_file, list_names, qualify_path
from demandcast.sources.stored_table import StoredTable
from demandcast.sources.task_files import layout_of
from demandcast.weeks import Period

SUFFIX = ".parquet"

# Partition column for tables at daily grain.
MONTH = "month"

# Inferring a schema runs a single-task Spark job, so several are read concurrently.
SCHEMA_READERS = 8


@dataclass(frozen=True)
class SchemaSignature:
    """The lowercase column names that identify one type of data set."""

    role: str
    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()

    def matches(self, columns: Iterable[str]) -> bool:
        """Return whether the columns match this signature, ignoring case."""
        column_names = {column.lower() for column in columns}
        return (
            column_names.issuperset(self.all_of)
            and not (self.any_of and column_names.isdisjoint(self.any_of))
            and column_names.isdisjoint(self.none_of)
        )


_TRANSACTION_COLUMNS = layouts.TRANSACTION_COLUMNS

TRANSACTIONS = SchemaSignature(
    "transactions",
    all_of=_TRANSACTION_COLUMNS["store_id"]
    + _TRANSACTION_COLUMNS["product_id"]
    + _TRANSACTION_COLUMNS["qty"],
    any_of=_TRANSACTION_COLUMNS["day"],
)
STORES = SchemaSignature(
    "stores",
    all_of=layouts.STORE_ID_COLUMNS,
    none_of=tuple(chain(*_TRANSACTION_COLUMNS.values())),
)
PRODUCTS = SchemaSignature(
    "products", any_of=layouts.PRODUCT_ID_COLUMNS, none_of=layouts.SALES_MARKER_COLUMNS
)


class DataSet(NamedTuple):
    """A Parquet file, or a directory of Parquet files, named ``<name>.parquet``."""

    name: str
    rows: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` under ``folder``."""
    return f"{folder}/{name}{SUFFIX}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name``, which may be plain Parquet or a merge-maintained ``StoredTable``."""
    path = table_path(folder, name)
    stored_table = StoredTable.find(spark, path)
    return stored_table.read() if stored_table else spark.read.parquet(path)


def read_date_range(
    spark: SparkSession, folder: str, name: str, period: Period
) -> DataFrame:
    """Read the rows whose ``day`` is within ``period``, pruning month partitions if present."""
    df = read_table(spark, folder, name).filter(is_in_period(col("day"), period))
    if MONTH not in df.columns:
        return df
    month_range = Period(period.first and period.first.replace(day=1), period.last)
    return df.filter(is_in_period(col(MONTH).cast("date"), month_range)).drop(MONTH)


def read_paths(
    spark: SparkSession, paths: Sequence[str], base: str | None = None
) -> DataFrame:
    """Read the given Parquet paths with glob characters escaped. ``base`` is their table's root."""
    reader = spark.read
    if base and not is_file(spark, base):
        reader = reader.option("basePath", base)
    return reader.parquet(
        *(re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) for path in paths)
    )


def scan_by_signature(
    spark: SparkSession, folder: str, signature: SchemaSignature
) -> DataSet:
    """Return the first data set in ``folder``, in name order, that matches ``signature``.

    Raises ``FileNotFoundError`` if the directory contains no Parquet data, and ``LookupError``,
    listing the schemas found, if none matches.
    """
    singleton_groups = [[name] for name in _list_data_set_names(spark, folder)]
    return next(_iter_matching_data_sets(spark, folder, singleton_groups, signature))


def scan_all_by_signature(
    spark: SparkSession, folder: str, signature: SchemaSignature
) -> list[DataFrame]:
    """Read all data sets in ``folder`` that match ``signature``, as one scan per distinct layout.

    Parquet footers are read in parallel in a single Spark job. Raises the same errors as
    :func:`scan_by_signature`.
    """
    names = _list_data_set_names(spark, folder)
    qualified_dir = qualify_path(spark, folder)
    paths = pa.table(
        {"name": names, "path": [table_path(qualified_dir, name) for name in names]}
    )

    @arrow_udf("string")
    def read_layouts(paths: pa.Array) -> pa.Array:
        return pa.array(map(layout_of, paths.to_pylist()), pa.string())

    num_partitions = min(
        len(names) // SCHEMA_READERS + 1, spark.sparkContext.defaultParallelism
    )
    paths_df = spark.createDataFrame(paths).repartition(num_partitions)
    names_by_layout = {}
    for name, layout in sorted(paths_df.select("name", read_layouts("path")).collect()):
        names_by_layout.setdefault(layout or name, []).append(name)
    return [
        df
        for _, df in _iter_matching_data_sets(
            spark, folder, list(names_by_layout.values()), signature
        )
    ]


def data_set_name(spark: SparkSession, folder: str) -> Column:
    """Return a column with the source data set name of each row scanned from ``folder``."""
    depth = len(re.split("/+", qualify_path(spark, folder).rstrip("/")))
    encoded_name = split("_metadata.file_path", "/+")[depth]
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return left(decoded_name, length(decoded_name) - len(SUFFIX))


def _list_data_set_names(spark: SparkSession, folder: str) -> list[str]:
    names = [
        entry.removesuffix(SUFFIX)
        for entry in list_names(spark, folder)
        if entry.endswith(SUFFIX) and not entry.startswith(("_", "."))
    ]
    if not names:
        raise FileNotFoundError(f"No Parquet data set in {folder}")
    return names


def _iter_matching_data_sets(
    spark: SparkSession,
    folder: str,
    groups: Sequence[Sequence[str]],
    signature: SchemaSignature,
) -> Iterator[DataSet]:
    """Yield each group that matches ``signature`` as one data set named after its first member."""

    @inheritable_thread_target(spark)
    def read_group(names: Sequence[str]) -> DataSet:
        return DataSet(
            names[0], read_paths(spark, [table_path(folder, name) for name in names])
        )

    unmatched_schemas = []
    for start in range(0, len(groups), SCHEMA_READERS):
        with ThreadPoolExecutor(SCHEMA_READERS) as pool:
            data_sets = list(
                pool.map(read_group, groups[start : start + SCHEMA_READERS])
            )
        for data_set in data_sets:
            if signature.matches(data_set.rows.columns):
                yield data_set
            else:
                unmatched_schemas.append(
                    f"\n  {data_set.name}: {', '.join(data_set.rows.columns)}"
                )
    if len(unmatched_schemas) == len(groups):
        details = "".join(unmatched_schemas)
        raise LookupError(
            f"No {signature.role} data set in {folder}. Schemas seen:{details}"
        )
