"""Joins that handle data skew on store, product or category keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from demandcast.layouts import SERIES_KEY
from demandcast.sources.storage import checkpoint

BROADCAST_BYTES_CONF = "spark.demandcast.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row overhead of Spark's broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 48

# A skewed key is split into salt buckets this many times smaller than an average partition.
PARTS_PER_TASK = 4

# Target number of input rows per task for tables whose rows fan out.
TASK_ROWS_CONF = "spark.demandcast.taskRows"
TASK_ROWS = 500_000

# A single column or a composite key.
JoinKey = str | Sequence[str]


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table's measured size fits the session's broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(BROADCAST_BYTES))
    )
    column_bytes = [
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    ]
    (total_bytes,) = df.agg(F.sum(sum(column_bytes) + ROW_OVERHEAD_BYTES)).first()
    return (total_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it fits; otherwise rely on AQE to split skewed keys."""
    return broadcast(df) if fits_broadcast(df) else df


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with one row per ``key``, and whether it is small enough to broadcast."""

    table: DataFrame
    key: JoinKey
    small: bool

    @classmethod
    def measure(cls, table: DataFrame, key: JoinKey) -> "Lookup":
        """Checkpoint the table and compare its size with the session's broadcast threshold."""
        return cls.of_stored(checkpoint(table), key)

    @classmethod
    def of_stored(cls, table: DataFrame, key: JoinKey) -> "Lookup":
        """Measure a table that is already cheap to re-read, without checkpointing it."""
        return cls(table, key, fits_broadcast(table))

    def attach_to(
        self, df: DataFrame, how: str = "left", spread: Sequence[str] = SERIES_KEY
    ) -> DataFrame:
        """Join the lookup table to ``df`` on its key.

        A large lookup uses a shuffle join that salts only the skewed keys: those with more rows
        than an average partition. There are fewer such keys than partitions, and only their lookup
        rows are replicated. The salt is a deterministic hash of the ``spread`` columns, so a
        retried task sends each row to the same partition.
        """
        keys = [self.key] if isinstance(self.key, str) else list(self.key)
        if self.small:
            return df.join(broadcast(self.table), keys, how)
        skewed_keys = broadcast(_find_skewed_keys(df, *keys))
        n_salts = coalesce("salts", lit(1))
        salted = df.join(skewed_keys, keys, "left").withColumn(
            "salt", pmod(xxhash64(*spread), n_salts)
        )
        replicated = self.table.join(skewed_keys, keys, "left").withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        joined = salted.drop("salts").join(
            replicated.hint("merge"), [*keys, "salt"], how
        )
        return joined.drop("salt", "salts")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Join a lookup table with one row per ``key``; see :class:`Lookup`."""
    return Lookup.measure(lookup_df, key).attach_to(df, how, spread)


def assortment_grid(
    stores: DataFrame,
    products: DataFrame,
    on: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return every store-product pair with matching ``on`` columns, for outputs that must be dense.

    This is a cross join, so its size is the product of its inputs. It is block-partitioned by
    hashes of both ids, so no task holds all stores or all products and the output is balanced.
    ``cells`` holds extra columns for a subset of the pairs. They are joined to the store side
    before the cross join, so the grid itself is never shuffled.
    """
    n_partitions = get_shuffle_partitions(stores)
    n_blocks = 2 * math.ceil(math.sqrt(n_partitions))
    join_keys = [*on, "store_block", "product_block"]
    store_blocks = stores.select(
        "*",
        _hash_block_id(["store_id"], n_blocks).alias("store_block"),
        _explode_block_ids(n_blocks).alias("product_block"),
    )
    product_blocks = products.select(
        "*",
        _explode_block_ids(n_blocks).alias("store_block"),
        _hash_block_id(["product_id"], n_blocks).alias("product_block"),
    )
    if cells is not None:
        map_entry = struct("product_id", struct(*cells.drop(*SERIES_KEY).columns))
        product_block_id = _hash_block_id(["product_id"], n_blocks).alias(
            "product_block"
        )
        grouped_cells = cells.groupBy("store_id", product_block_id)
        cell_maps = grouped_cells.agg(
            map_from_entries(collect_list(map_entry)).alias("cells")
        )
        store_blocks = store_blocks.join(
            cell_maps, ["store_id", "product_block"], "left"
        )
    grid = (
        store_blocks.repartition(n_partitions, *join_keys)
        .join(
            product_blocks.repartition(n_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .drop("store_block", "product_block")
    )
    if cells is None:
        return grid
    enriched_grid = grid.withColumn("cells", try_element_at("cells", "product_id"))
    return enriched_grid.select("*", "cells.*").drop("cells")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, to preserve parallelism for small inputs that fan out."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, raised to cap a materialized table's rows per task."""
    rows_per_task = int(df.sparkSession.conf.get(TASK_ROWS_CONF, str(TASK_ROWS)))
    return max(get_shuffle_partitions(df), math.ceil(df.count() / rows_per_task))


def _find_skewed_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys larger than an average partition, with the number of ``salts`` for each."""
    counts = checkpoint(df.groupBy(*keys).count())
    (total_rows,) = counts.agg(F.sum("count")).first()
    skew_ratio = col("count") * get_shuffle_partitions(df) / (total_rows or 1)
    return counts.filter(skew_ratio > 1).select(
        *keys, ceil(skew_ratio * PARTS_PER_TASK).alias("salts")
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size of a value in a Spark row, in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        n_bytes = octet_length(value)
    elif isinstance(dtype, StructType):
        n_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        zero = lit(0).cast("long")
        n_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, dtype.elementType),
        )
    elif isinstance(dtype, AtomicType):
        n_bytes = lit(0)
    else:
        n_bytes = octet_length(to_json(struct(value)))
    return 8 + coalesce(n_bytes.cast("long"), lit(0))


def _hash_block_id(columns: Sequence[str], n_blocks: int) -> Column:
    return pmod(xxhash64(*columns), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
