"""Exact ranks, running totals, sliding means and percentiles for groups too large for one task.

A window function sorts each group in a single task. These operators instead range-partition rows
into slices of roughly equal size, regardless of group. Each slice is processed independently, and
only summaries of groups that cross a slice boundary are exchanged. A slice has at most two such
groups, so the broadcast size is bounded by the number of partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
)

from demandcast.operators.joins import get_shuffle_partitions
from demandcast.sources.storage import checkpoint

SortOrder = Sequence[Column | str]


def running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, **measures: Column
) -> DataFrame:
    """Add each measure's cumulative sum as ``<name>`` and its group total as ``<name>_total``.

    ``order`` must be unique within each group; the measure ``lit(1)`` then gives the row's rank.
    """
    sliced = _assign_range_slices(df, by, order).withColumns(measures)
    group_window = Window.partitionBy("group")
    preceding_slices = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy("group", "slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "group",
            "slice",
            count("*").over(group_window).alias("slices"),
            *(
                F.sum(name).over(preceding_slices).alias(f"{name}_before")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
        .filter(col("slices") > 1)
    )

    running_window = _slice_window(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _slice_window(order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name in measures:
        offset = coalesce(f"{name}_before", lit(0))
        totals.append((offset + F.sum(name).over(running_window)).alias(name))
        totals.append(
            coalesce(f"{name}_total", F.sum(name).over(full_window)).alias(
                f"{name}_total"
            )
        )
    joined = _repartition_by_slice(sliced).join(
        broadcast(slice_offsets), ["group", "slice"], "left"
    )
    return joined.select(*df.columns, *totals)


def sliding_mean(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Replace ``value_col`` with its trailing mean over up to ``window_size`` rows of the group.

    ``order`` must be unique within each group. When a group spans slices, its last rows in each
    slice are copied to the following slices as overlap, so that their first windows are complete.
    """
    sliced = _assign_range_slices(df, by, order)
    following_slices = (
        Window.partitionBy("group").orderBy("slice").rowsBetween(1, window_size)
    )
    boundaries = (
        sliced.select("group", "slice")
        .distinct()
        .withColumn("borrowers", collect_list("slice").over(following_slices))
        .filter(size("borrowers") > 0)
    )
    overlap_rows = (
        sliced.join(broadcast(boundaries), ["group", "slice"])
        .withColumn("from_end", row_number().over(_slice_window([*map(desc, order)])))
        .filter(col("from_end") < window_size)
        .withColumn("slice", explode("borrowers"))
        .drop("borrowers")
    )
    return (
        _repartition_by_slice(
            sliced.unionByName(overlap_rows, allowMissingColumns=True)
        )
        .withColumn(
            value_col,
            avg(value_col).over(_slice_window(order).rowsBetween(1 - window_size, 0)),
        )
        .filter(col("from_end").isNull())
        .select(*df.columns)
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``n_values`` and one linearly interpolated value per named quantile.

    Nulls are ignored. Spark's ``percentile`` keeps all distinct values of a group in one buffer;
    this instead counts each value and locates the target positions with :func:`running_totals`.
    """
    value_counts = df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    cumulative_counts = running_totals(
        value_counts, by, [value_col], position=col("count")
    )
    n_values = F.max("position_total")

    def get_value_at(index: Column) -> Column:
        contains_index = (index >= col("position") - col("count")) & (
            index < col("position")
        )
        return F.max(when(contains_index, col(value_col)))

    def interpolate_quantile(quantile: float) -> Column:
        index = (col("position_total") - 1) * quantile
        lower = get_value_at(floor(index))
        upper = get_value_at(ceil(index))
        return lower + (upper - lower) * ((n_values - 1) * quantile % 1)

    return cumulative_counts.groupBy(*by).agg(
        n_values.alias("n_values"),
        *(
            interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def _assign_range_slices(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into slices, checkpointing to keep the sampled boundaries stable."""
    group_key = struct(*by) if by else lit(0)
    partitioned = df.repartitionByRange(*by, *order)
    return checkpoint(
        partitioned.withColumns({"group": group_key, "slice": spark_partition_id()})
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Partition directly by slice id, since hashing so few ids would distribute them unevenly."""
    return sliced.repartitionById(get_shuffle_partitions(sliced), "slice")


def _slice_window(order: SortOrder) -> WindowSpec:
    return Window.partitionBy("slice", "group").orderBy(*order)
