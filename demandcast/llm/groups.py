"""Size-bounded blocking for finding connected components within document groups.

Most groups fit in one block. Larger groups are hash-partitioned twice with independent seeds.
Similar documents share a block with many matches in both passes, so their component forms at linear
cost. Only documents outside the largest component are then compared with all partitions of the group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from demandcast.llm.tables import build_salted_lookup, index_array
from demandcast.operators.joins import broadcast_if_small
from demandcast.sources.storage import materialize


@dataclass(frozen=True, eq=False)
class Groups:
    """The ``members`` of non-singleton groups, with each group's partition count in ``parts``."""

    members: DataFrame
    any_split: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Groups":
        """Build groups from ``doc_id``, ``group`` and ``load`` (a row's fraction of a block)."""
        totals = df.groupBy("group").agg(
            count("*").alias("size"), F.sum("load").alias("load")
        )
        partition_counts = totals.filter(col("size") > 1).select(
            "group", ceil("load").alias("parts")
        )
        partition_lookup = build_salted_lookup(partition_counts, "group")
        any_split = not partition_lookup.table.filter(col("parts") > 1).isEmpty()
        return cls(
            partition_lookup.attach_to(df, "inner", spread=["doc_id"]), any_split
        )

    def unsettled(self, components: DataFrame) -> DataFrame:
        """Return the members of split groups that still have multiple components.

        The ``outside`` column flags members that are not in their group's largest component.
        """
        labelled = with_components(self.members.filter(col("parts") > 1), components)
        unresolved_groups = (
            labelled.groupBy("group", "component_id")
            .agg(F.sum("load").alias("load"))
            .groupBy("group")
            .agg(
                F.max(struct("load", "component_id"))["component_id"].alias("largest"),
                ceil(F.sum("load") - F.max("load")).alias("outside_parts"),
            )
            .filter(col("outside_parts") > 0)
        )
        is_outside = col("component_id") != col("largest")
        members = build_salted_lookup(unresolved_groups, "group").attach_to(
            labelled, "inner", spread=["doc_id"]
        )
        return materialize(members.withColumn("outside", is_outside))


def assign_initial_blocks() -> Column:
    """Return a generator column with one ``block`` per member, or two if its group is split."""
    split_blocks = [
        xxhash64("group", lit(seed), _hash_partition("parts", seed)) for seed in (0, 1)
    ]
    blocks = when(col("parts") > 1, array(*split_blocks)).otherwise(array("group"))
    return explode(blocks).alias("block")


def assign_cross_blocks() -> Column:
    """Assign unresolved members to one block per (group partition, ``outside`` partition) pair."""

    def hash_block(part: Column, outside_part: Column) -> Column:
        return xxhash64("group", part, outside_part)

    part_id = _hash_partition("parts", 0)
    outside_part_id = _hash_partition("outside_parts", 1)
    member_blocks = transform(
        index_array(col("outside_parts")), lambda n: hash_block(part_id, n)
    )
    outside_blocks = transform(
        index_array(col("parts")), lambda n: hash_block(n, outside_part_id)
    )
    blocks = when(col("outside"), array_union(member_blocks, outside_blocks)).otherwise(
        member_blocks
    )
    return explode(blocks).alias("block")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's ``component_id``, defaulting to ``doc_id`` if it has no links."""
    component_lookup = broadcast_if_small(components.withColumnRenamed("id", "doc_id"))
    labelled = df.join(component_lookup, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _hash_partition(n_partitions_col: str, seed: int) -> Column:
    return pmod(xxhash64("doc_id", "group", lit(seed)), col(n_partitions_col))
