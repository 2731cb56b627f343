"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from demandcast.llm.arrays import rebatch_by_key
from demandcast.operators.joins import (
    JoinKey,
    Lookup,
    broadcast_if_small,
    get_shuffle_partitions,
)
from demandcast.sources.storage import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size for text data, unless a limit is already configured.

    The JVM and each Python worker buffer several batches outside Spark's heap.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return df


def lookup(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join, and broadcast it if its measured size allows."""
    return broadcast_if_small(materialize(rows))


def build_salted_lookup(rows: DataFrame, key: JoinKey) -> Lookup:
    """Like :func:`lookup`, but salt the join key to handle skew."""
    return Lookup.of_stored(materialize(rows), key)


def deduplicate_by_id(rows: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    valid_df = rows.filter(col(id_col).isNotNull())
    duplicate_ids = materialize(
        valid_df.groupBy(id_col).count().filter(col("count") > 1).select(id_col)
    )
    if duplicate_ids.isEmpty():
        return valid_df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    sort_key = struct(content_col, to_json(struct("*")))
    deduped_df = (
        valid_df.join(duplicate_ids, id_col, "left_semi")
        .select(id_col, struct("*").alias("row"), sort_key.alias("rank"))
        .groupBy(id_col)
        .agg(max_by("row", "rank").alias("row"))
    )
    return deduped_df.select("row.*").unionByName(
        valid_df.join(duplicate_ids, id_col, "left_anti")
    )


def remove_dropped_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Remove the documents whose ``kept`` flag in ``decisions`` is false."""
    dropped_ids = lookup(decisions.filter(~col("kept")).select("doc_id"))
    return docs.join(dropped_ids, docs["doc_id"] == dropped_ids["doc_id"], "left_anti")


def stratified_sample(
    rows: DataFrame, key: str, size: int, by: str | None = None
) -> DataFrame:
    """Sample at most ``size`` rows for model fitting, with an equal quota per value of ``by``.

    Rows are selected by a hash of ``key``, so the sample is deterministic.
    """
    stratified_df = rows.withColumn("stratum", col(by) if by else lit(""))
    strata = materialize(
        stratified_df.groupBy("stratum").agg(F.count("*").alias("population"))
    )
    n_strata = strata.count()
    if n_strata > size:
        raise ValueError(
            f"A sample of {size} rows cannot cover {n_strata} values of {by}"
        )
    quota = size // max(n_strata, 1)
    hash_fraction = pmod(xxhash64(key, lit("sample")), lit(2**53)) / 2**53
    return (
        stratified_df.join(broadcast(strata), "stratum")
        .filter(hash_fraction * col("population") < 2 * quota + 20)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("stratum").orderBy(hash_fraction)),
        )
        .filter(col("place") <= quota)
        .select(*rows.columns)
    )


def map_blocks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to Arrow batches that contain complete ``block`` groups.

    Unlike a grouped map, this passes many small blocks per call. The caller must bound block size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            yield from work(batch)

    partitioned_df = rows.repartition(
        get_shuffle_partitions(rows), "block"
    ).sortWithinPartitions("block")
    return limit_arrow_batch_size(partitioned_df).mapInArrow(process_partition, schema)


def index_array(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``. ``count`` must be at least 1."""
    return sequence(lit(0), count - 1)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: func(bound))[0]
