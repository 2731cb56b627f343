"""Near-duplicate embedding detection using collision counting (:mod:`demandcast.llm.collisions`).

Identical vectors are deduplicated and counted before the search. Distinct vectors are assigned to
cells, and cells too large for one task are split into tiles. Each tile emits per-vector link counts
and only enough edges to preserve connectivity, so large clusters never materialize all their pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from demandcast.llm.arrays import find_runs
from demandcast.llm.collisions import CollisionSearch, normalize_rows
from demandcast.llm.components import connected_components, label_components
from demandcast.llm.tables import (
    build_salted_lookup,
    let,
    lookup,
    map_blocks,
    index_array,
    deduplicate_by_id,
)
from demandcast.operators.joins import broadcast_if_small
from demandcast.sources.storage import materialize

THRESHOLD = 0.98
RECALL = 0.999
TILE_ROWS = 1024


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    within: str | None = "label",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Vectors are compared in double precision, and only if they have the same dimension and the same
    value in the optional ``within`` column. Returns each row's ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id in its connected component) and ``kept`` (true for that id).
    Every link is verified, and a pair exactly at the threshold is found with probability
    ``recall``. Identical vectors are always linked.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or
    has a null ``within`` value. Rows with a null id are dropped, duplicate ids keep their maximum
    vector, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    search = CollisionSearch(threshold, recall, tile_rows)
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        (col(within) if within else lit(0)).alias("label"),
        col("embedding").alias("vector"),
    )
    vectors = deduplicate_by_id(vectors, "vec_id", "vector")
    vectors = materialize(
        vectors.withColumn("content", when(_is_valid_embedding(), _content_digest()))
    )
    distinct_vectors = materialize(
        vectors.filter(col("content").isNotNull())
        .groupBy("content", "label", "vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        .withColumn("space", struct("label", F.size("vector").alias("dimensions")))
    )
    tile_results = materialize(
        map_blocks(
            _assign_tiles(_assign_cells(distinct_vectors, search), tile_rows),
            partial(_search_tiles, search=search),
            "id long, n_links long, joins long",
        )
    )
    components = broadcast_if_small(
        connected_components(tile_results.select("id", "joins"))
    )
    link_counts = lookup(
        tile_results.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    )
    results = distinct_vectors.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    results = results.select(
        "content",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    link_lookup = build_salted_lookup(results.filter(col("n_links") > 0), "content")
    return link_lookup.attach_to(vectors, spread=["vec_id"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    all_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return col("label").isNotNull() & all_finite & exists("vector", lambda x: x != 0)


def _content_digest() -> Column:
    """Return a 128-bit hash of the label and vector."""
    hashes = [xxhash64(lit(seed), "label", "vector").alias(seed) for seed in ("a", "b")]
    return struct(*hashes)


def _normalize_vector(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: transform(values, lambda x: x / d))

    def l2_normalize(values: Column) -> Column:
        return divide(
            values, sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))
        )

    return let(
        divide(vector, greatest(array_max(vector), -array_min(vector))), l2_normalize
    )


def _assign_cells(vectors: DataFrame, search: CollisionSearch) -> DataFrame:
    """Emit one row per vector and assigned cell, with a ``group`` id per label and dimension."""
    dimension_stats = (
        vectors.select("space", "id", posexplode(_normalize_vector(col("vector"))))
        .groupBy("space", "pos")
        .agg(F.round(avg("col"), 6), count("*"), F.min("id"))
        .toDF("space", "pos", "mean", "n", "id")
    )
    group_stats = dimension_stats.groupBy("space").agg(
        F.min("id").alias("group"),
        F.max("n").alias("population"),
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"),
    )
    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"group long, id long, copies long, vector {vector_type}, cell long, lowest long"
    grouped = build_salted_lookup(group_stats, "space").attach_to(
        vectors, "inner", spread=["id"]
    )
    grouped = grouped.drop("space", "label", "content")
    return materialize(
        grouped.mapInArrow(partial(_assign_cells_in_batches, search=search), schema)
    )


def _assign_tiles(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell and replicate its vectors to one ``block`` per partition pair."""
    keyed = cells.withColumn("place", struct("group", "cell"))
    oversized_cells = keyed.groupBy("place").count().filter(col("count") > tile_rows)
    n_partitions = coalesce(ceil(col("count") / tile_rows), lit(1))
    with_counts = build_salted_lookup(oversized_cells, "place").attach_to(
        keyed, spread=["id"]
    )
    replicated = with_counts.select(
        *cells.columns,
        pmod(xxhash64("id"), n_partitions).alias("part"),
        explode(index_array(n_partitions)).alias("partner"),
    )
    tile_key = [least("part", "partner"), greatest("part", "partner")]
    return replicated.withColumn("block", xxhash64("group", "cell", *tile_key))


def _read_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["vector"].flatten().to_numpy().astype(np.float64)
    return normalize_rows(values.reshape(len(batch), -1))


def _assign_cells_in_batches(
    batches: Iterator[pa.RecordBatch], search: CollisionSearch
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("group")
        for offset, size in zip(*find_runs(batch["group"].to_numpy())):
            group = batch.slice(offset, size)
            centroid = group["centre"][0].values.to_numpy()
            group_size = group["population"][0].as_py()
            rows, cells, lowest = search.cells(
                _read_unit_vectors(group), centroid, group_size
            )
            for start in range(0, len(rows), search.cell_rows):
                chunk = slice(start, start + search.cell_rows)
                replicated = group.select(["group", "id", "copies", "vector"]).take(
                    rows[chunk]
                )
                replicated = replicated.append_column("cell", pa.array(cells[chunk]))
                yield replicated.append_column("lowest", pa.array(lowest[chunk]))


def _search_tiles(
    batch: pa.RecordBatch, search: CollisionSearch
) -> Iterator[pa.RecordBatch]:
    for offset, size in zip(*find_runs(batch["block"].to_numpy())):
        if size > 1:
            yield _search_tile(batch.slice(offset, size).sort_by("id"), search)


def _search_tile(tile: pa.RecordBatch, search: CollisionSearch) -> pa.RecordBatch:
    ids, copies, lowest, part, partner = (
        tile[name].to_numpy() for name in ("id", "copies", "lowest", "part", "partner")
    )
    vectors = _read_unit_vectors(tile)
    queries = np.flatnonzero(part <= partner)
    targets = np.flatnonzero(part >= partner)
    mask = search.candidates(vectors[queries], vectors[targets])
    if part[0] == partner[0]:
        mask = np.triu(mask, 1)

    rows, columns = mask.any(axis=1), mask.any(axis=0)
    queries = queries[rows]
    targets = targets[columns]
    mask = mask[np.ix_(rows, columns)]
    mask &= lowest[queries, None] | lowest[targets] == tile["cell"][0].as_py()
    rows, columns = np.nonzero(
        mask & (vectors[queries] @ vectors[targets].T >= search.threshold)
    )
    src, dst = queries[rows], targets[columns]

    n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    root_ids = ids[label_components(len(ids), src, dst)]
    result = pa.record_batch(
        {"id": ids, "n_links": n_links.astype(np.int64), "joins": root_ids}
    )
    return result.filter(n_links > 0)
