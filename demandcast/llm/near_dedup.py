"""Detect near-duplicate documents with a chosen-path join on MinHash signatures of word shingles.

Spark groups documents by their first-level tree nodes and further splits any node that is too
large for one task. Tasks search the rest of each subtree using sketches with one byte per MinHash
value. They emit the connected components of the candidate pairs, because a group of near
duplicates has too many pairs to emit individually. Only clustered documents are read again, and
their full shingle sets are compared within each cluster.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit

from demandcast.llm.arrays import find_runs, split_batches
from demandcast.llm.chosen_path import NUM_PERMUTATIONS, Forest, compute_minhash
from demandcast.llm.components import connected_components
from demandcast.llm.groups import (
    Groups,
    assign_cross_blocks,
    assign_initial_blocks,
    with_components,
)
from demandcast.llm.shingles import shingle_set, cluster_similar_sets
from demandcast.llm.tables import (
    limit_arrow_batch_size,
    lookup,
    map_blocks,
    deduplicate_by_id,
)
from demandcast.sources.storage import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
LEAF_SIZE = 16
BLOCK_ROWS = 4096

# When sizing verification blocks, a document counts as one extra row per this many shingles.
SHINGLES_PER_ROW = 256

_EDGE_SCHEMA = "doc_id long, other_id long"

# A deterministic sort order ensures that a retried task emits the same edges as the lost attempt.
_BLOCK_ORDER = [("block", "ascending"), ("doc_id", "ascending")]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (true for that id). Every edge is verified on the full
    shingle sets, and a pair exactly at the threshold is found with probability at least ``recall``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts are never truncated.
    A text shorter than one shingle forms a single shingle, and null or blank text matches nothing.
    Rows with a null id are dropped, duplicate ids are deduplicated by keeping the greatest text,
    and other columns are ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text").select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    forest = Forest.plan(texts.count(), threshold, recall, leaf_size)
    signatures = materialize(
        limit_arrow_batch_size(texts).mapInArrow(
            partial(_compute_signatures, forest=forest, width=shingle_words),
            "doc_id long, n_shingles long, sketch binary, nodes array<long>",
        )
    )
    sizes = signatures.select("doc_id", "n_shingles")
    load = (1 + col("n_shingles") / SHINGLES_PER_ROW) / block_rows
    candidates = _find_candidate_clusters(signatures, forest, block_rows).toDF(
        "doc_id", "group"
    )
    clusters = Groups.of(
        materialize(candidates.join(sizes, "doc_id").withColumn("load", load))
    )
    verify_batch = partial(_verify_candidates, width=shingle_words, threshold=threshold)

    def verify_blocks(members: DataFrame, blocks: Column) -> DataFrame:
        blocked_texts = texts.join(lookup(members), "doc_id").select(
            blocks, "doc_id", "text"
        )
        return map_blocks(blocked_texts, verify_batch, _EDGE_SCHEMA)

    components = connected_components(
        verify_blocks(clusters.members, assign_initial_blocks())
    )
    if clusters.any_split:
        cross_block_edges = verify_blocks(
            clusters.unsettled(components), assign_cross_blocks()
        )
        components = connected_components(components.union(cross_block_edges))
    labelled = with_components(sizes, components)
    return labelled.withColumn("kept", col("doc_id") == col("component_id"))


def _find_candidate_clusters(
    signatures: DataFrame, forest: Forest, block_rows: int
) -> DataFrame:
    """Return the connected components of the candidate pairs generated by the forest."""
    edge_dfs = []

    def search_blocks(members: DataFrame, blocks: Column, level: int) -> None:
        sketches = members.join(signatures.select("doc_id", "sketch"), "doc_id")
        search_batch = partial(_search_subtrees, forest=forest, level=level)
        edge_dfs.append(
            map_blocks(
                sketches.select(blocks, "doc_id", "sketch"), search_batch, _EDGE_SCHEMA
            )
        )

    def merge_components() -> DataFrame:
        edge_dfs[:] = [connected_components(reduce(DataFrame.union, edge_dfs))]
        return edge_dfs[0]

    non_empty_docs = signatures.filter(col("n_shingles") > 0)
    node_assignments = non_empty_docs.select("doc_id", explode("nodes").alias("group"))
    for level in count(1):
        nodes = Groups.of(node_assignments.withColumn("load", lit(1 / block_rows)))
        search_blocks(nodes.members, assign_initial_blocks(), level)
        if not nodes.any_split:
            break
        unresolved = nodes.unsettled(merge_components())
        should_branch = (col("outside_parts") > 1) & lit(level < forest.depth)
        search_blocks(unresolved.filter(~should_branch), assign_cross_blocks(), level)
        if unresolved.filter(should_branch).isEmpty():
            break
        sketches = unresolved.filter(should_branch).join(
            signatures.select("doc_id", "sketch"), "doc_id"
        )
        branch_batches = partial(_branch_nodes, forest=forest)
        node_assignments = materialize(
            sketches.mapInArrow(branch_batches, "doc_id long, group long")
        )
    return merge_components()


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: Forest, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingle_counts = np.zeros(len(batch), np.int64)
        minhashes = np.zeros((len(batch), NUM_PERMUTATIONS), np.uint64)
        for row, text in enumerate(batch["text"].to_pylist()):
            if len(shingles := shingle_set(text, width)):
                shingle_counts[row], minhashes[row] = len(shingles), compute_minhash(
                    shingles
                )
        sketches = (minhashes >> np.uint64(56)).astype(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_counts,
                "sketch": [sketch.tobytes() for sketch in sketches],
                "nodes": list(forest.first_level(minhashes).astype(np.int64)),
            }
        )


def _read_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(
        -1, NUM_PERMUTATIONS
    )


def _search_subtrees(
    batch: pa.RecordBatch, forest: Forest, level: int
) -> Iterator[pa.RecordBatch]:
    """Search a separate subtree for each block, using the block key as the node key."""
    batch = batch.sort_by(_BLOCK_ORDER)
    nodes = batch["block"].to_numpy().astype(np.uint64)
    yield _build_edges(
        batch,
        forest.connect(nodes, np.arange(len(batch)), _read_sketches(batch), level),
    )


def _branch_nodes(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["group"].to_numpy().astype(np.uint64)
        children, row_indices = forest.branch(
            nodes, np.arange(len(batch)), _read_sketches(batch)
        )
        doc_ids = batch["doc_id"].take(row_indices)
        yield pa.record_batch({"doc_id": doc_ids, "group": children.view(np.int64)})


def _verify_candidates(
    batch: pa.RecordBatch, width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    batch, roots = batch.sort_by(_BLOCK_ORDER), []
    for start, size in zip(*find_runs(batch["block"].to_numpy())):
        cached_shingle_set = cache(partial(shingle_set, width=width))
        shingle_sets = list(
            map(cached_shingle_set, batch["text"].slice(start, size).to_pylist())
        )
        roots.append(start + cluster_similar_sets(shingle_sets, threshold))
    yield _build_edges(batch, np.concatenate(roots))


def _build_edges(batch: pa.RecordBatch, roots: np.ndarray) -> pa.RecordBatch:
    edges = pa.record_batch(
        {"doc_id": batch["doc_id"], "other_id": batch["doc_id"].take(roots)}
    )
    return edges.filter(roots != np.arange(len(roots)))
