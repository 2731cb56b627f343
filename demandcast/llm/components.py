"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from demandcast.llm.tables import build_salted_lookup
from demandcast.operators.joins import Lookup
from demandcast.sources.storage import materialize

MAX_EDGES_PER_TASK = 250_000

SCHEMA = "id long, component_id long"


def connected_components(
    edge_list: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``id`` in a two-column edge list to the smallest reachable id, as ``component_id``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each round replaces every
    vertex with the minimum of its neighbourhood under a new random order, which removes a constant
    fraction of the vertices for any graph. High-degree vertices are handled by partial aggregation
    and a salted join. Once at most ``task_links`` edges remain, a single task resolves them.
    """
    edges = _deduplicate_edges(edge_list.toDF("a", "b"))
    mappings = []
    while edges.count() > task_links:
        mapping = _pick_random_representatives(edges, seed=len(mappings))
        mappings.append(mapping.table)
        for _ in range(2):
            relabelled = mapping.attach_to(edges.toDF("id", "a"), "inner", spread=["a"])
            edges = relabelled.select("a", col("name").alias("b"))
        edges = _deduplicate_edges(edges)

    labels = materialize(
        edges.coalesce(1).mapInArrow(_label_remaining_components, SCHEMA)
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        label_lookup = Lookup.of_stored(labels.toDF("name", "label"), "name")
        expanded = label_lookup.attach_to(mapping, spread=["id"])
        labels = materialize(
            expanded.select("id", coalesce("label", "name").alias("label"))
        )
    min_ids = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    components = build_salted_lookup(min_ids, "label").attach_to(
        labels, "inner", spread=["id"]
    )
    return materialize(components.select("id", "component_id"))


def label_components(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component.

    Vertices are numbered 0 to ``n_vertices - 1``, with an edge between each ``a[i]`` and ``b[i]``.
    """
    roots = np.arange(n_vertices)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").cast("long").alias("a"),
        greatest("a", "b").cast("long").alias("b"),
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct())


def _pick_random_representatives(edges: DataFrame, seed: int) -> Lookup:
    a_has_lower_hash = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("id"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("name"),
    )
    representative = min_by("name", xxhash64("name", lit(seed)))
    return build_salted_lookup(
        candidates.groupBy("id").agg(representative.alias("name")), "id"
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        ids, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        roots = label_components(len(ids), *np.split(endpoints, 2))
        yield pa.record_batch({"id": ids, "component_id": ids[roots]})
