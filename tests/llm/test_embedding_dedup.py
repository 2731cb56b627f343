from collections import Counter

import numpy as np
import pytest

from demandcast.llm.collisions import CollisionSearch, normalize_rows
from demandcast.llm.embedding_dedup import TILE_ROWS, find_similar_vectors
from tests.llm.corpora import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label string"


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    "tile_rows", [TILE_ROWS, 24], ids=["one tile", "cells and tiles"]
)
def test_matches_brute_force_search(table, request, tile_rows):
    if tile_rows < TILE_ROWS:
        request.getfixturevalue("as_on_a_cluster")
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(400, 24)))
    duplicates = np.repeat(base_vectors[:1], 120, axis=0)
    chain = [base_vectors[1:2]]
    for _ in range(8):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.985))
    neighbors = [
        rotate_to_cosine(rng, base_vectors[:60], cosine)
        for cosine in (0.9799, 0.9801, 0.999)
    ]
    unit_vectors = np.vstack(
        [
            base_vectors,
            duplicates,
            rotate_to_cosine(rng, duplicates, 0.992),
            *chain,
            *neighbors,
        ]
    )
    labels = rng.choice(["a", "b"], len(unit_vectors), p=[0.85, 0.15])

    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    edges = [(a, b) for a, b in np.argwhere(adjacency).tolist() if a != b]
    roots = reference_connected_components(range(len(unit_vectors)), edges)
    degrees = Counter(a for a, _ in edges)
    vectors = unit_vectors * rng.choice([1, 1, 1e-200, 1e200], (len(unit_vectors), 1))
    df = table(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()), SCHEMA)
    actual = find_similar_vectors(df, recall=0.99999, tile_rows=tile_rows).collect()
    assert sorted(actual) == [
        (n, degrees[n], root, root == n) for n, root in roots.items()
    ]


def test_invalid_vectors_have_no_matches(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, "a") for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], "a")]
    singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [(n, [1.0, 2.0], "a") for n in (30, 31, 31, None)]
    result_df = find_similar_vectors(table(rows, SCHEMA))
    assert sorted(result_df.collect()) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(table):
    assert find_similar_vectors(table([], SCHEMA), within=None).collect() == []


def test_candidate_filter_keeps_threshold_pairs_with_few_false_positives():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    is_candidate = CollisionSearch(0.98, 0.9, TILE_ROWS).candidates(
        unit_vectors, rotate_to_cosine(rng, unit_vectors, 0.98)
    )
    assert is_candidate.diagonal().mean() >= 0.99
    assert is_candidate.sum() - is_candidate.trace() < 10


def test_bucketing_preserves_recall_and_prunes_most_pairs():
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(5000, 64)) + 0.5)
    vectors = np.vstack([unit_vectors, rotate_to_cosine(rng, unit_vectors, 0.98)])
    rows, cells, min_cells = CollisionSearch(0.98, 0.95, 16).cells(
        vectors, vectors.mean(axis=0), len(vectors)
    )
    assignments = set(zip(rows, cells))
    min_cell_by_row = dict(zip(rows, min_cells))
    pair_cells = [min_cell_by_row[n] | min_cell_by_row[n + 5000] for n in range(5000)]
    assert (
        np.mean(
            [{(n, c), (n + 5000, c)} <= assignments for n, c in enumerate(pair_cells)]
        )
        >= 0.94
    )
    assert (np.unique_counts(cells).counts ** 2).sum() < 0.2 * len(vectors) ** 2
