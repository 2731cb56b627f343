import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.llm import near_dedup
from demandcast.llm.chosen_path import NUM_PERMUTATIONS, Forest, compute_minhash
from demandcast.llm.near_dedup import find_near_duplicates
from demandcast.llm.shingles import cluster_similar_sets
from tests.llm.corpora import (
    apply_random_edits,
    resolve_text_by_id,
    random_text,
    reference_connected_components,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows):
    sets = {doc_id: shingles(text) for doc_id, text in resolve_text_by_id(rows).items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    roots = reference_connected_components(sets, edges)
    return sorted((n, len(sets[n]), roots[n], roots[n] == n) for n in sets)


def test_components_match_brute_force(table):
    rng = random.Random(1)
    base_texts = [random_text(rng, rng.randint(20, 200)) for _ in range(40)]
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 4))
        for base_text in base_texts
        for _ in range(3)
    ]
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(3, 60))}" for _ in range(60)
    ]
    texts.append(random_text(rng, 120))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "two words",
        "Two\x0bwords",
        "É",
        "é",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
        "so so so so so so so",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[:80_000] + random_text(rng, 15_000),
    ]
    rows = [*enumerate(texts, -3), (None, "one"), (8, texts[11]), (9, None)]
    assert sorted(find_near_duplicates(table(rows)).collect()) == brute_force(rows)


def test_oversized_nodes_are_split_and_tiled_across_tasks(table, as_on_a_cluster):
    rng = random.Random(2)
    shared_prefix = random_text(rng, 80)
    texts = [f"{shared_prefix} {random_text(rng, 30)}" for _ in range(40)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:20]]
    rows = list(
        enumerate(texts + [apply_random_edits(rng, texts[0], n % 6) for n in range(40)])
    )
    assert sorted(
        find_near_duplicates(table(rows), block_rows=8).collect()
    ) == brute_force(rows)


@pytest.fixture
def dealt_rows(monkeypatch):
    """Record the input row count of each `map_blocks` call."""
    row_counts = []
    original_map_blocks = near_dedup.map_blocks

    def map_blocks_spy(df, *args):
        row_counts.append(df.count())
        return original_map_blocks(df, *args)

    monkeypatch.setattr(near_dedup, "map_blocks", map_blocks_spy)
    return row_counts


def test_large_duplicate_group_scales_linearly(table, dealt_rows):
    rng = random.Random(3)
    base_text = random_text(rng, 200)
    rows = [(n, apply_random_edits(rng, base_text, n % 2)) for n in range(1500)]
    result = find_near_duplicates(table(rows), block_rows=64).collect()
    assert [row.component_id for row in result] == [0] * len(rows)
    _, n_cross_block_sketches, n_texts, n_cross_block_texts = dealt_rows
    assert (n_cross_block_sketches, n_texts, n_cross_block_texts) == (
        0,
        2 * len(rows),
        0,
    )


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1),
    st.sampled_from([1, 3, 64]),
)
def test_cluster_similar_sets_matches_exact_jaccard(sets, dense_one_in):
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    with patch("demandcast.llm.shingles.DENSE_ONE_IN", dense_one_in):
        roots = cluster_similar_sets(
            [np.array(list(elements), np.uint64) for elements in sets], 0.6
        )
    assert dict(enumerate(roots)) == reference_connected_components(
        range(len(sets)), edges
    )


def test_empty_input(table):
    assert find_near_duplicates(table([])).collect() == []


@pytest.mark.parametrize("size", [50, 9000])
def test_minhash_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(30):
        elements = rng.integers(0, 2**64, size, np.uint64)
        a = elements[size // 10 :]
        b = elements[: -size // 10]
        estimates.append(np.mean(compute_minhash(a) == compute_minhash(b)))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.025)


@pytest.mark.parametrize("recall", [0.6, 0.95])
def test_forest_meets_target_recall_for_pairs_at_threshold(recall):
    forest = Forest.plan(2**10, 0.8, recall, leaf_size=16)
    rng = np.random.default_rng(1)
    signatures = rng.integers(0, 2**64, (1200, NUM_PERMUTATIONS), np.uint64)
    signatures[600:] = np.where(
        rng.random((600, NUM_PERMUTATIONS)) < 0.8, signatures[:600], signatures[600:]
    )
    nodes = forest.first_level(signatures)
    doc_indices = np.repeat(np.arange(1200), nodes.shape[1])
    roots = forest.connect(
        nodes.ravel(), doc_indices, signatures.astype(np.uint8), level=1
    )
    assert (
        np.mean(roots[600:] == roots[:600]) >= recall and len(set(roots[:600])) == 600
    )

    nodes = nodes.ravel()
    for _ in range(forest.depth - 1):
        nodes, doc_indices = forest.branch(nodes, doc_indices, signatures)
    colliding_pairs = {
        pair
        for (pair, _), n in Counter(zip(doc_indices % 600, nodes)).items()
        if n == 2
    }
    assert recall - 0.03 <= len(colliding_pairs) / 600 < 1
