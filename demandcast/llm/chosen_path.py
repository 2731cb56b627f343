"""Search trees for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash signature. A tree node samples ``1 / threshold`` signature
positions on average and has one child for each value its members have at those positions. A pair at
the threshold is therefore expected to share one node per level, while less similar pairs separate
quickly. Sampling is based on hashes of the node key, so any task can continue from any node.
"""

import math
from dataclasses import dataclass

import numpy as np

from demandcast.llm.arrays import concat_ranges, find_runs, mix64, slice_by_size
from demandcast.llm.components import label_components

NUM_PERMUTATIONS = 128

# Probability that a pair at the threshold matches in too few positions to reach verification.
SKETCH_FALSE_NEGATIVE_RATE = 1e-5

# Batch sizes that bound the memory used by temporary arrays.
ELEMENT_BATCH_SIZE = 2048
PAIR_BATCH_SIZE = 65_536
MEMBER_BATCH_SIZE = 65_536

_MULTIPLIERS = (
    mix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]


def compute_minhash(elements: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a set of well-mixed 64-bit elements.

    The signature holds the minimum element under each of ``NUM_PERMUTATIONS`` permutations.
    """
    batch_minima = []
    for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
        batch = elements[start : start + ELEMENT_BATCH_SIZE]
        batch_minima.append(
            batch[(_MULTIPLIERS * batch.astype(np.uint32)).argmin(axis=1)]
        )
    if len(batch_minima) == 1:
        return batch_minima[0]
    minima = np.stack(batch_minima, axis=1)
    return minima[
        np.arange(NUM_PERMUTATIONS),
        (_MULTIPLIERS * minima.astype(np.uint32)).argmin(axis=1),
    ]


@dataclass(frozen=True)
class Forest:
    """Independent trees whose nodes are searched by brute force once small or deep enough."""

    threshold: float
    leaf_size: int
    depth: int
    trees: int
    min_agreement: int

    @classmethod
    def plan(
        cls, n_sets: int, threshold: float, recall: float, leaf_size: int
    ) -> "Forest":
        """Return the smallest forest that achieves ``recall`` for pairs at the threshold.

        The bound holds even for pairs whose nodes stay large down to the last level. Most nodes are
        small after one or two levels, and their pairs are found with near certainty.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1 - SKETCH_FALSE_NEGATIVE_RATE):
            raise ValueError(
                f"Need 0 < threshold <= 1 and 0 < recall < {1 - SKETCH_FALSE_NEGATIVE_RATE}"
            )
        depth = max(1, math.ceil(math.log2(max(n_sets, 1) / leaf_size)))
        match_counts = np.arange(NUM_PERMUTATIONS + 1)
        match_pmf = np.array(
            [float(math.comb(NUM_PERMUTATIONS, count)) for count in match_counts]
        )
        match_pmf *= threshold**match_counts * (1 - threshold) ** (
            NUM_PERMUTATIONS - match_counts
        )
        min_agreement = int(
            np.searchsorted(np.cumsum(match_pmf), SKETCH_FALSE_NEGATIVE_RATE, "right")
        )

        extra_prob, min_samples = math.modf(1 / threshold)
        survival_prob = (match_counts >= min_agreement).astype(float)
        for _ in range(depth):
            miss_prob = 1 - survival_prob * match_counts / NUM_PERMUTATIONS
            survival_prob = 1 - miss_prob**min_samples * (
                1 - extra_prob + extra_prob * miss_prob
            )
        n_trees = 1
        while match_pmf @ (1 - (1 - survival_prob) ** n_trees) < recall:
            n_trees += 1
        return cls(threshold, leaf_size, depth, n_trees, min_agreement)

    def first_level(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's node keys on the first level below the roots of all trees."""
        roots = mix64(
            np.arange(self.trees, dtype=np.uint64) + np.uint64(NUM_PERMUTATIONS)
        )
        choices, _ = self._choices(roots)
        return mix64(choices ^ signatures[:, choices % NUM_PERMUTATIONS])

    def branch(
        self, nodes: np.ndarray, rows: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign the member ``rows`` of ``nodes`` to child nodes, returning child keys and rows."""
        choices, parents = self._choices(nodes)
        return (
            mix64(choices ^ signatures[rows[parents], choices % NUM_PERMUTATIONS]),
            rows[parents],
        )

    def connect(
        self, nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray, level: int
    ) -> np.ndarray:
        """Cluster ``rows`` of one-byte ``sketches`` by traversing the subtrees of their ``nodes``.

        Rows that share a leaf and match in enough positions are candidate pairs. Returns the
        smallest row index in each row's connected component of candidates. Branching never
        separates near duplicates, so on every level a node's members are compared with a pivot
        member. Only those still outside the node's largest cluster count towards its size, and only
        those are compared with the other members in a leaf.
        """
        roots = np.arange(len(sketches))

        def merge_similar(a: np.ndarray, b: np.ndarray) -> None:
            is_unmerged = roots[a] != roots[b]
            a, b = a[is_unmerged], b[is_unmerged]
            is_match = (sketches[a] == sketches[b]).sum(
                axis=1, dtype=np.uint8
            ) >= self.min_agreement
            roots[:] = label_components(
                len(roots), roots[a[is_match]], roots[b[is_match]]
            )[roots]

        stack = [(nodes, rows, level)]
        while stack:
            nodes, rows, level = stack.pop()
            order = np.lexsort((rows, nodes))
            nodes, rows = nodes[order], rows[order]
            starts, sizes = find_runs(nodes)
            pivots = starts + mix64(~nodes[starts]).astype(np.int64) % sizes
            merge_similar(rows, np.repeat(rows[pivots], sizes))

            rows = rows[np.lexsort((roots[rows], nodes))]
            is_outside = _outside_largest_cluster(nodes, roots[rows])
            n_outside = np.add.reduceat(is_outside, starts, dtype=np.int64)
            in_leaf = np.repeat(
                (n_outside <= self.leaf_size) | (level >= self.depth), sizes
            )
            probes = np.flatnonzero(is_outside & in_leaf)
            offsets = np.repeat(starts, sizes)[probes]
            counts = np.repeat(sizes, sizes)[probes]
            for batch in slice_by_size(counts, PAIR_BATCH_SIZE):
                a, b = np.repeat(probes[batch], counts[batch]), concat_ranges(
                    offsets[batch], counts[batch]
                )
                is_unique_pair = (a < b) | ~is_outside[b]
                merge_similar(rows[a[is_unique_pair]], rows[b[is_unique_pair]])

            for batch in slice_by_size(sizes, MEMBER_BATCH_SIZE):
                members = concat_ranges(starts[batch], sizes[batch])
                if len(members := members[~in_leaf[members]]):
                    children = self.branch(nodes[members], rows[members], sketches)
                    stack.append((*children, level + 1))
        return roots

    def _choices(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash for each sampled position and the index of the node that sampled it."""
        counts = (1 / self.threshold + mix64(nodes) / 2.0**64).astype(np.int64)
        parents = np.repeat(np.arange(len(nodes)), counts)
        return (
            mix64(nodes[parents] + concat_ranges(1, counts).astype(np.uint64)),
            parents,
        )


def _outside_largest_cluster(nodes: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Flag rows outside their node's largest cluster. Input must be sorted by node and cluster."""
    starts, sizes = find_runs(nodes, clusters)
    size_order = np.lexsort((-sizes, nodes[starts]))
    is_outside = np.ones(len(starts), bool)
    is_outside[size_order[find_runs(nodes[starts])[0]]] = False
    return np.repeat(is_outside, sizes)
