"""Text shingling and exact Jaccard clustering of the shingle sets within a block."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import xxhash

from demandcast.llm.arrays import concat_ranges, find_runs, mix64

# Elements in more than 1 / DENSE_ONE_IN of the sets use a bitset; rarer ones use posting lists.
DENSE_ONE_IN = 64


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each distinct shingle of ``width`` words.

    A text with fewer words is hashed as a single shingle, and one with no words has no shingles.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    hashes = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(words))):
        hashes = mix64(hashes ^ word_hashes[offset : offset + len(hashes)])
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold``. Near-duplicates
    share most elements, so those are stored in bitsets and intersected 64 at a time.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    sizes = np.array([len(elements) for elements in sets])
    offsets = np.append(0, np.cumsum(sizes))
    postings, starts, counts, element_ids = _build_inverted_index(sets)

    is_dense = counts > max(1, len(sets) // DENSE_ONE_IN)
    is_sparse = ~is_dense & (counts > 1)
    bit_positions = np.cumsum(is_dense, dtype=np.uint64)
    bitsets = np.zeros((len(sets), is_dense.sum() // 64 + 1), np.uint64)

    roots = np.arange(len(sets))
    for row in range(len(sets)):
        ids = element_ids[offsets[row] : offsets[row + 1]]
        dense_bits = bit_positions[ids[is_dense[ids]]]
        np.bitwise_or.at(bitsets[row], dense_bits // 64, 1 << dense_bits % 64)
        ids = ids[is_sparse[ids]]
        overlap = np.bincount(
            postings[concat_ranges(starts[ids], counts[ids])], minlength=row
        )[:row]
        overlap += np.bitwise_count(bitsets[:row] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matched_roots = roots[:row][
            overlap * denominator >= numerator * (sizes[:row] + sizes[row] - overlap)
        ]
        if len(matched_roots):
            roots[row] = roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots


def _build_inverted_index(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Build an inverted index from elements to the sets that contain them.

    Returns the concatenated posting lists, the start and length of each list, and the element id
    of each entry in the concatenated input sets.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements.sort()
    starts, counts = find_runs(elements)
    element_ids = np.empty(len(order), np.int32)
    element_ids[order] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(members) for members in sets]
    )
    return set_ids[order], starts, counts, element_ids
