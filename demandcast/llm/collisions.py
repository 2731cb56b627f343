"""Similarity search over unit vectors by counting collisions in one-dimensional projections.

Implements query-aware LSH (Huang et al., 2015): two vectors collide in a projection if one lies
within a window centred on the other. Their difference along a Gaussian direction is normally
distributed with their distance as its standard deviation, so probabilities can be computed exactly.

Any two vectors collide in a constant fraction of the projections, which would make the cost
quadratic in the group size. Additional projections therefore first partition large groups into
overlapping cells of bounded size.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

NUM_PROJECTIONS = 32

# Half-width of the collision window, as a multiple of the distance at the threshold.
HALF_WINDOW = 1.75

# A cell id has one bit per hyperplane cut. Cells still large after this many are split into tiles.
MAX_CUTS = 60

# Fraction of the false-negative budget allocated to collision counting. The rest goes to the cuts.
COUNTING_SHARE = 0.05

_NORMAL = NormalDist()


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, avoiding overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CollisionSearch:
    """Finds each pair of cosine similarity >= ``threshold`` with probability >= ``recall``."""

    threshold: float
    recall: float
    cell_rows: int

    def __post_init__(self) -> None:
        if not (-1 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("Need -1 < threshold < 1 and 0 < recall < 1")

    @property
    def distance(self) -> float:
        """Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """Highest collision cutoff within the false-negative budget for pairs at the threshold."""
        hit_prob = 2 * _NORMAL.cdf(HALF_WINDOW) - 1
        miss_rate = 0.0
        for count in range(NUM_PROJECTIONS + 1):
            combinations = math.comb(NUM_PROJECTIONS, count)
            miss_rate += (
                combinations
                * hit_prob**count
                * (1 - hit_prob) ** (NUM_PROJECTIONS - count)
            )
            if miss_rate > (1 - self.recall) * COUNTING_SHARE:
                break
        return count

    def candidates(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a mask of the query-target pairs with at least ``min_collisions`` collisions."""
        directions = _random_projections(NUM_PROJECTIONS, queries.shape[1], seed=0)
        radius = HALF_WINDOW * self.distance
        rank_type = np.min_scalar_type(len(targets))
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for centres, values in zip(directions @ queries.T, directions @ targets.T):
            order = np.argsort(values)
            starts = np.searchsorted(values[order], centres - radius, "left").astype(
                rank_type
            )
            ends = np.searchsorted(values[order], centres + radius, "right").astype(
                rank_type
            )
            ranks = np.argsort(order).astype(rank_type)
            # Unsigned subtraction wraps around, so ranks before the window also fail this check.
            counts += ranks - starts[:, None] < (ends - starts)[:, None]
        return counts >= self.min_collisions

    def cells(
        self, unit_vectors: np.ndarray, centroid: np.ndarray, group_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign a group's rows to overlapping cells.

        Returns the row index, cell id and the row's minimum cell id for each assignment. Every cut
        passes through ``centroid``, and rows near a cut are replicated to both sides. Two rows that
        share any cell also share the bitwise OR of their minimum ids, and are compared only there.
        """
        stddev = math.sqrt(max(1 - centroid @ centroid, 1e-12))
        n_cuts, margin = self._plan_cuts(group_size, stddev)
        projections = (
            _random_projections(n_cuts, unit_vectors.shape[1], seed=1)
            @ (unit_vectors - centroid).T
        )
        min_cells = (1 << np.arange(n_cuts)) @ (projections > margin)
        rows = np.arange(len(unit_vectors))
        cells = min_cells
        for bit, in_margin in enumerate(np.abs(projections) <= margin):
            replicate = in_margin[rows]
            rows = np.append(rows, rows[replicate])
            cells = np.append(cells, cells[replicate] | 1 << bit)
        return rows, cells, min_cells[rows]

    def _plan_cuts(self, group_size: int, stddev: float) -> tuple[int, float]:
        """Choose the number of cuts and the margin that minimize the estimated cost.

        The per-row overhead is roughly the cost of comparing a row with half a full cell. Groups
        barely wider than the margin gain nothing from partitioning and get no cuts.
        """
        plans = [(group_size + self.cell_rows / 2, 0, 0.0)]
        for n_cuts in range(1, MAX_CUTS + 1):
            margin = self._margin(
                (1 - self.recall) * (1 - COUNTING_SHARE) / n_cuts, stddev
            )
            side_prob = _NORMAL.cdf(margin / stddev)
            cost = (2 * side_prob) ** n_cuts * (
                group_size * side_prob**n_cuts + self.cell_rows / 2
            )
            if cost >= plans[-1][0]:
                break
            plans.append((cost, n_cuts, margin))
        return plans[-1][1:]

    def _margin(self, max_miss_rate: float, stddev: float) -> float:
        """Return the smallest margin that meets ``max_miss_rate`` for pairs at the threshold."""
        density = _NORMAL.pdf(0) / stddev
        for width in np.arange(0, 8, 0.1):
            overshoot = 2 * (_NORMAL.pdf(width) - width * _NORMAL.cdf(-width))
            if density * overshoot * self.distance <= max_miss_rate:
                break
        return width * self.distance / 2


def _random_projections(count: int, dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((count, dimensions))
