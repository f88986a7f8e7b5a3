"""Link fingerprints within a small Hamming distance, using a pivot distance table (Micó et al. 1994).

By the triangle inequality, if two fingerprints are within a radius of each other, their distances to any pivot differ
by at most that radius. The largest such difference across pivots is therefore a lower bound on their distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from meterwise.llm.arrays import sizes_to_bounds, slice_by_size, concat_ranges
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

_PAIRS_PER_BATCH = 1 << 19
_PIVOTS_PER_BATCH = 4


def choose_pivots(num_pivots: int, seed: int = 0) -> np.ndarray:
    """Generate random pivot fingerprints. At a radius of 3, each prunes about half of the unrelated pairs."""
    return np.random.default_rng(seed).integers(0, 2**64, num_pivots, np.uint64)


def find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs that share a bucket and differ in at most ``radius`` bits, in bounded batches."""
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sort by bucket and distance to the first pivot, so each row's candidates immediately follow it.
    keys = np.unique(buckets, return_inverse=True)[1] * 256 + distances[0]
    order = np.argsort(keys)
    keys = keys[order]
    distances = distances[:, order]
    rows = np.arange(len(order))
    pair_counts = np.searchsorted(keys, keys + radius, "right") - rows - 1
    for batch in slice_by_size(sizes_to_bounds(pair_counts), _PAIRS_PER_BATCH):
        left = np.repeat(rows[batch], pair_counts[batch])
        right = concat_ranges(rows[batch] + 1, pair_counts[batch])
        for pivot_start in range(1, len(pivots), _PIVOTS_PER_BATCH):
            batch_distances = distances[pivot_start : pivot_start + _PIVOTS_PER_BATCH]
            is_candidate = (
                np.abs(
                    batch_distances.take(left, 1) - batch_distances.take(right, 1)
                ).max(axis=0)
                <= radius
            )
            left = left[is_candidate]
            right = right[is_candidate]
        left, right = order[left], order[right]
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        yield left[within_radius], right[within_radius]


def find_component_roots(
    num_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each node from 0 to ``num_nodes`` - 1 to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    for left, right in edges:
        while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
