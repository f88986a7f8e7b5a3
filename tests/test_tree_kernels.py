"""Test decision tree kernels on synthetic binned features against row-by-row reference implementations."""

import math
import multiprocessing
import resource

import numpy as np
import pytest

from meterwise.ml.tree_kernels import (
    Growth,
    EnsembleTraverser,
    update_histograms,
    draw_sample_counts,
    configure_malloc,
    find_leaves,
)


def random_block(num_rows: int, bins: int) -> tuple:
    rng = np.random.default_rng(1)
    return (
        (0, 1),
        rng.integers(bins, size=(4, num_rows), dtype=np.min_scalar_type(bins - 1)),
        rng.random(num_rows),
    )


def grown(block: tuple, bins: int, depth: int) -> np.ndarray:
    builder = Growth(np.arange(5) * bins, [depth], depth, features=3, min_leaf_rows=2)
    while len(builder.wanted):
        histograms = np.zeros((len(builder.wanted), 4 * bins), complex)
        leaves = find_leaves(builder.tree, block[1])
        counts = draw_sample_counts(builder.seed, len(leaves), None)
        update_histograms(
            histograms,
            builder.starts,
            builder.tree,
            builder.wanted,
            block,
            counts,
            leaves,
        )
        builder.add_level(histograms)
    return builder.tree


def traverse_to_leaf(tree: np.ndarray, row: np.ndarray) -> int:
    node = 0
    while tree["left"][node] != node:
        node = tree["left"][node] + (row[tree["feature"][node]] > tree["cut"][node])
    return node


@pytest.mark.parametrize("bins", [8, 256, 400])
def test_ensemble_traversal_with_shared_comparisons_matches_reference(bins):
    block = random_block(1003, bins)
    trees = [grown(block, bins, depth) for depth in (0, 1, 5, 6, 8, 9, 12)]
    expected = [[traverse_to_leaf(tree, row) for row in block[1].T] for tree in trees]
    traverser = EnsembleTraverser(trees)
    assert [leaves.tolist() for leaves in traverser.leaves(block[1])] == expected
    assert [find_leaves(tree, block[1]).tolist() for tree in trees] == expected
    assert trees[-1]["depth"].max() == 12 and len(traverser.comparisons) <= 4 * bins


def test_poisson_bootstrap_tail_is_not_truncated():
    random_draws = np.random.PCG64([1, 2]).random_raw(10**6).view(np.uint32)
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    counts = draw_sample_counts([1, 2], len(random_draws), None)
    assert (
        counts == sum(random_draws >= int(prob * 2**32) for prob in poisson_cdf)
    ).all() and counts.max() >= 8


def pages_fetched_for_later_trees() -> int:
    configure_malloc()
    block = random_block(65_536, 8)
    grown(block, 8, depth=8)
    page_faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    for _ in range(20):
        grown(block, 8, depth=8)
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - page_faults_before


def test_spawned_worker_reuses_memory_for_temporary_arrays():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert pool.apply(pages_fetched_for_later_trees) < 1000
