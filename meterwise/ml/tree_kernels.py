"""NumPy kernels for regression trees, operating on blocks of binned rows or the histograms aggregated from them.

A block is a tuple of its key, a (features, rows) array of bin indices, and the targets. Sums are packed into complex
numbers so that one addition updates both parts: the real part is the row count and the imaginary part the target sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

Block = tuple[tuple[int, int], np.ndarray, np.ndarray]

# A split routes bins <= ``cut`` to node ``left`` and the rest to ``left + 1``. A leaf points to itself.
NODE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("depth", "i1"),
        ("sums", "c16"),
        ("gain", "f8"),
    ]
)

# Near the root it is faster to apply every split to whole columns than to look up the split for each row.
_COLUMN_LEVELS = 5

# When trees share comparisons as bitmaps, column-wise traversal stays faster for as many levels as a byte has bits.
_BIT_LEVELS = 8

# Rows are rarely sampled more than this many times.
_COMMON_COUNTS = 3

# Relative tolerance below which a difference between means is treated as rounding error.
_MEAN_TOLERANCE = 1e-9

# Just below the cap on glibc's dynamic mmap threshold, which determines how much freed memory malloc retains.
_MALLOC_RETAINED_BYTES = 30 << 20


def configure_malloc() -> None:
    """Make malloc reuse the memory of working arrays across blocks, avoiding repeated page faults.

    glibc returns freed memory to the OS until a larger allocation has been freed. This array is never written to.
    """
    np.empty(_MALLOC_RETAINED_BYTES, np.uint8)


def _make_leaves(first_id: int, sums: np.ndarray, depth: int) -> np.ndarray:
    leaves = np.zeros(len(sums), NODE)
    leaves["left"], leaves["cut"] = first_id + np.arange(len(sums)), np.iinfo("i4").max
    leaves["sums"], leaves["depth"] = sums, depth
    return leaves


def is_leaf(tree: np.ndarray) -> np.ndarray:
    return tree["left"] == np.arange(len(tree))


def mean_from_sums(sums: np.ndarray) -> np.ndarray:
    return sums.imag / np.maximum(sums.real, 1)


def _traverse_by_columns(
    splits: list[tuple], bins: np.ndarray, node: int, levels: int
) -> np.ndarray:
    left, feature, cut = splits[node]
    if left == node or not levels:
        return np.uint8(node)
    left_nodes, right_nodes = (
        _traverse_by_columns(splits, bins, child, levels - 1)
        for child in (left, left + 1)
    )
    return left_nodes + (bins[feature] > cut).view(np.uint8) * (
        right_nodes - left_nodes
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in bounds, for which ``wrap`` is NumPy's fastest mode."""
    return values.take(indices, axis=-1, mode="wrap")


def _height(tree: np.ndarray) -> int:
    return int(tree["depth"][-1] - tree["depth"][0])


def _traverse_by_rows(
    tree: np.ndarray, bins: np.ndarray, nodes: np.ndarray, levels: int
) -> np.ndarray:
    if levels <= 0:
        return nodes
    left = tree["left"].astype(np.intp)
    feature_offsets = tree["feature"].astype(np.intp) * len(nodes)
    cut = np.minimum(tree["cut"], bins.max(initial=0)).astype(bins.dtype)
    row_indices = np.arange(len(nodes))
    for _ in range(levels):
        flat_indices = _take_unchecked(feature_offsets, nodes)
        flat_indices += row_indices
        goes_right = _take_unchecked(bins.ravel(), flat_indices) > _take_unchecked(
            cut, nodes
        )
        nodes = _take_unchecked(left, nodes)
        nodes += goes_right
    return nodes


def find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row. The tree's nodes must be in level order."""
    top_splits = tree[["left", "feature", "cut"]][: 2 << _COLUMN_LEVELS].tolist()
    nodes = np.full(
        bins.shape[1],
        _traverse_by_columns(top_splits, bins, 0, _COLUMN_LEVELS),
        np.intp,
    )
    return _traverse_by_rows(tree, bins, nodes, _height(tree) - _COLUMN_LEVELS)


class EnsembleTraverser:
    """Multi-tree version of ``find_leaves``. Comparisons shared between nodes are evaluated once per block."""

    def __init__(self, trees: Sequence[np.ndarray]):
        self.trees = trees
        self.comparisons: dict[tuple[int, int], int] = {}
        self._paths = list(map(self._paths_of, trees)) if len(trees) > 1 else []

    def _paths_of(self, tree: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each path's comparison index per level and its end node. Bit k of a path is its branch at level k."""
        levels, nodes = [], np.zeros(1, np.intp)
        for _ in range(min(_height(tree), _BIT_LEVELS)):
            splits, left = tree[["feature", "cut"]][nodes].tolist(), tree["left"][
                nodes
            ].astype(np.intp)
            levels.append(
                np.array(
                    [
                        self.comparisons.setdefault(split, len(self.comparisons))
                        for split in splits
                    ]
                )
            )
            nodes = np.concatenate([left, left + (left != nodes)])
        return levels, nodes

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of each row, one array per tree."""
        if not self.comparisons:
            yield from (find_leaves(tree, bins) for tree in self.trees)
            return
        split_masks = np.array(
            [np.packbits(bins[feature] > cut) for feature, cut in self.comparisons]
        )
        path_masks = np.empty((1 << _BIT_LEVELS, split_masks.shape[1]), np.uint8)
        for tree, (levels, end_nodes) in zip(self.trees, self._paths, strict=True):
            path_masks[0], row_paths = 0xFF, np.zeros(bins.shape[1], np.uint8)
            for split_ids in levels:
                left_masks = path_masks[: len(split_ids)]
                right_masks = path_masks[len(split_ids) : 2 * len(split_ids)]
                split_masks.take(split_ids, axis=0, out=right_masks, mode="wrap")
                right_masks &= left_masks
                left_masks ^= right_masks
                row_paths += np.unpackbits(
                    np.bitwise_or.reduce(right_masks), count=len(row_paths)
                ) * len(split_ids)
            yield _traverse_by_rows(
                tree,
                bins,
                _take_unchecked(end_nodes, row_paths),
                _height(tree) - _BIT_LEVELS,
            )


def draw_sample_counts(
    seed: Sequence[int], row_count: int, fraction: float | None
) -> np.ndarray:
    """Draw each row's sample count: Bernoulli with probability ``fraction``, or Poisson bootstrap if it is None."""
    if fraction == 1:
        return np.ones(row_count, np.uint8)
    cdf = (
        np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
        if fraction is None
        else [1 - fraction]
    )
    draws = (
        np.random.PCG64(seed).random_raw(row_count // 2 + 1).view(np.uint32)[:row_count]
    )
    bounds = np.array([int(probability * 2**32) for probability in cdf], np.uint64)
    counts = sum(
        (draws >= int(bound)).view(np.uint8) for bound in bounds[: _COMMON_COUNTS + 1]
    )
    tail_indices = np.flatnonzero(counts > _COMMON_COUNTS)
    counts[tail_indices] = np.searchsorted(bounds, draws[tail_indices], side="right")
    return counts


def update_histograms(
    histograms: np.ndarray,
    starts: np.ndarray,
    tree: np.ndarray,
    nodes: np.ndarray,
    block: Block,
    counts: np.ndarray,
    leaves: np.ndarray,
) -> None:
    """Add rows whose leaf is in ``nodes`` to that node's histogram in place. ``starts`` holds the feature offsets."""
    _, bins, targets = block
    node_offsets = np.full(len(tree), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * starts[-1]
    row_mask = (
        (counts > 0) & _take_unchecked(node_offsets >= 0, leaves)
        if len(tree) > 1
        else counts > 0
    )
    if not row_mask.all():
        rows = np.flatnonzero(row_mask)
        leaves, bins, targets, counts = (
            _take_unchecked(values, rows) for values in (leaves, bins, targets, counts)
        )
    row_offsets = _take_unchecked(node_offsets, leaves)
    sums = np.empty(len(counts), complex)
    flat_indices = np.empty(len(counts), np.intp)
    sums.real, sums.imag = counts, counts * targets
    for start, feature_bins in zip(starts[:-1], bins, strict=True):
        np.add.at(
            histograms.reshape(-1)[start:],
            np.add(row_offsets, feature_bins, out=flat_indices),
            sums,
        )


class Growth:
    """Grows a ``tree`` one level at a time from the histograms of the leaves listed in ``wanted``.

    Only the smaller sibling's histogram is requested, since the other is obtained by subtracting it from the parent's.
    Each node considers a random feature subset of size ``features``, sampled using ``seed``. Nodes with at most
    ``set_aside_rows`` rows are not split.

    ``explained`` holds the sum of the row predictions in each bin, from the deepest nodes with a known histogram.
    """

    def __init__(
        self,
        starts: np.ndarray,
        seed: Sequence[int],
        depth: int,
        features: int,
        min_leaf_rows: int,
        min_gain: float = 0.0,
        set_aside_rows: int = 0,
    ):
        self.starts = starts
        self.seed = [part % 2**64 for part in seed]
        self.depth = depth
        self.features = features
        self.min_leaf_rows = min_leaf_rows
        self.min_gain = min_gain
        self.set_aside_rows = set_aside_rows
        self.tree = _make_leaves(0, np.zeros(1), 0)
        self.wanted = np.zeros(1, np.intp)
        self._parents, self._draw = None, np.random.default_rng(self.seed)
        self.explained = np.zeros(starts[-1])

    def wants_the_same(self, other: Growth) -> bool:
        """Return whether both builders have identical splits so far and need histograms for the same leaves."""
        fields = ["left", "feature", "cut"]
        return np.array_equal(self.tree[fields], other.tree[fields]) and np.array_equal(
            self.wanted, other.wanted
        )

    def _may_split(self, nodes: np.ndarray) -> np.ndarray:
        row_counts = self.tree["sums"][nodes].real
        depth = self.tree["depth"][nodes]
        return (
            (depth < self.depth)
            & (row_counts >= 2 * self.min_leaf_rows)
            & (row_counts > self.set_aside_rows)
        )

    def _gains(
        self, histograms: np.ndarray, left_sums: np.ndarray, total_sums: np.ndarray
    ) -> np.ndarray:
        """Compute the variance reduction from splitting each node after each bin, or zero for invalid splits."""
        right_sums = total_sums - left_sums
        mean_diff = mean_from_sums(left_sums) - mean_from_sums(right_sums)
        gains = left_sums.real * right_sums.real * (mean_diff / total_sums.real) ** 2
        feature_mask = (
            self._draw.random((len(left_sums), len(self.starts) - 1)).argsort(axis=1)
            < self.features
        )
        is_valid = (
            feature_mask.repeat(np.diff(self.starts), axis=1)
            & (histograms.real > 0)
            & (gains >= self.min_gain)
        )
        is_valid &= np.minimum(left_sums.real, right_sums.real) >= self.min_leaf_rows
        return gains * (
            is_valid
            & (np.abs(mean_diff) > _MEAN_TOLERANCE * np.abs(mean_from_sums(total_sums)))
        )

    def add_level(self, histograms: np.ndarray) -> None:
        nodes, parent_means = self.wanted, 0.0
        if self._parents is None:
            self.tree["sums"] = histograms[0, : self.starts[1]].sum()
        else:
            nodes = np.concatenate([nodes, np.where(nodes % 2, nodes + 1, nodes - 1)])
            histograms = np.concatenate([histograms, self._parents - histograms])
            parent_means = np.tile(
                mean_from_sums(self._parents[:, : self.starts[1]].sum(axis=1)), 2
            )
        self.explained += np.einsum(
            "n,nb->b",
            mean_from_sums(self.tree["sums"][nodes]) - parent_means,
            histograms.real,
        )
        is_splittable = self._may_split(nodes)
        nodes, histograms = nodes[is_splittable], histograms[is_splittable]
        left_sums = np.hstack(
            [
                histograms[:, start:end].cumsum(axis=1)
                for start, end in pairwise(self.starts)
            ]
        )
        gains = self._gains(histograms, left_sums, self.tree["sums"][nodes, None])
        to_split = np.flatnonzero(gains.any(axis=1))
        nodes = nodes[to_split]
        best_bins = gains.argmax(axis=1)[to_split]

        tree = self.tree
        left_sums = left_sums[to_split, best_bins]
        left = len(tree) + 2 * np.arange(len(nodes))
        right_sums = tree["sums"][nodes] - left_sums
        tree["feature"][nodes] = feature = (
            np.searchsorted(self.starts, best_bins, side="right") - 1
        )
        tree["left"][nodes], tree["cut"][nodes] = left, best_bins - self.starts[feature]
        tree["gain"][nodes] = gains[to_split, best_bins]
        children = _make_leaves(
            len(tree),
            np.column_stack([left_sums, right_sums]).ravel(),
            tree["depth"][-1] + 1,
        )
        self.tree = np.concatenate([tree, children])
        active = self._may_split(left) | self._may_split(left + 1)
        self.wanted, self._parents = (left + (right_sums.real < left_sums.real))[
            active
        ], histograms[to_split[active]]


def attach_subtrees(tree: np.ndarray, subtrees: dict[int, np.ndarray]) -> np.ndarray:
    """Return a copy of the tree with the given leaves replaced by the subtrees grown from them."""
    parts, node_count = [tree.copy()], len(tree)
    for node, subtree in sorted(subtrees.items()):
        if len(subtree) > 1:
            subtree = subtree.copy()
            subtree["left"] += node_count - 1
            subtree["depth"] += tree["depth"][node]
            parts[0][node] = subtree[0]
            parts.append(subtree[1:])
            node_count += len(subtree) - 1
    return np.concatenate(parts)
