"""Histogram-based tree training on a large training matrix, cached as blocks of bin indices.

Spark ML caches several objects per row and iterates over them at every level of every tree. Here a row takes one byte
per feature and eight for its target. At each level, tasks aggregate their blocks into histograms, whose size is
bounded by the hyperparameters alone, and Spark sums the results. The training data is not downsampled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from copy import copy
from operator import add
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterwise.ml import tree_kernels
from meterwise.ml.training import FEATURES, LABEL, get_row_count
from meterwise.ml.tree_kernels import (
    Block,
    Growth,
    EnsembleTraverser,
    update_histograms,
    draw_sample_counts,
    configure_malloc,
    find_leaves,
)
from meterwise.runtime import scratch_folder, register_module_by_value
from meterwise.sources.files import join_path

register_module_by_value(tree_kernels.__name__)

# Below this size, task startup dominates, and Spark ML's built-in learners start tasks faster than Python workers.
BINNED_FROM_ROWS = 250_000

# Blocks are sized to fit in the CPU cache. Each core gets one task, provided the rows per task stay within TASK_ROWS.
BLOCK_ROWS = 65_536
TASK_ROWS = (200_000, 16_000_000)

# Checkpoint the blocks after this many updates to limit recomputation when an executor is lost.
CHANGES_BETWEEN_SAVES = 16

# Up to these task and node counts, partial sums go straight to the driver. Above them, executors merge them first.
_UNMERGED_TASKS = 32
_UNMERGED_NODES = 256

# A tree and each node's contribution to the prediction.
Step = tuple[np.ndarray, np.ndarray]


def should_use_binning(train: DataFrame) -> bool:
    """Return whether trees train faster on ``BinnedRows``, based only on the row count."""
    return get_row_count(train) >= BINNED_FROM_ROWS


def _quantile_thresholds(
    sample: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the sample, zero-padded to ``expected_rows``, into roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 1e-6:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum().tolist()
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    target_count = expected_rows / max_bins
    for idx, midpoint in enumerate(midpoints):
        if abs(cumulative_counts[idx] - target_count) < abs(
            cumulative_counts[idx + 1] - target_count
        ):
            thresholds.append(midpoint)
            target_count += expected_rows / max_bins
    return np.array(thresholds)


def bin_thresholds(train: DataFrame, max_bins: int, seed: int) -> list[np.ndarray]:
    """Return each feature's candidate split thresholds, matching those of Spark ML's trees for this seed.

    Uses the same sample as Spark ML: about ``max_bins`` squared rows or 10,000, whichever is larger. Sampling runs in
    the JVM because the Python sampler would select different rows.
    """
    spark = train.sparkSession
    row_count = get_row_count(train)
    features_jdf = train.select(FEATURES)._jdf
    fraction = min(max(max_bins**2, 10_000) / row_count, 1.0)
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_jrdd = features_jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_jrdd, features_jdf.schema()), spark
    )
    values = np.array(
        [row[0] for row in sample_df.select(vector_to_array(FEATURES)).collect()]
    )
    return [
        _quantile_thresholds(column, fraction * row_count, max_bins)
        for column in values.T
    ]


def _build_blocks(matrix: DataFrame, thresholds: Sequence[np.ndarray]) -> RDD[Block]:
    """Split each partition into binned blocks. Block keys seed row sampling, making it reproducible on any cluster."""
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))
    block_rows = BLOCK_ROWS

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = batch[0].flatten().to_numpy().reshape(len(batch), len(thresholds))
        targets = batch[1].to_numpy(zero_copy_only=False).copy()
        if not (np.isfinite(values).all() and np.isfinite(targets).all()):
            raise ValueError("Trees need finite features and fares")
        return (
            np.array(list(map(np.searchsorted, thresholds, values.T)), bin_dtype),
            targets,
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if binned_batches := list(map(bin_batch, batches)):
            bins, targets = map(np.hstack, zip(*binned_batches, strict=True))
            for block_idx, rows in enumerate(
                np.array_split(np.arange(len(targets)), -(-len(targets) // block_rows))
            ):
                key = {"part": TaskContext.get().partitionId(), "number": block_idx + 1}
                yield pa.RecordBatch.from_pylist(
                    [
                        key
                        | {
                            "bins": bins[:, rows].tobytes(),
                            "targets": targets[rows].tobytes(),
                        }
                    ]
                )

    def deserialize_block(row: Row) -> Block:
        bins = np.frombuffer(row.bins, bin_dtype).reshape(len(thresholds), -1)
        return (row.part, row.number), bins, np.frombuffer(row.targets)

    arrays_df = matrix.select(vector_to_array(FEATURES), F.col(LABEL).cast("double"))
    return arrays_df.mapInArrow(
        serialize_blocks, "part long, number long, bins binary, targets binary"
    ).rdd.map(deserialize_block)


class BinnedRows:
    """Binned rows from ``build_training_matrix``, with fares as the initial targets. Unpersisted on context exit."""

    def __init__(self, matrix: DataFrame, thresholds: Sequence[np.ndarray]):
        self.spark = matrix.sparkSession
        self.thresholds = thresholds
        self.count = get_row_count(matrix)
        self.starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
        max_tasks, min_tasks = (
            math.ceil(self.count / rows_per_task) for rows_per_task in TASK_ROWS
        )
        self.tasks = max(
            min(self.spark.sparkContext.defaultParallelism, max_tasks), min_tasks
        )
        blocks = _build_blocks(matrix, thresholds)
        blocks_per_partition = math.ceil(
            self.count / blocks.getNumPartitions() / BLOCK_ROWS
        )
        repartitioned = (
            blocks.keyBy(lambda block: block[0][0] * blocks_per_partition + block[0][1])
            .partitionBy(self.tasks, int)
            .values()
        )
        self.blocks = repartitioned.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._files = ExitStack()
        self._cached = ExitStack()
        self._outdated = ExitStack()
        self._files.callback(repartitioned.cleanShuffleDependencies)
        self._cached.callback(repartitioned.unpersist)
        # A single-leaf tree shifts all targets equally, so defer it as an offset until the next block update.
        self._changes, self._offset = 0, 0.0
        # The update count and offset after each ``subtract``, and the targets' mean and mean square by update count.
        self._history: list[tuple[int, float]] = []
        self._moments: dict[int, complex] = {}

    def __enter__(self) -> BinnedRows:
        return self

    def __exit__(self, *_) -> None:
        with self._files, self._outdated:
            self._cached.close()

    def borrowed(self) -> BinnedRows:
        """Return a copy for another fit that updates and frees only its own blocks. The original must outlive it."""
        clone = copy(self)
        clone._files, clone._cached, clone._outdated = (
            ExitStack(),
            ExitStack(),
            ExitStack(),
        )
        clone._history, clone._moments = list(self._history), dict(self._moments)
        return clone

    def _replace_blocks(self, blocks: RDD[Block]) -> None:
        """Replace the blocks, keeping the old ones cached until the next pass materializes the new ones."""
        self._outdated.push(self._cached.pop_all())
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.callback(self.blocks.unpersist)

    def _saved(self, blocks: RDD[Block]) -> RDD[Block]:
        """Checkpoint blocks to shared storage and reload them with the same partitioning. Deletes earlier files."""
        with ExitStack() as cleanup:
            path = cleanup.enter_context(scratch_folder(self.spark, "binned"))
            blocks.saveAsPickleFile(path, batchSize=1)
            self._files.close()
            self._files = cleanup.pop_all()
        partitions = (
            blocks.context.pickleFile(join_path(path, f"part-{task:05}"), 1)
            for task in range(self.tasks)
        )
        return blocks.context.union([partition.coalesce(1) for partition in partitions])

    def _sum(self, partial_sums: RDD[np.ndarray]) -> np.ndarray:
        total = (
            partial_sums.reduce(add)
            if self.tasks <= _UNMERGED_TASKS
            else partial_sums.treeReduce(add)
        )
        self._outdated.close()
        return total

    def histograms(
        self, builders: Sequence[Growth], fraction: float | None
    ) -> list[np.ndarray]:
        """Compute all trees' pending node histograms in one pass, sampling rows per tree with ``draw_sample_counts``.

        If there are several trees, all at the root and each sampling most rows, the full histogram is computed once
        and each tree only aggregates the rows to subtract from it.
        """
        starts = self.starts
        requests = [
            (builder.seed, builder.tree, builder.wanted) for builder in builders
        ]
        ends = np.cumsum([len(builder.wanted) for builder in builders])
        needs_moments = self._changes not in self._moments
        use_complement = (
            len(builders) > 1
            and (fraction or 0) > 0.5
            and all(len(builder.tree) == 1 for builder in builders)
        )

        def aggregate_partition(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
            configure_malloc()
            sums = np.zeros((ends[-1] + 1, starts[-1]), complex)
            full_histogram = np.zeros((1, starts[-1]), complex)
            tree_histograms = np.split(sums, ends[:-1])
            traverser = EnsembleTraverser([tree for _, tree, _ in requests])
            for block in blocks:
                if needs_moments:
                    sums[-1, 0] += complex(block[2].sum(), np.square(block[2]).sum())
                for hist, (seed, tree, nodes), leaves in zip(
                    tree_histograms, requests, traverser.leaves(block[1]), strict=True
                ):
                    counts = draw_sample_counts(
                        [*seed, *block[0]], len(leaves), fraction
                    )
                    update_histograms(
                        hist,
                        starts,
                        tree,
                        nodes,
                        block,
                        1 - counts if use_complement else counts,
                        leaves,
                    )
                if use_complement:
                    update_histograms(
                        full_histogram,
                        starts,
                        tree,
                        nodes,
                        block,
                        np.ones_like(counts),
                        leaves,
                    )
            if use_complement:
                sums[:-1] = full_histogram - sums[:-1]
            yield sums

        partial_sums = self.blocks.mapPartitions(aggregate_partition)
        if len(builders) > 1 and ends[-1] > _UNMERGED_NODES:
            by_tree = partial_sums.flatMap(
                lambda sums: enumerate(np.split(sums, ends[:-1]))
            ).reduceByKey(add, self.tasks, int)
            total = np.concatenate([sums for _, sums in sorted(by_tree.collect())])
            by_tree.cleanShuffleDependencies()
        else:
            total = self._sum(partial_sums)
        self._moments.setdefault(self._changes, total[-1, 0] / self.count)
        return np.split(total[:-1] - 1j * self._offset * total[:-1].real, ends[:-1])

    def grow(self, builders: Sequence[Growth], fraction: float | None) -> None:
        """Grow the trees to completion, with one pass over the data per level."""
        while builders := [builder for builder in builders if len(builder.wanted)]:
            for builder, histograms in zip(
                builders, self.histograms(builders, fraction), strict=True
            ):
                builder.add_level(histograms)

    def subtract(self, steps: Sequence[Step]) -> None:
        """Subtract the steps' predictions from the targets, leaving the residuals."""
        offset = self._offset = self._offset + sum(
            values[0] for tree, values in steps if len(tree) == 1
        )
        split_steps = [(tree, values) for tree, values in steps if len(tree) > 1]

        def compute_residuals(block: Block) -> Block:
            configure_malloc()
            key, bins, targets = block
            return (
                key,
                bins,
                targets
                - sum(
                    (
                        values.take(find_leaves(tree, bins))
                        for tree, values in split_steps
                    ),
                    offset,
                ),
            )

        if split_steps:
            self._changes, self._offset = self._changes + 1, 0.0
            blocks = self.blocks.map(compute_residuals)
            self._replace_blocks(
                blocks if self._changes % CHANGES_BETWEEN_SAVES else self._saved(blocks)
            )
        self._history.append((self._changes, self._offset))

    def errors_so_far(self) -> list[float]:
        """Return the mean squared residual after each ``subtract``, using moments recorded during histogram passes."""
        if self._changes not in self._moments:
            self.histograms(
                [Growth(self.starts, [0], depth=0, features=0, min_leaf_rows=1)], 1.0
            )
        history = (
            (self._moments[update_count], offset)
            for update_count, offset in self._history
        )
        return [
            max(moments.imag - 2 * offset * moments.real + offset**2, 0.0)
            for moments, offset in history
        ]

    def errors_after(self, steps: Sequence[Step]) -> list[float]:
        """Return the mean squared residual after each successive step, without modifying the targets."""
        offset = self._offset

        def sum_squared_errors(block: Block) -> np.ndarray:
            _, bins, targets = block
            residuals = targets - offset
            sums = np.empty(len(steps))
            for idx, (tree, values) in enumerate(steps):
                residuals -= (
                    values.take(find_leaves(tree, bins)) if len(tree) > 1 else values[0]
                )
                sums[idx] = np.square(residuals).sum()
            return sums

        return (self._sum(self.blocks.map(sum_squared_errors)) / self.count).tolist()


class SharedBins(ExitStack):
    """A cache of binned training and validation matrices, shared across fits and unpersisted on context exit."""

    def __init__(self, train: DataFrame, validation: DataFrame):
        super().__init__()
        self._matrices = (train, validation)
        self._lock = Lock()
        self._binned: dict[tuple[int, int], list[BinnedRows]] = {}

    def borrowed(self, max_bins: int, seed: int) -> list[BinnedRows]:
        """Return the training and validation rows for one fit, binned using ``bin_thresholds``. Thread-safe."""
        with self._lock:
            if (max_bins, seed) not in self._binned:
                thresholds = bin_thresholds(self._matrices[0], max_bins, seed)
                self._binned[max_bins, seed] = [
                    self.enter_context(BinnedRows(df, thresholds))
                    for df in self._matrices
                ]
            return [rows.borrowed() for rows in self._binned[max_bins, seed]]
