"""The materialized, deterministically partitioned training matrix used by every regressor."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.runtime import (
    CONCURRENT_ACTIONS,
    run_concurrently,
    freeing_shuffles,
    materialize,
)
from meterwise.sources.schemas import FARE, KEY

FEATURES = "features"
LABEL = FARE
PREDICTION = "prediction"

# Tree learners shuffle one set of histograms per partition, so large partitions are preferred. Small tables are
# still split into a few partitions, using the smaller target size, to keep several cores busy.
PARTITION_ROWS = 500_000
SMALL_PARTITION_ROWS = 50_000
SMALL_TABLE_PARTITIONS = 8

# Per-core limit on the total number of rows cached by concurrent fits.
CACHED_ROWS_PER_CORE = 1_000_000

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_row_count(df: DataFrame) -> int:
    """Return the row count of a DataFrame whose contents do not change.

    The count is cached because counting the output of ``build_training_matrix`` reads entire rows.
    """
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]


def get_partition_count(row_count: int) -> int:
    """Derive the partition count from the row count alone, so a seed gives the same model on any cluster."""
    small_table_partitions = min(
        math.ceil(row_count / SMALL_PARTITION_ROWS), SMALL_TABLE_PARTITIONS
    )
    return max(math.ceil(row_count / PARTITION_ROWS), small_table_partitions, 2)


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build the stage that assembles columns into the ``features`` vector. Missing values become NaN."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol=FEATURES, handleInvalid="keep"
    )


def build_training_matrix(
    df: DataFrame,
    feature_cols: Sequence[str],
    carry: Sequence[str] = (),
    key: str = KEY,
) -> DataFrame:
    """Materialize the key, the ``carry`` passthrough columns, the fare and the ``features`` vector for reuse.

    Learners draw random numbers row by row within a partition. Rows are therefore partitioned and sorted by
    a hash of the unique key, which makes a fit independent of the input's physical layout.
    """
    selected_df = df.select(key, *carry, LABEL, *feature_cols)
    with freeing_shuffles(df.sparkSession):
        count = df.count()
        sorted_df = selected_df.repartition(
            get_partition_count(count), key
        ).sortWithinPartitions(F.xxhash64(key), key)
        matrix_df = materialize(
            build_assembler(feature_cols).transform(sorted_df).drop(*feature_cols)
        )
    _row_counts[matrix_df] = count
    return matrix_df


def require_non_empty(train: DataFrame) -> None:
    """Raise a clear error if the training set is empty, rather than failing deep inside a learner."""
    if train.isEmpty():
        raise ValueError("No trips are left to train on")


def get_fit_parallelism(train: DataFrame) -> int:
    """Return the number of fits to run concurrently on this training set.

    Concurrent fits use otherwise idle cores on a small table. However, each fit caches its own copy of the data. On a
    large table, where one fit already saturates the cores, the copies would only evict each other from memory.
    """
    max_cached_rows = (
        CACHED_ROWS_PER_CORE * train.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        max(max_cached_rows // max(get_row_count(train), 1), 1), CONCURRENT_ACTIONS
    )


def fit_all(
    train: DataFrame, learners: Mapping[str, Callable[[DataFrame], Model]]
) -> dict[str, Model]:
    """Fit each named learner on the same training set, with as much concurrency as its size allows."""
    models = run_concurrently(
        train.sparkSession,
        lambda fit: fit(train),
        learners.values(),
        get_fit_parallelism(train),
    )
    return dict(zip(learners, models, strict=True))
