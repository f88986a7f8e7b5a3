"""Spark session utilities: shared scratch space, checkpoints and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwise.sources.files import WorkFolder, join_path, list_names

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")

# Backing directory of each DataFrame returned by ``store``.
_stored_folders: WeakKeyDictionary[DataFrame, WorkFolder] = WeakKeyDictionary()

# Cleanup callbacks for each active ``freeing_scratch`` block.
_cleanups: list[ExitStack] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterwise-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Return a unique directory in shared scratch space. As a context manager, it is deleted on exit."""
    folder = WorkFolder(spark, join_path(get_shared_folder(spark), "meterwise"), label)
    if _cleanups:
        _cleanups[-1].callback(folder.remove)
    return folder


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories and stored tables created during the block by any thread in this process.

    Intended for applications that run one job at a time and write their outputs inside the block.
    """
    _cleanups.append(ExitStack())
    try:
        yield
    finally:
        _cleanups.pop().close()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return the path of a new ``scratch_folder`` that outlives the calling step."""
    return scratch_folder(spark, label).path


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitions and the row order within them.

    Subsequent reads return the same rows even after executor loss.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def store(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Prefer this to ``materialize`` for large tables, as it allows column pruning and predicate pushdown.
    The DataFrame's partitioning is not preserved.
    """
    folder = scratch_folder(df.sparkSession, "stored")
    df.write.parquet(folder.path, partitionBy=partition_by, compression=compression)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _stored_folders[stored_df] = folder
    return stored_df


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def store_compressed(df: DataFrame) -> DataFrame:
    """Call ``store`` with zstd compression and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return store(df, compression="zstd")


def store_in_batches(spark: SparkSession, batches: Iterable[DataFrame]) -> DataFrame:
    """Like ``store_compressed``, but write one or more batches in turn, so only one needs working space at a time.

    Each batch is written before the next is requested, so a generator can then release that batch's inputs.
    """
    folder = scratch_folder(spark, "stored")
    with freeing_shuffles(spark):
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.parquet(
                join_path(folder.path, str(batch_id)), compression="zstd"
            )
    stored_df = spark.read.schema(batch_df.schema).parquet(
        folder.path, recursiveFileLookup=True
    )
    _stored_folders[stored_df] = folder
    return stored_df


def get_stored_batches(table: DataFrame) -> list[DataFrame]:
    """Return the individual batches of a table returned by ``store_in_batches``."""
    spark = table.sparkSession
    folder = _stored_folders[table].path
    names = sorted(list_names(spark, folder), key=int)
    return [
        spark.read.schema(table.schema).parquet(join_path(folder, name))
        for name in names
    ]


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``store``. Call only when they will not be read again."""
    for table in tables:
        _stored_folders.pop(table).remove()


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted values or settings that Spark can read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so that independent Spark jobs share the cluster.

    Results are returned in input order. The threads inherit job groups and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
