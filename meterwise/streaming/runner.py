"""Run streaming queries over all available input with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterwise.sources.sinks import JobOutputs

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in the block, as keyed state outgrows memory. An explicit provider is kept."""
    is_configured = spark.conf.get(STATE_STORE_SETTING, None) is not None
    if not is_configured:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(STATE_STORE_SETTING)


def _run_available_now(writer: DataStreamWriter, outputs: JobOutputs) -> None:
    with _use_rocksdb_state_store(outputs.spark):
        query = (
            writer.option("checkpointLocation", outputs.path("progress"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream: DataFrame, outputs: JobOutputs, name: str, *partition_by: str
) -> DataFrame:
    """Append the stream to a table and return the table. The sink's commit log hides files from uncommitted batches."""
    path = outputs.path(f"{name}.parquet")
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_available_now(
        writer.partitionBy(*partition_by) if partition_by else writer, outputs
    )
    return outputs.spark.read.schema(stream.schema).parquet(path)


def foreach_update_batch(
    stream: DataFrame,
    outputs: JobOutputs,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch's updated rows and ID. A restart may replay the last batch."""
    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), outputs
    )
