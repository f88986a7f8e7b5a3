"""Checkpoint the results of long-running steps so that an interrupted job can resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators.fingerprints import digest, fingerprint
from meterwise.sources.files import (
    join_path,
    create_empty,
    is_finished,
    list_names,
    mark_finished,
)

_INPUT_MARKER_PREFIX = "_input-"


def bind_folder_to_inputs(
    spark: SparkSession, work_dir: str, inputs: Iterable[DataFrame]
) -> None:
    """Bind a work directory to file-based input tables, or raise ``ValueError`` if it is bound to different inputs.

    Tables are fingerprinted by each file's name, size, modification time and row count, so no text is read.
    """
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    ]
    marker = _INPUT_MARKER_PREFIX + digest(
        *(fingerprint(df.select(metadata_cols)) for df in inputs)
    )
    if any(
        name.startswith(_INPUT_MARKER_PREFIX) and name != marker
        for name in list_names(spark, work_dir)
    ):
        raise ValueError(f"{work_dir} holds work on other input; choose a new folder")
    create_empty(spark, join_path(work_dir, marker))


def load_or_build(
    spark: SparkSession, checkpoint_dir: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``checkpoint_dir``, building and writing it first if none exists.

    Each attempt writes to its own subdirectory, so partial output from an interrupted one is never read or overwritten.
    """
    for name in sorted(list_names(spark, checkpoint_dir)):
        if is_finished(spark, join_path(checkpoint_dir, name)):
            return spark.read.parquet(join_path(checkpoint_dir, name))
    attempt_dir = join_path(checkpoint_dir, uuid.uuid4().hex)
    build().write.parquet(attempt_dir)
    mark_finished(spark, attempt_dir)
    return spark.read.parquet(attempt_dir)
