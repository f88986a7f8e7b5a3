"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
_FINISHED_MARKER = "_FINISHED"


def join_path(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its filesystem scheme, so that it resolves identically on every machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file unless the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its filesystem, overwriting ``target`` atomically where supported."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, source_path = _get_fs_and_path(spark, source)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source_path, hadoop.Path(target), rename_options
    )


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file atomically, so that readers never see partial content."""
    temp_path = join_path(folder, f"_{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move_file(spark, temp_path, join_path(folder, name))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def concat_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate ``sources`` into a new file. The source files may be deleted in the process.

    Filesystems with native concat, such as HDFS, copy no data. On others, it is streamed through a small buffer.
    """
    hadoop = spark._jvm.org.apache.hadoop
    fs, target_path = _get_fs_and_path(spark, target)
    parts = [
        part for part in map(hadoop.fs.Path, sources) if fs.getFileStatus(part).getLen()
    ]
    if parts and fs.hasPathCapability(
        target_path, hadoop.fs.CommonPathCapabilities.FS_CONCAT
    ):
        parts_array = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
        parts_array[:] = parts
        fs.create(target_path, False).close()
        fs.concat(target_path, parts_array)
        return
    with closing(fs.create(target_path, False)) as output_stream:
        for part in parts:
            with closing(fs.open(part)) as input_stream:
                input_stream.transferTo(output_stream)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory to a new path, which may be on another filesystem."""
    fs, source_path = _get_fs_and_path(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source_path, *_get_fs_and_path(spark, target), False, fs.getConf()
    )


class WorkFolder:
    """A uniquely named working directory under ``parent`` that can be deleted without affecting other data."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = join_path(parent, f"{label}-{uuid.uuid4().hex}")

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_) -> None:
        self.remove()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create a completion marker to record that ``folder`` has been fully written."""
    create_empty(spark, join_path(folder, _FINISHED_MARKER))


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Check for the completion marker. Return False if ``folder`` is missing or only partially written."""
    return exists(spark, join_path(folder, _FINISHED_MARKER))
