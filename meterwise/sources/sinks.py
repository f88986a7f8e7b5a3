"""Writers for job outputs: tables, reports, prediction files and logs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.runtime import new_scratch_path
from meterwise.sources.files import (
    WorkFolder,
    join_path,
    create_empty,
    exists,
    is_finished,
    concat_files,
    list_names,
    mark_finished,
    move_file,
)
from meterwise.sources.schemas import CSV_KEY, FARE, KEY

logger = logging.getLogger(__name__)

# Standard CSV: escape quotes by doubling them and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a non-empty nullValue, an unquoted empty field is read as null while a quoted one stays an empty string.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List the part files in a Spark output directory, in row order."""
    names = (name for name in list_names(spark, folder) if name.startswith("part-"))
    return [
        join_path(folder, name)
        for name in sorted(
            names, key=lambda name: (int(name.split("-")[1]), len(name), name)
        )
    ]


class JobOutputs:
    """Manages a job's output directory, which defaults to a new directory in shared scratch space.

    Each output has its own name within the directory. Write methods return the data read back from storage, so
    that downstream steps do not recompute it.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark, self.job = spark, job
        self.folder = str(folder) if folder else new_scratch_path(spark, job)
        logger.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Reserve and return an output path. Reruns may overwrite it, so reject existing paths this job doesn't own."""
        path = join_path(self.folder, name)
        ownership_marker = join_path(self.folder, "_claims", f"{self.job}.{name}")
        if not exists(self.spark, ownership_marker):
            if exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by {self.job}; choose another output folder"
                )
            create_empty(self.spark, ownership_marker)
        return path

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` in the layout expected by the data directory readers."""
        path = self.path(f"{name}.parquet")
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def table_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse the table if a previous run completed it in this directory; otherwise build and write it."""
        path = self.path(f"{name}.parquet")
        if is_finished(self.spark, path):
            logger.info("Reusing %s", path)
            return self.spark.read.parquet(path)
        table = self.table(name, build())
        mark_finished(self.spark, path)
        return table

    def _one_csv_file(self, path: str, df: DataFrame) -> None:
        """Write part files in parallel, then concatenate them in order after a single header."""
        with WorkFolder(self.spark, self.folder, "_staging") as staging_dir:
            rows_dir = join_path(staging_dir, "rows")
            header_dir = join_path(staging_dir, "header")
            df.write.options(**_CSV_OPTIONS).csv(
                rows_dir, header=False, compression="none"
            )
            df.limit(0).write.options(**_CSV_OPTIONS).csv(
                header_dir, compression="none"
            )
            # Native concat requires all files to be in the same directory.
            move_file(
                self.spark,
                _list_part_files(self.spark, header_dir)[0],
                join_path(rows_dir, "header"),
            )
            concat_files(
                self.spark,
                [
                    join_path(rows_dir, "header"),
                    *_list_part_files(self.spark, rows_dir),
                ],
                join_path(rows_dir, "joined"),
            )
            move_file(self.spark, join_path(rows_dir, "joined"), path)

    def csv(self, name: str, df: DataFrame, one_file: bool = False) -> DataFrame:
        """Write ``<name>.csv`` with headers, as a directory of part files or one file replaced atomically on rerun."""
        path = self.path(f"{name}.csv")
        if one_file:
            self._one_csv_file(path, df)
        else:
            df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
        return self.spark.read.schema(df.schema).options(**_CSV_READ_OPTIONS).csv(path)

    def submission(self, predictions: DataFrame, one_file: bool = False) -> DataFrame:
        """Write ``submission.csv`` with the columns ``key`` and ``fare_amount``. Null fares become empty fields."""
        submission_df = self.csv(
            "submission", predictions.select(F.col(KEY).alias(CSV_KEY), FARE), one_file
        )
        return submission_df.withColumnRenamed(CSV_KEY, KEY)

    def append_log(self, name: str, lines: DataFrame) -> None:
        """Append a DataFrame with a single string column to ``<name>.log``."""
        lines.write.mode("append").text(self.path(f"{name}.log"))

    def read_log(self, name: str) -> DataFrame:
        """Read ``<name>.log`` into a single ``log_line`` column."""
        return self.spark.read.text(self.path(f"{name}.log")).toDF("log_line")
