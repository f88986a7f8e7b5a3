"""Readers for a data directory, which stores each table as ``<name>.parquet``: a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.sources.files import join_path, is_file
from meterwise.sources.schemas import TABLES, to_ddl

# Limits how much a stream has to reprocess after a restart.
FILES_PER_BATCH = 1000


class MissingColumnError(ValueError):
    """Raised when a stored table is missing a column of its declared schema."""


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def _require_columns(df: DataFrame, name: str) -> None:
    """Raise on missing columns. With an explicit schema, Spark fills them with nulls and filters drop every row."""
    missing = [column for column in TABLES[name] if column not in df.columns]
    if missing:
        raise MissingColumnError(f"Table {name} lacks: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Raise ``MissingColumnError`` if a column is missing.

    Values, including NaN, are left as stored so that filters can still be pushed down to the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    _require_columns(df, name)
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in TABLES[name].items()
        )
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled trips, which have one row per key."""
    return read_table(spark, data_dir, "trips")


def read_scoring_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips to be scored. Rows with the same key are exact duplicates."""
    return read_table(spark, data_dir, "scoring_trips")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream with its declared schema. Files added to its directory arrive as new rows."""
    path = table_path(data_dir, name)
    _require_columns(spark.read.parquet(path), name)
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source requires a directory or glob, so use an exact-match glob for a single file.
    source = (
        join_path(data_dir, f"{{{name}.parquet}}") if is_file(spark, path) else path
    )
    return reader.parquet(source)
