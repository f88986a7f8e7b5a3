"""Ways to get at tables, to compare them, and to disturb the jobs that make them."""

from __future__ import annotations

import os
import random
import threading
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from meterwise.runtime import get_shared_folder, create_small_table
from meterwise.sources.schemas import TABLES, TRIPS, to_ddl
from meterwise.sql_checks import with_featured_trips


def table(spark: SparkSession, rows, schema: str, partitions: int = 3) -> DataFrame:
    """Rows spread over several partitions."""
    return create_small_table(spark, rows, schema).repartition(partitions)


def create_trips_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return table(spark, ([row[name] for name in TRIPS] for row in trips), to_ddl(TRIPS))


def create_points_df(spark: SparkSession, points) -> tuple[DataFrame, list[str]]:
    """Points under keys that sort as they come, and the names of their columns."""
    columns = [f"x{axis}" for axis in range(len(points[0]))]
    rows = ((f"k{at:05}", *map(float, point)) for at, point in enumerate(points))
    return (
        table(
            spark,
            rows,
            "trip_key string, " + ", ".join(f"{name} double" for name in columns),
        ),
        columns,
    )


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_by_key(df: DataFrame, column: str, key: str = "trip_key") -> dict:
    return {row[key]: row[column] for row in df.collect()}


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """The result of DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pandas()


def query_trip_features(data_dir: str, source: str) -> pd.DataFrame:
    """Trips with their features as SQL works them out, from ``labelled``, ``scoring`` or ``studied``."""
    return run_sql(
        data_dir,
        with_featured_trips(f"SELECT DISTINCT * FROM {source} ORDER BY trip_key"),
    )


def read_csv(folder: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


def _sort_rows(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.reset_index(drop=True)
    if "features" in frame:
        frame = frame.drop(columns="features").join(
            pd.DataFrame(frame["features"].tolist())
        )
    exact_first = sorted(frame.columns, key=lambda name: frame[name].dtype.kind == "f")
    return frame.sort_values(exact_first, ignore_index=True)


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame, tolerance=1e-6
) -> None:
    """The same columns, types and rows, in any order."""
    actual, expected = (
        _sort_rows(as_pandas(x) if isinstance(x, DataFrame) else x)
        for x in (actual, expected)
    )
    for name in {"distance", "positive_distance"} & set(actual.columns):
        # Under a metre, the last bit of a cosine decides the distance, and libraries differ in it.
        for frame in (actual, expected):
            frame[name] = frame[name].mask(frame[name].between(0, 0.001), 0.0)
    pd.testing.assert_frame_equal(actual, expected, rtol=tolerance, atol=tolerance)


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[set[int]]:
    """Do to a local session what lost executors do to a cluster: end the running tasks and lose all shuffle output.

    That happens at most once in a Spark job, so that no stage runs out of attempts. Gives the ids of the jobs hit.
    """
    context = spark.sparkContext._jsc.sc()
    status = spark.sparkContext.statusTracker()
    done = threading.Event()
    hit = set()
    draw = random.Random(0)

    def strike() -> None:
        while not done.wait(draw.uniform(0.01, 0.4)):
            active = set(status.getActiveJobsIds())
            if active and active.isdisjoint(hit):
                hit.update(active)
                context.env().mapOutputTracker().removeOutputsOnExecutor("driver")
                for task in (
                    context.taskScheduler().taskIdToTaskSetManager().keySet().toArray()
                ):
                    context.killTaskAttempt(task, False, "lost")

    with ThreadPoolExecutor(1) as pool:
        striking = pool.submit(strike)
        try:
            yield hit
        finally:
            done.set()
        striking.result()


def scratch_files(spark: SparkSession) -> dict[Path, int]:
    """The size of each file in the shared folder of a local session."""
    return {
        file: file.stat().st_size
        for file in Path(get_shared_folder(spark)).rglob("*")
        if file.is_file()
    }


def scratch_bytes_since(spark: SparkSession, earlier: dict[Path, int]) -> int:
    return sum(
        size for file, size in scratch_files(spark).items() if file not in earlier
    )


@contextmanager
def leaving_no_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Fails unless the shuffle files that a local session writes in the block are gone soon after it."""
    folders = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def files() -> set[str]:
        return {
            name
            for folder in folders
            for *_, names in os.walk(folder)
            for name in names
            if "shuffle" in name
        }

    earlier = files()
    yield
    deadline = time.monotonic() + 10
    while files() - earlier and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - earlier


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def force_binned_training(monkeypatch, *learners: type) -> None:
    """From here on any table is binned, into several blocks and tasks, and these Spark ML learners cannot be used."""
    sizes = {
        "BINNED_FROM_ROWS": 0,
        "BLOCK_ROWS": 300,
        "TASK_ROWS": (500, 10**6),
        "CHANGES_BETWEEN_SAVES": 3,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(f"meterwise.ml.binned.{name}", size)
    for learner in learners:
        monkeypatch.setattr(learner, "fit", None)
