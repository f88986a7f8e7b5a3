"""Test scratch storage, concurrency and executor dependencies."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from meterwise.operators.fingerprints import digest, fingerprint
from meterwise.runtime import run_concurrently, release, get_shared_folder, store
from meterwise.sources.files import exists
from tests.support import table


def mock_session_without_scratch_dir(master: str):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_scratch_dir("yarn"))


def test_local_session_creates_and_reuses_checkpoint_dir():
    session = mock_session_without_scratch_dir("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session) is not None


def test_store_writes_to_checkpoint_dir(spark):
    files = store(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_release_only_deletes_stored_tables(spark):
    stored_df = store(spark.range(3))
    files = stored_df.inputFiles()
    with pytest.raises(KeyError):
        release(spark.read.parquet(*files))
    assert all(exists(spark, file) for file in files)
    release(stored_df)
    assert not any(exists(spark, file) for file in files)


def test_fingerprints_depend_on_content_but_not_order(spark):
    tables = [
        [],
        [(1, None)],
        [(None, 1)],
        [(1, None)] * 3,
        [(1, 2), (3, 4)],
        [(1, 4), (3, 2)],
        [(3, 4), (1, 2)],
    ]
    *distinct, reordered = (
        fingerprint(table(spark, rows, "`a.b` int, c int")) for rows in tables
    )
    assert len(set(distinct)) == 6 and reordered == distinct[4]
    assert (
        digest({"a": 1, "b": 2})
        == digest({"b": 2.0, "a": 1})
        != digest({"a": 2, "b": 1})
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [30, 1, 20]
    ) == [30, 1, 20]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
