"""Test that task code can be deserialized on executors that do not have the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from meterwise.llm import queries


def test_task_code_deserializes_without_package_installed(
    spark, small_dir, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    pickled_globals = []
    map_in_arrow = dataframe_cls.mapInArrow

    def capture_globals(df, function, schema):
        pickled_globals.append(
            cloudpickle.dumps(
                [function.__globals__.get(name) for name in function.__code__.co_names]
            )
        )
        return map_in_arrow(df, function, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", capture_globals)
    for query in (
        queries.packed_pieces,
        queries.repeated_passages,
        queries.declared_licenses,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.archived_pages,
        queries.near_duplicate_groups,
        queries.token_alignments,
        queries.best_fit_pieces,
        queries.strongest_collocations,
    ):
        query(spark, small_dir)
    script = "import pickle, sys; sys.modules['meterwise'] = None; [*map(pickle.loads, pickle.load(sys.stdin.buffer))]"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(pickled_globals),
        cwd=tmp_path,
        check=True,
    )
