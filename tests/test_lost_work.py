"""Test that jobs that rank, sample or sort rows stay deterministic when tasks are killed and shuffle output is lost."""

import pytest
from meterwise.plans.selection import holdout_split, trips_sorted_by_distance
from meterwise.sources.tables import read_trips
from tests.support import as_pandas, assert_same_rows, losing_work


@pytest.mark.parametrize("job", [trips_sorted_by_distance, holdout_split])
def test_results_are_unchanged_after_task_failure_and_shuffle_loss(
    spark, small_dir, tmp_path, many_partitions, job
):
    read_trips(spark, small_dir).repartition(8).write.parquet(
        str(tmp_path / "trips.parquet")
    )
    expected = as_pandas(job(spark, str(tmp_path)))
    with losing_work(spark) as affected_jobs:
        for _ in range(20):
            assert_same_rows(job(spark, str(tmp_path)), expected)
            if affected_jobs:
                break
    assert affected_jobs
