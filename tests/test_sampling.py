"""Test that samples and splits have exact sizes, are uniform and do not depend on partitioning."""

import logging
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.operators import sampling
from meterwise.operators.sampling import (
    sample_exact,
    with_folds,
    with_holdout,
    with_three_way_split,
)
from meterwise.plans.selection import (
    exact_trip_sample,
    holdout_split,
    kfold_assignment,
    three_way_split,
)
from tests.support import (
    as_pandas,
    assert_same_rows,
    collect_by_key,
    query_trip_features,
    physical_plan,
    table,
)


def create_trip_keys_df(spark, count: int):
    return spark.range(count).select(
        F.format_string("key-%06d", "id").alias("trip_key")
    )


def assert_uniformly_sampled(sample_mask: np.ndarray) -> None:
    fraction = sample_mask.mean()
    for decile in np.array_split(sample_mask, 10):
        assert abs(decile.mean() - fraction) < 5 * math.sqrt(
            fraction * (1 - fraction) / len(decile)
        )


@pytest.mark.parametrize(
    "split, column, count, sizes",
    [
        (with_holdout, "split", 11, {"train": 8, "test": 3}),
        (with_holdout, "split", 1, {"test": 1}),
        (with_holdout, "split", 0, {}),
        (lambda df: with_holdout(df, 0.07), "split", 100, {"train": 93, "test": 7}),
        (with_three_way_split, "split", 11, {"train": 6, "validation": 2, "test": 3}),
        (with_three_way_split, "split", 2, {"train": 1, "test": 1}),
        (with_folds, "fold", 11, {0: 4, 1: 4, 2: 3}),
        (with_folds, "fold", 2, {0: 1, 1: 1}),
    ],
)
def test_split_sizes_are_exact(spark, split, column, count, sizes):
    assert (
        Counter(
            collect_by_key(split(create_trip_keys_df(spark, count)), column).values()
        )
        == sizes
    )


def test_split_depends_only_on_keys_and_seed(spark):
    keys_df = create_trip_keys_df(spark, 500)
    baseline_folds = collect_by_key(with_folds(keys_df), "fold")
    assert (
        collect_by_key(
            with_folds(keys_df.withColumn("other", F.lit(1)).repartition(7)), "fold"
        )
        == baseline_folds
    )
    assert collect_by_key(with_folds(keys_df, seed=1), "fold") != baseline_folds


def test_multi_pass_threshold_search_gives_same_split(spark, monkeypatch):
    expected = collect_by_key(with_holdout(create_trip_keys_df(spark, 3000)), "split")
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "FETCHED_TICKETS", 4)
    assert (
        collect_by_key(with_holdout(create_trip_keys_df(spark, 3000)), "split")
        == expected
    )


def test_duplicate_keys_are_assigned_to_same_split(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FETCHED_TICKETS", 4)
    duplicates_df = table(spark, zip(["same"] * 50 + ["other"]), "trip_key string")
    assert with_holdout(duplicates_df).distinct().count() == 2


def test_splitting_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(
        with_three_way_split(create_trip_keys_df(spark, 100))
    )


def test_sample_larger_than_input_warns_or_raises_if_strict(spark, caplog):
    with caplog.at_level(logging.WARNING):
        assert sample_exact(create_trip_keys_df(spark, 5), 6).count() == 5
    assert "only 5" in caplog.text
    with pytest.raises(ValueError, match="only 5"):
        sample_exact(create_trip_keys_df(spark, 5), 6, strict=True)


@pytest.mark.parametrize(
    "job, sizes",
    [
        (holdout_split, {"train": 16_000, "test": 4_000}),
        (three_way_split, {"train": 12_000, "validation": 4_000, "test": 4_000}),
        (kfold_assignment, {0: 6_667, 1: 6_667, 2: 6_666}),
    ],
)
def test_split_jobs_are_exact_and_uniform(spark, medium_dir, job, sizes):
    labels = as_pandas(job(spark, medium_dir)).sort_values("trip_key").iloc[:, 1]
    assert Counter(labels) == sizes
    for label in sizes:
        assert_uniformly_sampled((labels == label).to_numpy())


def test_sample_is_exact_uniform_and_independent_of_holdout(spark, medium_dir):
    sample = as_pandas(exact_trip_sample(spark, medium_dir))
    trips = query_trip_features(medium_dir, "labelled")
    sample_mask = trips.trip_key.isin(sample.trip_key)
    assert sample_mask.sum() == 12_500
    assert_same_rows(sample, trips.loc[sample_mask, sample.columns], tolerance=0)
    assert_uniformly_sampled(sample_mask.to_numpy())
    splits = sample.trip_key.map(
        collect_by_key(holdout_split(spark, medium_dir), "split")
    )
    assert (splits == "test").mean() == pytest.approx(0.2, abs=0.015)
