"""Jobs that sort, sample and split trips. Results are independent of partitioning and physical row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.geo import MIN_DISTANCE_KM
from meterwise.operators.cleaning import (
    TIGHT,
    WIDE8,
    has_finite_coordinates,
    nullify_non_finite,
)
from meterwise.operators.features import CENTS, DISTANCE, select_fare_distances
from meterwise.operators.ranking import with_position
from meterwise.operators.sampling import (
    SEED,
    sample_exact,
    with_folds,
    with_holdout,
    with_three_way_split,
)
from meterwise.operators.slicing import head_rows, head_split, tail_rows
from meterwise.plans.steps import load_cleaned_trips
from meterwise.sources.schemas import KEY
from meterwise.sources.tables import read_scoring_trips, read_trips


def _read_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir).select(KEY)


def trips_sorted_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 0-based row numbers to cleaned trips, ordered by distance and then key, both globally and per fare."""
    trips = select_fare_distances(
        load_cleaned_trips(spark, data_dir, WIDE8), MIN_DISTANCE_KM
    )
    sort_cols = [DISTANCE, KEY]
    ranked = with_position(
        with_position(trips, sort_cols, [CENTS], position="fare_position"), sort_cols
    )
    return ranked.select("position", KEY, CENTS, "fare_position", DISTANCE)


def first_trips(spark: SparkSession, data_dir: str, rows: int = 100_000) -> DataFrame:
    """Return the first ``rows`` trips in key order."""
    return nullify_non_finite(head_rows(read_trips(spark, data_dir), rows, KEY))


def tail_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last city trips by key as a validation set, one per distinct scoring key with finite coordinates."""
    num_rows = (
        read_scoring_trips(spark, data_dir)
        .filter(has_finite_coordinates())
        .agg(F.count_distinct(KEY))
        .first()[0]
    )
    return tail_rows(load_cleaned_trips(spark, data_dir, TIGHT), num_rows, KEY)


def positional_split(
    spark: SparkSession, data_dir: str, train_rows: int = 50_000
) -> DataFrame:
    """Number the trips in key order and assign the first ``train_rows`` to the training set."""
    return head_split(_read_trip_keys(spark, data_dir), train_rows, KEY)


def exact_trip_sample(
    spark: SparkSession, data_dir: str, rows: int = 12_500, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of exactly ``rows`` trips. If fewer exist, log a warning and return all."""
    return nullify_non_finite(sample_exact(read_trips(spark, data_dir), rows, seed))


def holdout_split(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Randomly split trips into training and test sets, holding out exactly ``test_fraction`` of rows, rounded up."""
    return with_holdout(_read_trip_keys(spark, data_dir), test_fraction, seed)


def three_way_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly split trips into training, validation and test sets of exactly 60%, 20% and 20%."""
    return with_three_way_split(_read_trip_keys(spark, data_dir), seed=seed)


def kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Randomly assign trips to folds whose sizes differ by at most one."""
    return with_folds(_read_trip_keys(spark, data_dir), folds, seed)
