"""Pipeline steps shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.geo import MIN_DISTANCE_KM
from meterwise.ml.evaluation import get_feature_importances, regression_metrics
from meterwise.ml.power import PowerModel, fit_feature_transform
from meterwise.ml.scoring import with_predictions
from meterwise.ml.training import FEATURES, build_training_matrix
from meterwise.operators.cleaning import TIGHT, CleaningPreset, has_valid_pickup_time
from meterwise.operators.features import (
    AIRPORT_FEATURES,
    BASE_FEATURES,
    CENTS,
    DISTANCE,
    with_fare_cents,
    with_features,
)
from meterwise.operators.outliers import UPPER_TAIL, filter_inliers, mark_by_zscore
from meterwise.operators.sampling import with_holdout
from meterwise.runtime import store
from meterwise.sources.schemas import FARE, KEY
from meterwise.sources.sinks import JobOutputs
from meterwise.sources.tables import read_scoring_trips, read_table, read_trips

# Per-fare analyses cover multiples of 0.50 up to 300 that have at least MIN_STUDIED_TRIPS trips.
HALF_UNIT_CENTS = 50
MAX_STUDIED_CENTS = 30_000
MIN_STUDIED_TRIPS = 3

# The most common fare, used as the example in single-fare distance analyses.
EXAMPLE_CENTS = 650

REPORTED_PERCENTILES = tuple(range(10, 101, 5))


def load_cleaned_trips(
    spark: SparkSession, data_dir: str, preset: CleaningPreset
) -> DataFrame:
    """Load the labelled trips that pass a cleaning preset."""
    return preset.keep(read_trips(spark, data_dir))


def _quarantine_invalid_times(trips: DataFrame, outputs: JobOutputs) -> None:
    outputs.table("unreadable_times", trips.filter(~has_valid_pickup_time()))


def filter_valid_times(trips: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Return trips with a valid pickup time and quarantine the rest in ``unreadable_times``."""
    _quarantine_invalid_times(trips, outputs)
    return trips.filter(has_valid_pickup_time())


def materialize_features(trips: DataFrame, at_least: float = 0.0) -> DataFrame:
    """Materialize each trip's key, fare and features to avoid recomputing them on each model preparation pass."""
    features_df = with_fare_cents(with_features(trips, at_least))
    return store(features_df.select(KEY, FARE, CENTS, *AIRPORT_FEATURES, "rush_time"))


def load_model_trips(
    spark: SparkSession,
    data_dir: str,
    preset: CleaningPreset,
    outputs: JobOutputs | None = None,
    at_least: float = 0.0,
) -> DataFrame:
    """Return materialized features for the trips that pass a preset and have a valid pickup time.

    If ``outputs`` is given, all trips with an invalid pickup time are quarantined there.
    """
    trips = read_trips(spark, data_dir)
    if outputs:
        _quarantine_invalid_times(trips, outputs)
    # The hour is null only for invalid timestamps. Filtering before materializing would parse each one an extra time.
    return materialize_features(preset.keep(trips), at_least).filter(
        F.col("hour").isNotNull()
    )


def load_distinct_scoring_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per scoring key. Rows that share a key are exact duplicates, so ``distinct()`` is sufficient."""
    return read_scoring_trips(spark, data_dir).distinct()


def load_distinct_deliveries(
    spark: SparkSession, data_dir: str, preset: CleaningPreset
) -> DataFrame:
    """Load deduplicated feed deliveries that pass a preset. Rows that share a ``delivery_id`` are duplicates."""
    return (
        preset.keep(read_table(spark, data_dir, "trip_feed"))
        .drop("received_at")
        .distinct()
    )


def is_half_unit_fare() -> Column:
    return (F.col(CENTS) % HALF_UNIT_CENTS == 0) & F.col(CENTS).between(
        0, MAX_STUDIED_CENTS
    )


def in_split(name: str) -> Column:
    return F.col("split") == name


def rename_count_to_trips(df: DataFrame) -> DataFrame:
    """Rename the operators' count column ``n`` to ``trips`` for reporting."""
    return df.withColumnRenamed("n", "trips")


def load_tuning_trips(
    spark: SparkSession, data_dir: str, outputs: JobOutputs
) -> DataFrame:
    """Load city trips with ``load_model_trips`` and hold out a random 20% validation split for evaluating trials."""
    return with_holdout(
        load_model_trips(spark, data_dir, TIGHT, outputs, MIN_DISTANCE_KM),
        held_out="validation",
    )


def build_boosting_matrices(
    trips: DataFrame,
) -> tuple[DataFrame, DataFrame, PowerModel]:
    """Return the training matrix, the validation matrix and the fitted Box-Cox transform for distance.

    ``trips`` is the output of ``load_model_trips`` with a ``split`` column. The transform is fitted on the training
    split, and outliers (trips too long for their fare) are removed from that split only.
    """
    box_cox = fit_feature_transform(trips.filter(in_split("train")), DISTANCE)
    trips = box_cox.transform(trips)
    train = filter_inliers(mark_by_zscore(trips.filter(in_split("train")), UPPER_TAIL))
    validation = trips.filter(in_split("validation"))
    return (
        build_training_matrix(train, BASE_FEATURES),
        build_training_matrix(validation, BASE_FEATURES),
        box_cox,
    )


def report_predictions(
    scored: DataFrame, outputs: JobOutputs, by: str = "split"
) -> DataFrame:
    """Write ``predictions`` and the ``metrics`` computed from the written rows. Returns the predictions."""
    predictions = outputs.table("predictions", scored.drop(FEATURES))
    outputs.csv("metrics", regression_metrics(predictions, [by]))
    return predictions


def report_tree_model(
    model: Model, matrix: DataFrame, features: Sequence[str], outputs: JobOutputs
) -> DataFrame:
    """Write a tree model's ``importances``, then score all rows of ``matrix`` and call ``report_predictions``."""
    outputs.csv(
        "importances", get_feature_importances(matrix.sparkSession, model, features)
    )
    return report_predictions(with_predictions(model, matrix), outputs)
