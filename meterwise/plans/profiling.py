"""Data profiling jobs for the trip tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.clock import DATETIME_PARTS
from meterwise.functions.numeric import to_scaled_integer
from meterwise.operators.cleaning import MINIMAL, TIGHT, WIDE8_MOVING
from meterwise.operators.features import (
    BASE_FEATURES,
    DISTANCE,
    with_distance,
    with_features,
)
from meterwise.operators.joins import union_with_label
from meterwise.operators.profile import (
    compute_approx_summary,
    compute_column_moments,
    describe_columns,
    count_missing_values,
    compute_modes,
    compute_exact_summary,
)
from meterwise.plans.steps import load_cleaned_trips, load_distinct_scoring_trips
from meterwise.sources.schemas import COORDINATES, FARE, PASSENGERS, TRIPS
from meterwise.sources.sinks import JobOutputs
from meterwise.sources.tables import read_scoring_trips, read_trips

NUMERIC_COLUMNS = (FARE, *COORDINATES, PASSENGERS, DISTANCE)


def trip_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each numeric column's count, mean, standard deviation, min, max and exact quartiles to ``summary.csv``.

    Only minimal cleaning is applied, so the min and max expose data quality issues. Returns the written rows.
    """
    trips = with_distance(load_cleaned_trips(spark, data_dir, MINIMAL))
    return JobOutputs(spark, output_dir, "trip_summary_report").csv(
        "summary", compute_exact_summary(trips, NUMERIC_COLUMNS)
    )


def approx_summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column in a single pass, using approximate quartiles with a rank error below 0.1%."""
    return compute_approx_summary(
        with_distance(load_cleaned_trips(spark, data_dir, MINIMAL)), NUMERIC_COLUMNS
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values in each column of the labelled and scoring tables, highest count first."""
    tables = {
        "trips": read_trips(spark, data_dir),
        "scoring_trips": read_scoring_trips(spark, data_dir),
    }
    return union_with_label(
        {name: count_missing_values(table) for name, table in tables.items()},
        "table_name",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, data type and non-missing count of each trip column and derived feature."""
    return describe_columns(
        with_features(read_trips(spark, data_dir)).select(
            *TRIPS, *DATETIME_PARTS, DISTANCE
        )
    )


def fare_and_distance_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modes of fare (to the nearest cent) and distance (to the nearest metre) for moving trips."""
    decimals = {FARE: 2, DISTANCE: 3}
    rounded = {
        name: to_scaled_integer(F.col(name), digits) / 10**digits
        for name, digits in decimals.items()
    }
    trips = with_distance(
        load_cleaned_trips(spark, data_dir, WIDE8_MOVING)
    ).withColumns(rounded)
    return compute_modes(trips, list(decimals)).toDF("measure", "mode", "trips")


def labelled_vs_scoring_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between labelled and scoring trips, as a check before scoring with a model.

    ``shift`` is the scoring mean minus the labelled mean, divided by the labelled standard deviation.
    """
    city_preset = replace(TIGHT, needs_fare=False).timed()

    def compute_feature_stats(trips: DataFrame, prefix: str) -> DataFrame:
        stats = compute_column_moments(
            with_features(city_preset.keep(trips)), BASE_FEATURES
        )
        renames = {
            "column_name": "feature",
            "n": f"{prefix}_rows",
            "mean": f"{prefix}_mean",
            "sigma": f"{prefix}_std",
        }
        return stats.select(*renames).withColumnsRenamed(renames)

    labelled_stats = compute_feature_stats(read_trips(spark, data_dir), "labelled")
    scoring_stats = compute_feature_stats(
        load_distinct_scoring_trips(spark, data_dir), "scoring"
    )
    shift = F.try_divide(
        F.col("scoring_mean") - F.col("labelled_mean"), F.col("labelled_std")
    )
    return labelled_stats.join(scoring_stats, "feature").withColumn("shift", shift)
