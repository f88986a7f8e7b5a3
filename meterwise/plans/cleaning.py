"""Jobs that validate and filter trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.functions.geo import DROPOFF
from meterwise.operators.cleaning import (
    AIRPORT_PICKUP,
    MINIMAL,
    TIGHT,
    WIDE,
    WIDE8,
    WIDE8_MOVING,
    drop_missing,
    has_finite_coordinates,
    filter_positive,
    has_missing_values,
    get_rows_with_missing,
    nullify_non_finite,
)
from meterwise.operators.features import CENTS, DISTANCE, with_distance, with_fare_cents
from meterwise.operators.joins import (
    exclude_rows,
    filter_frequent_groups,
    union_with_label,
)
from meterwise.operators.profile import audit_filters
from meterwise.plans.steps import (
    MIN_STUDIED_TRIPS,
    load_cleaned_trips,
    load_distinct_scoring_trips,
    is_half_unit_fare,
)
from meterwise.sources.schemas import KEY
from meterwise.sources.sinks import JobOutputs
from meterwise.sources.tables import read_scoring_trips, read_table, read_trips


def clean_trip_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the tight preset, writing valid city trips to ``trips`` and the rest to ``rejected_trips``.

    Each rejected row records the first rule it failed. Returns the valid trips unchanged.
    """
    trips = read_trips(spark, data_dir)
    outputs = JobOutputs(spark, output_dir, "clean_trip_table")
    outputs.table("rejected_trips", TIGHT.reject(trips))
    return outputs.table("trips", TIGHT.keep(trips))


def cleaning_preset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaning presets by the number of trips each would keep and remove."""
    trips = read_trips(spark, data_dir)
    presets = {
        "complete": ~has_missing_values(trips),
        "has_distance": has_finite_coordinates(),
        "minimal": MINIMAL.passes(),
        "wide": WIDE.passes(),
        "wide8": WIDE8.passes(),
        "wide8_moving": WIDE8_MOVING.passes(),
        "airport_pickup": AIRPORT_PICKUP.passes(),
        "tight": TIGHT.passes(),
    }
    return audit_filters(trips, presets).withColumnRenamed("filter", "preset")


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with missing values, the minimum cleaning needed for training. Values are not range-checked."""
    return drop_missing(read_trips(spark, data_dir))


def moving_scoring_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scoring trips, add their distance and keep those where it is positive. No fare is required."""
    return filter_positive(
        with_distance(load_distinct_scoring_trips(spark, data_dir)), DISTANCE
    )


def missing_dropoff_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips with a missing drop-off coordinate to ``missing_dropoffs`` and the rest to ``trips``."""
    trips = read_trips(spark, data_dir)
    dropoff_cols = [DROPOFF.longitude, DROPOFF.latitude]
    outputs = JobOutputs(spark, output_dir, "missing_dropoff_trips")
    outputs.table("trips", nullify_non_finite(drop_missing(trips, dropoff_cols)))
    return outputs.table(
        "missing_dropoffs",
        nullify_non_finite(get_rows_with_missing(trips, dropoff_cols)),
    )


def exclude_voided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove trips whose key exactly matches a key in ``voided_trips``."""
    voided = read_table(spark, data_dir, "voided_trips")
    return nullify_non_finite(exclude_rows(read_trips(spark, data_dir), voided, KEY))


def eligible_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving trips whose half-unit fare is frequent enough to analyse, with that fare's trip count."""
    trips = with_fare_cents(load_cleaned_trips(spark, data_dir, WIDE8_MOVING)).select(
        KEY, CENTS
    )
    return filter_frequent_groups(
        trips.filter(is_half_unit_fare()), [CENTS], MIN_STUDIED_TRIPS, "fare_trips"
    )


def union_labelled_and_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all labelled and scoring rows, tagged with a ``source`` column. Scoring rows have a null fare."""
    sources = {
        "labelled": read_trips(spark, data_dir),
        "scoring": read_scoring_trips(spark, data_dir),
    }
    return nullify_non_finite(union_with_label(sources, "source"))
