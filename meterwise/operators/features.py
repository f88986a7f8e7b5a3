"""Row-level trip features. None requires a shuffle, and all support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.clock import (
    DATETIME_PARTS,
    extract_datetime_parts,
    parse_pickup_time,
    rush_hour_flag,
)
from meterwise.functions.geo import (
    AIRPORTS,
    BoundingBox,
    great_circle_km,
    starts_or_ends_in,
)
from meterwise.functions.numeric import to_cents
from meterwise.sources.schemas import COORDINATES, FARE, KEY, PASSENGERS, PICKUP_TEXT

DISTANCE = "distance"
CENTS = "fare_cents"
IS_AIRPORT = "is_airport"

# Input columns for the fare models, in feature vector order.
BASE_FEATURES = (*COORDINATES, PASSENGERS, *DATETIME_PARTS, DISTANCE)
AIRPORT_FEATURES = (*BASE_FEATURES, IS_AIRPORT)


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add ``pickup_time``, its five datetime parts and ``rush_time``.

    An unparseable timestamp yields 0 for ``rush_time`` and null for the other columns.
    """
    return (
        trips.withColumn("pickup_time", parse_pickup_time(F.col(PICKUP_TEXT)))
        .withColumns(extract_datetime_parts(F.col("pickup_time")))
        .withColumn("rush_time", rush_hour_flag(F.col("hour")))
    )


def with_distance(trips: DataFrame, min_distance: float = 0.0) -> DataFrame:
    """Add the great-circle ``distance`` in km, clamped to at least ``min_distance``."""
    return trips.withColumn(DISTANCE, great_circle_km(at_least=min_distance))


def with_fare_cents(trips: DataFrame) -> DataFrame:
    """Add ``fare_cents``, the grouping key for fares, since equal amounts can differ as doubles."""
    return trips.withColumn(CENTS, to_cents(F.col(FARE)))


def with_airport_flag(
    trips: DataFrame, airports: Iterable[BoundingBox] = AIRPORTS
) -> DataFrame:
    """Add ``is_airport``, flagging trips that start or end in an airport bounding box."""
    return trips.withColumn(IS_AIRPORT, starts_or_ends_in(airports))


def with_features(trips: DataFrame, min_distance: float = 0.0) -> DataFrame:
    """Add the calendar columns, the distance (clamped to at least ``min_distance``) and the airport flag."""
    return with_airport_flag(with_distance(with_calendar(trips), min_distance))


def select_fare_distances(trips: DataFrame, min_distance: float = 0.0) -> DataFrame:
    """Select only the columns needed for per-fare analyses and outlier rules: key, ``fare_cents`` and ``distance``."""
    return with_distance(with_fare_cents(trips), min_distance).select(
        KEY, CENTS, DISTANCE
    )


def build_feature_matrix(
    df: DataFrame,
    feature_cols: Sequence[str] = BASE_FEATURES,
    label_col: str = FARE,
    dtype: str = "float",
) -> DataFrame:
    """Build model-agnostic input: the key, plus a ``label`` and an ordered ``features`` array cast to ``dtype``."""
    features = F.array(*(F.col(name).cast(dtype) for name in feature_cols))
    return df.select(
        KEY, F.col(label_col).cast(dtype).alias("label"), features.alias("features")
    )
