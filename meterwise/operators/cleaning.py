"""Data quality rules for separating valid trips from invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.clock import parse_pickup_time
from meterwise.functions.geo import DROPOFF, PICKUP, BoundingBox
from meterwise.functions.numeric import (
    all_of,
    any_of,
    finite_or_null,
    holds,
    is_finite,
    is_positive,
)
from meterwise.sources.schemas import FARE, PASSENGERS, PICKUP_TEXT

_FLOAT_TYPES = ("double", "float")


def has_valid_pickup_time() -> Column:
    """Check that the pickup time is a valid timestamp in the expected format. The result is never null."""
    return parse_pickup_time(F.col(PICKUP_TEXT)).isNotNull()


def has_finite_coordinates() -> Column:
    """Check that all four coordinates are finite, so the trip distance can be computed."""
    return PICKUP.is_known() & DROPOFF.is_known()


@dataclass(frozen=True)
class CleaningPreset:
    """A set of cleaning rules. All bounds are exclusive. Null, NaN and infinity fail any rule applied to them."""

    passengers_below: int | None = None
    pickup_area: BoundingBox | None = None
    dropoff_area: BoundingBox | None = None
    needs_fare: bool = True
    needs_ends: bool = False
    needs_movement: bool = False
    needs_time: bool = False

    def rules(self) -> dict[str, Column]:
        """Return the conditions a trip must satisfy, keyed by rule name."""
        rules = {"positive_fare": is_positive(F.col(FARE))} if self.needs_fare else {}
        rules["positive_passengers"] = F.col(PASSENGERS) > 0
        if self.passengers_below is not None:
            rules["passenger_limit"] = F.col(PASSENGERS) < self.passengers_below
        if self.needs_ends:
            rules["known_ends"] = has_finite_coordinates()
        if self.pickup_area:
            rules["pickup_in_area"] = self.pickup_area.encloses(PICKUP)
        if self.dropoff_area:
            rules["dropoff_in_area"] = self.dropoff_area.encloses(DROPOFF)
        if self.needs_movement:
            rules["different_ends"] = PICKUP.differs_from(DROPOFF)
        if self.needs_time:
            rules["readable_pickup_time"] = has_valid_pickup_time()
        return rules

    def passes(self) -> Column:
        """Return a condition that is true if a trip passes every rule, and false or null otherwise."""
        return all_of(self.rules().values())

    def failed_rule(self) -> Column:
        """Return the name of the first rule a trip fails, or null if it passes them all."""
        return F.coalesce(
            *(F.when(~holds(rule), name) for name, rule in self.rules().items())
        )

    def timed(self) -> CleaningPreset:
        """Return a copy of this preset that also requires a valid pickup time."""
        return replace(self, needs_time=True)

    def keep(self, trips: DataFrame) -> DataFrame:
        """Return the trips that pass every rule."""
        return trips.filter(self.passes())

    def reject(self, trips: DataFrame) -> DataFrame:
        """Return the invalid trips with a ``failed_rule`` column."""
        return trips.filter(~holds(self.passes())).withColumn(
            "failed_rule", self.failed_rule()
        )


# Bounding boxes for valid pickups and dropoffs: the wider region, the city, and the roads around JFK.
REGION = BoundingBox(lat_min=35, lat_max=45, lon_min=-80, lon_max=-70)
CITY = BoundingBox(lat_min=40, lat_max=42, lon_min=-75, lon_max=-72)
JFK_AREA = BoundingBox(lat_min=40.62, lat_max=40.66, lon_min=-73.8, lon_max=-73.75)

MINIMAL = CleaningPreset()
FINITE_COORDINATES = CleaningPreset(needs_ends=True)
WIDE = CleaningPreset(passengers_below=7, pickup_area=REGION, dropoff_area=REGION)
WIDE8 = replace(WIDE, passengers_below=8)
WIDE8_MOVING = replace(WIDE8, needs_movement=True)
AIRPORT_PICKUP = replace(WIDE8_MOVING, pickup_area=JFK_AREA)
TIGHT = CleaningPreset(passengers_below=6, pickup_area=CITY, dropoff_area=CITY)


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether a column is null, NaN or infinite. Empty strings and zeros do not count as missing."""
    if dict(df.dtypes)[column] in _FLOAT_TYPES:
        return ~holds(is_finite(F.col(column)))
    return F.col(column).isNull()


def has_missing_values(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Check whether a row has a missing value in any of ``columns`` (default: all columns)."""
    return any_of(is_missing(df, name) for name in columns or df.columns)


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all columns)."""
    return df.filter(~has_missing_values(df, columns))


def get_rows_with_missing(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows that ``drop_missing`` removes."""
    return df.filter(has_missing_values(df, columns))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is finite and positive, e.g. to prepare distances for a Box-Cox transform."""
    return df.filter(is_positive(F.col(column)))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype in _FLOAT_TYPES
        }
    )
