"""Coordinates, bounding boxes and distances. All coordinates are in degrees."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.functions.numeric import any_of, clamp, holds, is_finite

EARTH_RADIUS_KM = 6378.137

# Smallest nonzero distance the law of cosines can resolve in double precision. Used as a lower bound
# for zero-distance trips where a logarithm needs a positive value.
MIN_DISTANCE_KM = 0.000095


@dataclass(frozen=True)
class CoordinateColumns:
    """Longitude and latitude column names for a trip endpoint."""

    longitude: str
    latitude: str

    @property
    def lon(self) -> Column:
        return F.col(self.longitude)

    @property
    def lat(self) -> Column:
        return F.col(self.latitude)

    def is_known(self) -> Column:
        """Check whether both coordinates are finite."""
        return is_finite(self.lon) & is_finite(self.lat)

    def differs_from(self, other: CoordinateColumns) -> Column:
        return (self.lon != other.lon) | (self.lat != other.lat)


PICKUP = CoordinateColumns("pickup_longitude", "pickup_latitude")
DROPOFF = CoordinateColumns("dropoff_longitude", "dropoff_latitude")


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def covers(self, point: CoordinateColumns) -> Column:
        """Check whether the point is inside the box or on its boundary."""
        return point.lat.between(self.lat_min, self.lat_max) & point.lon.between(
            self.lon_min, self.lon_max
        )

    def encloses(self, point: CoordinateColumns) -> Column:
        """Check whether the point is strictly inside the box."""
        lat, lon = point.lat, point.lon
        return (
            (lat > self.lat_min)
            & (lat < self.lat_max)
            & (lon > self.lon_min)
            & (lon < self.lon_max)
        )


# Bounding boxes of the airport terminal areas.
JFK = BoundingBox(
    lat_min=40.639901, lat_max=40.660645, lon_min=-73.806465, lon_max=-73.777591
)
NEWARK = BoundingBox(
    lat_min=40.687314, lat_max=40.697815, lon_min=-74.187967, lon_max=-74.176204
)
AIRPORTS = (JFK, NEWARK)


def starts_or_ends_in(boxes: Iterable[BoundingBox]) -> Column:
    """Check whether the pickup or dropoff is in any of the boxes, boundaries included. Never returns null."""
    return holds(
        any_of(box.covers(endpoint) for box in boxes for endpoint in (PICKUP, DROPOFF))
    )


def great_circle_km(
    start: CoordinateColumns = PICKUP,
    end: CoordinateColumns = DROPOFF,
    at_least: float = 0.0,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Compute the great-circle distance using the spherical law of cosines.

    Returns ``at_least`` for identical points and null for null or non-finite coordinates. The cosine is clamped
    because rounding error can push it above 1 for nearly identical points.
    """
    from_lat = F.radians(start.lat)
    to_lat = F.radians(end.lat)
    delta_lon = F.radians(end.lon) - F.radians(start.lon)
    cosine = F.sin(from_lat) * F.sin(to_lat) + F.cos(from_lat) * F.cos(to_lat) * F.cos(
        delta_lon
    )
    arc_length = F.acos(clamp(cosine, 1.0)) * radius
    distance = F.when(start.differs_from(end), arc_length)
    return F.when(
        start.is_known() & end.is_known(), F.greatest(distance, F.lit(float(at_least)))
    )
