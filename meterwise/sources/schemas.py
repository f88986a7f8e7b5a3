"""Schemas of the tables in a data directory, as ordered mappings of column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

KEY = "trip_key"
DELIVERY = "delivery_id"
FARE = "fare_amount"
PICKUP_TEXT = "pickup_datetime"
PASSENGERS = "passenger_count"
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Name of the key column in CSV headers and prediction files.
CSV_KEY = "key"

TRIPS: Schema = {
    KEY: "string",
    FARE: "double",
    PICKUP_TEXT: "string",
    **dict.fromkeys(COORDINATES, "double"),
    PASSENGERS: "bigint",
}
SCORING_TRIPS: Schema = {
    name: data_type for name, data_type in TRIPS.items() if name != FARE
}
TRIP_FEED: Schema = {DELIVERY: "bigint", "received_at": "timestamp", **TRIPS}
LINES: Schema = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
VOIDED_TRIPS: Schema = {KEY: "string", "voided_at": "timestamp", "remark": "string"}
ZONE_BOXES: Schema = {
    "zone_name": "string",
    **dict.fromkeys(("lat_min", "lat_max", "lon_min", "lon_max"), "double"),
}

TABLES: Mapping[str, Schema] = {
    "trips": TRIPS,
    "scoring_trips": SCORING_TRIPS,
    "trip_feed": TRIP_FEED,
    "trip_lines": LINES,
    "scoring_lines": LINES,
    "voided_trips": VOIDED_TRIPS,
    "zone_boxes": ZONE_BOXES,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
