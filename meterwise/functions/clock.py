"""Pickup time parsing and features. Timestamps are wall-clock times, independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PARTS = ("hour", "day", "month", "weekday", "year")

# First and last hour of the evening rush, inclusive.
RUSH_HOURS = (16, 20)

_PICKUP_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC\z"
)


def parse_pickup_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss UTC`` as ``timestamp_ntz``. Return null for other formats and invalid dates."""
    return F.when(
        text.rlike(_PICKUP_TIME_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def extract_datetime_parts(timestamp: Column) -> dict[str, Column]:
    """Return hour, day of month, month, weekday (Monday is 0) and year columns, keyed by name."""
    extractors = (F.hour, F.dayofmonth, F.month, F.weekday, F.year)
    return {
        name: extract(timestamp)
        for name, extract in zip(DATETIME_PARTS, extractors, strict=True)
    }


def rush_hour_flag(hour: Column, hours: tuple[int, int] = RUSH_HOURS) -> Column:
    """Return 1 if ``hour`` is in the inclusive range ``hours``, or 0 if it is out of range or null."""
    return F.when(hour.between(*hours), 1).otherwise(0)


def encode_cyclical(value: Column, period: float | None) -> tuple[Column, Column]:
    """Encode ``value`` as (cosine, sine) with the given ``period``. Both are null if ``period`` is None or 0."""
    angle = value * (2 * math.pi) / period if period else F.lit(None).cast("double")
    return F.cos(angle), F.sin(angle)
