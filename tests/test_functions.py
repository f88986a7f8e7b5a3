"""Test column expressions against hand-computed and published reference values."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterwise.functions.clock import (
    extract_datetime_parts,
    encode_cyclical,
    parse_pickup_time,
    rush_hour_flag,
)
from meterwise.functions.geo import (
    AIRPORTS,
    DROPOFF,
    PICKUP,
    MIN_DISTANCE_KM,
    great_circle_km,
    starts_or_ends_in,
)
from meterwise.functions.numeric import round_half_up, to_cents
from meterwise.functions.power import box_cox, yeo_johnson
from meterwise.runtime import create_small_table
from tests.made_up import make_edge_case_trips, make_trip
from tests.support import collect_by_key, create_trips_df

X = "x"


def evaluate(spark, expression, values, data_type="double"):
    return [
        row[0]
        for row in create_small_table(spark, zip(values), f"x {data_type}")
        .select(expression(F.col(X)))
        .collect()
    ]


def evaluate_on_trips(spark, trips, expression):
    return collect_by_key(create_trips_df(spark, trips).withColumn(X, expression), X)


def test_to_cents_rounds_using_decimal_representation(spark):
    amounts = [6.5, 1.005, 4.35, -1.005, 0.004, None, math.nan, math.inf, 1e300]
    assert evaluate(spark, to_cents, amounts) == [
        650,
        101,
        435,
        -101,
        0,
        None,
        None,
        None,
        2**63 - 1,
    ]


def test_round_half_up_rounds_ties_away_from_zero(spark):
    rounded = evaluate(spark, round_half_up, [6.25, 6.35, 6.74, -6.25, 1e20])
    assert rounded == [
        Decimal("6.3"),
        Decimal("6.4"),
        Decimal("6.7"),
        Decimal("-6.3"),
        None,
    ]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamps = ["2012-03-11 02:30:00 UTC"]
    assert evaluate(spark, parse_pickup_time, timestamps, "string") == [
        datetime(2012, 3, 11, 2, 30)
    ]
    parts = evaluate(
        spark,
        lambda x: F.array(*extract_datetime_parts(parse_pickup_time(x)).values()),
        timestamps,
        "string",
    )
    assert parts == [[2, 11, 3, 6, 2012]]


def test_invalid_timestamps_parse_to_null(spark):
    timestamps = [
        None,
        "",
        "2013-02-29 10:00:00 UTC",
        "2012-06-15 24:00:00 UTC",
        "2012-06-15 17:26:21 UTC\n",
    ]
    assert evaluate(spark, parse_pickup_time, timestamps, "string") == [None] * len(
        timestamps
    )


def test_parse_pickup_time_requires_exact_format(spark):
    valid = "2012-06-15 17:26:21 UTC"
    replacements = ["", " ", "\t", "+", "-", ".", ":", "T", "Z", "0", "9", "00", "９"]
    single_edits = {
        valid[:i] + token + valid[i + 1 :]
        for i in range(len(valid) + 1)
        for token in replacements
    }
    timestamps = sorted(
        {
            text[:i] + token + text[i + 1 :]
            for text in single_edits
            for i in range(len(text))
            for token in replacements
        }
    )

    def parse_strict(text: str) -> datetime | None:
        try:
            parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S UTC")
        except ValueError:
            return None
        return parsed if f"{parsed} UTC" == text else None

    assert evaluate(spark, parse_pickup_time, timestamps, "string") == [
        parse_strict(text) for text in timestamps
    ]


def test_rush_hour_bounds_are_inclusive(spark):
    assert evaluate(spark, rush_hour_flag, [15, 16, 20, 21, None], "int") == [
        0,
        1,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "period, point", [(23, [1, 0]), (24, [0.965926, -0.258819]), (0, [None, None])]
)
def test_cyclical_encoding_of_hour_23(spark, period, point):
    assert evaluate(spark, lambda x: F.array(*encode_cyclical(x, period)), [23])[
        0
    ] == pytest.approx(point, abs=1e-6)


def test_great_circle_distances(spark):
    trips = [
        make_trip("degree", pickup_latitude=40.0, dropoff_latitude=41.0),
        make_trip("antipode", dropoff_latitude=-40.75, dropoff_longitude=106.02),
        make_trip("nowhere", 0),
        make_trip("null", dropoff_latitude=None),
        make_trip("nan", pickup_longitude=math.nan),
    ]
    expected = {
        "degree": 111.319491,
        "antipode": 20037.508343,
        "nowhere": 0,
        "null": None,
        "nan": None,
    }
    assert evaluate_on_trips(spark, trips, great_circle_km()) == pytest.approx(expected)
    clamped = evaluate_on_trips(spark, trips, great_circle_km(at_least=MIN_DISTANCE_KM))
    assert clamped == pytest.approx(expected | {"nowhere": MIN_DISTANCE_KM})


def test_nearly_identical_coordinates_have_near_zero_distance(spark):
    trips = [
        make_trip(str(i), pickup_latitude=i / 7, dropoff_latitude=i / 7 + 1e-12)
        for i in range(300)
    ]
    assert all(
        0 <= km < 0.0002
        for km in evaluate_on_trips(spark, trips, great_circle_km()).values()
    )


def test_distance_is_symmetric(spark):
    forward = great_circle_km(PICKUP, DROPOFF)
    reverse = great_circle_km(DROPOFF, PICKUP)
    assert evaluate_on_trips(
        spark, make_edge_case_trips(), forward
    ) == evaluate_on_trips(spark, make_edge_case_trips(), reverse)


def test_airport_flag(spark):
    trips = [
        make_trip(
            "corner",
            pickup_latitude=40.639901,
            pickup_longitude=-73.806465,
            dropoff_latitude=None,
        ),
        make_trip("newark", dropoff_latitude=40.69, dropoff_longitude=-74.18),
        make_trip("two halves", pickup_latitude=40.65, dropoff_longitude=-73.79),
        make_trip("unknown", dropoff_latitude=None, dropoff_longitude=math.nan),
    ]
    expected = {"corner": True, "newark": True, "two halves": False, "unknown": False}
    assert evaluate_on_trips(spark, trips, starts_or_ends_in(AIRPORTS)) == expected


def test_power_transforms(spark):
    assert evaluate(
        spark, lambda x: box_cox(x, 0), [1 / math.e, 1, math.e, 0]
    ) == pytest.approx([-1, 0, 1, None])
    assert evaluate(spark, lambda x: box_cox(x, 0.5), [9]) == pytest.approx([4])
    assert evaluate(
        spark, lambda x: yeo_johnson(x, 0), [math.e - 1, 0, -1]
    ) == pytest.approx([1, 0, -1.5])
    assert evaluate(
        spark, lambda x: yeo_johnson(x, 2), [1, 1 - math.e, None]
    ) == pytest.approx([1.5, -1, None])
