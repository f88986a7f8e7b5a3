"""Test the reporting jobs on small synthetic datasets against hand-computed results."""

import math

import pytest
from meterwise.plans.baselines import cleaning_effect_on_error
from meterwise.sources.schemas import SCORING_TRIPS
from tests.made_up import (
    KM_PER_DEGREE,
    to_csv_line,
    make_line_rows,
    make_trip,
    write_data_dir,
    make_zone,
)
from tests.support import collect_by_key

AIRPORT_TRIP_COORDS = {
    "pickup_longitude": -73.78,
    "dropoff_longitude": -73.78,
    "pickup_latitude": 40.651,
    "dropoff_latitude": 40.651 + 5.2 / KM_PER_DEGREE,
}
# The five valid trips have distances 3.2 +/- (2, 1, 0) and a mean fare of 26, giving the linear fit 10 + 5 * km with
# residuals 4, -1, -6, -1 and 4. Fitting only the first four gives 14.4 + 3 * km, with residuals 2, -1, -4 and 3.
TRIPS = [
    make_trip("a", 1.2, fare_amount=20.0),
    make_trip("b", 2.2, fare_amount=20.0),
    make_trip("c", 3.2, fare_amount=20.0),
    make_trip("d", 4.2, fare_amount=30.0, passenger_count=2),
    make_trip(
        "e",
        fare_amount=40.0,
        passenger_count=5,
        pickup_datetime="2013-01-07 08:00:00 UTC",
        **AIRPORT_TRIP_COORDS,
    ),
    make_trip("f", fare_amount=-6.25, dropoff_latitude=None, pickup_datetime="noon"),
]
SCORING = [
    make_trip("s", 6.0, passenger_count=4),
    make_trip("s", 6.0, passenger_count=4),
    make_trip("t", pickup_latitude=math.nan),
]
ZONES = [
    make_zone("Mid", 40.74, 40.775, -74, -73.9),
    make_zone("Up", 40.765, 40.8, -74, -73.9),
    make_zone("None", 1, 2, 1, 2),
]

GAUSSIAN_PEAK = 1 / math.sqrt(2 * math.pi)
BANDWIDTH = math.sqrt(80) * 5**-0.2


@pytest.fixture(scope="module")
def handful(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("handful"),
        trips=TRIPS,
        scoring_trips=SCORING,
        scoring_lines=make_line_rows(
            [
                "key,header",
                *(to_csv_line(row, SCORING_TRIPS) for row in SCORING),
                "u,too,short",
            ]
        ),
        voided_trips=[{"trip_key": key} for key in ("a", "a", "b ", "C", None)],
        zone_boxes=ZONES,
    )


@pytest.fixture(scope="module")
def with_outliers(tmp_path_factory) -> str:
    """Write 8 identical trips whose fare rounds to 0 cents, 11 same-fare trips (one with z = 3.015) and 5 others."""
    trips = [make_trip(f"a{i}", fare_amount=0.004) for i in range(8)]
    trips += [
        make_trip(f"b{i:02}", 1.0 if i else 30.0, fare_amount=20.0) for i in range(11)
    ]
    trips += [make_trip(f"c{i}", i + 1.0, fare_amount=i + 5.0) for i in range(5)]
    return write_data_dir(tmp_path_factory.mktemp("outliers"), trips=trips)


def test_outlier_filters_apply_to_fares_under_half_a_cent(spark, with_outliers):
    train_counts = collect_by_key(
        cleaning_effect_on_error(spark, with_outliers), "train_rows", "cleaner"
    )
    assert train_counts == {"none": 19, "two_sided": 10, "upper_tail": 18}
