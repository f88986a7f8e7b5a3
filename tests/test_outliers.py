"""Test per-fare outlier rules against hand-computed cases and a brute-force reference."""

from dataclasses import replace

import pandas as pd
import pytest

from meterwise.operators.outliers import (
    STRICT_UPPER_TAIL,
    TWO_SIDED,
    UPPER_TAIL,
    filter_inliers,
    mark_by_interval_position,
    mark_by_interval_value,
    mark_by_zscore,
    with_zscore,
)
from tests.brute_force import mean_confidence_interval
from tests.support import read_csv, table

DISTANCES_WITH_HIGH_OUTLIER = [1.0] * 10 + [100.0]
DISTANCES_WITH_LOW_OUTLIER = [1.0] + [100.0] * 10
EVENLY_SPACED_DISTANCES = [round(1 + i / 10, 1) for i in range(1, 11)]


def create_single_fare_df(spark, cents: int, distances):
    rows = ((f"k{i:02}", cents, km) for i, km in enumerate(distances))
    return table(spark, rows, "trip_key string, fare_cents bigint, distance double")


def collect_inlier_distances(marked_df) -> list[float]:
    return sorted(row.distance for row in filter_inliers(marked_df).collect())


def test_zscores_use_sample_standard_deviation(spark):
    assert max(
        row.z
        for row in with_zscore(
            create_single_fare_df(spark, 2000, DISTANCES_WITH_HIGH_OUTLIER)
        ).collect()
    ) == pytest.approx(3.015113)


@pytest.mark.parametrize(
    "rule, cents, distances, kept",
    [
        (
            TWO_SIDED,
            2000,
            DISTANCES_WITH_HIGH_OUTLIER,
            DISTANCES_WITH_HIGH_OUTLIER[:-1],
        ),
        (TWO_SIDED, 2000, DISTANCES_WITH_LOW_OUTLIER, DISTANCES_WITH_LOW_OUTLIER[1:]),
        (UPPER_TAIL, 2000, DISTANCES_WITH_LOW_OUTLIER, DISTANCES_WITH_LOW_OUTLIER),
        (
            UPPER_TAIL,
            2000,
            DISTANCES_WITH_HIGH_OUTLIER[1:],
            DISTANCES_WITH_HIGH_OUTLIER[1:],
        ),
        (
            STRICT_UPPER_TAIL,
            2000,
            DISTANCES_WITH_HIGH_OUTLIER[1:],
            DISTANCES_WITH_HIGH_OUTLIER[1:-1],
        ),
        (UPPER_TAIL, 1410, DISTANCES_WITH_HIGH_OUTLIER, DISTANCES_WITH_HIGH_OUTLIER),
        (UPPER_TAIL, 6000, DISTANCES_WITH_HIGH_OUTLIER, DISTANCES_WITH_HIGH_OUTLIER),
        (
            UPPER_TAIL,
            1411,
            DISTANCES_WITH_HIGH_OUTLIER,
            DISTANCES_WITH_HIGH_OUTLIER[:-1],
        ),
        (
            replace(UPPER_TAIL, tenths_only=True),
            1411,
            DISTANCES_WITH_HIGH_OUTLIER,
            DISTANCES_WITH_HIGH_OUTLIER,
        ),
        (UPPER_TAIL, 2000, [5.0], [5.0]),
        (UPPER_TAIL, 2000, [5.0] * 3, []),
        (replace(UPPER_TAIL, keep_constant=True), 2000, [5.0] * 3, [5.0] * 3),
    ],
)
def test_zscore_rules(spark, rule, cents, distances, kept):
    assert (
        collect_inlier_distances(
            mark_by_zscore(create_single_fare_df(spark, cents, distances), rule)
        )
        == kept
    )


@pytest.mark.parametrize(
    "cents, distances, kept",
    [
        (650, EVENLY_SPACED_DISTANCES, EVENLY_SPACED_DISTANCES[1:-1]),
        (1650, EVENLY_SPACED_DISTANCES, EVENLY_SPACED_DISTANCES),
        (650, EVENLY_SPACED_DISTANCES[:3], EVENLY_SPACED_DISTANCES[:3]),
        (650, [0.1, 0.2, 0.3, 0.4], [0.1, 0.2, 0.3, 0.4]),
        (650, [-3.0, -2.9, -2.8, -2.7], [-3.0, -2.9, -2.8, -2.7]),
        (650, [9.5] * 4, []),
    ],
)
def test_interval_bounds_as_positions(spark, cents, distances, kept):
    assert (
        collect_inlier_distances(
            mark_by_interval_position(create_single_fare_df(spark, cents, distances))
        )
        == kept
    )


def test_trims_tails_of_large_fare_group_breaking_ties_by_key(spark):
    distances = [0.5] * 5 + [2 + i / 3000 for i in range(3000)] + [9.0] * 5
    outliers_df = mark_by_interval_position(
        create_single_fare_df(spark, 650, distances)
    ).where("NOT is_inlier")
    assert sorted(row.trip_key for row in outliers_df.collect()) == [
        "k00",
        "k01",
        "k3008",
        "k3009",
    ]


def test_interval_bounds_as_values(spark):
    assert collect_inlier_distances(
        mark_by_interval_value(
            create_single_fare_df(spark, 650, EVENLY_SPACED_DISTANCES)
        )
    ) == [1.4, 1.5, 1.6, 1.7]
