"""Test percentiles, moments and histograms against NumPy and hand-computed values."""

import math

import numpy as np
import pytest
from meterwise.operators.moments import fit_line, compute_group_moments
from meterwise.operators.profile import compute_modes, compute_exact_summary
from meterwise.plans.fares import fare_histogram
from meterwise.plans.profiling import approx_summary_quartiles
from tests.made_up import make_trip, write_data_dir
from tests.support import collect_by_key, query_trip_features, table


def numbers(spark, values, data_type="double"):
    return table(spark, zip(values), f"x {data_type}")


def assert_rank_within(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> None:
    """Assert that the estimate is an observed value, up to float error in distances, with a rank near ``quantile``."""
    tolerance = 1e-6 if abs(estimate) > 0.02 else 2e-4
    assert np.abs(values - estimate).min() <= tolerance
    assert (values < estimate - tolerance).mean() <= quantile + relative_error
    assert (values <= estimate + tolerance).mean() >= quantile - relative_error


def test_exact_summary_matches_hand_computed_values(spark):
    summary = collect_by_key(
        compute_exact_summary(numbers(spark, [1, 2, 3, 4, None], "int"), ["x"]),
        "x",
        "statistic",
    )
    expected = {
        "count": 4,
        "mean": 2.5,
        "std": 1.290994,
        "min": 1,
        "25%": 1.75,
        "50%": 2.5,
        "75%": 3.25,
        "max": 4,
    }
    assert summary == pytest.approx(expected)


def test_constant_column_has_zero_variance_and_undefined_slope(spark):
    df = table(
        spark,
        ((0.1 + 0.2, float(i)) for i in range(1001)),
        "x double, y double",
        partitions=7,
    )
    moments = compute_group_moments(df, "x").first()
    assert (moments["mean"], moments["variance"], moments["sigma"]) == (0.1 + 0.2, 0, 0)
    assert fit_line(df, "x", "y").slope is None


def test_mode_breaks_ties_by_smallest_value(spark):
    assert tuple(
        compute_modes(
            numbers(spark, [2.0, 2.0, 1.0, 1.0, None, None, None]), ["x"]
        ).first()
    ) == ("x", 1, 2)


def test_histogram_counts_extreme_fare_in_last_bin(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, trips=[make_trip("usual"), make_trip("absurd", fare_amount=1e300)]
    )
    assert collect_by_key(
        fare_histogram(spark, data_dir).filter("trips > 0"), "trips", "bin"
    ) == {0: 1, 299: 1}


def test_approximate_quartiles_are_within_error_bound(spark, medium_dir):
    trips = query_trip_features(medium_dir, "labelled WHERE minimal")
    rows = approx_summary_quartiles(spark, medium_dir).collect()
    assert len(rows) == 7
    for row in rows:
        values = trips[row.column_name].dropna().to_numpy()
        assert (row.non_null, row.minimum, row.maximum) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank_within(values, estimate, quantile, 0.001)


def test_approximate_quartiles_are_null_for_empty_input(spark, empty_dir):
    assert {
        tuple(row)[1:] for row in approx_summary_quartiles(spark, empty_dir).collect()
    } == {(0, *[None] * 5)}
