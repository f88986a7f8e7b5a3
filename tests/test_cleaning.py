"""Test the cleaning presets and the side outputs of the cleaning and report jobs."""

import math

import pandas as pd
import pytest

from meterwise.operators.cleaning import (
    MINIMAL,
    TIGHT,
    WIDE,
    WIDE8,
    WIDE8_MOVING,
    drop_missing,
    filter_positive,
)
from meterwise.plans.baselines import append_metrics_log
from meterwise.plans.cleaning import (
    clean_trip_table,
    missing_dropoff_trips,
    moving_scoring_trips,
)
from meterwise.plans.profiling import trip_summary_report
from tests.made_up import make_edge_case_trips, make_trip, write_data_dir
from tests.support import assert_same_rows, read_csv, table, create_trips_df


def keys(df) -> set[str]:
    return {row.trip_key for row in df.collect()}


@pytest.mark.parametrize(
    "preset, kept",
    [
        (MINIMAL, {"5", "6", "7", "8", "-80", "-75", "still"}),
        (WIDE8, {"5", "6", "7", "-75", "still"}),
        (WIDE8_MOVING, {"5", "6", "7", "-75"}),
        (WIDE, {"5", "6", "-75", "still"}),
        (TIGHT, {"5", "still"}),
    ],
)
def test_bounds_are_exclusive(spark, preset, kept):
    trips = [
        make_trip(str(count), passenger_count=count) for count in (0, 5, 6, 7, 8, None)
    ]
    trips += [make_trip(str(lon), pickup_longitude=lon) for lon in (-80, -75)]
    trips += [
        make_trip("still", 0),
        make_trip("nan", fare_amount=math.nan),
        make_trip("inf", fare_amount=math.inf),
    ]
    assert keys(preset.keep(create_trips_df(spark, trips))) == kept


def test_null_and_non_finite_values_are_treated_as_missing(spark):
    values = [None, math.nan, math.inf, 0.0, 0.000095]
    df = table(
        spark,
        ((str(value), value) for value in values),
        "trip_key string, distance double",
    )
    assert keys(drop_missing(df)) == {"0.0", "9.5e-05"}
    assert keys(filter_positive(df, "distance")) == {"9.5e-05"}


def test_moving_scoring_trips_require_positive_distance(spark, tmp_path):
    scoring = [
        make_trip("moves"),
        make_trip("moves"),
        make_trip("still", 0),
        make_trip("lost", dropoff_latitude=math.nan),
    ]
    rows = moving_scoring_trips(
        spark, write_data_dir(tmp_path, scoring_trips=scoring)
    ).collect()
    assert [(row.trip_key, row.distance) for row in rows] == [
        ("moves", pytest.approx(2))
    ]


def test_valid_and_rejected_trips_reconcile_with_input(spark, odd_dir, tmp_path):
    valid_df = clean_trip_table(spark, odd_dir, str(tmp_path))
    failed_rules = (
        pd.read_parquet(tmp_path / "rejected_trips.parquet")
        .set_index("trip_key")
        .failed_rule
    )
    assert sorted([*keys(valid_df), *failed_rules.index]) == sorted(
        row["trip_key"] for row in make_edge_case_trips()
    )
    assert failed_rules.notna().all()
    assert failed_rules[["fare_amount-1", "passenger_count-4"]].tolist() == [
        "positive_fare",
        "passenger_limit",
    ]
    assert_same_rows(clean_trip_table(spark, str(tmp_path)), valid_df, tolerance=0)


def test_missing_dropoff_and_remaining_trips_reconcile_with_input(
    spark, odd_dir, tmp_path
):
    missing_df = missing_dropoff_trips(spark, odd_dir, str(tmp_path))
    remaining_pdf = pd.read_parquet(tmp_path / "trips.parquet")
    assert sorted([*keys(missing_df), *remaining_pdf.trip_key]) == sorted(
        row["trip_key"] for row in make_edge_case_trips()
    )


def test_summary_file_lists_statistics_in_order(spark, odd_dir, tmp_path):
    trip_summary_report(spark, odd_dir, str(tmp_path))
    summary = read_csv(tmp_path / "summary.csv")
    assert summary.iloc[:, 0].tolist() == [
        "count",
        "mean",
        "std",
        "min",
        "25%",
        "50%",
        "75%",
        "max",
    ]


def test_metrics_log_preserves_previous_runs(spark, odd_dir, tmp_path):
    first_run = append_metrics_log(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(
        append_metrics_log(spark, odd_dir, str(tmp_path)).collect()
    ) == sorted(first_run * 2)
