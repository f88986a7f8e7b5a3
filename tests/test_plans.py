"""Check physical plans for the optimizations that keep jobs fast on large tables."""

import re

import pytest

from meterwise.operators.cleaning import TIGHT
from meterwise.operators.ranking import get_latest_records
from meterwise.plans import fares, ingest, selection, steps
from meterwise.sources.csv_lines import get_accepted_lines, parse_lines
from meterwise.sources.schemas import TRIPS
from meterwise.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan

SHUFFLE_EXCHANGE_PATTERN = re.compile(r"Exchange (hash|range|Single|RoundRobin)")


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cleaning_filters_are_pushed_down_and_columns_are_pruned(spark, small_dir):
    plan = physical_plan(fares.hourly_airport_fares(spark, small_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThan(fare_amount,0.0)" in pushed_filters
    assert "LessThan(dropoff_latitude,45.0)" in pushed_filters
    assert "trip_key" not in read_schema
    assert len(SHUFFLE_EXCHANGE_PATTERN.findall(plan)) == 1


def test_trip_key_filter_is_pushed_down(spark, small_dir):
    assert re.search(
        r"PushedFilters: .*LessThan\(trip_key",
        physical_plan(selection.first_trips(spark, small_dir, 10)),
    )


@pytest.mark.parametrize(
    "job",
    [
        selection.exact_trip_sample,
        selection.tail_validation_set,
    ],
)
def test_fitted_values_are_applied_without_shuffles_or_python_udfs(
    spark, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert not SHUFFLE_EXCHANGE_PATTERN.search(plan)
    assert not re.search("Python|Window|NestedLoop|Cartesian", plan)


def test_csv_lines_are_split_only_once(spark, small_dir):
    assert (
        physical_plan(ingest.csv_file_audit(spark, small_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_filters_on_parsed_fields_do_not_reparse_lines(spark, small_dir):
    parsed_df = get_accepted_lines(
        parse_lines(read_table(spark, small_dir, "trip_lines"), TRIPS)
    )
    assert physical_plan(TIGHT.timed().keep(parsed_df)).count("regexp_extract_all") == 1


def test_get_latest_records_deduplicates_before_shuffle(spark, small_dir):
    plan = physical_plan(
        get_latest_records(
            read_table(spark, small_dir, "trip_feed"), "trip_key", "delivery_id"
        )
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_load_model_trips_parses_pickup_time_only_once(spark, odd_dir, monkeypatch):
    trips_df = read_table(spark, odd_dir, "trips")
    plans = []
    original_store = steps.store
    expected_df = steps.materialize_features(TIGHT.timed().keep(trips_df))
    monkeypatch.setattr(
        steps, "store", lambda df: plans.append(physical_plan(df)) or original_store(df)
    )
    assert_same_rows(
        steps.load_model_trips(spark, odd_dir, TIGHT), expected_df, tolerance=0
    )
    assert (
        plans[0].count("RLIKE") == 1
        and expected_df.count() < TIGHT.keep(trips_df).count()
    )
