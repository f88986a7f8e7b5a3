"""Jobs that analyse the fare distribution and its relationship to other trip attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.geo import great_circle_km
from meterwise.functions.numeric import round_half_up
from meterwise.operators.cleaning import AIRPORT_PICKUP, MINIMAL, WIDE, WIDE8_MOVING
from meterwise.operators.densities import density_grid, histogram, kernel_density
from meterwise.operators.features import (
    CENTS,
    DISTANCE,
    IS_AIRPORT,
    with_distance,
    with_fare_cents,
    with_features,
)
from meterwise.operators.moments import (
    fit_group_lines,
    compute_group_moments,
    linear_fit_aggregates,
)
from meterwise.operators.profile import aggregate_rows
from meterwise.operators.quantiles import exact_percentiles
from meterwise.plans.steps import (
    HALF_UNIT_CENTS,
    REPORTED_PERCENTILES,
    load_cleaned_trips,
    rename_count_to_trips,
)
from meterwise.runtime import create_small_table
from meterwise.sources.schemas import FARE, PASSENGERS
from meterwise.sources.sinks import JobOutputs
from meterwise.sources.tables import read_trips

# At this magnitude and above, a double cannot represent every integer, let alone one decimal place.
MAX_ROUNDED_FARE = 1e16


def hourly_airport_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean fare and mean distance by pickup hour for airport and non-airport trips."""
    return (
        with_features(load_cleaned_trips(spark, data_dir, WIDE.timed()))
        .groupBy("hour", IS_AIRPORT)
        .agg(
            F.count("*").alias("trips"),
            F.avg(FARE).alias("mean_fare"),
            F.avg(DISTANCE).alias("mean_distance"),
        )
    )


def fare_percentile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exact fare percentiles (10 to 100 in steps of 5) for moving trips to ``fare_percentiles.csv``."""
    trips = load_cleaned_trips(spark, data_dir, WIDE8_MOVING)
    values = exact_percentiles(trips, FARE, REPORTED_PERCENTILES, few_values=True)
    percentiles = create_small_table(spark, zip(REPORTED_PERCENTILES), "percentile int")
    report = (
        percentiles.join(values, "percentile", "left")
        .coalesce(1)
        .sortWithinPartitions("percentile")
    )
    return JobOutputs(spark, output_dir, "fare_percentile_report").csv(
        "fare_percentiles", report
    )


def rounded_fare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per fare rounded to one decimal place. ``changed`` counts those whose fare the rounding altered."""
    fare, rounded = F.col(FARE), F.col("rounded_fare")
    return (
        read_trips(spark, data_dir)
        .filter((fare > -MAX_ROUNDED_FARE) & (fare < MAX_ROUNDED_FARE))
        .groupBy(FARE)
        .count()
        .withColumn("rounded_fare", round_half_up(fare))
        .groupBy(rounded)
        .agg(
            F.sum("count").alias("trips"),
            F.sum(
                F.when(rounded.cast("double") != fare, F.col("count")).otherwise(0)
            ).alias("changed"),
        )
    )


def _bin_fares(trips: DataFrame, bins: int) -> DataFrame:
    """Bin fares as integer cents so that floating-point error cannot put a boundary value in the wrong bin."""
    counts = histogram(with_fare_cents(trips), CENTS, bins, padding=HALF_UNIT_CENTS)
    edges = ((F.col(edge) / 100).alias(edge) for edge in ("bin_low", "bin_high"))
    return rename_count_to_trips(counts.select("bin", *edges, "n"))


def fare_histogram(spark: SparkSession, data_dir: str, bins: int = 300) -> DataFrame:
    """Count moving trips in equal-width bins from the minimum to the maximum fare."""
    return _bin_fares(load_cleaned_trips(spark, data_dir, WIDE8_MOVING), bins)


def airport_pickup_fare_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, bins: int = 100
) -> DataFrame:
    """Write the fare histogram for pickups near JFK, where flat fares stand out, to ``histogram.csv``."""
    counts = _bin_fares(load_cleaned_trips(spark, data_dir, AIRPORT_PICKUP), bins)
    outputs = JobOutputs(spark, output_dir, "airport_pickup_fare_study")
    return outputs.csv("histogram", counts.coalesce(1).sortWithinPartitions("bin"))


def fare_kernel_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of the cleaned fares."""
    return kernel_density(
        load_cleaned_trips(spark, data_dir, WIDE), FARE, points
    ).withColumnRenamed("x", "fare")


def fare_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and maximum fare per passenger count, including implausible counts."""
    fare_stats = compute_group_moments(
        load_cleaned_trips(spark, data_dir, MINIMAL), FARE, [PASSENGERS]
    )
    renames = {
        "n": "trips",
        "minimum": "min_fare",
        "mean": "mean_fare",
        "maximum": "max_fare",
    }
    return fare_stats.select(PASSENGERS, *renames).withColumnsRenamed(renames)


def distance_fare_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moving trips in grid cells of 0.5 km by one currency unit, for plotting fare against distance."""
    trips = with_distance(load_cleaned_trips(spark, data_dir, WIDE8_MOVING))
    cells = density_grid(trips, DISTANCE, FARE, cells_per_unit=(2, 1))
    return cells.select(F.col("cell_x").cast("int"), "cell_y", "n").toDF(
        "distance_cell", "fare_cell", "trips"
    )


def fare_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear regressions of fare on passenger count (all paid trips) and on distance (moving trips)."""
    trips = load_cleaned_trips(spark, data_dir, MINIMAL)
    trips = trips.withColumn(DISTANCE, F.when(WIDE8_MOVING.passes(), great_circle_km()))
    fits = {
        name: linear_fit_aggregates(F.col(name), F.col(FARE))
        for name in (PASSENGERS, DISTANCE)
    }
    return rename_count_to_trips(
        aggregate_rows(trips, "predictor", fits).drop("mean_y")
    )


def monthly_fare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance for each year and month to show how the tariff changes over time."""
    trips = with_features(load_cleaned_trips(spark, data_dir, WIDE.timed()))
    fits = fit_group_lines(trips, DISTANCE, FARE, ["year", "month"])
    return rename_count_to_trips(fits).withColumnRenamed("mean_y", "mean_fare")
