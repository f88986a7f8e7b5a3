"""Jobs for the simple linear regression baseline that other fare models are compared against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.ml.evaluation import (
    metric_columns,
    format_metric_lines,
    regression_metrics,
)
from meterwise.ml.training import PREDICTION
from meterwise.operators.cleaning import WIDE, WIDE8_MOVING
from meterwise.operators.features import (
    DISTANCE,
    IS_AIRPORT,
    with_distance,
    with_fare_cents,
    with_features,
)
from meterwise.operators.moments import LinearFit, fit_line, linear_fit_aggregates
from meterwise.operators.outliers import TWO_SIDED_FROM_ZERO, UPPER_TAIL, with_zscore
from meterwise.operators.profile import aggregate_rows
from meterwise.operators.sampling import TEST_FRACTION
from meterwise.operators.slicing import tail_split
from meterwise.plans.steps import (
    load_cleaned_trips,
    load_distinct_scoring_trips,
    in_split,
)
from meterwise.sources.schemas import FARE, KEY, PASSENGERS
from meterwise.sources.sinks import JobOutputs

LOGGED_METRICS = {"r2": "R2", "mae": "MAE", "rmse": "RMSE"}


def _split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_distance(
        tail_split(load_cleaned_trips(spark, data_dir, WIDE), TEST_FRACTION, KEY)
    )


def regression_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance and report metrics for the training set and the test set (the last 20% by key)."""
    trips = _split_by_key(spark, data_dir)
    model = fit_line(trips.filter(in_split("train")), DISTANCE, FARE)
    scored = trips.withColumn(PREDICTION, model.value_or_mean()).filter(
        F.lit(model.n > 0)
    )
    return regression_metrics(scored, ["split"])


def cleaning_effect_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether removing training outliers reduces a linear model's error on unfiltered test trips.

    The test set is the last 20% of trips by key. All models are fitted in one pass and evaluated in a second.
    """
    trips = with_fare_cents(_split_by_key(spark, data_dir))
    filters = {
        "none": F.lit(True),
        "two_sided": TWO_SIDED_FROM_ZERO.passes(),
        "upper_tail": UPPER_TAIL.passes(),
    }
    fits = {
        name: linear_fit_aggregates(F.when(cond, F.col(DISTANCE)), F.col(FARE))
        for name, cond in filters.items()
    }
    metric_exprs = {}
    for name, *fit_values in aggregate_rows(
        with_zscore(trips.filter(in_split("train"))), "cleaner", fits
    ).collect():
        model = LinearFit(DISTANCE, *fit_values)
        counts = [
            F.lit(model.n).cast("bigint").alias("train_rows"),
            F.count("*").alias("test_rows"),
        ]
        metric_exprs[name] = counts + metric_columns(F.col(FARE), model.value())
    return aggregate_rows(trips.filter(in_split("test")), "cleaner", metric_exprs)


def residuals_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fare-on-distance residuals by year, rush hour and airport to show what other features could add."""
    trips = with_features(load_cleaned_trips(spark, data_dir, WIDE.timed()))
    prediction = fit_line(trips, DISTANCE, FARE).value_or_mean()
    return (
        trips.groupBy("year", "rush_time", IS_AIRPORT)
        .agg(
            F.count("*").alias("trips"),
            F.avg(F.col(FARE) - prediction).alias("mean_residual"),
            *metric_columns(F.col(FARE), prediction),
        )
        .drop("r2", "mse")
    )


def append_metrics_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress fare on distance and then on passenger count, appending each run's metrics to ``metrics.log``.

    Returns the full log, including earlier runs. No metrics are logged if the fare is constant.
    """
    outputs = JobOutputs(spark, output_dir, "append_metrics_log")
    trips = with_distance(load_cleaned_trips(spark, data_dir, WIDE))
    for predictor in (DISTANCE, PASSENGERS):
        scored = trips.withColumn(
            PREDICTION, fit_line(trips, predictor, FARE).value_or_mean()
        )
        metrics = regression_metrics(scored).filter(F.col("r2").isNotNull())
        outputs.append_log("metrics", format_metric_lines(metrics, LOGGED_METRICS))
    return outputs.read_log("metrics")


def linear_fare_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one fare-on-distance prediction per scoring key to ``submission.csv``, null if a coordinate is missing."""
    model = fit_line(
        with_distance(load_cleaned_trips(spark, data_dir, WIDE8_MOVING)), DISTANCE, FARE
    )
    predictions = with_distance(
        load_distinct_scoring_trips(spark, data_dir)
    ).withColumn(FARE, model.value())
    return JobOutputs(spark, output_dir, "linear_fare_submission").submission(
        predictions
    )
