"""Single-aggregation statistics: means, standard deviations, intervals and linear fits.

Floating-point error can give constant values a tiny nonzero variance, producing extreme z-scores and slopes.
These functions guard against that by first comparing the minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.distributions import student_critical_value

# ``variance`` and ``std`` are sample statistics; ``sigma`` is the population standard deviation.
MOMENTS = ("n", "mean", "variance", "std", "sigma", "minimum", "maximum")


def is_non_constant(value: Column) -> Column:
    """Return an aggregate that checks for at least two distinct values."""
    return F.min(value) < F.max(value)


def moment_sums(value: Column) -> list[Column]:
    """Return the aggregates that ``finalize_moments`` needs to compute the ``MOMENTS``."""
    value = value.cast("double")
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_samp,
        "minimum": F.min,
        "maximum": F.max,
    }
    return [agg_func(value).alias(name) for name, agg_func in agg_funcs.items()]


def finalize_moments(agg_df: DataFrame) -> DataFrame:
    """Correct rounding error in the ``moment_sums`` of constant groups, and add ``std`` and ``sigma``."""
    n = F.col("n")
    variance = F.col("variance")
    has_variance = F.col("minimum") < F.col("maximum")
    sample_variance = F.when(has_variance, variance).when(n > 1, 0.0)
    return agg_df.withColumns(
        {
            "mean": F.when(has_variance, F.col("mean")).otherwise(F.col("minimum")),
            "variance": sample_variance,
            "std": F.sqrt(sample_variance),
            "sigma": F.when(has_variance, F.sqrt(variance * (n - 1) / n)).when(
                n > 0, 0.0
            ),
        }
    )


def compute_group_moments(
    df: DataFrame, value: str, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute the ``MOMENTS`` of each group's non-null values, plus any extra named aggregates."""
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return finalize_moments(
        df.groupBy(*by).agg(*moment_sums(F.col(value)), *extra_aggs)
    )


def _pool_sums(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial aggregates, centring squares on the pooled mean to avoid precision loss for large values."""
    window = Window.partitionBy(*by)
    n = F.col("n")
    mean = F.col("mean")
    centred_df = partials_df.withColumn(
        "_centre", F.try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    )
    sum_squares = F.coalesce((n - 1) * F.col("variance"), F.lit(0.0)) + n * F.pow(
        mean - F.col("_centre"), 2
    )
    return centred_df.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.max("_centre").alias("mean"),
        F.try_divide(F.sum(sum_squares), F.sum(n) - 1).alias("variance"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )


def pool_moments(
    partials_df: DataFrame, by: Sequence[str], partition_col: str
) -> DataFrame:
    """Merge partial ``moment_sums`` into per-group ``MOMENTS``, pre-aggregating by ``partition_col`` across tasks."""
    return finalize_moments(
        _pool_sums(_pool_sums(partials_df, [*by, partition_col]), by)
    )


def mean_interval(
    mean: Column, std: Column, size: Column, confidence: float = 0.95
) -> tuple[Column, Column]:
    """Return the Student's t confidence interval for the mean of ``size`` values."""
    margin = student_critical_value(size - 1, confidence) * F.try_divide(
        std, F.sqrt(size)
    )
    return mean - margin, mean + margin


def prediction_interval(
    mean: Column, std: Column, size: Column, confidence: float = 0.95
) -> tuple[Column, Column]:
    """Return the prediction interval for a new observation, given ``size`` normally distributed values."""
    return mean_interval(mean, std * F.sqrt(size + 1), size, confidence)


def linear_fit_aggregates(x: Column, y: Column) -> list[Column]:
    """Return the ``n``, ``mean_y``, ``slope`` and ``intercept`` aggregates for a least-squares fit of y on x.

    Rows where either value is null are ignored. The slope and intercept are null unless x varies.
    """
    x_varies = is_non_constant(F.when(y.isNotNull(), x))
    return [
        F.regr_count(y, x).alias("n"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
    ]


def fit_group_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with its ``linear_fit_aggregates``."""
    return df.groupBy(*by).agg(*linear_fit_aggregates(F.col(x), F.col(y)))


def correlation(x: Column, y: Column) -> Column:
    """Return an aggregate for the Pearson correlation, which is null if either column is constant."""
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted simple linear regression. ``slope`` and ``intercept`` are None if the predictor did not vary."""

    predictor: str
    n: int
    mean_y: float | None
    slope: float | None
    intercept: float | None

    def value(self) -> Column:
        """Return the prediction for each row, or null if the slope is undefined."""
        if self.slope is None:
            return F.lit(None).cast("double")
        return F.col(self.predictor) * self.slope + self.intercept

    def value_or_mean(self) -> Column:
        """Return the prediction for each row, falling back to ``mean_y`` if the slope is undefined."""
        return F.lit(self.mean_y).cast("double") if self.slope is None else self.value()


def fit_line(df: DataFrame, x: str, y: str) -> LinearFit:
    """Fit a least-squares regression of ``y`` on ``x`` over the entire DataFrame."""
    return LinearFit(x, *fit_group_lines(df, x, y).first())
