"""Detect distance outliers among trips with the same ``fare_cents``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.numeric import holds
from meterwise.operators.features import CENTS, DISTANCE
from meterwise.operators.joins import join_group_values
from meterwise.operators.moments import (
    compute_group_moments,
    mean_interval,
    prediction_interval,
)
from meterwise.operators.quantiles import sketched_percentiles
from meterwise.operators.ranking import with_position
from meterwise.runtime import materialize, store
from meterwise.sources.schemas import KEY

IS_INLIER = "is_inlier"


@dataclass(frozen=True)
class ZScoreRule:
    """Rejects trips at least ``cutoff`` standard deviations from their fare group's mean.

    Applies to fares strictly between ``above_cents`` and ``below_cents``. A one-sided rule rejects only trips that
    are too long. A tested group with multiple trips and a constant distance has undefined z-scores and is rejected
    entirely, unless ``keep_constant`` is set. With ``tenths_only``, only multiples of ten cents are tested.
    """

    cutoff: float
    above_cents: int
    below_cents: int
    two_sided: bool
    keep_constant: bool = False
    tenths_only: bool = False

    def applies(self) -> Column:
        """Check whether the rule applies to the trip's fare."""
        in_range = (F.col(CENTS) > self.above_cents) & (F.col(CENTS) < self.below_cents)
        return in_range & (F.col(CENTS) % 10 == 0) if self.tenths_only else in_range

    def score(self) -> Column:
        """Return ``z`` where the rule applies, and 0 elsewhere."""
        return F.when(self.applies(), F.col("z")).otherwise(0.0)

    def too_long(self) -> Column:
        return self.score() >= self.cutoff

    def too_short(self) -> Column:
        return self.score() <= -self.cutoff if self.two_sided else F.lit(False)

    def passes(self) -> Column:
        """Check whether the trip is an inlier. The result is never null."""
        return F.coalesce(
            ~(self.too_long() | self.too_short()), F.lit(self.keep_constant)
        )


# Tests both tails for practically every fare.
TWO_SIDED = ZScoreRule(cutoff=3, above_cents=0, below_cents=999_900, two_sided=True)
# Also tests fares that round to zero cents.
TWO_SIDED_FROM_ZERO = ZScoreRule(
    cutoff=3, above_cents=-1, below_cents=999_900, two_sided=True
)

# Tests only the upper tail, for mid-priced fares between 14.1 and 60.
UPPER_TAIL = ZScoreRule(cutoff=3, above_cents=1410, below_cents=6000, two_sided=False)
STRICT_UPPER_TAIL = ZScoreRule(
    cutoff=2.58, above_cents=1410, below_cents=6000, two_sided=False
)


def with_zscore(df: DataFrame, column: str = DISTANCE) -> DataFrame:
    """Add ``z``, the z-score of ``column`` within its fare group, using the sample standard deviation.

    It is 0 for single-trip groups and null for larger groups with a constant value.
    """
    moments = (
        compute_group_moments(df, column, [CENTS])
        .select(CENTS, "n", "mean", "std")
        .toDF(CENTS, "_n", "_mean", "_std")
    )
    z = F.when(F.col("_n") == 1, 0.0).otherwise(
        F.try_divide(F.col(column) - F.col("_mean"), F.col("_std"))
    )
    return join_group_values(df, materialize(moments), [CENTS]).select(
        *df.columns, z.alias("z")
    )


def mark_by_zscore(
    df: DataFrame, rule: ZScoreRule, column: str = DISTANCE
) -> DataFrame:
    """Add ``is_inlier`` using a z-score rule. Means and standard deviations are computed once, including outliers."""
    return with_zscore(df, column).select(*df.columns, rule.passes().alias(IS_INLIER))


@dataclass(frozen=True)
class IntervalRule:
    """Trims fare groups using a Student's t interval for their mean distance, at confidence ``level``.

    Applies to fares under ``below_cents`` with at least ``min_rows`` trips. The sample size is the total row count
    if ``sized_by_table`` is set, and the group's otherwise. With ``for_one_trip``, the wider prediction interval is
    used; unlike the confidence interval, its width does not approach zero as the table grows.
    """

    below_cents: int = 1650
    min_rows: int = 4
    level: float = 0.95
    sized_by_table: bool = True
    for_one_trip: bool = False


CHEAP_FARES = IntervalRule()

# Fraction of trips in each tail of a large fare group that are candidates for trimming.
_TAIL_FRACTION = 0.01


def _with_interval(
    df: DataFrame, rule: IntervalRule, column: str, **aggregates: Column
) -> DataFrame:
    """Add the ``_low`` and ``_high`` bounds and any extra aggregates. All are null where the rule does not apply."""
    fare_stats = materialize(compute_group_moments(df, column, [CENTS], **aggregates))
    sample_size = (
        F.lit(fare_stats.agg(F.sum("n")).first()[0] or 0)
        if rule.sized_by_table
        else F.col("n")
    )
    interval_fn = prediction_interval if rule.for_one_trip else mean_interval
    low, high = interval_fn(F.col("mean"), F.col("std"), sample_size, rule.level)
    eligible = fare_stats.filter(
        (F.col(CENTS) < rule.below_cents) & (F.col("n") >= rule.min_rows)
    )
    return join_group_values(
        df,
        eligible.select(CENTS, low.alias("_low"), high.alias("_high"), *aggregates),
        [CENTS],
        "left",
    )


def mark_by_interval_position(
    df: DataFrame,
    rule: IntervalRule = CHEAP_FARES,
    column: str = DISTANCE,
    key: str = KEY,
) -> DataFrame:
    """Add ``is_inlier``, treating the floor of each interval bound as a number of trips to trim.

    The lower bound sets how many of a fare group's shortest trips are trimmed, and the upper how many of its
    longest. Ties are broken by key. When only a small fraction of a group is trimmed, only its tails are sorted.
    """
    x, position = F.col(column), F.col("_place")
    tails = sketched_percentiles(
        x,
        [100 * _TAIL_FRACTION, 100 - 100 * _TAIL_FRACTION],
        rank_error=_TAIL_FRACTION / 4,
    )
    bounds_df = _with_interval(
        df, rule, column, _n=F.count(x), _short=tails[0], _long=tails[1]
    )
    sort_tails_only = F.col("_high") <= F.col("_n") * _TAIL_FRACTION / 2
    in_tail = (x <= F.col("_short")) | (x >= F.col("_long"))
    is_candidate = holds(
        (F.col("_high") >= 1) & x.isNotNull() & (in_tail | ~sort_tails_only)
    )

    ranked_df = with_position(
        store(bounds_df.filter(is_candidate)),
        [column, key],
        [CENTS],
        position="_place",
        size="_size",
    )
    is_inlier = (position >= F.floor("_low")) & (
        position < F.col("_size") - F.floor("_high")
    )
    untrimmed_df = bounds_df.filter(~is_candidate).select(
        *df.columns, F.lit(True).alias(IS_INLIER)
    )
    return ranked_df.select(*df.columns, is_inlier.alias(IS_INLIER)).unionByName(
        untrimmed_df
    )


def mark_by_interval_value(
    df: DataFrame, rule: IntervalRule = CHEAP_FARES, column: str = DISTANCE
) -> DataFrame:
    """Add ``is_inlier``, treating the interval bounds as inclusive limits on ``column``."""
    is_outlier = holds(~F.col(column).between(F.col("_low"), F.col("_high")))
    return _with_interval(df, rule, column).select(
        *df.columns, (~is_outlier).alias(IS_INLIER)
    )


def filter_inliers(marked_df: DataFrame) -> DataFrame:
    """Keep the rows flagged as inliers by a ``mark_`` operator, and drop the flag column."""
    return marked_df.filter(F.col(IS_INLIER)).drop(IS_INLIER)
