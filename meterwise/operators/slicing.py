"""Select the first or last rows of a DataFrame, ordered by a unique key.

``orderBy().limit()`` would move the rows through a single task. Instead, the boundary key is found by sampling and
counting (Floyd and Rivest 1975), and rows are selected by a filter on that key, which is pushed down to the scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.operators.ranking import POSITION, with_position
from meterwise.runtime import store

# Approximate number of keys collected per iteration. Each sample shrinks the search range by nearly 20x.
SAMPLED_KEYS = 5_000


def locate_position(counts: Iterable[tuple], position: int) -> tuple:
    """Return (item, offset within the item, count) for a 0-based position in the sorted (item, count) pairs."""
    for item, count in sorted(counts):
        if position < count:
            return item, position, count
        position -= count
    raise RuntimeError("The table changed while it was being read")


def _collect_sorted_keys(keys_df: DataFrame) -> list:
    return sorted(keys_df.toArrow().column(0).to_pylist())


def _find_key_at(keys_df: DataFrame, total: int, position: int):
    """Return the exact key at a 0-based position among ``total`` keys. Sampling only affects the choice of pivots."""
    key = F.col(keys_df.columns[0])
    while total > SAMPLED_KEYS:
        sample = _collect_sorted_keys(keys_df.sample(SAMPLED_KEYS / total))
        estimate = position * len(sample) // total
        margin = 2 * math.isqrt(len(sample))
        low = sample[max(estimate - margin, 0)]
        high = sample[min(estimate + margin, len(sample) - 1)]
        buckets = [
            key < low,
            key == low,
            (key > low) & (key < high),
            (key > low) & (key == high),
            key > high,
        ]
        bucket, position, total = locate_position(
            enumerate(keys_df.agg(*map(F.count_if, buckets)).first()), position
        )
        if bucket in (1, 3):
            return low if bucket == 1 else high
        keys_df = keys_df.filter(buckets[bucket])
        if total > SAMPLED_KEYS:
            keys_df = store(keys_df)
    return _collect_sorted_keys(keys_df)[position]


def _at_or_after_position(
    df: DataFrame, key: str, position_fn: Callable[[int], int]
) -> Column:
    """Return a predicate matching the rows at or after ``position_fn(row count)``."""
    total = df.count()
    start = position_fn(total)
    if not 0 < start < total:
        return F.lit(start <= 0)
    return F.col(key) >= _find_key_at(df.select(key), total, start)


def head_rows(df: DataFrame, num_rows: int, key: str) -> DataFrame:
    """Return the first ``num_rows`` rows, or all rows if there are fewer."""
    return df.filter(~_at_or_after_position(df, key, lambda _: num_rows))


def in_tail(
    df: DataFrame, num_rows: int, key: str, at_most: Fraction = Fraction(1)
) -> Column:
    """Return a predicate matching the last ``num_rows`` rows, capped at the fraction ``at_most`` of all rows."""
    return _at_or_after_position(
        df, key, lambda total: total - min(num_rows, math.floor(total * at_most))
    )


def tail_rows(df: DataFrame, num_rows: int, key: str) -> DataFrame:
    """Return the last ``num_rows`` rows, or all rows if there are fewer."""
    return df.filter(in_tail(df, num_rows, key))


def tail_split(df: DataFrame, test_fraction: Fraction, key: str) -> DataFrame:
    """Add a ``split`` column: 'test' for the last ``test_fraction`` of the rows, rounded up, and 'train' otherwise."""
    is_test = _at_or_after_position(
        df, key, lambda total: total - math.ceil(total * test_fraction)
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def head_split(df: DataFrame, train_rows: int, key: str) -> DataFrame:
    """Add ``position`` (requires a sort) and ``split``: 'train' for the first ``train_rows`` rows, else 'test'."""
    is_train = F.col(POSITION) < train_rows
    return with_position(df, [key]).withColumn(
        "split", F.when(is_train, "train").otherwise("test")
    )
