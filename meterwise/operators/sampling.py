"""Exact-size random samples and splits that do not shuffle the input rows.

Each key gets a seeded hash. Split boundaries are found by counting hashes in progressively narrower buckets,
and rows are assigned by comparison with those boundaries. The result depends only on the keys and the seed, not
on row order, partitioning or task retries. Keys should be unique: duplicate keys are assigned to the same split.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.operators.slicing import locate_position
from meterwise.sources.schemas import KEY

logger = logging.getLogger(__name__)

SEED = 777
TEST_FRACTION = Fraction(1, 5)

# Each counting pass extends the hash prefix by this many bits, until a bucket is small enough to collect.
BITS_PER_PASS = 12
FETCHED_TICKETS = 20_000

_HASH_BITS = 64


def _count_by(hashes_df: DataFrame, group_col: Column) -> list[tuple]:
    return [tuple(row) for row in hashes_df.groupBy(group_col).count().collect()]


def _find_hash_at(
    hashes_df: DataFrame, buckets: Sequence[tuple], position: int
) -> Column:
    """Return the (hash, key) pair at a 0-based position in sort order, given the top-level bucket counts."""
    shift = _HASH_BITS - BITS_PER_PASS
    while True:
        bucket, position, count = locate_position(buckets, position)
        bucket_df = hashes_df.filter(F.shiftright("ticket", shift) == bucket)
        if count <= FETCHED_TICKETS or shift == 0:
            (hash_value, key), _, _ = locate_position(
                _count_by(bucket_df, F.struct("ticket", "key")), position
            )
            return F.struct(
                F.lit(hash_value).cast("bigint").alias("ticket"),
                F.lit(key).alias("key"),
            )
        shift = max(shift - BITS_PER_PASS, 0)
        buckets = _count_by(bucket_df, F.shiftright("ticket", shift))


def assign_random_labels(
    df: DataFrame,
    get_sizes: Callable[[int], Mapping[object, int]],
    salt: str,
    seed: int,
    key: str = KEY,
) -> Column:
    """Return a column that randomly labels the rows of ``df``, with exact label counts from ``get_sizes(row count)``.

    Different salts produce independent assignments, even with the same seed.
    """
    sort_key = F.struct(
        F.xxhash64(F.lit(f"{salt}/{seed}"), key).alias("ticket"),
        F.col(key).alias("key"),
    )
    hashes_df = df.select(sort_key.alias("drawn")).select("drawn.*")
    buckets = _count_by(hashes_df, F.shiftright("ticket", _HASH_BITS - BITS_PER_PASS))
    total = sum(count for _, count in buckets)
    split_sizes = get_sizes(total)
    if min(split_sizes.values()) < 0 or sum(split_sizes.values()) != total:
        raise ValueError(f"Cannot deal {total} rows into parts of {dict(split_sizes)}")
    label_exprs = [
        (
            F.when(sort_key < _find_hash_at(hashes_df, buckets, end), label)
            if end < total
            else F.lit(label)
        )
        for label, end in zip(
            split_sizes, accumulate(split_sizes.values()), strict=True
        )
    ]
    return F.coalesce(*label_exprs)


def _to_fraction(value: float | Fraction) -> Fraction:
    """Convert via the string representation, so 0.1 becomes exactly 1/10 rather than the nearest double."""
    return Fraction(str(value))


def sample_exact(
    df: DataFrame, num_rows: int, seed: int = SEED, key: str = KEY, strict: bool = False
) -> DataFrame:
    """Return a uniform random sample of exactly ``num_rows`` rows.

    If ``df`` has fewer rows, log a warning and return all of them, or raise ``ValueError`` if ``strict`` is set.
    """

    def get_sizes(total: int) -> dict[bool, int]:
        if total < num_rows:
            message = (
                f"Asked for a sample of {num_rows} rows, but there are only {total}"
            )
            if strict:
                raise ValueError(message)
            logger.warning(message)
        return {True: min(num_rows, total), False: max(total - num_rows, 0)}

    return df.filter(assign_random_labels(df, get_sizes, "sample", seed, key))


def holdout_label(
    df: DataFrame,
    fraction: float | Fraction = TEST_FRACTION,
    seed: int = SEED,
    key: str = KEY,
    held_out: str = "test",
) -> Column:
    """Return a column labelling a random ``fraction`` of rows (rounded up) as ``held_out`` and the rest as 'train'."""

    def get_sizes(total: int) -> dict[str, int]:
        holdout_size = math.ceil(total * _to_fraction(fraction))
        return {held_out: holdout_size, "train": total - holdout_size}

    return assign_random_labels(df, get_sizes, "holdout", seed, key)


def with_holdout(
    df: DataFrame,
    fraction: float | Fraction = TEST_FRACTION,
    seed: int = SEED,
    key: str = KEY,
    held_out: str = "test",
) -> DataFrame:
    """Add a ``split`` column computed by ``holdout_label``."""
    return df.withColumn("split", holdout_label(df, fraction, seed, key, held_out))


def with_three_way_split(
    df: DataFrame,
    train: float = 0.6,
    validation: float = 0.2,
    seed: int = 0,
    key: str = KEY,
) -> DataFrame:
    """Add a ``split`` column: 'train' and 'validation' get their fraction of rows (rounded down), 'test' the rest."""

    def get_sizes(total: int) -> dict[str, int]:
        sizes = {
            "train": math.floor(total * _to_fraction(train)),
            "validation": math.floor(total * _to_fraction(validation)),
        }
        return {**sizes, "test": total - sum(sizes.values())}

    return df.withColumn(
        "split", assign_random_labels(df, get_sizes, "three-way", seed, key)
    )


def with_folds(
    df: DataFrame, folds: int = 3, seed: int = SEED, key: str = KEY
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one, with extra rows going to the first folds."""

    def get_sizes(total: int) -> dict[int, int]:
        return {fold: len(range(fold, total, folds)) for fold in range(folds)}

    return df.withColumn(
        "fold", assign_random_labels(df, get_sizes, "folds", seed, key)
    )
