"""Shuffle rows deterministically into shards using a Feistel permutation of their row numbers.

Row number r of n maps to position p = permutation(r), which is slot p div num_shards of shard p mod num_shards. The
positions are exactly 0 to n - 1, so shard sizes differ by at most one row and slots are contiguous, without sorting by
a random key. The permutation is an invertible column expression, so a reader can compute which row belongs in any slot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.tables import DOC_ID, ROW
from meterwise.operators.ranking import with_position

SHARD, SLOT = "shard", "slot"


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of 0 to ``size`` - 1 (Black and Rogaway 2002).

    The network permutes a near-square ``height * width`` domain with at least ``size`` values. Out-of-range results
    are handled by cycle walking: the permutation is reapplied until the value is back in range.
    """

    size: int
    seed: int = 0
    passes: int = 8

    @property
    def _sides(self) -> tuple[int, int]:
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _scramble(self, half: Column, round_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_index, half),
            F.lit(self._sides[0]),
        )

    def _encipher(self, value: Column) -> Column:
        height, width = self._sides

        def apply_round(state: Column, round_index: Column) -> Column:
            left = _integer_divide(state, width)
            right = state % width
            return right * height + (left + self._scramble(right, round_index)) % height

        return F.aggregate(F.lit(list(range(self.passes))), value, apply_round)

    def _decipher(self, value: Column) -> Column:
        height, width = self._sides

        def invert_round(state: Column, round_index: Column) -> Column:
            right = _integer_divide(state, height)
            return (
                F.pmod(state - self._scramble(right, round_index), F.lit(height))
                * width
                + right
            )

        return F.aggregate(
            F.lit(list(reversed(range(self.passes)))), value, invert_round
        )

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        """Apply ``permute`` until the result is in range (cycle walking).

        A walk visits each out-of-range value at most once. There are fewer than sqrt(size) such values, which bounds
        both the length and the number of walks.
        """
        height, width = self._sides
        steps = F.sequence(F.lit(0), F.lit(height * width - self.size))

        def cycle_walk(permuted: Column) -> Column:
            in_range = F.aggregate(
                steps,
                permuted,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
            )
            return F.when(permuted < self.size, permuted).otherwise(in_range)

        return F.transform(F.array(permute(value.cast("long"))), cycle_walk)[0]

    def place_of(self, row_number: Column) -> Column:
        return self._walk(row_number, self._encipher)

    def row_number_at(self, position: Column) -> Column:
        return self._walk(position, self._decipher)


def assign_shards(
    df: DataFrame, num_shards: int, order: Sequence[str] = (DOC_ID,), seed: int = 0
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot`` (contiguous from 0 within each shard) to every row.

    Rows are numbered in ascending ``order``, so the result depends on the data and the seed but not on partitioning.
    Nulls sort first. Tied rows, such as duplicates, get distinct slots in an unspecified order. Text content is not
    inspected. Existing ``shard`` or ``slot`` columns are replaced and all others are preserved. Empty input produces
    empty output, and the last shards are empty if there are fewer rows than shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_keys = {f"key{index}": F.col(name) for index, name in enumerate(order)}
    keyed = df.select(
        *(key.alias(name) for name, key in sort_keys.items()), F.struct("*").alias(ROW)
    )
    numbered = with_position(keyed, list(sort_keys), position="number", size="total")
    row_count = (numbered.select("total").first() or [0])[0]
    permuted = numbered.select(
        ROW,
        FeistelPermutation(row_count, seed).place_of(F.col("number")).alias("place"),
    )
    cols = [F.col(ROW)[name].alias(name) for name in df.drop(SHARD, SLOT).columns]
    pos = F.col("place")
    return permuted.select(
        *cols,
        (pos % num_shards).cast("int").alias(SHARD),
        _integer_divide(pos, num_shards).alias(SLOT),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    df.repartitionByRange(SHARD, SLOT).sortWithinPartitions(
        SHARD, SLOT
    ).write.partitionBy(SHARD).parquet(path)
