"""Semi-join or anti-join wide rows against a set of ids, without shuffling rows that cannot match.

A small id set is broadcast. For a larger one, a fixed-size Bloom filter is broadcast instead, and only the rows that
pass it go on to an exact join. The blocked Bloom filter is a regular table of 64-bit words, with each id setting a
few bits in a single word (Putze, Sanders and Singler 2007), so everything runs in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.operators.joins import get_broadcast_threshold, can_broadcast
from meterwise.runtime import store

_BITS_PER_ID = 3
_BYTES_PER_WORD = 32


def _with_bloom_flag(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add a ``_suspect`` flag that is true for every row whose key is in ``ids``, plus a few false positives."""
    num_words = max(get_broadcast_threshold(ids.sparkSession) // _BYTES_PER_WORD, 1)
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words)).alias("_word")
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key, F.lit(i)))
        for i in range(_BITS_PER_ID)
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = store(ids.groupBy(word_index).agg(F.bit_or(mask).alias("_bits")))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    return probed.withColumn(
        "_suspect", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def _filter_by_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    ids = store(ids.select(key).distinct())
    if can_broadcast(ids):
        return df.join(F.broadcast(ids), key, how)
    flagged = _with_bloom_flag(df, ids, key)
    joined = flagged.filter("_suspect").join(ids, key, how)
    return (
        joined
        if how == "semi"
        else joined.unionByName(flagged.filter(~F.col("_suspect")))
    ).drop("_suspect")


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in the ``ids`` column of the same name and type. Null keys never match."""
    return _filter_by_ids(df, ids, key, "semi")


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``semi_join_ids`` excludes, including those with a null key."""
    return _filter_by_ids(df, ids, key, "anti")
