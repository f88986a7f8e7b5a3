"""Skew-tolerant joins that check a DataFrame's size before broadcasting it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.numeric import all_of
from meterwise.runtime import materialize

BROADCAST_SETTING = "spark.meterwise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A key is hot if it has more than 1 / HOT_GROUP_LIMIT of the rows, so the number of hot keys stays below this limit.
HOT_GROUP_LIMIT = 100_000

_BYTES_PER_VALUE = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within ``spark.meterwise.broadcastBytes``.

    The estimate supports scalar columns and numeric arrays.
    """
    varlen_cols = (name for name, dtype in df.dtypes if dtype in ("string", "binary"))
    varlen_bytes = (F.coalesce(F.octet_length(name), F.lit(0)) for name in varlen_cols)
    array_bytes = (
        F.coalesce(F.size(name), F.lit(0)) * 8
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    row_bytes = sum(
        [*varlen_bytes, *array_bytes],
        F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise its joins shuffle."""
    return F.broadcast(df) if can_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``by`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {name: f"_right_{name}" for name in by}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_group_values(
    df: DataFrame, lookup_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which has one row per group.

    A small lookup is broadcast to avoid a shuffle. For a large one, only the hot keys are broadcast; the rest,
    none of which can overload a task, are shuffled. If ``by`` is empty, the single lookup row is added as
    literal columns. Materialize ``lookup_df`` first, because it is read more than once.
    """
    if not by:
        row = lookup_df.first()
        values = row.asDict() if row else {}
        return df.withColumns(
            {
                name: F.lit(values.get(name)).cast(dtype)
                for name, dtype in lookup_df.dtypes
            }
        )
    if can_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), by, how)

    key_counts = materialize(df.groupBy(*by).agg(F.count("*").alias("_rows")))
    total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 0
    hot_keys = broadcast_if_small(
        key_counts.filter(F.col("_rows") > max(total_rows / HOT_GROUP_LIMIT, 1)).select(
            *by
        )
    )
    hot_lookup_df = broadcast_if_small(
        join_null_safe(lookup_df, hot_keys, by, "left_semi")
    )
    skewed_df = join_null_safe(
        join_null_safe(df, hot_keys, by, "left_semi"), hot_lookup_df, by, how
    )
    non_skewed_df = join_null_safe(
        join_null_safe(df, hot_keys, by, "left_anti"), lookup_df, by, how
    )
    return skewed_df.unionByName(non_skewed_df)


def exclude_rows(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` with ``excluded_df`` on ``key``. Null, unmatched and duplicate exclusion keys are allowed."""
    keys = materialize(
        excluded_df.select(key).filter(F.col(key).isNotNull()).distinct()
    )
    return df.join(broadcast_if_small(keys), key, "left_anti").select(*df.columns)


def filter_frequent_groups(
    df: DataFrame, by: Sequence[str], min_rows: int, count_col: str = "group_rows"
) -> DataFrame:
    """Keep rows in groups with at least ``min_rows`` rows, adding the group's row count as ``count_col``."""
    group_counts = (
        df.groupBy(*by)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) >= min_rows)
    )
    return join_group_values(df, materialize(group_counts), by)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_col`` with the name of each row's source."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
