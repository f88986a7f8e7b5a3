"""Distributed row numbering, globally or within groups of any size.

A window function would process an entire group in one task. Instead, rows are range-partitioned into similarly sized
sorted partitions, and a row's position is its index in its partition plus the row count of preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.joins import broadcast_if_small, join_null_safe
from meterwise.runtime import materialize, create_small_table, store

POSITION = "position"
RANGE = "_range"


def sort_into_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition, sort and store the rows, adding the partition ID and a ``_row`` ID consecutive within it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {RANGE: F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    return store(sorted_df.withColumns(id_cols))


def compute_range_offsets(
    sorted_df: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute offsets per group and range partition, for joining to the output of ``sort_into_ranges``.

    ``_first_row`` is the group's first row ID in the partition. ``_before``, ``_inside`` and ``_total`` are its
    summed weight in preceding partitions, this partition and all partitions.
    """
    range_stats = sorted_df.groupBy(*by, RANGE).agg(
        F.min("_row").alias("_first_row"), F.sum(weight).alias("_inside")
    )
    if by:
        window = Window.partitionBy(*by)
        cumsum = F.sum("_inside").over(window.orderBy(RANGE))
        offsets = range_stats.withColumns(
            {
                "_before": cumsum - F.col("_inside"),
                "_total": F.sum("_inside").over(window),
            }
        )
        return broadcast_if_small(materialize(offsets))

    # Safe to collect: without groups there is one row per shuffle partition, regardless of table size.
    partitions = sorted(range_stats.collect())
    total = sum(partition["_inside"] for partition in partitions)
    offset = 0
    rows = []
    for partition in partitions:
        rows.append((*partition, offset, total))
        offset += partition["_inside"]
    schema = (
        f"{RANGE} int, _first_row bigint, _inside bigint, _before bigint, _total bigint"
    )
    return F.broadcast(create_small_table(sorted_df.sparkSession, rows, schema))


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    position: str = POSITION,
    size: str | None = None,
) -> DataFrame:
    """Add a 0-based row number per group, ascending by ``order_by``, and optionally the group's count as ``size``.

    End ``order_by`` with a unique key to make the numbering deterministic and let ties span partitions.
    """
    sorted_df = sort_into_ranges(df, [*by, *order_by])
    new_cols = [
        (F.col("_before") + F.col("_row") - F.col("_first_row")).alias(position)
    ]
    if size:
        new_cols.append(F.col("_total").alias(size))
    return join_null_safe(
        sorted_df, compute_range_offsets(sorted_df, by, F.lit(1)), [*by, RANGE]
    ).select(*df.columns, *new_cols)


def get_latest_records(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_col``.

    Spark applies the one-row window limit before the shuffle, so keys with many versions do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc(version_col))
    )
    return (
        df.withColumn("_newness", row_number)
        .filter(F.col("_newness") == 1)
        .drop("_newness")
    )
