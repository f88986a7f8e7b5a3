"""Shuffle utilities: shuffle file cleanup, plus joins and connected components that handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.runtime import get_shuffle_partitions, store

_SALT = "_salt"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_and_release(df: DataFrame) -> DataFrame:
    """Call ``store`` and have Spark delete the shuffle files behind ``df`` immediately instead of deferring cleanup."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup``, which has one or a few rows per key, using a salted join key.

    Rows that share a key are spread over all partitions by a hash of ``salt_col``, and lookup rows are replicated
    only for the salt values that occur. ``df`` is scanned twice, the first time for its salted keys only.
    """
    salted = df.withColumn(
        _SALT, F.pmod(F.xxhash64(salt_col), F.lit(get_shuffle_partitions(df)))
    )
    replicated = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    joined = join_salted(edges, _min_neighbours(edges, "low"), ["low"], "high", "left")
    return joined.select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's lower neighbours to the smallest of them."""
    joined = join_salted(edges, _min_neighbours(edges, "high"), ["high"], "low")
    is_moved = F.col("low") != F.col("least")
    high = F.when(is_moved, F.col("low")).otherwise(F.col("high"))
    return joined.select(
        high.alias("high"), F.col("least").alias("low"), is_moved.alias("moved")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges with ``high`` > ``low``.

    Roots themselves are omitted. Large-star and small-star steps alternate until neither changes an edge (Kiveris
    et al. 2014), which takes a logarithmic number of steps. Each step is stored, so a lost executor costs one step.
    """
    step = _small_star
    next_step = _large_star
    stable_steps = 0
    while stable_steps < 2:
        updated_edges = store(
            step(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        stable_steps = 0 if updated_edges.filter("moved").count() else stable_steps + 1
        edges, step, next_step = updated_edges.drop("moved"), next_step, step
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
