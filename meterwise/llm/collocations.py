"""Mine collocations: phrases whose words co-occur far more often than the frequencies of their parts would suggest.

Scoring a phrase requires the counts of its prefixes and suffixes, and deciding whether it is absorbed requires those
of its extensions. They are computed without hash lookups, as in n-gram model estimation from sorted streams (Heafield
et al. 2013). In prefix order, a phrase immediately precedes all phrases that start with it. One cursor per phrase
length, advanced along with the longer phrases, therefore always points to their prefixes and scans every extension.
Suffix order does the same for suffixes, and a final merge combines the two sorted results.

A subphrase occurs at least as often as the full phrase, so the streams of frequent phrases include all their
subphrases. The streams are range-partitioned evenly, and each partition needs only its initial cursor state. This
avoids skew: a word that starts a third of all phrases is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.arrays import sizes_to_bounds
from meterwise.llm.groups import store_and_release
from meterwise.llm.phrase_counts import LANG, count_phrases
from meterwise.runtime import (
    run_concurrently,
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
    store,
)

register_module_by_value(__name__)

SCORE_SCALE = 1_000_000

# Maximum number of upstream tasks whose top phrases are merged by one ranking task.
_RANKING_FAN_IN = 4

_STREAM_SCHEMA = pa.schema(
    {LANG: pa.string(), "phrase": pa.string(), "words": pa.int32(), "count": pa.int64()}
)
_SWEEP_SCHEMA = _STREAM_SCHEMA.append(pa.field("parts", pa.list_(pa.int64()))).append(
    pa.field("extension", pa.int64())
)


def _advance_cursors(
    cursors: pa.RecordBatch, batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Advance the cursors through one batch of a sorted stream and return the annotated rows and updated cursors.

    The initial cursor rows are emitted again, with empty ``parts``, to record their extensions in this batch.
    """
    rows = pa.concat_batches([cursors, batch])
    lengths = rows["words"].to_numpy()
    counts = rows["count"].to_numpy()
    indices = np.arange(len(rows))
    num_parts = np.where(indices < len(cursors), 0, lengths)
    bounds = sizes_to_bounds(num_parts)
    parts = np.zeros(bounds[-1], np.int64)
    extensions = np.zeros(len(rows), np.int64)
    cursor_indices = []
    for length in range(lengths.max() + 1):
        cursor = np.maximum.accumulate(np.where(lengths == length, indices, 0))
        is_longer = num_parts > length
        is_extension = num_parts == length + 1
        parts[bounds[:-1][is_longer] + length] = counts[cursor[is_longer]]
        np.maximum.at(extensions, cursor[is_extension], counts[is_extension])
        cursor_indices.append(cursor[-1])
    result = pa.record_batch(
        [*rows.columns, pa.ListArray.from_arrays(bounds, parts), extensions],
        schema=_SWEEP_SCHEMA,
    )
    return result, rows.take(cursor_indices)


def _get_initial_cursors(sorted_df: DataFrame) -> dict[int, list[dict]]:
    """Map each partition to the last preceding phrase of each length. Collects a few rows per shuffle partition."""
    last_phrase = F.max(F.struct(LANG, "key", "phrase", "count")).alias("last")
    last_phrases = (
        sorted_df.groupBy("range", "words")
        .agg(last_phrase)
        .select("range", "words", "last.*")
    )
    initial_cursors, cursors = {}, {}
    for row in sorted(last_phrases.collect()):
        initial_cursors.setdefault(row["range"], list(cursors.values()))
        cursors[row["words"]] = row.asDict()
    return initial_cursors


def _sweep(counts: DataFrame, spelling: Column) -> DataFrame:
    """Sort phrases by the key ``spelling`` and add ``parts``, the counts of each phrase's prefixes under that key.

    Element k is the count of the k-word prefix. ``extension``, the highest count of a phrase one word longer, may be
    emitted as partial maxima across several rows.
    """
    # The trailing space keeps a phrase adjacent to its extensions, regardless of the characters in a word.
    keyed = counts.withColumn("key", F.concat(spelling, F.lit(" ")))
    sort_keys = [LANG, F.when(F.col("words") > 0, F.col("key")).asc_nulls_first()]
    partitioned = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    cursors_bc = counts.sparkSession.sparkContext.broadcast(
        _get_initial_cursors(sorted_df)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cursors = pa.RecordBatch.from_pylist(
            cursors_bc.value.get(TaskContext.get().partitionId(), []), _STREAM_SCHEMA
        )
        for batch in batches:
            result, cursors = _advance_cursors(cursors, batch.cast(_STREAM_SCHEMA))
            yield result

    return store(
        sorted_df.select(*_STREAM_SCHEMA.names).mapInArrow(
            scan_partition, from_arrow_schema(_SWEEP_SCHEMA)
        )
    )


def with_neighbour_counts(counts: DataFrame) -> DataFrame:
    """Add the number of ``words`` and the prefix, suffix and extension counts to stored ``count_phrases`` output.

    Element k of ``beginnings`` and ``endings`` is the count of the k-word prefix and suffix respectively.
    ``extension`` is the highest count of an input phrase with one more word on either side, or 0 if there is none.
    """
    num_words = F.when(F.col("phrase") == "", 0).otherwise(
        F.size(F.split("phrase", " "))
    )
    sweep = partial(_sweep, counts.withColumn("words", num_words))
    forward, backward = run_concurrently(
        counts.sparkSession, sweep, [F.col("phrase"), F.reverse("phrase")]
    )
    combined = forward.withColumnRenamed("parts", "beginnings").unionByName(
        backward.withColumnRenamed("parts", "endings"), allowMissingColumns=True
    )
    # Spark uses sort-based aggregation for the maximum of an array column.
    grouped = combined.repartitionByRange(LANG, "phrase").groupBy(*_STREAM_SCHEMA.names)
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("beginnings", "endings", "extension"))
    )


def _score_split(split_index: Column) -> Column:
    """Score a split after ``split_index`` words, as a struct that sorts by score and then by split position."""
    left = F.get("beginnings", split_index)
    right = F.get("endings", F.col("words") - split_index)
    count_decimal, left_decimal, right_decimal = (
        col.cast("decimal(38,0)") for col in (F.col("count"), left, right)
    )
    score = F.call_function(
        "div", count_decimal * count_decimal * SCORE_SCALE, left_decimal * right_decimal
    )
    return F.struct(
        score.alias("score"),
        split_index.alias("cut"),
        left.alias("left"),
        right.alias("right"),
    )


def score_phrases(counts: DataFrame, absorption_percent: int = 50) -> DataFrame:
    """Compute the ``mine_collocations`` result from stored ``count_phrases`` output."""
    phrases = with_neighbour_counts(counts).where(F.col("words") > 1)
    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.col("words") - 1), _score_split)
    )
    is_absorbed = 100 * F.col("extension") >= absorption_percent * F.col("count")
    return phrases.withColumn("weakest", weakest_split).select(
        *_STREAM_SCHEMA.names,
        F.get("beginnings", 0).alias("lang_words"),
        "weakest.*",
        "extension",
        (is_absorbed & (F.col("extension") > 0)).alias("is_absorbed"),
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorption_percent: int = 50,
) -> DataFrame:
    """Return one row per ``lang`` and ``phrase`` of 2 to ``max_words`` ``words`` with ``count`` >= ``min_count``.

    Splitting a phrase in two gives parts with counts ``left`` and ``right``, and a ``score`` of
    floor(1,000,000 * count^2 / (left * right)), exact for counts below 10^16. ``cut`` is the lowest-scoring split,
    with ties going to the earliest. ``is_absorbed`` is true if a longer phrase in the result contains the phrase and
    has at least ``absorption_percent`` of its count; ``extension`` is the highest count of any containing phrase.
    ``lang_words`` is the total word count for the language.

    Input handling follows ``count_phrases``: a null language becomes ``und``, null and empty texts have no words,
    long texts are not truncated, duplicate rows are each counted, and other columns are ignored. Empty input returns
    no rows.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words")
    return score_phrases(
        store_and_release(count_phrases(docs, max_words, min_count)), absorption_percent
    )


def get_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` non-absorbed phrases per language, with a 1-based ``rank``.

    Phrases are ordered by score descending, count descending, then phrase ascending. Ranking runs in rounds over
    progressively fewer hash buckets, so no single task processes all phrases of a language.
    """
    sort_keys = F.desc("score"), F.desc("count"), F.asc("phrase")
    candidates = collocations.where(~F.col("is_absorbed"))
    num_buckets = get_shuffle_partitions(collocations)
    while True:
        window = Window.partitionBy(
            LANG, F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        ).orderBy(*sort_keys)
        candidates = candidates.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top_n
        )
        if num_buckets == 1:
            return candidates
        num_buckets = math.ceil(num_buckets / _RANKING_FAN_IN)
