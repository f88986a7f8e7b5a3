"""Compute exact phrase (n-gram) counts per language, and keep the frequent phrases.

A corpus has several times as many phrases as words, and most occur once, so they are not shuffled as individual rows.
Each task counts one block of text at a time and hash-partitions the counts into a fixed number of compressed chunks.
Buckets too large to aggregate are repartitioned the same way, as in an external distribution sort. One shuffle level
handles a gigabyte, two half a terabyte and three over 200 terabytes. Chunks stay large and task sizes bounded at any
scale, and tree aggregation handles skew, such as a phrase that makes up a third of the corpus.

Each level would leave another copy of all counts on the executors' disks. With several levels, the first is therefore
written to shared storage and the rest process its buckets in sequential passes. Only one pass's shuffle files exist,
or can be lost, at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.arrays import (
    as_binary,
    sizes_to_bounds,
    flatten,
    hash_words,
    slice_by_size,
    find_true_runs,
    text_slices,
    unflatten,
)
from meterwise.llm.groups import store_and_release
from meterwise.llm.tables import TEXT, sanitize_text
from meterwise.runtime import (
    release,
    register_module_by_value,
    get_shuffle_partitions,
    store,
)

register_module_by_value(__name__)

LANG = "lang"
UNDETERMINED_LANG = "und"

# Phrase delimiters split text into segments that no phrase crosses. Word delimiters split a segment into words.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = b" \t"

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_PHRASE_DELIMITERS + _WORD_DELIMITERS))
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Bytes of text to tokenise at a time, and phrase start positions to count per block.
_SPLIT_BYTES = 3 << 20
BLOCK_WORDS = 600_000

# Each level splits a bucket into FAN_OUT sub-buckets, until there is one per BUCKET_TEXT_BYTES of text.
FAN_OUT = 512
BUCKET_TEXT_BYTES = 2 << 20
_BUCKETS_PER_TASK = 64

# Levels after the first process the buckets in this many sequential passes.
NUM_PASSES = 8

# Two odd multipliers used to derive a phrase's hash from the hashes of its prefix and its last word.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_COUNT_TYPE = np.dtype("<i8")
_PACKED_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("bucket", "source", "phrases", "size"), pa.int64())
    | {"packed": pa.binary()}
)

# Within tasks, each phrase is prefixed with its hex-encoded language, which cannot contain a space or newline.
_COUNTS_SCHEMA = pa.schema({"phrase": pa.binary(), "count": pa.int64()})


class _Words(NamedTuple):
    """Tokenised texts: the ``vocabulary`` index, segment id (``stretches``) and language of each word."""

    ids: np.ndarray
    stretches: np.ndarray
    langs: np.ndarray
    vocabulary: pa.Array


def _concat_bytes(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate binary arrays and byte strings element-wise."""
    columns = (
        pa.scalar(part, pa.large_binary()) if isinstance(part, bytes) else part
        for part in (*parts, b"")
    )
    return pc.binary_join_element_wise(*columns)


def _split_words(texts: pa.Array, langs: np.ndarray) -> _Words:
    data, bounds = flatten(_concat_bytes(as_binary(texts), b"\n"))
    in_word = _IS_WORD_BYTE[data]
    starts, stops = find_true_runs(in_word)
    words = unflatten(
        _LOWER_CASE[data[in_word]], sizes_to_bounds(stops - starts)
    ).dictionary_encode()
    segment_ids = np.searchsorted(np.flatnonzero(_IS_PHRASE_DELIMITER[data]), starts)
    words_per_text = np.diff(np.searchsorted(starts, bounds))
    return _Words(
        words.indices.to_numpy(),
        segment_ids,
        np.repeat(langs, words_per_text),
        words.dictionary,
    )


def _count_block(
    words: _Words, lang_names: pa.Array, starts: np.ndarray, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Count the phrases at word positions ``starts``, yielding one batch per length from 0 to ``max_words``."""
    word_hashes = hash_words(words.vocabulary.to_numpy(False))
    langs, phrase_ids, counts = np.unique(
        words.langs[starts], return_inverse=True, return_counts=True
    )
    phrases = as_binary(lang_names).take(langs)
    hashes = hash_words(phrases.to_numpy(False))
    yield pa.record_batch({"phrase": phrases, "count": counts, "hash": hashes})
    for length in range(max_words):
        ends = starts + length
        can_extend = (ends < len(words.ids)) & (
            words.stretches.take(ends, mode="clip") == words.stretches[starts]
        )
        keys = phrase_ids[can_extend] * len(word_hashes) + words.ids[ends[can_extend]]
        starts, (keys, phrase_ids, counts) = starts[can_extend], np.unique(
            keys, return_inverse=True, return_counts=True
        )
        prefix_ids, last_word_ids = np.divmod(keys, len(word_hashes))
        phrases = _concat_bytes(
            phrases.take(prefix_ids), b" ", words.vocabulary.take(last_word_ids)
        )
        hashes = (
            hashes[prefix_ids] * _HASH_MULTIPLIERS[0] ^ word_hashes[last_word_ids]
        ) * _HASH_MULTIPLIERS[1]
        yield pa.record_batch({"phrase": phrases, "count": counts, "hash": hashes})


def _pack_by_hash(
    phrase_counts: pa.RecordBatch, bucket: int, source: int, fan_out: int
) -> pa.RecordBatch:
    """Partition by ``hash`` into one compressed chunk per sub-bucket: counts followed by newline-delimited phrases."""
    sub_buckets = (
        (phrase_counts["hash"].to_numpy() >> np.uint64(32)) % np.uint64(fan_out)
    ).astype(np.int16)
    # A stable sort keeps phrases with the same prefix adjacent, which improves compression.
    order = np.argsort(sub_buckets, kind="stable")
    bounds = np.flatnonzero(np.diff(sub_buckets[order], prepend=-1, append=-1))
    lines, line_bounds = flatten(
        _concat_bytes(as_binary(phrase_counts["phrase"]).take(order), b"\n")
    )
    counts = phrase_counts["count"].to_numpy()[order].astype(_COUNT_TYPE).view(np.uint8)
    payloads = _concat_bytes(
        unflatten(counts, bounds * _COUNT_TYPE.itemsize),
        unflatten(lines, line_bounds[bounds]),
    )
    buckets = bucket * fan_out + sub_buckets[order[bounds[:-1]]].astype(np.int64)
    compressed = [
        pa.compress(payload.as_buffer(), "zstd", asbytes=True) for payload in payloads
    ]
    sizes = np.diff(bounds), pc.binary_length(payloads)
    return pa.record_batch(
        [buckets, np.full(len(buckets), source), *sizes, compressed],
        _PACKED_COUNTS_SCHEMA,
    )


def _unpack_counts(chunks: pa.RecordBatch) -> pa.Table:
    """Decompress chunks into one row per phrase per chunk."""
    sections = []
    for chunk in chunks.to_pylist():
        payload = pa.decompress(chunk["packed"], chunk["size"], "zstd")
        offset = chunk["phrases"] * _COUNT_TYPE.itemsize
        sections.append(
            (
                np.frombuffer(payload[:offset], _COUNT_TYPE),
                np.frombuffer(payload[offset:], np.uint8),
            )
        )
    counts, lines = map(np.concatenate, zip(*sections, strict=True))
    is_break = lines == ord("\n")
    breaks = np.flatnonzero(is_break)
    return pa.table(
        [
            unflatten(lines[~is_break], np.append(0, breaks - np.arange(len(breaks)))),
            counts,
        ],
        _COUNTS_SCHEMA,
    )


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by("phrase", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.select(["phrase", "count_sum"]).rename_columns(_COUNTS_SCHEMA.names)


def _merge_packed_counts(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Sum counts per phrase, compacting the buffer whenever new rows outgrow the distinct phrases seen so far."""
    buffered = [_COUNTS_SCHEMA.empty_table()]
    for batch in batches:
        for row_slice in slice_by_size(
            sizes_to_bounds(batch["size"].to_numpy()), _SPLIT_BYTES
        ):
            buffered.append(_unpack_counts(batch[row_slice]))
            if sum(map(len, buffered)) > 2 * len(buffered[0]) + BLOCK_WORDS:
                buffered = [_sum_counts(buffered)]
    return _sum_counts(buffered)


def _split_buckets(
    chunks: DataFrame, num_salts: int, tasks: int, fan_out: int
) -> DataFrame:
    """Split each bucket into sub-buckets, salting it into ``num_salts`` groups that are processed in parallel.

    The salt is derived from a chunk's source, so a retried task sends the same totals to each group.
    """

    def split_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for phrase_counts in filter(
            len, _merge_packed_counts(batches).combine_chunks().to_batches(BLOCK_WORDS)
        ):
            # The number of salts differs at each level, so each level gets a different hash seed.
            hashes = map(
                partial(xxhash.xxh3_64_intdigest, seed=num_salts),
                phrase_counts["phrase"].to_numpy(False),
            )
            hashed = phrase_counts.append_column(
                "hash", pa.array(np.fromiter(hashes, np.uint64))
            )
            yield _pack_by_hash(hashed, *(part.as_py() for part in key), fan_out)

    salted = chunks.withColumn("source", F.col("source") % num_salts).repartition(
        tasks, "bucket", "source"
    )
    return salted.groupBy("bucket", "source").applyInArrow(
        split_bucket, from_arrow_schema(_PACKED_COUNTS_SCHEMA)
    )


def _aggregate_frequent_phrases(
    chunks: DataFrame, buckets: int, tasks: int, fan_out: int, min_count: int
) -> DataFrame:
    """Split until the corpus spans at least ``buckets`` buckets, then aggregate each and filter by ``min_count``."""

    def keep_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _merge_packed_counts(batches)
        yield from totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).to_batches()

    num_salts = buckets
    while (num_salts := math.ceil(num_salts / fan_out)) > 1:
        chunks = _split_buckets(chunks, num_salts, tasks, fan_out)
    by_bucket = chunks.repartition(tasks, "bucket").groupBy("bucket")
    key_parts = F.split(F.col("phrase").cast("string"), " ", 2)
    return by_bucket.applyInArrow(
        keep_frequent, from_arrow_schema(_COUNTS_SCHEMA)
    ).select(
        F.unhex(key_parts[0]).cast("string").alias(LANG),
        F.coalesce(F.get(key_parts, 1), F.lit("")).alias("phrase"),
        "count",
    )


def _process_in_passes(
    chunks: DataFrame, num_passes: int, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store the chunks and ``aggregate`` one subset of buckets per pass, releasing shuffle files after each pass."""
    stored = store(
        chunks.withColumn("wave", F.col("bucket") % num_passes),
        partition_by="wave",
        compression="none",
    )
    results = [
        store_and_release(aggregate(stored.where(F.col("wave") == i).drop("wave")))
        for i in range(num_passes)
    ]
    release(stored)
    return reduce(DataFrame.unionByName, results)


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of up to ``max_words`` seen at least ``min_count`` times.

    ASCII letters are lowercased, and a phrase's words are joined by spaces. Overlapping occurrences are all counted.
    The empty phrase matches at every word, so its count is the language's total word count.

    A null language or missing ``lang`` column defaults to ``und``. Null and empty texts have no words, long texts are
    not truncated, and duplicate rows are each counted. Ids and other columns are ignored. Empty input returns no rows.
    """
    lang = (
        F.make_valid_utf8(F.col(LANG).cast("string"))
        if LANG in docs.columns
        else F.lit(None)
    )
    texts = docs.select(
        F.hex(F.coalesce(lang, F.lit(UNDETERMINED_LANG))).alias(LANG),
        sanitize_text().alias(TEXT),
    )
    block_words, fan_out = BLOCK_WORDS, FAN_OUT

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in text_slices(full_batch[TEXT], _SPLIT_BYTES)
        ):
            langs = batch[LANG].dictionary_encode()
            words = _split_words(batch[TEXT], langs.indices.to_numpy())
            for block_start in range(0, len(words.ids), block_words):
                starts = np.arange(
                    block_start, min(block_start + block_words, len(words.ids))
                )
                phrase_counts = pa.concat_batches(
                    _count_block(words, langs.dictionary, starts, max_words)
                )
                yield _pack_by_hash(
                    phrase_counts, 0, TaskContext.get().partitionId(), fan_out
                )

    buckets = math.ceil(
        (texts.agg(F.sum(F.octet_length(TEXT))).first()[0] or 0) / BUCKET_TEXT_BYTES
    )
    chunks = texts.mapInArrow(count_partition, from_arrow_schema(_PACKED_COUNTS_SCHEMA))
    num_passes = 1 if buckets <= fan_out else min(NUM_PASSES, fan_out)
    tasks = max(
        math.ceil(buckets / num_passes / _BUCKETS_PER_TASK),
        get_shuffle_partitions(docs),
    )
    aggregate = partial(
        _aggregate_frequent_phrases,
        buckets=buckets,
        tasks=tasks,
        fan_out=fan_out,
        min_count=min_count,
    )
    return (
        aggregate(chunks)
        if num_passes == 1
        else _process_in_passes(chunks, num_passes, aggregate)
    )
