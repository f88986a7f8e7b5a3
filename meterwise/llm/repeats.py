"""Exact substring deduplication across the whole corpus, using suffix arrays.

A *window* is a fixed-length byte string. Equal windows are adjacent in a suffix array, with common prefixes of at
least that length, and all but the earliest occurrence are repeats. A suffix array of the whole corpus does not fit on
one machine, so the data is partitioned in a way that keeps equal windows together:

1. A window's *anchor* is its minimizer, the minimum hash of its n-grams, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment*. A segment whose anchor occurs only once has no repeats.
2. The remaining segments are shuffled by anchor and deduplicated, keeping the earliest position. Segments with a hot
   anchor are first split into single windows, each anchored by the hash of all its bytes.
3. Each task sorts its segments' suffixes column by column (``bwt``) and emits the first occurrence of each window.
4. Windows from step 2 that were not emitted are repeats, and their bytes are removed.

Hashes only determine which segments are compared. Equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.arrays import (
    SLICE_BYTES,
    as_binary,
    sizes_to_bounds,
    flatten,
    gram_hashes,
    merge_spans,
    slice_by_size,
    concat_ranges,
    find_true_runs,
    sliding_minima,
    text_slices,
    unflatten,
    rebatch_by_key,
)
from meterwise.llm.bwt import sort_suffixes
from meterwise.llm.groups import store_and_release
from meterwise.llm.tables import DOC_ID, TEXT, deduplicate_texts_by_id
from meterwise.llm.task_files import private_folder
from meterwise.runtime import (
    new_scratch_path,
    register_module_by_value,
    get_shuffle_partitions,
)
from meterwise.sources.files import qualify_path

register_module_by_value(__name__)

HOT_ANCHOR_THRESHOLD = 16_384

# A collection needs one file per column regardless of its size, so make it as large as memory allows. Sorting it
# uses about 30 times its size in memory.
COLLECTION_BYTES = 8 << 20

# Most segments a task receives are duplicates, so batches are several times the hot-anchor threshold.
_HOT_GROUPS_PER_BATCH = 4
# Hashing is fastest on chunks that fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
# Extracting overlapping substrings expands the data: about 4x for segments, and far more for single windows.
_CUT_AT_ONCE, _SPLIT_AT_ONCE = 1 << 23, 1 << 18
# Anchor collisions only cost time, and shorter anchors reduce shuffle size.
_ANCHOR_MASK = np.uint64((1 << 48) - 1)
_POSITION_MASK = np.uint64((1 << 24) - 1)

_POSITION_FIELDS = {DOC_ID: pa.int64(), "start": pa.int32()}
_ANCHOR_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        **_POSITION_FIELDS,
        "windows": pa.int32(),
        "surplus": pa.bool_(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {"anchor": pa.int64(), **_POSITION_FIELDS, "segment": pa.binary()}
)
_RUN_SCHEMA = pa.schema({**_POSITION_FIELDS, "windows": pa.int32()})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        DOC_ID: pa.int64(),
        "n_bytes": pa.int64(),
        "removed": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def _compute_anchors(
    data: np.ndarray, gram_size: int, grams_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each offset including the end, the window's anchor and whether it recurs within that window."""
    anchors = np.zeros(len(data) + 1, np.uint64)
    anchor_recurs = np.zeros(len(data) + 1, bool)
    for offset in range(0, len(data), _HASH_BATCH_SIZE):
        hashes = gram_hashes(
            data[offset : offset + _HASH_BATCH_SIZE + gram_size + grams_per_window - 2],
            gram_size,
        )
        # Pack positions into the low bits to find both the leftmost and the rightmost occurrence of the minimum hash.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        leftmost, rightmost = (
            sliding_minima(keys, grams_per_window)
            for keys in (packed, packed ^ _POSITION_MASK)
        )
        anchors[offset : offset + len(leftmost)] = hashes.take(
            (leftmost & _POSITION_MASK).view(np.int64)
        )
        anchor_recurs[offset : offset + len(leftmost)] = (
            leftmost ^ rightmost != _POSITION_MASK
        )
    return anchors, anchor_recurs


def _split_segments(docs: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Split documents into segments and return their anchors, document ids, start offsets and window counts.

    A segment that contains its anchor more than once may have internal repeats, so it is emitted twice.
    """
    data, bounds = flatten(docs[TEXT])
    gram_size = max(1, 2 * window // 5)
    max_windows = window - gram_size + 1
    anchors, anchor_recurs = _compute_anchors(data, gram_size, max_windows)

    window_stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_edge = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    is_edge[bounds] = is_edge[window_stops] = True
    edges = np.flatnonzero(is_edge)
    # Periodic text can keep the same anchor indefinitely; split it so that the strings in a collection stay short.
    part_counts = -(-np.diff(edges) // max_windows)
    starts = np.repeat(edges[:-1], part_counts) + max_windows * concat_ranges(
        np.zeros_like(part_counts), part_counts
    )
    rows = np.searchsorted(bounds, starts, "right") - 1
    emit_counts = (starts < window_stops[rows]) * (
        1 + np.logical_or.reduceat(anchor_recurs, starts)
    )
    columns = (
        anchors[starts] & _ANCHOR_MASK,
        docs[DOC_ID].to_numpy()[rows],
        starts - bounds[rows],
    )
    return tuple(
        np.repeat(column, emit_counts)
        for column in (*columns, np.diff(starts, append=len(data)))
    )


def _find_shared_segments(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return segments that share an anchor, flagged as ``crowded`` (hot) if more than ``crowd`` segments share it."""

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_chunks = [
                _split_segments(batch[rows], window)
                for rows in text_slices(batch[TEXT])
            ]
            anchors, *other_columns = map(
                np.concatenate, zip(*segment_chunks, strict=True)
            )
            order = np.argsort(anchors, kind="stable")
            is_surplus = np.zeros(len(anchors), bool)
            is_surplus[order[2:]] = anchors[order[2:]] == anchors[order[:-2]]
            yield pa.record_batch([anchors, *other_columns, is_surplus], _ANCHOR_SCHEMA)

    # Two segments per batch are enough to show that an anchor is shared. The surplus is salted by document id to
    # avoid skew. Sorting first ensures that a retried task picks the same two.
    anchored = texts.sortWithinPartitions(DOC_ID).mapInArrow(
        assign_anchors, from_arrow_schema(_ANCHOR_SCHEMA)
    )
    by_salted_anchor = Window.partitionBy(
        "anchor", F.when(F.col("surplus"), F.col(DOC_ID))
    )
    counted = anchored.withColumn("met", F.count("*").over(by_salted_anchor))
    shared = store_and_release(
        counted.where(F.col("surplus") | (F.col("met") > 1)).drop("surplus", "met")
    )
    hot_anchors = (
        shared.groupBy("anchor")
        .agg((F.count("*") > crowd).alias("crowded"))
        .where("crowded")
    )
    # Both sides are materialized, so Spark broadcasts the hot anchors if they are few, or splits skewed partitions.
    return shared.join(store_and_release(hot_anchors), "anchor", "left").fillna(
        {"crowded": False}
    )


def _collect_per_document(df: DataFrame, name: str) -> DataFrame:
    """Collect each document's rows into one list, whose size is bounded by the document length.

    Repartitions first, because partial aggregation would only enlarge the shuffle.
    """
    row_list = F.collect_list(F.struct(*df.drop(DOC_ID).columns))
    return df.repartition(DOC_ID).groupBy(DOC_ID).agg(row_list.alias(name))


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the earliest occurrence of each distinct segment, preserving row order."""
    order = np.lexsort((segments["start"].to_numpy(), segments[DOC_ID].to_numpy()))
    _, first_indices = np.unique(
        segments["segment"].dictionary_encode().indices.to_numpy()[order],
        return_index=True,
    )
    return segments.take(np.sort(order[first_indices]))


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = sizes_to_bounds(sizes)
    chunks = (
        data[concat_ranges(starts[rows], sizes[rows])]
        for rows in slice_by_size(bounds, SLICE_BYTES)
    )
    return unflatten(np.concatenate([data[:0], *chunks]), bounds)


def _extract_shared_segments(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the documents' ``shared`` segments with their bytes and ``crowded`` flag."""
    data, bounds = flatten(docs[TEXT])
    doc_rows = docs["shared"].value_parent_indices().to_numpy()
    shared = docs["shared"].flatten()
    starts = shared.field("start").to_numpy()
    sizes = shared.field("windows").to_numpy() + window - 1
    contents = _substrings(data, bounds[doc_rows] + starts, sizes)
    segments = pa.record_batch(
        [shared.field("anchor"), docs[DOC_ID].take(doc_rows), starts, contents],
        _SEGMENT_SCHEMA,
    )
    return segments.append_column("crowded", shared.field("crowded"))


def _explode_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, bounds = flatten(segments["segment"])
    n_windows = np.diff(bounds) - window + 1
    offsets = concat_ranges(bounds[:-1], n_windows)
    doc_ids = np.repeat(segments[DOC_ID].to_numpy(), n_windows)
    anchors = gram_hashes(data, window)[offsets] & _ANCHOR_MASK
    starts = concat_ranges(segments["start"].to_numpy(), n_windows)
    contents = _substrings(data, offsets, np.full_like(offsets, window))
    return pa.record_batch([anchors, doc_ids, starts, contents], _SEGMENT_SCHEMA)


def _shuffle_segments_by_anchor(texts_with_shared: DataFrame, window: int) -> DataFrame:
    """Extract the shared segments, deduplicate them within each batch, then partition and sort them by anchor."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch[TEXT], _CUT_AT_ONCE)
        ):
            segments = _deduplicate_segments(_extract_shared_segments(docs, window))
            is_hot = segments["crowded"].to_numpy(False)
            yield segments.drop_columns("crowded").filter(~is_hot)
            hot_segments = segments.filter(is_hot)
            for rows in text_slices(hot_segments["segment"], _SPLIT_AT_ONCE):
                yield _deduplicate_segments(
                    _explode_windows(hot_segments[rows], window)
                )

    segments = texts_with_shared.mapInArrow(
        extract_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    return segments.repartition(
        get_shuffle_partitions(segments), "anchor"
    ).sortWithinPartitions("anchor")


def _find_first_windows(
    segments: pa.RecordBatch, window: int, scratch_dir: str
) -> pa.RecordBatch:
    """Return the first occurrence of each distinct window in the segments, as runs of consecutive windows."""
    with private_folder(scratch_dir) as task_dir:
        suffixes = sort_suffixes(segments["segment"], window, task_dir)
    doc_ids = segments[DOC_ID].to_numpy()[suffixes.string]
    starts = segments["start"].to_numpy()[suffixes.string] + suffixes.start
    order = np.lexsort((starts, doc_ids))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    first_indices = order[
        np.sort(np.minimum.reduceat(ranks, np.flatnonzero(suffixes.common < window)))
    ]
    doc_ids = doc_ids[first_indices]
    starts = starts[first_indices]
    run_heads = np.flatnonzero(
        np.concatenate(([True], (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) != 1)))
    )
    return pa.record_batch(
        [doc_ids[run_heads], starts[run_heads], np.diff(run_heads, append=len(starts))],
        _RUN_SCHEMA,
    )


def _may_overlap(segments: pa.RecordBatch, window: int) -> np.ndarray:
    """Flag segments that may contain a duplicate window. False means a unique anchor and all-distinct windows.

    If two windows of a segment are equal, its core (the bytes covered by all its windows) occurs in it twice.
    """
    anchors = segments["anchor"].to_numpy()
    shares_anchor = (np.diff(anchors, prepend=-1) == 0) | (
        np.diff(anchors, append=-1) == 0
    )
    cores = (
        (text, text[len(text) - window : window])
        for text in segments["segment"].to_numpy(False)
    )
    return shares_anchor | [text.find(core) != text.rfind(core) for text, core in cores]


def _find_first_by_suffix_sort(
    shuffled_segments: DataFrame,
    window: int,
    crowd: int,
    collection_bytes: int,
    scratch_dir: str,
) -> DataFrame:
    def find_first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collection: list[pa.RecordBatch] = []
        for segments in map(
            _deduplicate_segments,
            rebatch_by_key(batches, "anchor", _HOT_GROUPS_PER_BATCH * crowd),
        ):
            may_overlap = _may_overlap(segments, window)
            candidates, unique_segments = segments.filter(may_overlap), segments.filter(
                ~may_overlap
            )
            n_windows = np.diff(flatten(unique_segments["segment"])[1]) - window + 1
            yield pa.record_batch(
                [unique_segments[DOC_ID], unique_segments["start"], n_windows],
                _RUN_SCHEMA,
            )
            if (
                collection
                and sum(part["segment"].nbytes for part in [*collection, candidates])
                > collection_bytes
            ):
                yield _find_first_windows(
                    pa.concat_batches(collection), window, scratch_dir
                )
                collection.clear()
            if len(candidates):
                collection.append(candidates)
        if collection:
            yield _find_first_windows(
                pa.concat_batches(collection), window, scratch_dir
            )

    return shuffled_segments.mapInArrow(find_first_runs, from_arrow_schema(_RUN_SCHEMA))


def _window_mask(runs: pa.ListScalar, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    if runs.is_valid:
        mask[
            concat_ranges(
                runs.values.field("start").to_numpy(),
                runs.values.field("windows").to_numpy(),
            )
        ] = True
    return mask


def _remove_repeated_spans(
    text: bytes, shared: pa.ListScalar, first_runs: pa.ListScalar, window: int
) -> tuple[list, bytes]:
    if not shared.is_valid:
        return [], text
    starts, stops = find_true_runs(
        _window_mask(shared, len(text)) & ~_window_mask(first_runs, len(text))
    )
    starts, stops = (
        edges.tolist() for edges in merge_spans(starts, stops + window - 1)
    )
    kept_text = b"".join(
        text[begin:end]
        for begin, end in zip([0, *stops], [*starts, len(text)], strict=True)
    )
    return [
        (start, stop - start) for start, stop in zip(starts, stops, strict=True)
    ], kept_text


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    scratch_dir: str | None = None,
    collection_bytes: int = COLLECTION_BYTES,
) -> DataFrame:
    """Remove repeated passages and return ``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for each document.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs earlier: in a document with a
    smaller id, or at a lower offset in the same one. Substrings are matched on the original input and never cross
    documents. ``removed`` lists the spans as byte ``start`` and ``length``. ``kept`` is the remaining text, as binary
    because a span boundary can fall inside a character.

    ``crowd`` is the hot-anchor threshold, which limits how many segments of one anchor a task sorts together.
    ``collection_bytes`` limits the bytes sorted together across anchors. Sorting uses temporary files under
    ``scratch_dir``, by default in the shared directory, and deletes them afterwards.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts need no special
    handling. Rows with a null id are dropped, and rows that share an id are deduplicated, keeping the greatest text.
    Other columns are ignored. Empty input returns no rows.
    """
    scratch_dir = qualify_path(
        docs.sparkSession,
        scratch_dir or new_scratch_path(docs.sparkSession, "suffixes"),
    )
    texts = deduplicate_texts_by_id(docs)
    shared = _collect_per_document(
        _find_shared_segments(texts, window, crowd), "shared"
    )
    # Both joins below reuse the same shuffle of the texts.
    texts = texts.repartition(DOC_ID)
    segments = _shuffle_segments_by_anchor(texts.join(shared, DOC_ID), window)
    first_runs = _collect_per_document(
        _find_first_by_suffix_sort(
            segments, window, crowd, collection_bytes, scratch_dir
        ),
        "first",
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch[TEXT]):
                raw_texts = as_binary(batch[TEXT][rows]).to_pylist()
                documents = zip(
                    raw_texts, batch["shared"][rows], batch["first"][rows], strict=True
                )
                removed, kept = zip(
                    *(
                        _remove_repeated_spans(*document, window)
                        for document in documents
                    ),
                    strict=True,
                )
                yield pa.record_batch(
                    [
                        batch[DOC_ID][rows],
                        [len(text) for text in raw_texts],
                        removed,
                        kept,
                    ],
                    _RESULT_SCHEMA,
                )

    texts_with_runs = texts.join(shared, DOC_ID, "left").join(
        first_runs, DOC_ID, "left"
    )
    return texts_with_runs.mapInArrow(remove_spans, from_arrow_schema(_RESULT_SCHEMA))
