"""Align the output of two tokenizers, A and B, on the same texts, for distillation or transfer between their models.

Tokens with overlapping byte ranges form a group. Each token points to the rightmost overlapping token from the other
tokenizer; when an A and a B token end at the same offset, the A token points to itself. Pointer jumping (Wyllie 1979)
then resolves each token to the terminal token of its group in a logarithmic number of vectorised steps. A link is the
pair formed by the last A token and the last B token of a group.

Texts and tokens are never shuffled. In every link one token is a suffix of the other, so there are at most two
distinct links per byte of the two vocabularies, regardless of corpus size. This bound makes it safe to broadcast the
link counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.arrays import (
    as_binary,
    sizes_to_bounds,
    flatten,
    concat_ranges,
    text_slices,
    unflatten,
)
from meterwise.llm.sentence_pieces import PieceEncoder
from meterwise.llm.tables import DOC_ID, TEXT, select_id_and_text
from meterwise.llm.tokenization import (
    ENCODE_BATCH_BYTES,
    Encoder,
    default_vocabulary_path,
    pack_ids,
    unpack_ids,
)
from meterwise.runtime import register_module_by_value, store

register_module_by_value(__name__)

_PACKED_COLUMNS = ("a_ids", "b_ids", "a_ends", "b_ends", "byte_sizes")
_ALIGNED_SCHEMA = pa.schema(
    {DOC_ID: pa.int64()} | dict.fromkeys(_PACKED_COLUMNS, pa.binary())
)
_SCORE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Intermediate arrays use about 100 bytes per token.
_TOKENS_PER_BATCH = 1 << 18


def find_group_terminals(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each A and B token, the index of the last A token in its group.

    The arguments are token end offsets in ascending order. Both must cover the same byte range.
    """
    rightmost_b = np.searchsorted(b_ends, a_ends)
    rightmost_a = np.searchsorted(a_ends, b_ends)
    a_successors = np.where(
        b_ends[rightmost_b] == a_ends, np.arange(len(a_ends)), len(a_ends) + rightmost_b
    )
    successors = np.concatenate((a_successors, rightmost_a))
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    return successors[: len(a_ends)], successors[len(a_ends) :]


class _ByteTokenizer(NamedTuple):
    """A tokenizer with lookup tables for the bytes and byte length of each token id."""

    encoder: Encoder | PieceEncoder
    spellings: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, encoder: Encoder | PieceEncoder) -> _ByteTokenizer:
        token_bytes = encoder.spellings()
        return cls(encoder, token_bytes, pc.binary_length(token_bytes).to_numpy())

    def spells(self, packed_ids: pa.Array, texts: pa.Array) -> pa.Array:
        """Check whether each text's tokens decode back to exactly the original text."""
        ids, bounds = unpack_ids(packed_ids)
        data, token_offsets = flatten(self.spellings.take(ids))
        return pc.equal(unflatten(data, token_offsets[bounds]), as_binary(texts))

    def narrowed(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Pack each text's ids using the smallest unsigned integer type that fits the vocabulary."""
        width = np.min_scalar_type(len(self.lengths) - 1).itemsize
        return unflatten(ids.astype(f"<u{width}").view(np.uint8), bounds * width)


def _align(
    a: _ByteTokenizer,
    b: _ByteTokenizer,
    texts: pa.Array,
    a_packed: pa.Array,
    b_packed: pa.Array,
) -> list[pa.Array]:
    """Compute the packed alignment columns for a batch. Texts can be concatenated because no group spans two texts."""
    is_lossless = pc.and_(a.spells(a_packed, texts), b.spells(b_packed, texts))
    a_packed, b_packed = (
        pc.if_else(is_lossless, packed, b"") for packed in (a_packed, b_packed)
    )
    (a_ids, a_bounds), (b_ids, b_bounds) = unpack_ids(a_packed), unpack_ids(b_packed)
    offsets = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    a_ends, b_ends = (
        np.diff(labels, append=-1) != 0 for labels in find_group_terminals(*offsets)
    )
    return [
        a.narrowed(a_ids, a_bounds),
        b.narrowed(b_ids, b_bounds),
        unflatten(a_ends, a_bounds),
        unflatten(b_ends, b_bounds),
        pack_ids(
            np.diff(offsets[0][a_ends], prepend=0), sizes_to_bounds(a_ends)[a_bounds]
        ),
    ]


def align_tokens(
    docs: DataFrame, a_vocabulary: str | None = None, b_model: str | None = None
) -> DataFrame:
    """Tokenize each document with both tokenizers and align the tokens into groups.

    Returns ``doc_id`` and five columns of packed little-endian unsigned integers, which ``explode_groups`` unpacks.
    ``a_ids`` and ``b_ids`` use two bytes per token, or four for larger vocabularies. ``a_ends`` and ``b_ends`` use one
    byte per token, set to 1 for the last token of a group. ``byte_sizes`` uses four bytes per group.

    A is a ``tokenizers`` byte-level BPE file and B is a SentencePiece model. B prepends a space to each text, so one is
    also prepended for A. No special tokens are added, and special token strings are treated as ordinary text.

    A text yields no tokens or groups if it is null or empty, or does not round-trip exactly through both tokenizers.
    Long texts are aligned without truncation. Every row is returned, including duplicates and rows with a null id.
    Other columns are ignored. Empty input returns no rows.
    """
    a_json = Path(a_vocabulary or default_vocabulary_path()).read_text(encoding="utf-8")
    b_proto = Path(
        b_model or default_vocabulary_path("piece_bpe_32k.model")
    ).read_bytes()

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _ByteTokenizer.of(
            Encoder(a_json, spell_out_specials=True)
        ), _ByteTokenizer.of(PieceEncoder(b_proto))
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in text_slices(input_batch[TEXT], ENCODE_BATCH_BYTES)
        ):
            encoded = [
                batch[TEXT],
                *(
                    pack_ids(*tokenizer.encoder.encode_flat(batch[TEXT]))
                    for tokenizer in tokenizers
                ),
            ]
            for rows in text_slices(batch[TEXT], _TOKENS_PER_BATCH):
                columns = [
                    batch[DOC_ID][rows],
                    *_align(*tokenizers, *(column[rows] for column in encoded)),
                ]
                yield pa.record_batch(columns, names=_ALIGNED_SCHEMA.names).cast(
                    _ALIGNED_SCHEMA
                )

    prefixed_text = F.when(F.col(TEXT) != "", F.concat(F.lit(" "), TEXT))
    return (
        select_id_and_text(docs)
        .withColumn(TEXT, prefixed_text)
        .mapInArrow(align_partition, from_arrow_schema(_ALIGNED_SCHEMA))
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["a_ends"], _TOKENS_PER_BATCH)
    )


class _TokenGroups(NamedTuple):
    """One tokenizer's part of an aligned batch: flat ids, group offsets into the ids, and row offsets into the groups."""

    ids: np.ndarray
    groups: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, side: str) -> _TokenGroups:
        (ids, _), (end_flags, bounds) = flatten(batch[f"{side}_ids"]), flatten(
            batch[f"{side}_ends"]
        )
        group_bounds = np.append(0, np.flatnonzero(end_flags) + 1)
        return cls(
            ids.view(f"<u{len(ids) // len(end_flags)}") if len(end_flags) else ids,
            group_bounds,
            group_bounds.searchsorted(bounds),
        )


def _sides(batch: pa.RecordBatch) -> tuple[_TokenGroups, _TokenGroups]:
    return _TokenGroups.of(batch, "a"), _TokenGroups.of(batch, "b")


def explode_groups(aligned_df: DataFrame) -> DataFrame:
    """Explode the output of ``align_tokens`` into one row per group.

    Returns ``doc_id``, the ``group`` index, the ``a_ids`` and ``b_ids`` arrays, and the group's ``start`` and ``stop``
    byte offsets in the space-prefixed text.
    """

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            sizes, bounds = unpack_ids(batch["byte_sizes"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
            offsets = sizes_to_bounds(sizes)
            starts = offsets[:-1] - offsets[bounds[row_indices]]
            columns = {
                DOC_ID: batch[DOC_ID].take(row_indices),
                "group": np.arange(len(sizes)) - bounds[row_indices],
            }
            for name, side in zip(("a_ids", "b_ids"), _sides(batch), strict=True):
                columns[name] = pa.ListArray.from_arrays(
                    side.groups, side.ids.astype(np.int32)
                )
            yield pa.record_batch(columns | {"start": starts, "stop": starts + sizes})

    schema = f"{DOC_ID} long, group long, a_ids array<int>, b_ids array<int>, start long, stop long"
    return aligned_df.select(*_ALIGNED_SCHEMA.names).mapInArrow(
        explode_partition, schema
    )


def _link_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _encode_group_links(a: _TokenGroups, b: _TokenGroups) -> pa.DictionaryArray:
    """Return each group's link as a dictionary-encoded 64-bit key."""
    return pa.array(
        _link_keys(a.ids[a.groups[1:] - 1], b.ids[b.groups[1:] - 1])
    ).dictionary_encode()


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Build a mapping between the vocabularies: each linked (``a_id``, ``b_id``) pair in the corpus and its ``count``.

    ``is_best`` flags the most frequent link for each B id, including ties.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in (
            _encode_group_links(*_sides(batch)) for batch in _slice_batches(batches)
        ):
            keys = links.dictionary.to_numpy()
            counts = np.bincount(links.indices.to_numpy())
            yield pa.record_batch(
                {"a_id": keys >> 32, "b_id": keys & 0xFFFFFFFF, "count": counts}
            )

    partial_counts_df = aligned_df.select(*_PACKED_COLUMNS[:4]).mapInArrow(
        count_partition, "a_id long, b_id long, count long"
    )
    counts_df = store(
        partial_counts_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    )
    max_counts_df = counts_df.groupBy("b_id").agg(F.max("count").alias("highest"))
    is_best = (F.col("count") == F.col("highest")).alias("is_best")
    return counts_df.join(max_counts_df, "b_id").select(*counts_df.columns, is_best)


def _group_digests(a: _TokenGroups, b: _TokenGroups) -> list[str]:
    """Return the SHA-256 of each row's groups serialized as ``a1,a2|b1;a3|b2,b3``, or '' for a row with no groups."""
    group_starts = a.groups + b.groups
    b_starts = a.groups[1:] + b.groups[:-1]
    ids = np.empty(group_starts[-1], np.uint32)
    (
        ids[concat_ranges(group_starts[:-1], np.diff(a.groups))],
        ids[concat_ranges(b_starts, np.diff(b.groups))],
    ) = (a.ids, b.ids)
    serialized, offsets = flatten(
        pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), "", ",")
    )
    serialized = serialized.copy()
    serialized[offsets[b_starts] - 1], serialized[offsets[group_starts[1:]] - 1] = b"|;"
    doc_spans = pairwise(offsets[group_starts[a.rows]].tolist())
    return [
        hashlib.sha256(serialized[start : stop - 1]).hexdigest() if stop > start else ""
        for start, stop in doc_spans
    ]


def score_alignments(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score each row of ``align_tokens`` by link frequency, using ``count_links`` output from this or another corpus.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are the
    most frequent for their B id), ``count_sum`` (the sum of the link counts) and ``groups_sha256`` (a digest for
    comparing alignments). Links missing from ``counts_df`` count as 0. Texts with no tokens get zeros and an empty
    digest.
    """
    counts_table = counts_df.toArrow()
    known_keys = _link_keys(
        counts_table["a_id"].to_numpy(), counts_table["b_id"].to_numpy()
    )
    # Append a zero as the default value for unknown links.
    lookup_values = [
        np.append(counts_table[name].to_numpy(), 0) for name in ("is_best", "count")
    ]
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(
        (known_keys, lookup_values)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, metrics = broadcast_lookup.value
        for batch in _slice_batches(batches):
            a, b = _sides(batch)
            links = _encode_group_links(a, b)
            group_counts = np.diff(a.rows)
            lookup_indices = (
                pc.index_in(links.dictionary, pa.array(keys))
                .fill_null(len(keys))
                .take(links.indices)
                .to_numpy()
            )
            token_counts = [np.diff(side.groups[side.rows]) for side in (a, b)]
            sums = [
                np.diff(sizes_to_bounds(metric[lookup_indices])[a.rows])
                for metric in metrics
            ]
            columns = [
                batch[DOC_ID],
                *token_counts,
                group_counts,
                group_counts,
                *sums,
                _group_digests(a, b),
            ]
            yield pa.record_batch(
                columns, names=[DOC_ID, *_SCORE_COLUMNS, "groups_sha256"]
            )

    schema = ", ".join(f"{name} long" for name in (DOC_ID, *_SCORE_COLUMNS))
    return aligned_df.select(DOC_ID, *_PACKED_COLUMNS[:4]).mapInArrow(
        score_partition, f"{schema}, groups_sha256 string"
    )
