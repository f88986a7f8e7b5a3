"""Bin-pack documents into training sequences, splitting only those longer than one sequence (Ding et al. 2024).

Each partition packs its documents using best-fit decreasing and writes the bins that are nearly full. Underfull bins
are merged in a tree reduction, where each node runs best-fit again with its children's bins as items. Nearly all
tokens are therefore written by the partition that read them, and only the remainder is shuffled.

After a best-fit pass, no two bins can be combined. Each node therefore passes at most one half-empty bin to its
parent, and only such a bin can be merged into another. The emptiest bins are the best merge targets, so each node
passes up a bounded number of them and finalizes the rest. This adds no extra sequences and bounds the size of every
task, even if no bin is full.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.tables import DOC_ID, select_id_and_text
from meterwise.llm.tokenization import (
    ID_TYPE,
    Encoder,
    default_vocabulary_path,
    tokenize_documents,
)
from meterwise.runtime import register_module_by_value, store

register_module_by_value(__name__)

_PIECE_TYPE = pa.struct(
    {
        DOC_ID: pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_BIN_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "node": pa.int64(),
        "is_open": pa.bool_(),
    }
)
_BINS_PER_BATCH = 256
_IDS_PER_PARTITION = 1 << 36

# Approximate memory overhead of a buffered piece, excluding its ids, measured in tokens.
_TOKENS_PER_PIECE = 100


@dataclass(frozen=True)
class BestFitConfig:
    """Configuration for best-fit packing.

    A sequence holds up to ``capacity`` tokens and is nearly full when its unused fraction is at most ``slack``. Each
    partition packs ``window_tokens`` tokens at a time. Each tree node has ``fan_in`` children, and each child passes
    up at most ``carried_bins`` bins.
    """

    capacity: int = 2048
    slack: float = 0.005
    window_tokens: int = 1 << 24
    fan_in: int = 16
    carried_bins: int = 256

    def __post_init__(self):
        if (
            self.capacity < 1
            or not 0 <= self.slack < 0.5
            or not 2 <= self.fan_in <= self.carried_bins
        ):
            raise ValueError(
                "Packing needs a positive capacity, 0 <= slack < 0.5 and 2 <= fan_in <= carried_bins"
            )


class Bin(NamedTuple):
    """An indivisible group of (doc_id, piece, start, length) pieces and their concatenated token ids."""

    number: int
    ids: bytes
    pieces: list[tuple]

    @property
    def tokens(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin it fits in. Return the item indices for each bin."""
    bins, bins_by_free_space = [], defaultdict(list)
    # Bit r is set when some bin has exactly r units of free space.
    free_space_mask = 0
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if candidate_mask := free_space_mask >> sizes[index]:
            free_space = (
                sizes[index] + (candidate_mask & -candidate_mask).bit_length() - 1
            )
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(index)
        bins_by_free_space[free_space - sizes[index]].append(target_bin)
        free_space_mask |= 1 << (free_space - sizes[index])
    return bins


def _pack_bins(items: list[Bin], capacity: int) -> Iterator[Bin]:
    """Pack the items and yield the bins, emptiest first. Each bin inherits the ``number`` of its first item."""
    sizes = [item.tokens for item in items]
    for indices in sorted(
        best_fit_decreasing(sizes, capacity),
        key=lambda indices: sum(sizes[i] for i in indices),
    ):
        bin_numbers, ids, pieces = zip(*(items[i] for i in indices), strict=True)
        yield Bin(bin_numbers[0], b"".join(ids), list(chain(*pieces)))


def _pack_and_split_underfull(
    items: list[Bin], rule: BestFitConfig
) -> tuple[Iterator[Bin], list[Bin]]:
    """Pack the items and return the finalized bins and the underfull bins to carry forward."""
    bins = _pack_bins(items, rule.capacity)
    emptiest_bins = list(islice(bins, rule.carried_bins))
    num_underfull = sum(
        candidate.tokens < (1 - rule.slack) * rule.capacity
        for candidate in emptiest_bins
    )
    return chain(emptiest_bins[num_underfull:], bins), emptiest_bins[:num_underfull]


def _row(packed: Bin, node: int, is_open: bool) -> dict:
    pieces_with_offsets, offset = [], 0
    for piece in packed.pieces:
        pieces_with_offsets.append((*piece, offset))
        offset += piece[-1]
    return {
        "sequence_id": packed.number,
        "ids": packed.ids,
        "pieces": pieces_with_offsets,
        "node": node,
        "is_open": is_open,
    }


def _bins_to_batches(
    bins: Iterable[Bin], node: int, is_open: bool
) -> Iterator[pa.RecordBatch]:
    bins = iter(bins)
    while rows := [
        _row(packed, node, is_open) for packed in islice(bins, _BINS_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, _BIN_SCHEMA)


def _split_documents(
    documents: Iterable[tuple[int | None, np.ndarray]],
    capacity: int,
    first_bin_number: int,
) -> Iterator[Bin]:
    """Split documents into pieces, one per bin. Only a document's first piece can be shorter than ``capacity``."""
    bin_numbers = count(first_bin_number)
    for doc_id, ids in documents:
        for piece_index, stop in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(stop - capacity, 0)
            yield Bin(
                next(bin_numbers),
                ids[start:stop].tobytes(),
                [(doc_id, piece_index, start, stop - start)],
            )


def _pack_leaf(
    pieces: Iterable[Bin], node: int, rule: BestFitConfig
) -> Iterator[pa.RecordBatch]:
    """Pack a partition one window at a time, carrying underfull bins into the next window as items."""
    items, buffered_tokens = [], 0
    for piece in pieces:
        items.append(piece)
        buffered_tokens += piece.tokens + _TOKENS_PER_PIECE
        if buffered_tokens >= rule.window_tokens:
            (finalized_bins, items), buffered_tokens = (
                _pack_and_split_underfull(items, rule),
                0,
            )
            yield from _bins_to_batches(finalized_bins, node, is_open=False)
    yield from _pack_node(items, node, rule)


def _pack_node(
    items: list[Bin], node: int, rule: BestFitConfig
) -> Iterator[pa.RecordBatch]:
    finalized_bins, underfull_bins = _pack_and_split_underfull(items, rule)
    yield from _bins_to_batches(finalized_bins, node, is_open=False)
    yield from _bins_to_batches(underfull_bins, node, is_open=True)


def _merge_level(underfull_df: DataFrame, rule: BestFitConfig) -> DataFrame:
    """Group underfull bins by parent node and repack them to produce the next tree level."""

    def merge_children(children: pa.Table) -> pa.Table:
        items = [
            Bin(
                row["sequence_id"],
                row["ids"],
                [tuple(piece.values())[:-1] for piece in row["pieces"]],
            )
            for row in children.sort_by("sequence_id").to_pylist()
        ]
        return pa.Table.from_batches(
            _pack_node(items, children["node"][0].as_py(), rule), _BIN_SCHEMA
        )

    parents_df = underfull_df.withColumn("node", F.floor(F.col("node") / rule.fan_in))
    return parents_df.groupBy("node").applyInArrow(
        merge_children, from_arrow_schema(_BIN_SCHEMA)
    )


def pack_best_fit(
    docs: DataFrame,
    vocabulary: str | None = None,
    end_id: int = 0,
    rule: BestFitConfig = BestFitConfig(),
    spell_out_specials: bool = False,
) -> DataFrame:
    """Pack documents and return one row per training sequence: a unique ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit token ids, without padding. Each piece records its ``doc_id``, its
    ``piece`` index, its ``start`` and ``length`` in the document, and its ``offset`` in the sequence. Each document is
    tokenized with the ``vocabulary`` file and terminated with ``end_id``. It is split only if it exceeds the capacity,
    in which case the first piece holds the remainder and the rest are full. Special token strings are encoded as
    special tokens unless ``spell_out_specials`` is set. Every tree level is materialized, so executor loss does not
    change the sequences. Partitions should contain a mix of document lengths, so repartition length-sorted input first.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed. Every row is packed,
    including duplicates and rows with a null id. Pieces of equal length are packed in input order. Other columns are
    ignored. Empty input returns no sequences.
    """
    vocabulary_json = Path(vocabulary or default_vocabulary_path()).read_text(
        encoding="utf-8"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId()
        documents = tokenize_documents(
            batches, Encoder(vocabulary_json, spell_out_specials), end_id
        )
        return _pack_leaf(
            _split_documents(documents, rule.capacity, node * _IDS_PER_PARTITION),
            node,
            rule,
        )

    level_df = store(
        select_id_and_text(docs).mapInArrow(
            pack_partition, from_arrow_schema(_BIN_SCHEMA)
        ),
        partition_by="is_open",
    )
    num_nodes = (level_df.where("is_open").agg(F.max("node")).first()[0] or 0) + 1
    finalized_dfs = []
    while num_nodes > 1:
        finalized_dfs.append(level_df.where(~F.col("is_open")))
        level_df = store(_merge_level(level_df.where("is_open"), rule))
        num_nodes = math.ceil(num_nodes / rule.fan_in)
    return reduce(DataFrame.unionByName, finalized_dfs, level_df).drop(
        "node", "is_open"
    )
