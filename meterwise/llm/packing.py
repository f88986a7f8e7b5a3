"""Pack tokenised documents into training sequences using Harmonic bin packing (Lee and Lee 1985).

A piece longer than capacity/(k+1) and at most capacity/k belongs to size class k, and a sequence of class k holds
exactly k pieces. Placement needs no search or coordination between workers, so the job runs in a single pass
without a shuffle. The last class takes all shorter pieces in arrival order.

Plain Harmonic packing can waste up to half of a sequence on padding. A document that would leave too much of its slot
empty is therefore split: one piece exactly fills a slot of the next class, and the short remainder is reclassified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.tables import DOC_ID, TEXT, select_id_and_text
from meterwise.llm.tokenization import (
    Encoder,
    default_vocabulary_path,
    tokenize_documents,
)
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

_PIECE_TYPE = pa.struct(
    [(name, pa.int64()) for name in (DOC_ID, "start", "length", "doc_tokens", "offset")]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SEQUENCES_PER_BATCH = 256
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class HarmonicConfig:
    """Packing settings: ``capacity`` is the tokens per sequence and ``classes`` the number of size classes. ``slack``
    is the fraction of its slot a piece may leave empty before it is split; a slack of 1 disables these splits.
    """

    capacity: int = 2048
    classes: int = 32
    slack: float = 0.02

    def __post_init__(self):
        if not 1 <= self.classes <= self.capacity or not 0 <= self.slack <= 1:
            raise ValueError(
                "Packing needs 1 <= classes <= capacity and a slack from 0 to 1"
            )

    def next_piece(self, remaining_tokens: int) -> tuple[int, int]:
        """Return the length and size class of the next piece of a document with ``remaining_tokens`` left."""
        if remaining_tokens >= self.capacity:
            return self.capacity, 1
        size_class = self.capacity // remaining_tokens
        if size_class < self.classes and remaining_tokens >= (1 - self.slack) * (
            self.capacity // size_class
        ):
            return remaining_tokens, size_class
        if size_class + 1 < self.classes:
            return self.capacity // (size_class + 1), size_class + 1
        return remaining_tokens, self.classes


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class _OpenSequences:
    """Buffers one open sequence per size class. Methods yield ``(size_class, pieces)`` for each completed sequence."""

    def __init__(self, rule: HarmonicConfig):
        self.rule = rule
        self.open: dict[int, list[Piece]] = defaultdict(list)
        self.room = rule.capacity

    def place(self, piece: Piece, size_class: int) -> Iterator[tuple[int, list[Piece]]]:
        if size_class == self.rule.classes:
            yield from self._pour(piece)
            return
        self.open[size_class].append(piece)
        if len(self.open[size_class]) == size_class:
            yield size_class, self.open.pop(size_class)

    def _pour(self, remainder: Piece) -> Iterator[tuple[int, list[Piece]]]:
        """Append a piece to the last size class, overflowing into a new sequence when the current one is full."""
        while len(remainder.ids):
            piece, remainder = remainder.cut(self.room)
            self.open[self.rule.classes].append(piece)
            self.room -= len(piece.ids)
            if not self.room:
                self.room = self.rule.capacity
                yield self.rule.classes, self.open.pop(self.rule.classes)

    def finish(self) -> Iterator[tuple[int, list[Piece]]]:
        """Flush all buffered pieces through the last size class, leaving at most one incomplete sequence."""
        for size_class in range(1, self.rule.classes):
            for piece in self.open.pop(size_class, ()):
                yield from self._pour(piece)
        yield from self.open.items()


def _pack(
    documents: Iterable[Piece], rule: HarmonicConfig
) -> Iterator[tuple[int, list[Piece]]]:
    sequences = _OpenSequences(rule)
    for remainder in documents:
        while len(remainder.ids):
            length, size_class = rule.next_piece(len(remainder.ids))
            piece, remainder = remainder.cut(length)
            yield from sequences.place(piece, size_class)
    yield from sequences.finish()


def _sequence_row(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    ids = b"".join(piece.ids.tobytes() for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "ids": ids,
        "pieces": piece_metadata,
    }


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    eos_token_id: int = 1,
    rule: HarmonicConfig = HarmonicConfig(),
    split_special_tokens: bool = False,
) -> DataFrame:
    """Pack documents into one row per training sequence: ``sequence_id``, ``size_class``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit token ids, without padding. Each piece records its ``doc_id``, its
    ``start`` and ``length`` in the document, the document's ``doc_tokens`` and its own ``offset`` in the sequence.
    Documents are tokenised with the file at ``vocabulary_path`` and terminated with ``eos_token_id``. Every token
    belongs to exactly one piece. Sequence ids are unique but not consecutive. Partitions are sorted by document id,
    so task retries produce the same sequences. Special token strings in a text are encoded as special tokens; set
    ``split_special_tokens`` for untrusted text to prevent special token injection.

    A null or empty text produces only ``eos_token_id``, and a long one spans as many sequences as needed. Every row
    is packed, including duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    vocabulary_json = Path(vocabulary_path or default_vocabulary_path()).read_text(
        encoding="utf-8"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() * _IDS_PER_PARTITION)
        documents = tokenize_documents(
            batches, Encoder(vocabulary_json, split_special_tokens), eos_token_id
        )
        sequences = _pack(
            (Piece(doc_id, len(ids), 0, ids) for doc_id, ids in documents), rule
        )
        while rows := [
            _sequence_row(next(sequence_ids), *seq)
            for seq in islice(sequences, _SEQUENCES_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    sorted_docs = select_id_and_text(docs).sortWithinPartitions(DOC_ID, TEXT)
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
